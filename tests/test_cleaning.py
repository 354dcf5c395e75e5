"""Cleaned table copies: chosen spellings, repeated deliveries, and cleaning twice."""

from shelfspark.plans.cleaning import DELIVERED_ONCE, clean_retail_tables, spelling_changes
from shelfspark.schema import READABLE_SCHEMAS
from shelfspark.sources.tables import load_tables


def test_most_frequent_spelling_wins(spark):
    # Made-up spellings: two ties, an inner space, a no-break space, an accent and a NULL.
    values = ["TV", "TV", "tv", " T V", "Radio", "radio", "Café", "Cafe", "Mail ", "Mail", "Mail", None, None]
    df = spark.createDataFrame([(v,) for v in values], "media_type string")
    assert {tuple(r) for r in spelling_changes(df, "media_type").collect()} == {
        ("tv", "TV", 1),
        (" T V", "TV", 1),
        ("radio", "Radio", 1),
        ("Mail ", "Mail", 1),
    }


def test_cleaned_tables_need_no_cleaning(spark, odd, scratch):
    changes = clean_retail_tables(spark, odd, scratch)
    assert changes.count() > 0
    source, cleaned = load_tables(spark, odd), load_tables(spark, scratch)
    for table in READABLE_SCHEMAS:
        assert cleaned[table].columns == source[table].columns
        if table not in DELIVERED_ONCE:
            assert cleaned[table].count() == source[table].count()
        elif table != "customer_info":
            assert cleaned[table].count() == source[table].distinct().count()
    assert cleaned["customer_info"].count() == cleaned["customer_info"].distinct().count()
    assert clean_retail_tables(spark, scratch).count() == 0
