"""Jobs around the analyses: catalog, CSV export, ad-hoc SQL, pages, refresh, checks,
ingest and JDBC."""

import os
import uuid

import pytest
from compare import  spark_rows
from pyspark.sql import functions as F
from test_golden import ROWS, make_tables

from shelfspark.plans import adhoc, catalog, pages, quality, refresh
from shelfspark.schema import TABLE_SCHEMAS
from shelfspark.sinks.csv import write_csv, write_csv_lines
from shelfspark.sinks.publish import is_published, publish
from shelfspark.sources import ingest
from shelfspark.streaming.incremental import incremental_sales_load


def test_named_query_catalog(spark, sf001):
    cat = catalog.named_query_catalog(spark, sf001).collect()
    assert [r.position for r in cat] == list(range(1, 8))
    assert [r.query_name for r in cat] == list(catalog.QUERY_VIEWER_MENU)
    for r in cat:
        df = catalog.run_analysis(spark, sf001, r.query_name)
        assert r.output_columns == df.columns
        assert r.row_count == df.count()


def test_csv_lines_quote_and_order(spark, scratch):
    # Awkward text made up for the test: commas, quotes, padding, empty text, NULL, a newline.
    data = [(1, "plain"), (2, "a,b"), (3, 'say "hi"'), (4, "  padded  "), (5, ""), (6, None), (7, "two\nlines")]
    df = spark.createDataFrame(data, "id long, text string").repartition(3).orderBy("id")
    lines = write_csv_lines(spark, df, os.path.join(scratch, "out.csv"))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == [
        "id,text",
        "1,plain",
        '2,"a,b"',
        '3,"say ""hi"""',
        "4,  padded  ",
        "5,",
        "6,",
        '7,"two\nlines"',
    ]
    parts = sorted(p for p in os.listdir(os.path.join(scratch, "out.csv")) if p.startswith("part-"))
    text = "".join(open(os.path.join(scratch, "out.csv", p)).read() for p in parts)
    assert text == "\n".join(got) + "\n"


def test_csv_export_again_replaces_the_files(spark, scratch):
    lines, table = os.path.join(scratch, "lines.csv"), os.path.join(scratch, "table.csv")
    for text in ("old", ' a "new", longer text '):
        df = spark.createDataFrame([(1, text), (2, "")], "id int, text string").coalesce(1)
        write_csv_lines(spark, df, lines)
        write_csv(df, table)
    written = [r.value for r in spark.read.text(lines).collect()]
    assert sorted(written) == ['1," a ""new"", longer text "', "2,", "id,text"]
    assert [r.value for r in spark.read.text(table).collect()] == ["id,text", '1," a ""new"", longer text "', "2,"]


def test_export_query_csv(spark, sf001, scratch):
    lines = catalog.export_query_csv(spark, sf001, "top_brands_per_store", os.path.join(scratch, "x.csv"))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    result = catalog.run_analysis(spark, sf001, "top_brands_per_store").collect()
    assert got[0] == "store_id,brand_name,brand_popularity"
    assert len(got) == len(result) + 1
    assert got[1] == ",".join("" if v is None else str(v) for v in result[0])


ACCEPTED = [
    "SELECT store_id FROM store_info ORDER BY store_id DESC",
    "WITH s AS (SELECT store_id FROM store_info) SELECT * FROM s ORDER BY store_id DESC;",
    "VALUES (3), (2), (1)",
    "SELECT store_id FROM store_info ORDER BY store_id DESC -- newest first",
    "SELECT store_id FROM store_info ORDER BY store_id DESC; -- done",
    'SELECT "store_id" FROM store_info ORDER BY 1 DESC',
]
REFUSED = [
    "DROP TABLE store_info",
    "INSERT INTO store_info VALUES (1, 'x', 'y', 'z', 1)",
    "WITH s AS (SELECT 1) INSERT INTO store_info SELECT * FROM s",
    "FROM store_info INSERT OVERWRITE TABLE t SELECT *",
    "SET spark.sql.shuffle.partitions = 1",
    "CLEAR CACHE",
    "EXECUTE IMMEDIATE 'SELECT 1'",
    "BEGIN SELECT 1; END",
    "SELECT 1; SELECT 2",
    "SELECT 1) SELECT * FROM q) INSERT INTO t SELECT (1",
    "",
    "SELECT TRANSFORM(store_id) USING 'cat' AS (x) FROM store_info",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
]


@pytest.mark.parametrize("text", ACCEPTED)
def test_adhoc_accepts_queries(spark, tiny_tables, text):
    got = [r[0] for r in adhoc.run_readonly_sql(spark, tiny_tables, text).collect()]
    assert got in ([10, 3, 2, 1], [3, 2, 1])


@pytest.mark.parametrize("text", REFUSED)
def test_adhoc_refuses_commands(spark, tiny_tables, text):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(adhoc.NotAQueryError):
        adhoc.run_readonly_sql(spark, tiny_tables, text)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_adhoc_cannot_read_files_directly(spark, tiny_tables, sf0001):
    path = os.path.join(sf0001, "store_info.parquet")
    with pytest.raises(Exception):
        adhoc.run_readonly_sql(spark, tiny_tables, f"SELECT * FROM parquet.`{path}`")
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"


@pytest.fixture(scope="module")
def tiny_tables(spark):
    return make_tables(spark, ROWS)


def test_publish_never_shows_partial_tables(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.range(10)
    assert publish(spark, df, path)
    assert is_published(spark, path)
    assert not publish(spark, spark.range(3), path)
    assert spark.read.parquet(path).count() == 10
    assert publish(spark, spark.range(3), path, replace=True)
    assert spark.read.parquet(path).count() == 3
    assert os.listdir(os.path.join(scratch, "_replaced"))


def test_dashboard_refresh_resumes_and_replaces(spark, sf001, sf0001, scratch):
    names = ["overview_counts", "store_directory"]
    with pytest.raises(KeyError):
        refresh.dashboard_refresh(spark, sf001, scratch, [*names, "no such analysis"])
    stamp = os.path.getmtime(os.path.join(scratch, "store_directory", "_SUCCESS"))
    done = {r.analysis_name: r.row_count for r in refresh.dashboard_refresh(spark, sf001, scratch, names).collect()}
    assert done == {"overview_counts": 1, "store_directory": 50}
    assert os.path.getmtime(os.path.join(scratch, "store_directory", "_SUCCESS")) == stamp
    refresh.dashboard_refresh(spark, sf0001, scratch, names)
    customers = spark.read.parquet(os.path.join(scratch, "overview_counts")).first().total_customer
    assert customers == spark.read.parquet(os.path.join(sf0001, "customer_info.parquet")).count()


def test_pages_and_checks_follow_the_tables(spark, sf001, sf0001, scratch):
    for job in (pages.store_map_page, quality.validate_retail_tables):
        out = os.path.join(scratch, job.__name__)
        job(spark, sf001, out).collect()
        again, fresh = job(spark, sf0001, out), job(spark, sf0001, out + "-fresh")
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)


def test_reflection_is_found_in_any_column(spark, tiny_tables):
    many = ", ".join(f"{i} AS c{i}" for i in range(60))
    with pytest.raises(adhoc.NotAQueryError):
        adhoc.run_readonly_sql(spark, tiny_tables, f"SELECT {many}, reflect('java.lang.Math', 'abs', 1) AS x")
    with pytest.raises(adhoc.NotAQueryError):
        adhoc.run_readonly_sql(spark, tiny_tables, "SELECT (SELECT java_method('java.lang.Math', 'abs', 1)) AS x")
    text = "SELECT COUNT(*) FROM store_info WHERE store_city LIKE '%reflect(%'"
    assert adhoc.run_readonly_sql(spark, tiny_tables, text).first()[0] == 0


def test_sales_load_resumes_after_a_stop_in_its_first_write(spark, sf0001, scratch):
    os.makedirs(os.path.join(scratch, "sales", "_temporary", "0"))
    loaded = incremental_sales_load(spark, sf0001, scratch)
    sales = spark.read.parquet(os.path.join(sf0001, "sales_fact.parquet"))
    assert loaded.count() == sales.select("sale_id").distinct().count()


def test_one_bad_file_refuses_a_table(spark, sf0001, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    stores = spark.read.parquet(os.path.join(sf0001, "store_info.parquet"))
    promotion = spark.read.parquet(os.path.join(sf0001, "promotion.parquet"))
    stores.write.parquet(os.path.join(source, "store_info.parquet"))
    promotion.write.parquet(os.path.join(source, "promotion.parquet"))
    promotion.drop("promotion_name").write.mode("append").parquet(os.path.join(source, "promotion.parquet"))
    report = {r.table_name: r.accepted for r in ingest.ingest_retail_tables(spark, source, target).collect()}
    assert report["store_info"] and not report["promotion"]
    assert catalog.run_analysis(spark, target, "store_directory").count() == stores.count()


def test_ingest_refuses_mismatched_table(spark, sf0001, scratch):
    source = os.path.join(scratch, "src")
    for name in TABLE_SCHEMAS:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "store_info":
            df = df.withColumn("store_sqft", F.col("store_sqft").cast("string"))
        if name == "promotion":
            df = df.drop("promotion_name")
        if name == "customer_media":
            df = df.withColumn("note", F.lit("extra"))
        df.write.parquet(os.path.join(source, f"{name}.parquet"))
    target = os.path.join(scratch, "dst")
    report = {r.table_name: r for r in ingest.ingest_retail_tables(spark, source, target).collect()}
    assert not report["store_info"].accepted and report["store_info"].rows_written == 0
    assert not report["promotion"].accepted
    assert not os.path.exists(os.path.join(target, "store_info.parquet"))
    assert report["sales_fact"].accepted
    assert report["sales_fact"].rows_read == report["sales_fact"].rows_written
    assert "note" in spark.read.parquet(os.path.join(target, "customer_media.parquet")).columns
    again = {r.table_name: r for r in ingest.ingest_retail_tables(spark, source, target).collect()}
    assert again["sales_fact"].rows_written == report["sales_fact"].rows_read


def test_readable_as():
    from pyspark.sql import types as T

    assert ingest.readable_as(T.IntegerType(), T.LongType())
    assert not ingest.readable_as(T.LongType(), T.IntegerType())
    assert ingest.readable_as(T.DecimalType(10, 2), T.DecimalType(18, 4))
    assert not ingest.readable_as(T.DecimalType(18, 6), T.DecimalType(18, 4))
    assert not ingest.readable_as(T.StringType(), T.LongType())


def test_tables_in_plain_folders(spark, sf0001, scratch):
    from shelfspark.plans import brands
    from shelfspark.sources.tables import RetailTables

    for name in TABLE_SCHEMAS:
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(scratch, name))
    plain = RetailTables(spark, folder=scratch, suffix="")
    want = spark_rows(brands.top_brands_per_store(spark, sf0001))
    assert spark_rows(brands.top_brands_per_store(spark, plain)) == want


def test_export_renders_nulls_empty(spark, odd, scratch):
    lines = catalog.export_query_csv(spark, odd, "top_brands_per_store", os.path.join(scratch, "odd.csv"))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    rows = catalog.run_analysis(spark, odd, "top_brands_per_store").collect()
    assert len(got) == len(rows) + 1
    expected = [
        ",".join("" if v is None else (f'"{v}"' if "," in str(v) else str(v)) for v in r) for r in rows
    ]
    assert got[1:] == expected
    assert any(r.brand_name is None for r in rows) and any(",," in line for line in got)
