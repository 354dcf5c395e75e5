"""Relations that must hold between analyses, on the standard tables and the odd copy."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import brands, customers, media, sales, stores
from shelfspark.schema import TABLE_SCHEMAS
from shelfspark.sources.tables import as_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_shares_sum_to_one(spark, folder):
    matrix = customers.store_income_matrix(spark, folder)
    share_cols = [c for c in matrix.columns if c.endswith("_share")]
    for row in matrix.collect():
        assert abs(sum(row[c] for c in share_cols) - 1.0) < 1e-9, row
    per_store = brands.brand_share_per_store(spark, folder).groupBy("store_id").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in per_store.collect())
    mix = media.media_mix_per_income_band(spark, folder).groupBy("avg_yearly_income").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in mix.collect())


def test_reach_never_exceeds_usage(spark, folder):
    reach = {r.media_type: r.customer_count for r in media.media_reach(spark, folder).collect()}
    usage = {r.media_type: r.number_of_customer for r in media.media_usage(spark, folder).collect()}
    assert set(reach) == set(usage)
    assert all(reach[m] <= usage[m] for m in reach if m is not None)


def test_long_form_matches_matrix(spark, folder):
    wide = {r.store_id: r for r in customers.store_income_count_matrix(spark, folder).collect()}
    long = customers.store_income_long(spark, folder).collect()
    assert len(long) == 8 * len(wide)
    for r in long:
        stem = {
            "$10K - $30K": "10k_30k", "$30K - $50K": "30k_50k", "$50K - $70K": "50k_70k",
            "$70K - $90K": "70k_90k", "$90K - $110K": "90k_110k", "$110K - $130K": "110k_130k",
            "$130K - $150K": "130k_150k", "$150K +": "150k",
        }[r.avg_yearly_income]
        assert wide[r.store_id][f"income_{stem}_count"] == r["count"]


def test_activity_summary_totals(spark, folder):
    t = as_tables(spark, folder)
    summary = customers.customer_activity_summary(spark, folder)
    known = t["customer_info"].select("customer_id").distinct()
    purchases = t["customer_food"].join(known, "customer_id").count()
    assert summary.agg(F.sum("purchases")).first()[0] == purchases
    assert summary.count() == known.count()


def test_scorecard_agrees_with_sales(spark, folder):
    card = {r.store_id: r for r in stores.store_scorecard(spark, folder).collect()}
    for r in sales.store_totals(spark, folder).collect():
        if r.store_id in card:
            assert card[r.store_id].sales_rows == r.sales_rows
            assert card[r.store_id].total_sales == r.total_sales


def test_margin_leaves_out_lines_without_a_cost_and_counts_a_line_once(spark):
    day = datetime(2026, 3, 5)
    lines = [(1, 7, "10", "6"), (1, 7, "10", "6"), (2, 7, "5", None), (3, 7, None, "1"), (4, 7, "20", "9"), (5, 8, "3", None)]
    rows = [(i, store, sales and Decimal(sales), cost and Decimal(cost), "USA", day, day) for i, store, sales, cost in lines]
    tables = {"sales_fact": spark.createDataFrame(rows, TABLE_SCHEMAS["sales_fact"])}
    [total] = sales.store_margin(spark, tables).collect()
    assert (total.store_id, total.total_sales, total.total_costs, total.gross_margin) == (7, 30, 15, 15)
    [month] = sales.store_margin_trend(spark, tables).collect()
    assert (month.sale_month, month.gross_margin, month.margin_ratio) == (date(2026, 3, 1), 15, 0.5)