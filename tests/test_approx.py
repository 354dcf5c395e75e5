"""Sketch-based reach estimates stay within 5% of the exact counts, over the same groups."""

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import media, promotions, stores
from shelfspark.sources.tables import RetailTables, as_tables

CASES = [
    (media.approx_media_reach, media.media_reach, "media_type", "customer_count"),
    (promotions.approx_promotion_reach, promotions.promotion_reach, "promotion_name", "count"),
]


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("approx,exact,key,value", CASES)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_estimates_within_five_percent(spark, request, folder_name, approx, exact, key, value):
    folder = request.getfixturevalue(folder_name)
    est = {r[key]: r[value] for r in approx(spark, folder).collect()}
    ref = {r[key]: r[value] for r in exact(spark, folder).collect()}
    assert set(est) == set(ref)
    assert all(_within(est[k], ref[k]) for k in ref), {k: (est[k], ref[k]) for k in ref}


def test_store_customers_within_five_percent(spark, sf001):
    t = as_tables(spark, sf001)
    exact = {
        r.store_id: r.n
        for r in t["customer_store"].groupBy("store_id").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    est = {r.store_id: r.customers for r in stores.approx_store_customers(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_repeated_rows_never_raise_estimates(spark, sf001):
    t = as_tables(spark, sf001)
    doubled = RetailTables(spark, folder=sf001, frames={"customer_media": t["customer_media"].unionAll(t["customer_media"])})
    once = {r.media_type: r.customer_count for r in media.approx_media_reach(spark, t).collect()}
    twice = {r.media_type: r.customer_count for r in media.approx_media_reach(spark, doubled).collect()}
    assert once == twice


def test_null_only_group_estimates_zero(spark):
    # Made-up links: one medium seen only with NULL customer ids.
    links = spark.createDataFrame([(None, "Billboard"), (1, "TV"), (2, "TV"), (2, "TV")], "customer_id long, media_type string")
    tables = RetailTables(spark, frames={"customer_media": links})
    got = {r.media_type: r.customer_count for r in media.approx_media_reach(spark, tables).collect()}
    assert got == {"TV": 2, "Billboard": 0}
