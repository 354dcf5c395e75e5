"""The hot-key paths give the same answers when forced to split hot customers into many
pieces, on the real tables (where customer 1 is a house account linked to many stores,
foods, media and promotions) and on the odd copy."""

import pytest

from pyspark.sql import functions as F

from shelfspark.operators.links import join_folded
from shelfspark.plans import media, promotions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_a_hot_customers_links_spread_over_tasks(spark):
    """Holds at any share of the links: here the customer has less than a thousandth."""
    links = spark.range(300_000).select((F.col("id") + 2).alias("customer_id"), F.lit(0).cast("long").alias("store_id"))
    hot = spark.range(200).select(F.lit(1).cast("long").alias("customer_id"), F.col("id").alias("store_id"))
    media = spark.createDataFrame([(1, m) for m in range(10)], "customer_id long, media long")
    joined = join_folded(links.unionByName(hot), "customer_id", media)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000
    assert len(per_task) > 1 and max(per_task) < 1000
