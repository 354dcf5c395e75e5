"""Sales reports with subtotals, and the spread of till amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans.sales import MONEY
from shelfspark.sources.tables import Tables, as_tables

# Ranks given by a sketch of this size are wrong by about 0.1 percent.
SKETCH_SIZE = 2000


def sales_subtotals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sales and costs by country, state and store type, with every subtotal and the grand total.

    ``all_countries``, ``all_states`` and ``all_types`` tell a subtotal from a missing value. Lines are added up per
    store and country before they meet the stores and are taken to all eight levels.
    """
    t = as_tables(spark, tables)
    sums = [F.sum(name).alias(name) for name in ("store_sales", "store_cost")]
    per_store = t["sales_fact"].groupBy("store_id", "sales_country").agg(F.count(F.lit(1)).alias("rows"), *sums)
    located = per_store.join(t["store_info"].select("store_id", "store_state", "store_type"), "store_id", "left")
    levels = {"sales_country": "all_countries", "store_state": "all_states", "store_type": "all_types"}
    return (
        located.cube(*levels)
        .agg(
            *((F.grouping(column) == 1).alias(flag) for column, flag in levels.items()),
            F.sum("rows").alias("sales_rows"),
            F.sum("store_sales").cast(MONEY).alias("total_sales"),
            F.sum("store_cost").cast(MONEY).alias("total_costs"),
        )
        .select(*levels, *levels.values(), "sales_rows", "total_sales", "total_costs")
    )


def sale_amount_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the till amounts of each store.

    Every task keeps a sketch of fixed size per store, and the sketches are merged, so amounts are never sorted or
    shuffled. An estimate is one of the store's amounts, within half a percent of the wanted rank.
    """
    sales = as_tables(spark, tables)["sales_fact"].where("store_id is not null and store_sales is not null")
    # Ten-thousandths are whole numbers, which the sketch keeps exactly.
    amount = (F.col("store_sales") * 10_000).cast("bigint")
    sketches = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("amounts"), F.kll_sketch_agg_bigint(amount, F.lit(SKETCH_SIZE)).alias("sketch")
    )

    def quantile(rank: float):
        found = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (found.cast("decimal(19,0)") / F.lit(10_000).cast("decimal(5,0)")).cast("decimal(18,4)")

    ranks = {"median_sales": 0.5, "p90_sales": 0.9, "p99_sales": 0.99}
    return sketches.select("store_id", "amounts", *(quantile(rank).alias(name) for name, rank in ranks.items()))
