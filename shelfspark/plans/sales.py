"""Sales and cost totals from the till feed.

``sales_fact`` is the largest table. Every analysis here aggregates it by a key before any
join, so the map-side partial aggregate shrinks each task's rows to one per key before the
shuffle; the flagship store's tenth of all rows never reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.formatting import id_text
from shelfspark.functions.ordering import nulls_last
from shelfspark.functions.time import delay_micros, hours_micros, month_start
from shelfspark.operators.copies import without_copies
from shelfspark.operators.reshape import to_long
from shelfspark.operators.shares import share_of_total
from shelfspark.sources.tables import Tables, as_tables

MONEY = "decimal(28,4)"


def _known_store_sales(t) -> DataFrame:
    return t["sales_fact"].where(F.col("store_id").isNotNull())


def store_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per non-NULL store_id: sales rows and exact sums of store_sales and store_cost."""
    t = as_tables(spark, tables)
    return _known_store_sales(t).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("store_sales").cast(MONEY).alias("total_sales"),
        F.sum("store_cost").cast(MONEY).alias("total_costs"),
    )


def sales_view(totals: DataFrame) -> DataFrame:
    """(store_id text, total_sales) from ``store_totals``; stores with a NULL total dropped."""
    return totals.where(F.col("total_sales").isNotNull()).select(
        id_text(F.col("store_id")).alias("store_id"), "total_sales"
    )


def costs_view(totals: DataFrame) -> DataFrame:
    """(store_id text, total_costs) from ``store_totals``; stores with a NULL total dropped."""
    return totals.where(F.col("total_costs").isNotNull()).select(
        id_text(F.col("store_id")).alias("store_id"), "total_costs"
    )


def merged_view(totals: DataFrame) -> DataFrame:
    """(store_id text, total_sales, total_costs) for stores with both totals non-NULL."""
    return totals.where(
        F.col("total_sales").isNotNull() & F.col("total_costs").isNotNull()
    ).select(id_text(F.col("store_id")).alias("store_id"), "total_sales", "total_costs")


def long_view(merged: DataFrame) -> DataFrame:
    """``merged_view`` in long form, all ``total_sales`` rows before all ``total_costs``.

    The sort key is (block, store) rather than the two-valued block alone, so the range
    partitioning behind the sort splits each block over many tasks.
    """
    long = to_long(merged, ["store_id"], ["total_sales", "total_costs"], "variable", "value")
    block = F.when(F.col("variable") == "total_sales", F.lit(0)).otherwise(F.lit(1))
    return long.orderBy(block, F.col("store_id"))


def sales_by_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Total sales per store for a bar chart; the id is text, NULL ids and totals dropped.

    Only the sales sum is computed: the optimizer prunes the unused aggregates.
    """
    return sales_view(store_totals(spark, tables))


def costs_by_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Total cost of goods per store for a bar chart; the id is text, NULLs dropped."""
    return costs_view(store_totals(spark, tables))


def sales_and_costs_by_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stores with both totals non-NULL: (store_id text, total_sales, total_costs).

    One scan and one aggregate produce both totals, where joining the two per-store
    results would scan the sales twice.
    """
    return merged_view(store_totals(spark, tables))


def sales_costs_long(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sales and cost totals in long form, for a grouped bar chart: two rows per store with
    both totals, all ``total_sales`` rows first."""
    return long_view(sales_and_costs_by_store(spark, tables))


def store_sales_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each store's total sales and its share of the chain's total, largest first.

    The grand total is a one-row aggregate broadcast to every row; it is taken over the
    output rows only (NULL store ids excluded), and the share is NULL when it is zero.
    """
    t = as_tables(spark, tables)
    totals = (
        _known_store_sales(t)
        .groupBy("store_id")
        .agg(F.sum("store_sales").cast(MONEY).alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    shared = share_of_total(totals, "total_sales", "share")
    return shared.select("store_id", "total_sales", "share").orderBy(
        F.col("total_sales").desc(), F.col("store_id").asc()
    )


def sales_by_country(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sales, costs, rows and selling stores per recorded sales_country (exact text)."""
    t = as_tables(spark, tables)
    per_store = t["sales_fact"].groupBy("sales_country", "store_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("store_sales").alias("_sales"),
        F.sum("store_cost").alias("_costs"),
    )
    per_country = per_store.groupBy("sales_country").agg(
        F.sum("_rows").alias("sales_rows"),
        F.sum("_sales").cast(MONEY).alias("total_sales"),
        F.sum("_costs").cast(MONEY).alias("total_costs"),
        F.count("store_id").alias("stores"),
    )
    return per_country.orderBy(F.col("sales_rows").desc(), *nulls_last("sales_country"))


def sales_by_store_type_state(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sales, costs and rows per store type and state, joining sales to the directory.

    Sales are first reduced to one row per store, so the join to store_info moves one row
    per store instead of every till line.
    """
    t = as_tables(spark, tables)
    per_store = _known_store_sales(t).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("store_sales").alias("_sales"),
        F.sum("store_cost").alias("_costs"),
    )
    stores = t["store_info"].select("store_id", "store_type", "store_state")
    grouped = per_store.join(stores, "store_id").groupBy("store_type", "store_state").agg(
        F.sum("_rows").alias("sales_rows"),
        F.sum("_sales").cast(MONEY).alias("total_sales"),
        F.sum("_costs").cast(MONEY).alias("total_costs"),
    )
    return grouped.orderBy(
        F.col("total_sales").desc_nulls_last(), *nulls_last("store_type", "store_state")
    )


def monthly_store_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sales and cost totals per store and UTC calendar month of sale, for trend charts."""
    t = as_tables(spark, tables)
    monthly = (
        _known_store_sales(t)
        .withColumn("sale_month", month_start("sold_at"))
        .groupBy("store_id", "sale_month")
        .agg(
            F.count(F.lit(1)).alias("sales_rows"),
            F.sum("store_sales").cast(MONEY).alias("total_sales"),
            F.sum("store_cost").cast(MONEY).alias("total_costs"),
        )
    )
    return monthly.orderBy("store_id", "sale_month")


def late_arrivals_by_store(
    spark: SparkSession,
    tables: Tables,
    lateness_hours: float = 48,
) -> DataFrame:
    """Feed monitor: per store, rows that reached the warehouse more than ``lateness_hours``
    after the sale, all rows, and the longest delay in whole seconds."""
    t = as_tables(spark, tables)
    delay = delay_micros("ingested_at", "sold_at")
    per_store = (
        t["sales_fact"]
        .withColumn("_delay", delay)
        .groupBy("store_id")
        .agg(
            F.count_if(F.col("_delay") > F.lit(hours_micros(lateness_hours))).alias("late_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max("_delay").alias("_max_delay"),
        )
        .where(F.col("late_rows") > 0)
    )
    max_seconds = F.call_function(
        "div",
        F.col("_max_delay") - F.pmod(F.col("_max_delay"), F.lit(1_000_000)),
        F.lit(1_000_000),
    )
    return per_store.select(
        "store_id", "late_rows", "total_rows", max_seconds.alias("max_delay_seconds")
    ).orderBy(F.col("late_rows").desc(), F.col("store_id").asc_nulls_last())


def _margin(t, *keys: str) -> DataFrame:
    """Sales, cost of goods and their difference per ``keys``, over till lines whose sales and
    cost are both known. A line delivered more than once counts once: its copies are equal."""
    known = _known_store_sales(t).where(F.col("store_sales").isNotNull() & F.col("store_cost").isNotNull())
    lines = without_copies(known, "sale_id").withColumn("sale_month", month_start("sold_at"))
    totals = lines.groupBy(*keys).agg(
        F.sum("store_sales").cast(MONEY).alias("total_sales"),
        F.sum("store_cost").cast(MONEY).alias("total_costs"),
    )
    margin = (F.col("total_sales") - F.col("total_costs")).cast(MONEY)
    ratio = F.try_divide(margin.cast("double"), F.col("total_sales").cast("double"))
    return totals.select(
        *keys, "total_sales", "total_costs", margin.alias("gross_margin"), ratio.alias("margin_ratio")
    )


def store_margin(spark: SparkSession, tables: Tables) -> DataFrame:
    """Gross margin per store and its share of sales, over lines with a known cost, largest
    margin first."""
    margins = _margin(as_tables(spark, tables), "store_id")
    return margins.orderBy(F.col("gross_margin").desc(), F.col("store_id").asc())


def refunds_by_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Refund lines (negative store_sales) per store: their number, the amount refunded, all
    lines of the store and the refunds' share of them. Stores without refunds are absent."""
    t = as_tables(spark, tables)
    is_refund = F.col("store_sales") < 0
    per_store = (
        _known_store_sales(t)
        .groupBy("store_id")
        .agg(
            F.count_if(is_refund).alias("refund_rows"),
            (-F.sum(F.when(is_refund, F.col("store_sales")))).cast(MONEY).alias("refunded_amount"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        .where(F.col("refund_rows") > 0)
    )
    return per_store.select(
        "store_id",
        "refund_rows",
        "refunded_amount",
        "total_rows",
        (F.col("refund_rows") / F.col("total_rows")).alias("refund_share"),
    ).orderBy(F.col("refunded_amount").desc(), F.col("store_id").asc())


def redelivered_sales_by_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Feed monitor: per store (NULL being one), the till lines delivered more than once
    and the surplus rows they add. A repeated sale_id is an exact copy, so its store is
    the same on every delivery."""
    t = as_tables(spark, tables)
    deliveries = t["sales_fact"].groupBy("store_id", "sale_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    repeated = deliveries.where(F.col("_n") > 1).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("redelivered_sales"),
        F.sum(F.col("_n") - F.lit(1)).alias("extra_rows"),
    )
    return repeated.orderBy(F.col("extra_rows").desc(), F.col("store_id").asc_nulls_last())


def store_margin_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Gross margin per store and UTC calendar month of sale, over lines with a known cost:
    whether a store's margin is eroding over the year."""
    return _margin(as_tables(spark, tables), "store_id", "sale_month").orderBy("store_id", "sale_month")
