"""How store sales developed over time: late corrections, gaps in the feed and trailing sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.time import delay_micros, delay_seconds, utc_date
from shelfspark.operators.copies import without_copies
from shelfspark.plans.sales import MONEY
from shelfspark.sources.tables import Tables, as_tables


def _lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Till lines, each delivered once, with their UTC dates of sale and arrival."""
    sales = without_copies(as_tables(spark, tables)["sales_fact"], "sale_id")
    return sales.select("store_id", "store_sales", utc_date("sold_at").alias("sale_date"), utc_date("ingested_at").alias("close_date"))


def sales_known_at_close(spark: SparkSession, tables: Tables) -> DataFrame:
    """What a store's sales of a day amounted to at each later day's close, as late lines came in.

    There is a row for every close at which the figures changed, valid until ``next_close_date``. Lines are first
    added up per day of arrival, so the running sums pass over a few rows for each day of sale.
    """
    arrived = (
        _lines(spark, tables)
        .where("store_id is not null")
        .groupBy("store_id", "sale_date", "close_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("store_sales").alias("sales"))
    )
    closes = Window.partitionBy("store_id", "sale_date").orderBy("close_date")
    so_far = closes.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select(
        "store_id",
        "sale_date",
        "close_date",
        F.lead("close_date").over(closes).alias("next_close_date"),
        F.sum("rows").over(so_far).alias("known_rows"),
        F.sum("sales").over(so_far).cast(MONEY).alias("known_sales"),
    )


def till_outages_per_store(spark: SparkSession, tables: Tables, factor: int = 10) -> DataFrame:
    """Gaps between a store's sales that are more than ``factor`` times its mean gap.

    Sale times are compared with the one before within each day; the last time of a day is carried over to the
    store's next day with sales. So a store of any size is scanned by as many tasks as it has days.
    """
    sales = as_tables(spark, tables)["sales_fact"].where("store_id is not null")
    times = sales.select("store_id", "sold_at").distinct().withColumn("day", utc_date("sold_at"))
    before = F.lag("sold_at").over(Window.partitionBy("store_id", "day").orderBy("sold_at"))
    within = times.select("store_id", before.alias("gap_start"), F.col("sold_at").alias("gap_end"))
    days = times.groupBy("store_id", "day").agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last"), F.count("*").alias("times"))
    day_before = F.lag("last").over(Window.partitionBy("store_id").orderBy("day"))
    between = days.select("store_id", day_before.alias("gap_start"), F.col("first").alias("gap_end"))
    stores = days.groupBy("store_id").agg(
        (F.sum("times") - 1).alias("gaps"), delay_micros(F.max("last"), F.min("first")).alias("span")
    )
    gaps = within.unionByName(between).where("gap_start is not null").join(stores, "store_id")
    # Longer than factor * span / gaps, without dividing.
    length = delay_micros("gap_end", "gap_start").cast("decimal(20,0)") * F.col("gaps").cast("decimal(18,0)")
    return gaps.where(length > F.col("span").cast("decimal(20,0)") * factor).select(
        "store_id", "gap_start", "gap_end", delay_seconds("gap_end", "gap_start").alias("gap_seconds")
    )


def rolling_store_sales(spark: SparkSession, tables: Tables, days: int = 28) -> DataFrame:
    """Lines and sales per store over the ``days`` up to each date, dates without sales included.

    Every store has a row for each date from its first line to the latest line of all stores.
    """
    lines = _lines(spark, tables)
    latest = lines.agg(F.max("sale_date").alias("latest"))
    daily = (
        lines.where("store_id is not null")
        .groupBy("store_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("store_sales").alias("sales"))
    )
    first = daily.groupBy("store_id").agg(F.min("sale_date").alias("first")).crossJoin(F.broadcast(latest))
    calendar = first.select("store_id", F.explode(F.sequence("first", "latest")).alias("sale_date"))
    frame = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(1 - days, Window.currentRow)
    return calendar.join(daily, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        F.coalesce(F.sum("rows").over(frame), F.lit(0)).alias(f"sale_rows_{days}d"),
        F.coalesce(F.sum("sales").over(frame), F.lit(0)).cast(MONEY).alias(f"sales_{days}d"),
    )
