"""Streaming totals over the till feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions.time import delay_micros, delay_seconds, hours_micros
from shelfspark.plans.sales import MONEY
from shelfspark.session import work_dir
from shelfspark.sources.tables import Tables
from shelfspark.streaming.feeds import latest_per_key, run_available, stream_table
from shelfspark.streaming.incremental import merge_available, stored_sales

STORE_SALES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_rows", T.LongType()),
        T.StructField("total_sales", T.DecimalType(28, 4)),
        T.StructField("total_costs", T.DecimalType(28, 4)),
    ]
)


def _totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("store_sales").cast(MONEY).alias("total_sales"),
        F.sum("store_cost").cast(MONEY).alias("total_costs"),
    )


def store_totals_stream(
    spark: SparkSession,
    tables: Tables,
    max_files_per_trigger: int | None = None,
    redelivery_window: str | None = None,
) -> DataFrame:
    """The streaming aggregate behind ``stream_sales_by_store``: per store, distinct sales
    and their exact totals, each sale_id once (see there for ``redelivery_window``)."""
    feed = stream_table(spark, tables, "sales_fact", max_files_per_trigger).where(
        F.col("store_id").isNotNull()
    )
    if redelivery_window:
        once = feed.withWatermark("ingested_at", redelivery_window).dropDuplicatesWithinWatermark(
            ["sale_id"]
        )
    else:
        once = feed.dropDuplicates(["sale_id"])
    return _totals(once, "store_id")


def stream_sales_by_store(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    redelivery_window: str | None = None,
) -> DataFrame:
    """Running sales and cost totals per store over the sales feed, each sale_id once.

    Without ``redelivery_window`` every sale_id seen is kept in the state store, which is
    exact however late a repeated delivery comes (state grows with distinct sales; the
    RocksDB store keeps it on disk, sharded by the shuffle partitions). With a window such
    as ``"7 days"`` repeats are dropped only within that span of ingest time and older ids
    leave the state.

    The stream runs until the data available now is consumed; a rerun with the same ``out``
    resumes from its checkpoint. Returns the current totals.
    """
    out = out or work_dir(spark, "stream_sales_by_store")
    totals = store_totals_stream(spark, tables, max_files_per_trigger, redelivery_window)
    run_available(totals, spark, out)
    return latest_per_key(spark, f"{out}/changes", ["store_id"], STORE_SALES_SCHEMA)


def stream_daily_store_sales(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    lateness_hours: float = 48,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily sales per store and UTC date of sale from the sales feed, final for each day
    ``lateness_hours`` after it ends.

    A row is too late when it reached the warehouse more than ``lateness_hours`` after the
    sale; such rows are left out of the totals and written with their store and delay to
    ``<out>/too_late``. All others are merged into ``<out>/sales``, one row per sale_id and
    partitioned by sale date, and the totals are taken from there. Each row is judged by its
    own times alone, so files may arrive in any order and in batches of any size.

    The stream runs until the data available now is consumed; a rerun with the same ``out``
    resumes from its checkpoints. Returns the current totals.
    """
    out = out or work_dir(spark, "stream_daily_store_sales")
    feed = stream_table(spark, tables, "sales_fact", max_files_per_trigger)
    too_late = delay_micros("ingested_at", "sold_at") > F.lit(hours_micros(lateness_hours))
    late_rows = feed.where(too_late).select(
        "sale_id",
        "store_id",
        "sold_at",
        "ingested_at",
        delay_seconds("ingested_at", "sold_at").alias("delay_seconds"),
    )
    late_query = (
        late_rows.writeStream.format("parquet")
        .option("path", f"{out}/too_late")
        .option("checkpointLocation", f"{out}/checkpoint-too_late")
        .trigger(availableNow=True)
        .start()
    )
    on_time = feed.where(~too_late & F.col("store_id").isNotNull())
    merge_available(spark, on_time, f"{out}/sales", f"{out}/checkpoint-sales")
    late_query.awaitTermination()
    return _totals(stored_sales(spark, f"{out}/sales"), "store_id", "sale_date")
