"""Incremental, idempotent load of newly arrived sales rows into a deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions.time import utc_date
from shelfspark.schema import SALES_FACT
from shelfspark.session import work_dir
from shelfspark.sinks.publish import path_exists
from shelfspark.sources.tables import Tables
from shelfspark.streaming.feeds import stream_table

SALE_COLUMNS = [f.name for f in SALES_FACT.fields]
STORED_SALES = T.StructType([*SALES_FACT.fields, T.StructField("sale_date", T.DateType())])


def stored_sales(spark: SparkSession, target: str) -> DataFrame:
    """The target table, empty before the first load. Its schema is given, so it is readable,
    and empty, even if a first write stopped before any file was committed."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], STORED_SALES)
    return spark.read.schema(STORED_SALES).parquet(target)


def merge_available(spark: SparkSession, feed: DataFrame, target: str, checkpoint: str) -> None:
    """Merge what a stream of sales rows holds now into ``target`` and stop. Progress is kept
    in ``checkpoint`` and committed only after a batch is written."""
    query = (
        feed.writeStream.foreachBatch(lambda batch, _: merge_new_sales(spark, batch, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_new_sales(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the batch's sale_ids that the target does not hold yet.

    The target is partitioned by UTC sale date. A repeated delivery is an exact copy, so it
    shares its sale date with the stored row: the anti-join reads only the partitions of the
    dates present in the batch (a bounded calendar list), not the whole history. Because the
    merge skips ids already stored, replaying a batch after a stop, even one whose earlier
    attempt was partly written, neither loses nor doubles a row.
    """
    fresh = batch.dropDuplicates(["sale_id"]).withColumn("sale_date", utc_date("sold_at"))
    if path_exists(spark, target):
        # The batch is read again for its dates, from one column, rather than kept in memory.
        dates = [r[0] for r in batch.select(utc_date("sold_at")).distinct().collect()]
        stored = (
            stored_sales(spark, target)
            .where(F.col("sale_date").isin(dates))
            .select("sale_date", "sale_id")
        )
        fresh = fresh.join(stored, ["sale_date", "sale_id"], "left_anti")
    # Cluster rows by date so each date folder gets few files; adaptive execution still
    # splits a date that holds most of the batch (a rebalance, unlike a repartition).
    fresh.select(*SALE_COLUMNS, "sale_date").hint("rebalance", "sale_date").write.mode(
        "append"
    ).partitionBy("sale_date").parquet(target)


def start_incremental_sales_load(
    spark: SparkSession,
    tables: Tables,
    out: str,
    trigger_interval: str = "5 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep merging newly landed sales files into ``<out>/sales`` every ``trigger_interval``;
    returns the running query. Same merge and progress rules as ``incremental_sales_load``."""
    feed = stream_table(spark, tables, "sales_fact", max_files_per_trigger)
    target = f"{out}/sales"
    return (
        feed.writeStream.foreachBatch(lambda batch, _: merge_new_sales(spark, batch, target))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(processingTime=trigger_interval)
        .start()
    )


def incremental_sales_load(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge sales rows not yet loaded into ``<out>/sales``, one row per sale_id.

    Each run consumes the files that arrived since the previous run (progress kept in
    ``<out>/checkpoint``, committed only after the batch is written) and returns the
    target table.
    """
    out = out or work_dir(spark, "incremental_sales_load")
    target = f"{out}/sales"
    feed = stream_table(spark, tables, "sales_fact", max_files_per_trigger)
    merge_available(spark, feed, target, f"{out}/checkpoint")
    return stored_sales(spark, target).select(*SALE_COLUMNS)
