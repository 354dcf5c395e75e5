"""Reading retail tables as streams, and keeping streaming results as replayable changelogs.

Streaming aggregates run in update mode: each micro-batch emits the current value of every
key it touched. ``changelog_sink`` publishes that batch as ``<out>/changes/epoch=<id>``; a
batch that is replayed after a restart finds its epoch already published and writes nothing,
so the changelog holds each epoch exactly once. ``latest_per_key`` folds the changelog into
the current table by taking, per key, the row of the newest epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.schema import TABLE_SCHEMAS
from shelfspark.sinks.publish import _fs, path_exists, publish
from shelfspark.sources.tables import Tables, as_tables


def stream_table(
    spark: SparkSession,
    tables: Tables,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read retail table ``name`` of a folder-backed table set as a stream of its files.

    The table may be a folder of Parquet files (new files are picked up as they land) or a
    single Parquet file. ``max_files_per_trigger`` caps the files per micro-batch.
    """
    path = as_tables(spark, tables).source_path(name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def changelog_sink(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each micro-batch once under ``out``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        publish(spark, batch, f"{out}/epoch={epoch_id}")

    return write


def start_changelog(
    df: DataFrame,
    spark: SparkSession,
    out: str,
    trigger_interval: str = "1 minute",
    output_mode: str = "update",
    name: str = "changes",
) -> StreamingQuery:
    """Start ``df`` as a continuous stream into the changelog ``<out>/<name>``, one
    micro-batch per ``trigger_interval``; returns the running query. Read the current table
    at any time with ``latest_per_key``."""
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(changelog_sink(spark, f"{out}/{name}"))
        .option("checkpointLocation", f"{out}/checkpoint-{name}")
        .trigger(processingTime=trigger_interval)
        .queryName(f"shelfspark-{name}-{out.rstrip('/').rpartition('/')[2]}")
        .start()
    )


def run_available(
    df: DataFrame,
    spark: SparkSession,
    out: str,
    output_mode: str = "update",
    name: str = "changes",
) -> None:
    """Process everything available now into the changelog ``<out>/<name>`` and stop.

    Progress and state live in ``<out>/checkpoint-<name>``: a rerun with the same ``out``
    resumes after the last committed micro-batch.
    """
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(changelog_sink(spark, f"{out}/{name}"))
        .option("checkpointLocation", f"{out}/checkpoint-{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshots_root(changes: str) -> str:
    return f"{changes.rstrip('/')}-snapshots"


def _newest_snapshot(spark: SparkSession, changes: str) -> tuple[str, int] | None:
    fs, root = _fs(spark, _snapshots_root(changes))
    if not fs.exists(root):
        return None
    uptos = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("upto=")
    ]
    if not uptos:
        return None
    newest = max(uptos)
    return f"{_snapshots_root(changes)}/upto={newest}", newest


def _changes_since_snapshot(spark: SparkSession, changes: str) -> DataFrame:
    """The changelog rows to fold: the newest snapshot (as its epoch) and later epochs."""
    log = spark.read.parquet(changes)
    snapshot = _newest_snapshot(spark, changes)
    if snapshot is None:
        return log
    path, upto = snapshot
    epoch_type = log.schema["epoch"].dataType
    as_of = spark.read.parquet(path).withColumn("epoch", F.lit(upto).cast(epoch_type))
    return log.where(F.col("epoch") > upto).unionByName(as_of)


def _fold(log: DataFrame, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("epoch")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def latest_per_key(
    spark: SparkSession, changes: str, keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """The current table from a changelog: per key, the values of its newest epoch.

    Starts from the newest compacted snapshot (see ``compact_changelog``) and folds in only
    the epochs after it. ``schema`` describes the rows (keys and values); an empty changelog
    gives no rows.
    """
    if not path_exists(spark, changes):
        return spark.createDataFrame([], schema)
    return _fold(_changes_since_snapshot(spark, changes), keys, schema)


def compact_changelog(
    spark: SparkSession, changes: str, keys: Sequence[str], schema: T.StructType
) -> int | None:
    """Publish the table folded up to the newest epoch as a snapshot, so later reads fold only
    the epochs after it; returns that epoch (None for an empty changelog). A long-running
    stream calls this now and then to keep reads from growing with its history. Old epochs
    and snapshots are kept; removing them is left to the owner of the folder."""
    if not path_exists(spark, changes):
        return None
    newest = spark.read.parquet(changes).agg(F.max("epoch")).first()[0]
    if newest is None:
        return None
    upto = _changes_since_snapshot(spark, changes).where(F.col("epoch") <= newest)
    publish(spark, _fold(upto, keys, schema), f"{_snapshots_root(changes)}/upto={newest}")
    return int(newest)
