"""Alerts for stores whose till feed has gone silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import work_dir
from shelfspark.sinks.publish import path_exists
from shelfspark.sources.tables import Tables
from shelfspark.streaming.feeds import run_available, stream_table


def silent_tills_stream(
    spark: SparkSession, tables: Tables, hours: int = 48, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The streaming alerts behind :func:`stream_silent_tills`.

    Rows of a store that arrive within ``hours`` of each other form a session, which is the only state kept. A session
    ends once the whole feed, rows without a store included, has gone on for longer than that; then its alert is raised.
    """
    feed = stream_table(spark, tables, "sales_fact", max_files_per_trigger).select("store_id", "ingested_at")
    # A row that arrives after exactly so many hours still belongs to the session.
    gap = f"{hours} hours 1 microsecond"
    sessions = feed.withWatermark("ingested_at", "0 seconds").groupBy("store_id", F.session_window("ingested_at", gap))
    return sessions.agg(F.max("ingested_at").alias("silent_since")).select("store_id", "silent_since")


def stream_silent_tills(
    spark: SparkSession, tables: Tables, out: str | None = None, hours: int = 48, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert for every time a store's feed was silent for more than ``hours``, raised while it lasts.

    Returns ``store_id`` and ``silent_since``, the arrival of the last row before the silence. Files must come in the order of
    arrival, give or take the allowed silence. The stream runs until the data available now is consumed; a rerun with
    the same ``out`` resumes from its checkpoint and neither loses nor repeats an alert.
    """
    out = out or work_dir(spark, "stream_silent_tills")
    run_available(silent_tills_stream(spark, tables, hours, max_files_per_trigger), spark, out, "append", "alerts")
    if not path_exists(spark, f"{out}/alerts"):
        return spark.createDataFrame([], "store_id bigint, silent_since timestamp")
    return spark.read.parquet(f"{out}/alerts").where("store_id is not null").select("store_id", "silent_since")
