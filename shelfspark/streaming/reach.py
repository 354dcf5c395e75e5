"""Streaming reach: distinct customers per medium and per promotion name, maintained as
link rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.session import work_dir
from shelfspark.sources.tables import Tables, as_tables
from shelfspark.streaming.feeds import latest_per_key, run_available, stream_table

MEDIA_REACH_SCHEMA = T.StructType(
    [T.StructField("media_type", T.StringType()), T.StructField("customer_count", T.LongType())]
)
PROMOTION_REACH_SCHEMA = T.StructType(
    [T.StructField("promotion_name", T.StringType()), T.StructField("count", T.LongType())]
)


def media_reach_stream(spark: SparkSession, tables: Tables, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The streaming aggregate behind ``stream_media_reach``."""
    links = stream_table(spark, tables, "customer_media", max_files_per_trigger)
    pairs = links.dropDuplicates(["media_type", "customer_id"])
    return pairs.groupBy("media_type").agg(F.count("customer_id").alias("customer_count"))


def promotion_reach_stream(
    spark: SparkSession,
    tables: Tables,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The streaming aggregate behind ``stream_promotion_reach``."""
    t = as_tables(spark, tables)
    links = stream_table(spark, t, "customer_promo", max_files_per_trigger)
    names = t["promotion"].select("promotion_id", "promotion_name")
    pairs = links.join(names, "promotion_id").dropDuplicates(["promotion_name", "customer_id"])
    return pairs.groupBy("promotion_name").agg(F.count("customer_id").alias("count"))


def stream_media_reach(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct customers per medium over customer_media read as a stream.

    The state holds each distinct (medium, customer) pair once, so a repeated link row adds
    nothing; the count per medium is then a plain running count.
    """
    out = out or work_dir(spark, "stream_media_reach")
    run_available(media_reach_stream(spark, tables, max_files_per_trigger), spark, out)
    return latest_per_key(spark, f"{out}/changes", ["media_type"], MEDIA_REACH_SCHEMA)


def stream_promotion_reach(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct customers per promotion name over customer_promo read as a stream, joined to
    the promotion table (a small fixed table, broadcast to the stream)."""
    out = out or work_dir(spark, "stream_promotion_reach")
    run_available(promotion_reach_stream(spark, tables, max_files_per_trigger), spark, out)
    return latest_per_key(spark, f"{out}/changes", ["promotion_name"], PROMOTION_REACH_SCHEMA)
