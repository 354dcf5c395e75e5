"""Cutting a corpus into shards of a limited size by extendible hashing.

A document's key is a hash. The first bits of the key name its bucket, and a directory says
how many bits count: a bucket that is larger than the limit is split on one more bit, and
all others stay as they are. Only sizes are gathered to find the splits; the texts stay
where they are until the shards are written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.steps import broadcast_if_small, measured
from shelfspark.sources.tables import table_path

SHARD_BYTES = 32 << 20
KEY_BITS = 64
# Bits beyond the expected number that the first directory covers; more are added where needed.
SPARE_BITS = 5


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Give every row of ``docs`` a shard whose texts take at most ``limit`` bytes.

    Returns the columns of ``docs`` and ``shard`` (``s`` and the bits of the bucket),
    ``shard_bytes`` (the size of the row's shard) and ``text_bytes``, which replace columns of the same name.
    Sizes are bytes of ``text`` in UTF-8; a null text takes none. A text larger than the limit
    is alone in its shard. Rows that are equal in every column have equal keys, which no
    bit can part: if they exceed the limit together, they are numbered and cut into pages.
    """
    docs = docs.drop("shard", "shard_bytes", "text_bytes")
    names = docs.columns
    sizes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.withColumns({"_key": F.xxhash64(*names), "text_bytes": sizes})
    bucket, paged = F.lit(None).cast("struct<shard:string,bytes:long,rows:long,paged:boolean>"), False
    rows = rows.withColumn("_bucket", bucket)
    for bits, cells, seen in _directory(rows.select(F.col("_key").alias("key"), F.col("text_bytes").alias("bytes")), limit):
        cells = cells.select(F.col("cell").alias("_cell"), F.col("bucket").alias("_found"))
        rows = rows.join(broadcast_if_small(cells, seen["rows"]), _prefix(F.col("_key"), bits) == F.col("_cell"), "left")
        rows = rows.withColumn("_bucket", F.coalesce("_bucket", "_found")).drop("_cell", "_found")
        paged = paged or bool(seen["paged"])
    placed = rows.withColumns({"shard": F.col("_bucket.shard"), "shard_bytes": F.col("_bucket.bytes")})
    if paged:
        whole = placed.where("not _bucket.paged")
        placed = whole.unionByName(_pages(placed.where("_bucket.paged"), limit))
    return placed.select(*names, "shard", "shard_bytes", "text_bytes")


def _prefix(key: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a key, as a number."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    # A shift by 64 is one by 0, so no bits are a case of their own.
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (F.lit(KEY_BITS) - bits).cast("int"))
    )


def _directory(keys: DataFrame, limit: int):
    """Yield the directory as (bits, cells, measures), from the first bits to the deepest.

    A cell is a prefix of that many bits. It names the shallowest bucket above it that fits,
    or none if it must be split further, which the next table covers.
    """
    keys = keys.groupBy("key").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    keys, seen = measured(keys, "shard-keys", F.sum("bytes").alias("bytes"))
    first, last = 0, min(KEY_BITS, math.ceil(math.log2(max((seen.get("bytes") or 0) / limit, 1))) + SPARE_BITS)
    while True:
        cells = keys.groupBy(_prefix(F.col("key"), last).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.count("*").alias("keys")
        )
        depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
        above = F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("shiftrightunsigned", F.col("cell"), (F.lit(last) - F.col("depth")).cast("int"))
        )
        depths = depths.withColumn("prefix", above)
        buckets = depths.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.sum("keys").alias("keys")
        )
        fitting = buckets.where((F.col("bytes") <= limit) | (F.col("keys") == 1)).select(
            "depth",
            "prefix",
            F.struct(
                F.concat(F.lit("s"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise("")).alias("shard"),
                "bytes",
                "rows",
                ((F.col("bytes") > limit) & (F.col("rows") > 1)).alias("paged"),
            ).alias("bucket"),
        )
        found = depths.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"], "left")
        directory = found.groupBy("cell").agg(F.min_by("bucket", F.when(F.col("bucket").isNotNull(), F.col("depth"))).alias("bucket"))
        directory, seen = measured(
            directory,
            "shard-directory",
            F.count_if(F.col("bucket").isNull()).alias("open"),
            F.count_if(F.col("bucket.paged")).alias("paged"),
        )
        yield last, directory, seen
        if not seen.get("open"):
            return
        still = directory.where("bucket is null").select("cell")
        keys = keys.join(still, _prefix(F.col("key"), last) == F.col("cell"), "left_semi")
        first, last = last + 1, min(KEY_BITS, last + SPARE_BITS)


def _pages(rows: DataFrame, limit: int) -> DataFrame:
    """Cut shards of equal rows into pages of as many rows as fit."""
    fit = F.greatest(F.floor(F.lit(limit) / F.col("text_bytes")), F.lit(1))
    number = F.row_number().over(Window.partitionBy("_key").orderBy("_key")) - 1
    rows = rows.withColumn("_page", F.floor(number / fit))
    held = F.least(fit, F.col("_bucket.rows") - F.col("_page") * fit) * F.col("text_bytes")
    return rows.withColumns(
        {"shard": F.concat_ws("-", "shard", F.col("_page").cast("string")), "shard_bytes": held.cast("long")}
    ).drop("_page")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder per shard. Each shard is written by one task."""
    sharded = assign_shards(docs, limit).drop("shard_bytes", "text_bytes")
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return assign_shards(docs).drop("text")
