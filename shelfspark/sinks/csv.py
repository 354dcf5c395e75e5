"""CSV output for download.

Spark's CSV writer puts a header in every part file, so a folder of several parts cannot be
concatenated into one valid file. Here each row is rendered to its CSV line with Spark
expressions and the header travels as the first row of the first partition; the part files,
taken in name order, then concatenate into exactly one header and the rows in result order.
Rendering stays distributed: no single task or the driver sees the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root
from shelfspark.sinks.publish import publish

# Characters that force a field to be quoted.
_NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(value: Column) -> Column:
    """One CSV field: NULL and '' are empty; a field holding a comma, a double quote or a
    line break is quoted with inner quotes doubled; anything else is written as it is,
    leading and trailing spaces kept."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text), F.lit(""))


def _header_field(name: str) -> str:
    if any(ch in name for ch in ',"\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def csv_lines(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A one-column (``line``) DataFrame: the header line, then one line per row of ``df``
    in its order (the header is the first partition, the rows keep theirs)."""
    header = ",".join(_header_field(c) for c in df.columns)
    head = spark.range(1).select(F.lit(header).alias("line")).coalesce(1)
    body = df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("line"))
    return head.unionByName(body)


def number_lines(df: DataFrame, col: str = "line_no") -> DataFrame:
    """Number rows 1..n in partition order, then row order within a partition.

    Each row's position is its partition's offset plus its index inside the partition; the
    offsets come from a per-partition count (one row per partition), so nothing is
    funnelled through one task. ``df`` must be materialized (checkpointed) so both passes
    see the same partitions.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    rest = [c for c in df.columns]
    return numbered.select(
        (F.col("_start") + F.col("_pos") + F.lit(1)).alias(col), *rest
    )


def write_csv_lines(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV text files under ``path`` (header first, rows in order) and return
    the written lines as ``(line_no, line)``.

    The rendered lines are checkpointed first, so the files and the returned numbering come
    from the same materialized partitions. The files appear under ``path`` only when all are
    written; an earlier export there is moved aside.
    """
    checkpoint_root(spark)
    lines = csv_lines(spark, df).checkpoint(eager=True)
    publish(spark, lines, path, fmt="text", replace=True)
    return number_lines(lines).select("line_no", "line")


def write_csv(df: DataFrame, path: str) -> None:
    """Spark's own CSV writer with settings that keep text faithful: quotes escaped by
    doubling, empty strings written empty, surrounding spaces kept. Each part file has its
    own header. The files appear under ``path`` only when all are written; an earlier export
    there is moved aside."""
    options = {
        "header": "true",
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    publish(df.sparkSession, df, path, fmt="csv", replace=True, options=options)
