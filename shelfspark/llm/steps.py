"""Written intermediate tables and size-checked broadcasts shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import work_dir

# A key table of this many rows takes a few dozen MB in every executor.
BROADCAST_ROWS = 1_000_000
# Spark sends rows to Python in batches of up to 64 MB by default. Executor and Python each hold a few for every core.
BATCH_CONF, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"

# Folders written so far by the innermost :func:`distilled` that is running.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python in small batches for a while, unless the session has a size of its own."""
    if spark.conf.get(BATCH_CONF, None) is not None:
        yield
        return
    spark.conf.set(BATCH_CONF, BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_CONF)


def written(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    The written table cuts the lineage: an executor lost later costs a reread, and several
    readers share one computation. Python functions in ``df`` get their rows in small batches.
    """
    spark = df.sparkSession
    path = work_dir(spark, step)
    with small_batches(spark):
        df.write.parquet(path)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that :func:`written` returned and that nothing reads any more."""
    _remove(table.sparkSession, [_folders.pop(table)])


def _remove(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def distilled(spark: SparkSession, step: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``build`` returns, then remove the tables that it wrote on the way."""
    passing: list[str] = []
    outside = _passing.set(passing)
    try:
        result = build()
        _passing.reset(outside)
        outside = None
        return written(result, step)
    finally:
        if outside:
            _passing.reset(outside)
        _remove(spark, passing)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` with a number of its own for every row, in the column ``name``.

    The numbers are in the written table, so every reader sees the same ones.
    """
    return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def measured(df: DataFrame, step: str, *measures: Column) -> tuple[DataFrame, dict]:
    """As :func:`written`, with aggregates of ``df`` taken during the write.

    The row count is always among them, as ``rows``.
    """
    seen = Observation()
    table = written(df.observe(seen, F.count(F.lit(1)).alias("rows"), *measures), step)
    return table, {"rows": 0} | seen.get


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast of a narrow key table of so many rows, or leave the join to Spark."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
