"""One row per key of large tables that hold copies of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of which one task compares the keys.
COMPARED_ROWS = 500_000


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a table in which rows with equal keys are copies.

    Keys are dealt over more tasks as the table grows, so that each task remembers a bounded number of them. Looking for
    copies before that would only remember every row twice, as copies are few.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // COMPARED_ROWS + 1)
    return df.repartition(parts, key).dropDuplicates([key])
