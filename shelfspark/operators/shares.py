"""Shares of a total: of the grand total, or within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.formatting import fraction


def with_grand_total(df: DataFrame, value_col: str, total_col: str = "_total") -> DataFrame:
    """Attach the sum of ``value_col`` over all rows to every row.

    The total is a one-row aggregate joined by broadcast, which is safe at any scale: a
    window with no partition key would instead move every row into a single task.
    """
    total = df.agg(F.sum(value_col).alias(total_col))
    return df.crossJoin(F.broadcast(total))


def share_of_total(
    df: DataFrame, value_col: str, share_col: str, total_col: str | None = None
) -> DataFrame:
    """Add ``share_col = value / sum(value over all rows)`` as a double."""
    tmp = total_col or "_total"
    out = with_grand_total(df, value_col, tmp).withColumn(
        share_col, fraction(F.col(value_col), F.col(tmp))
    )
    return out if total_col else out.drop(tmp)


def share_within(
    df: DataFrame, group_cols: Sequence[str], value_col: str, share_col: str
) -> DataFrame:
    """Add ``share_col = value / sum(value over rows of the same group)`` as a double.

    Meant for already aggregated input, where a group holds one row per category (a
    bounded number), so the per-group window stays small even for the largest group.
    """
    w = Window.partitionBy(*group_cols)
    return df.withColumn(share_col, fraction(F.col(value_col), F.sum(value_col).over(w)))
