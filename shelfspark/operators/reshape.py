"""Long and wide forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    variable: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and value column; NULL values are kept."""
    return df.unpivot(list(ids), list(values), variable, value)


def conditional_sums(
    category: Column, weight: Column, columns: Sequence[tuple[str, str]]
) -> list[Column]:
    """Aggregate expressions for a fixed-column pivot: for each ``(value, out_name)`` the sum
    of ``weight`` over rows whose category equals ``value`` exactly, 0 where there is none.

    A fixed column list keeps the output schema stable and spares Spark the extra job that
    ``pivot`` without values runs to discover the categories.
    """
    return [
        F.coalesce(F.sum(F.when(category == F.lit(v), weight)), F.lit(0)).alias(name)
        for v, name in columns
    ]


def other_sum(category: Column, weight: Column, listed: Sequence[str], name: str) -> Column:
    """Sum of ``weight`` over rows whose category is NULL or not in ``listed``."""
    is_other = category.isNull() | ~category.isin(*listed)
    return F.coalesce(F.sum(F.when(is_other, weight)), F.lit(0)).alias(name)
