"""Sort keys.

Spark compares strings by their UTF-8 bytes, which is the same as code-point order, so a
plain ascending sort on a string column is a code-point sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed_position(col: Column | str, values: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``values``; NULL when absent or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.nullif(pos, F.lit(0))


def listed_order(col: str, values: Sequence[str]) -> list[Column]:
    """Sort keys: listed values in list order, then other values by code point, NULL last."""
    return [listed_position(col, values).asc_nulls_last(), F.col(col).asc_nulls_last()]


def nulls_last(*cols: str) -> list[Column]:
    """Ascending sort keys with NULL last, one per column."""
    return [F.col(c).asc_nulls_last() for c in cols]
