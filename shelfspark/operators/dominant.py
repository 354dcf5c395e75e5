"""Most common category of a group, from per-category counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dominant_label(candidates: Sequence[tuple[str, Column]]) -> Column:
    """The label whose count is largest; on a tie the earliest candidate wins.

    ``candidates`` is ``[(label, count_column), ...]`` in tie order. Only listed labels can
    win, and when every count is zero the first one does. Each candidate becomes a struct
    ``(count, -position, label)`` and ``greatest`` compares them field by field, so the
    choice is one row-level expression rather than a join or a sort.
    """
    if not candidates:
        raise ValueError("at least one candidate is needed")
    structs = [
        F.struct(
            F.coalesce(count, F.lit(0)).cast("long").alias("n"),
            F.lit(-i).alias("p"),
            F.lit(label).alias("label"),
        )
        for i, (label, count) in enumerate(candidates)
    ]
    if len(structs) == 1:
        return structs[0]["label"]
    return F.greatest(*structs)["label"]


def majority_of_two(first: str, first_count: Column, second: str, second_count: Column) -> Column:
    """``first`` only when it strictly outnumbers ``second``; otherwise ``second``."""
    return F.when(
        F.coalesce(first_count, F.lit(0)) > F.coalesce(second_count, F.lit(0)), F.lit(first)
    ).otherwise(F.lit(second))
