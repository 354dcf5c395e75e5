"""Many-to-many link tables: collapsing repeated rows into weights and joining links on a
shared key without letting one hot key overload a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_weights(df: DataFrame, cols: Sequence[str], weight: str = "w") -> DataFrame:
    """One row per distinct ``cols`` value with ``weight`` = the number of rows carrying it.

    Counting each combination of link rows is the same as counting the join of their
    weighted, deduplicated forms and multiplying the weights, but far fewer rows take part
    in the join. The map-side partial aggregate also collapses a hot key's repeated rows
    before they are shuffled.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(weight))


def join_folded(links: DataFrame, key: str, *attributes: DataFrame) -> DataFrame:
    """Inner join of ``links`` with tables of few rows per ``key``, however hot a key is.

    Each attribute table is folded into one array row per key, so the joins on ``key`` add no
    rows. The joined links are then dealt out by all their columns before the arrays are
    unfolded: the rows that a key multiplies into are made wherever its links lie, not in
    one task. An attribute table should have a bounded number of rows per key, such as the
    media a customer uses.
    """
    joined = links
    for i, table in enumerate(attributes):
        columns = [c for c in table.columns if c != key]
        folded = table.groupBy(key).agg(F.collect_list(F.struct(*columns)).alias(f"_folded_{i}"))
        joined = joined.join(folded, key)
    # A given number of partitions keeps them from being merged for the little they hold yet.
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = joined.repartition(parts, *links.columns)
    for i, table in enumerate(attributes):
        columns = [c for c in joined.columns if c != f"_folded_{i}"]
        joined = joined.select(*columns, F.inline(f"_folded_{i}"))
    return joined
