"""Unordered pairs of items that share a group, built without any one task enumerating a
large group's pairs by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(
    df: DataFrame,
    group: str,
    item: str,
    block_size: int = 2048,
    left: str = "item_a",
    right: str = "item_b",
) -> DataFrame:
    """One row ``(group, left, right)`` per group and unordered pair of distinct non-NULL
    items in it, with ``left < right``.

    A group with ``n`` items has ``n * (n - 1) / 2`` pairs, and a single house account can
    own a large share of all items. Each group's items are therefore dealt into
    ``ceil(n / block_size)`` blocks by a hash of the item, and every pair of blocks
    ``(i, j)`` with ``i <= j`` becomes its own join key: the pair work of a large group is
    spread over many tasks, none handling more than ``block_size**2`` candidate pairs.
    Groups smaller than ``block_size`` form one block, i.e. a plain self-join.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    items = (
        df.select(group, item)
        .where(F.col(group).isNotNull() & F.col(item).isNotNull())
        .distinct()
    )
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / F.lit(block_size)).cast("int")
    tagged = (
        items.join(sizes, group)
        .withColumn("_blocks", blocks)
        .withColumn("_part", F.pmod(F.xxhash64(F.col(item)), F.col("_blocks")).cast("int"))
    )
    lhs = tagged.select(
        F.col(group),
        F.col(item).alias(left),
        F.col("_part").alias("_pa"),
        F.explode(F.sequence(F.col("_part"), F.col("_blocks") - 1)).alias("_pb"),
    )
    rhs = tagged.select(
        F.col(group),
        F.col(item).alias(right),
        F.col("_part").alias("_pb"),
        F.explode(F.sequence(F.lit(0), F.col("_part"))).alias("_pa"),
    )
    joined = lhs.join(rhs, [group, "_pa", "_pb"]).where(
        (F.col("_pa") < F.col("_pb")) | (F.col(left) < F.col(right))
    )
    return joined.select(
        F.col(group),
        F.least(F.col(left), F.col(right)).alias(left),
        F.greatest(F.col(left), F.col(right)).alias(right),
    )
