"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.steps import measured


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    its smallest one, then its smaller neighbours and itself. Each step is a grouped minimum
    and a join, so a node with very many links is never gathered in one place; the number of
    passes grows with the logarithm of the longest chain. Links to null and loops are
    ignored. Returns ``node``, ``component`` for nodes that have a link.
    """
    edges, state = _settled(links.select("a", "b"))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _oriented(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        before = state
        edges, state = _settled(smaller.unionByName(least.toDF("a", "b")))
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _settled(links: DataFrame) -> tuple[DataFrame, dict]:
    """The written links and a checksum that tells whether a pass changed them."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum")
    return measured(_oriented(links), "components", checksum)
