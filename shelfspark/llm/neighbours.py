"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Every vector keeps a list of its nearest vectors found so far. The lists begin with exact
searches within random blocks. Then neighbours of neighbours are introduced to each other,
round by round, with joins. A query walks the finished graph: it looks at the neighbours of the best vectors it has
seen until it runs out of hops. All queries walk at the same time: each hop sends a query's vector to the blocks of similar vectors
that hold what it looks at.

Lengths may differ. One more component, which gives all vectors the same length, makes the largest inner
product the nearest direction, so the graph suits the search. Equal vectors are one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.steps import discard, measured, written
from shelfspark.sources.tables import table_path

NEIGHBOURS = 40
# Vectors per random block, and how often all vectors are dealt into blocks.
BLOCK, DEALS = 4096, 8
# Neighbours in either direction that a vector introduces.
INTRODUCED = 20
# Introductions end when a round renews at most this share of all list entries, or after so many rounds.
SETTLED, ROUNDS = 0.01, 12
# The search keeps so many of the best vectors seen, and looks up the lists of so many a hop.
BEAM, STEP, HOPS = 200, 60, 4
# Queries whose wanted vectors are sorted by block together, some MB.
LOT = 64
# Queries that look into the same block in one task.
TOGETHER = 20_000

LIST = "array<struct<score:float,id:long>>"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def dot(a: Column, b: Column) -> Column:
    """Inner product in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _best(lists: Column, size: int) -> Column:
    """The best ``size`` entries of several lists, each once."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(lists)), asc=False), 1, size)


def _matrix(vectors) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float16).reshape(len(vectors), -1).astype(np.float32)


def _lists(scores: np.ndarray, ids: np.ndarray, size: int, least: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """The best columns of every row of scores as lists, and the rows that have any."""
    size = min(size, scores.shape[1] - 1)
    top = np.argpartition(-scores, size, axis=1)[:, :size]
    found = np.take_along_axis(scores, top, 1)
    good = np.isfinite(found) & (found > (-np.inf if least is None else least[:, None]))
    offsets = np.concatenate(([0], np.cumsum(good.sum(1)))).astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(found[good]), pa.array(ids[top[good]])], ["score", "id"])
    return pa.ListArray.from_arrays(offsets, entries), good.any(1)


def prepare(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors of ``vec_id`` and ``embedding``: ``id`` (the smallest), ``embedding``, ``packed``."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    nodes = rows.where(usable(F.col("embedding"))).groupBy("embedding").agg(F.min("vec_id").alias("id"))
    nodes, seen = measured(nodes, "vectors", F.max(dot(F.col("embedding"), F.col("embedding"))).alias("longest"))
    longest = seen.get("longest") or 1.0

    @F.pandas_udf("binary")
    def pack(lists: pd.Series) -> pd.Series:
        def one(values: np.ndarray) -> bytes:
            values = np.asarray(values, np.float64)
            rest = math.sqrt(max(longest - values @ values, 0))
            return (np.append(values, rest) / math.sqrt(longest)).astype(np.float16).tobytes()

        return lists.map(one)

    return written(nodes.select("id", "embedding", pack("embedding").alias("packed")), "packed-vectors")


def _dealt(nodes: DataFrame) -> DataFrame:
    """All vectors in random blocks of similar vectors, ``DEALS`` times over: ``deal``, ``code``, ``part``, ``id``, ``packed``.

    Blocks are cut by hyperplanes between random pairs of vectors. A block that is still too large, such as one of near copies, is cut
    at random.
    """
    count = nodes.count()
    bits = max(math.ceil(math.log2(max(count / BLOCK, 1))), 0)
    sample = nodes.orderBy(F.xxhash64("id")).limit(2048).select("packed").toPandas()
    points = _matrix(list(sample.packed)) if len(sample) else np.zeros((1, 1), np.float32)
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, len(points), (2, DEALS * bits))
    planes = points[pairs[0]] - points[pairs[1]]
    middle = np.median(points @ planes.T, axis=0) if bits else np.zeros(0)

    @F.pandas_udf("array<long>")
    def codes(packed: pd.Series) -> pd.Series:
        sides = (_matrix(list(packed)) @ planes.T > middle).reshape(len(packed), DEALS, bits)
        return pd.Series(list((sides * (1 << np.arange(bits, dtype=np.int64))).sum(2)))

    dealt = nodes.select("id", "packed", F.posexplode(codes("packed")).alias("deal", "code"))
    dealt = written(dealt, "dealt-vectors")
    sizes = dealt.groupBy("deal", "code").agg(F.ceil(F.count("*") / (1.5 * BLOCK)).alias("parts"))
    part = F.pmod(F.xxhash64("id", "deal"), F.col("parts")).alias("part")
    return dealt.join(sizes, ["deal", "code"]).select("deal", "code", part, "id", "packed")


def _first_lists(dealt: DataFrame) -> DataFrame:
    """The exact nearest vectors within each block."""

    def search(block: pa.Table) -> pa.Table:
        ids, matrix = block["id"].to_numpy(), _matrix(block["packed"].to_pylist())
        found = []
        for at in range(0, len(ids), 512):
            scores = matrix[at : at + 512] @ matrix.T
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
            found.append(_lists(scores, ids, NEIGHBOURS)[0])
        return pa.table({"id": ids, "near": pa.chunked_array(found)})

    return dealt.groupBy("deal", "code", "part").applyInArrow(search, f"id long, near {LIST}")


def _reverse(graph: DataFrame) -> DataFrame:
    """Some vectors that have each ``id`` in their list, as ``id`` and ``other``."""
    edges = graph.select(F.col("id").alias("other"), F.explode(F.slice("near", 1, INTRODUCED)).alias("near"))
    edges = edges.select(F.col("near.id").alias("id"), "other")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("id", "other")))
    return edges.withColumn("place", place).where(F.col("place") <= INTRODUCED).drop("place")


def _introduced(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Introduce the neighbours of every vector to each other; keep what improves a list."""
    forward = graph.select("id", F.explode(F.slice("near", 1, INTRODUCED)).alias("near")).select("id", F.col("near.id").alias("other"))
    members = forward.unionByName(_reverse(graph)).distinct()
    worst = F.when(F.size("near") < NEIGHBOURS, F.lit(float("-inf"))).otherwise(F.element_at("near", -1)["score"]).cast("float")
    known = nodes.join(graph.select("id", worst.alias("worst")), "id").select(F.col("id").alias("other"), "packed", "worst")
    groups = members.join(known, "other").groupBy("id").agg(F.collect_list(F.struct("other", "packed", "worst")).alias("members"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(0).offsets.to_numpy()
            all_members = batch.column(0).values
            ids, worst = all_members.field("other").to_numpy(), all_members.field("worst").to_numpy()
            matrix = _matrix(all_members.field("packed").to_pylist())
            for a, b in zip(offsets[:-1], offsets[1:]):
                if b - a < 2:
                    continue
                scores = matrix[a:b] @ matrix[a:b].T
                np.fill_diagonal(scores, -np.inf)
                lists, some = _lists(scores, ids[a:b], 8, worst[a:b])
                if some.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][some]), lists.filter(pa.array(some))], ["id", "near"])

    return groups.select("members").mapInArrow(meet, f"id long, near {LIST}")


def build_graph(nodes: DataFrame, dealt: DataFrame) -> DataFrame:
    """The neighbour graph of :func:`prepare`'s nodes, dealt into blocks: ``id``, ``near`` (best first)."""
    merge = _best(F.collect_list("near"), NEIGHBOURS).alias("near")
    graph = written(_first_lists(dealt).groupBy("id").agg(merge), "graph")
    for _ in range(ROUNDS):
        old = graph.withColumn("old", F.col("near"))
        both = old.unionByName(_introduced(nodes, graph), allowMissingColumns=True).groupBy("id").agg(merge, F.max("old").alias("old"))
        fresh = F.size(F.array_except(F.transform("near", lambda n: n["id"]), F.transform("old", lambda n: n["id"])))
        merged, seen = measured(both.select("id", "near", fresh.alias("fresh")), "graph", F.sum("fresh").alias("fresh"), F.sum(F.size("near")).alias("all"))
        discard(graph)
        graph = merged
        if (seen.get("fresh") or 0) <= SETTLED * (seen.get("all") or 0):
            break
    return graph.select("id", "near")


def search(nodes: DataFrame, dealt: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """Walk the graph from ``start`` for every query (``query_id``, ``start``, ``embedding``).

    Returns ``query_id`` and ``beam``, the best nodes seen, best first.
    """
    # Vectors live in the blocks of the first deal, so a query finds most of what it looks at in a few places.
    homes = dealt.where("deal = 0").select("id", F.xxhash64("code", "part").alias("home"))
    homed = written(nodes.select("id", "embedding").join(homes, "id"), "homed-vectors")
    homes = homed.select("id", "home")
    links = written(_links(graph, homes), "links")
    lots = max(math.ceil(queries.count() / LOT), 1)
    vectors = queries.select("query_id", F.col("embedding").alias("vector"))
    state = queries.select(
        "query_id", F.array().cast(LIST).alias("beam"), F.array().cast("array<long>").alias("seen"), F.array("start").alias("next")
    )
    for _ in range(HOPS + 1):
        wanted = written(_wanted(state, links, lots), "wanted")
        # Blocks share no vectors, so only the beam can repeat what is new; looking for repeats in long lists is slow.
        new = F.slice(F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, BEAM).alias("new")
        new = _scores(homed, wanted.join(vectors, "query_id")).groupBy("query_id").agg(new)
        state = state.join(new, "query_id", "left").select(
            "query_id",
            _best(F.array("beam", F.coalesce("new", F.array().cast(LIST))), BEAM).alias("beam"),
            F.array_union("seen", "next").alias("seen"),
        )
        ahead = F.array_except(F.transform("beam", lambda n: n["id"]), "seen")
        state = written(state.withColumn("next", F.slice(ahead, 1, STEP)), "beams")
        discard(wanted)
    return state.select("query_id", "beam")


def _links(graph: DataFrame, homes: DataFrame) -> DataFrame:
    """What a look at a vector leads to: ``others``, its neighbours in either direction and itself, and their ``homes``.

    That is one row for every vector, however many blocks its neighbours lie in.
    """
    out = graph.select("id", F.explode(F.array_append(F.transform("near", lambda n: n["id"]), F.col("id"))).alias("other"))
    links = out.unionByName(_reverse(graph)).distinct().join(homes.toDF("other", "home"), "other")
    links = links.groupBy("id").agg(F.collect_list(F.struct("other", "home")).alias("links"))
    return links.select("id", F.col("links.other").alias("others"), F.col("links.home").alias("homes"))


def _wanted(state: DataFrame, links: DataFrame, lots: int) -> DataFrame:
    """The vectors that queries look at next, each once, by block: ``home``, ``query_id``, ``wanted``."""

    def by_block(looks: pa.Table) -> pa.Table:
        others = looks["others"].combine_chunks()
        query = np.repeat(looks["query_id"].to_numpy(), others.value_lengths().to_numpy())
        other, home = others.flatten().to_numpy(), looks["homes"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((other, home, query))
        query, home, other = query[order], home[order], other[order]
        place = np.append(True, (query[1:] != query[:-1]) | (home[1:] != home[:-1]))
        once = place | np.append(True, other[1:] != other[:-1])
        query, home, other = query[once], home[once], other[once]
        first = np.flatnonzero(place[once])
        lists = pa.ListArray.from_arrays(np.append(first, len(other)).astype(np.int32), pa.array(other))
        return pa.table({"home": home[first], "query_id": query[first], "wanted": lists})

    looks = state.select("query_id", F.explode("next").alias("id")).join(links, "id")
    lot = F.pmod(F.xxhash64("query_id"), F.lit(lots)).alias("lot")
    looks = looks.select(lot, "query_id", "others", "homes")
    return looks.groupBy("lot").applyInArrow(by_block, "home long, query_id long, wanted array<long>")


def _scores(homed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner products of queries with the vectors they want of a block: ``query_id``, ``near``."""
    tasks = wanted.groupBy("home").agg(F.ceil(F.count("*") / TOGETHER).alias("tasks"))
    blocks = homed.join(tasks, "home").select("home", F.explode(F.sequence(F.lit(1), F.col("tasks"))).alias("task"), "id", "embedding")
    wanted = wanted.join(tasks, "home").withColumn("task", F.pmod(F.xxhash64("query_id"), F.col("tasks")) + 1)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)

    def score(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids, vectors, queries = block["id"].to_numpy(), matrix(block["embedding"]), matrix(asked["vector"])
        order = np.argsort(ids)
        lists = asked["wanted"].combine_chunks()
        sizes, who = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        slots, of = order[np.searchsorted(ids, who, sorter=order)], np.repeat(np.arange(len(asked)), sizes)
        scores = np.concatenate(
            [np.einsum("ij,ij->i", vectors[slots[at : at + 100_000]], queries[of[at : at + 100_000]]) for at in range(0, len(who), 100_000)]
        )
        # No more than a beam holds of each query's.
        best = np.lexsort((-scores, of))
        best = best[np.arange(len(best)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < BEAM]
        offsets = np.concatenate(([0], np.cumsum(np.minimum(sizes, BEAM)))).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(scores[best]), pa.array(who[best])], ["score", "id"])
        return pa.table({"query_id": asked["query_id"], "near": pa.ListArray.from_arrays(offsets, entries)})

    place = ["home", "task"]
    return blocks.groupBy(*place).cogroup(wanted.groupBy(*place)).applyInArrow(score, f"query_id long, near {LIST}")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for the rows of ``vectors`` that ``queries`` picks.

    ``vectors`` has ``vec_id`` (unique) and ``embedding`` (arrays of one length); other columns are ignored. A query is not its
    own neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties go to the
    smaller vec_id. With fewer than ``k`` other vectors, all are returned. Vectors that are null, zero or have
    null or non-finite components take no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    nodes = prepare(rows)
    dealt = _dealt(nodes)
    graph = build_graph(nodes, dealt)
    ids = nodes.select("embedding", "id")
    asked = rows.where(queries).where(usable(F.col("embedding"))).join(ids, "embedding")
    asked = written(asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("start"), "embedding"), "queries")
    beams = search(nodes, dealt, graph, asked)
    # Single precision may swap close neighbours, so more than k are scored anew.
    near = beams.select("query_id", F.explode(F.slice("beam", 1, 2 * k + 1)).alias("near")).select("query_id", F.col("near.id").alias("id"))
    exact = (
        near.join(nodes.select("id", F.col("embedding").alias("vector")), "id")
        .join(asked.select("query_id", "embedding"), "query_id")
        .select("query_id", "id", dot(F.col("embedding"), F.col("vector")).alias("score"))
    )
    # Of equal vectors, the query needs the first k besides itself.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = rows.where(usable(F.col("embedding"))).withColumn("copy", place).where(F.col("copy") <= k + 1)
    copies = copies.join(ids, "embedding").select("id", "vec_id")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = exact.join(copies, "id").where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 20 == 0)
