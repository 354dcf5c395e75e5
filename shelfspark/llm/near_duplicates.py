"""Near-duplicate documents by MinHash bands, odd sketches and a check of the full sets.

A document is the set of its word shingles. Each set gets 200 MinHash samples, cut into 40
bands of 5: two sets of similarity 0.8 agree in some band except once in seven million. The same
samples are folded into an odd sketch, a bitmap that keeps only the parity of the samples
falling on each bit. The number of bits in which two sketches differ estimates a high
similarity closely, so most pairs that meet in a band by accident are refused by one XOR.
What is left is decided on the full sets.

Large groups of copies are never paired out. Equal sets count as one, and in every band bucket the
members are first compared with one hub, the member that meets most others. That finds nearly
all groups. Where different groups still share a bucket, their documents are held in pages of many
documents that mostly lie in the same buckets. A document meets a page in a single row, and
only the similar groups found in the page leave that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfspark.llm.components import connected_components
from shelfspark.llm.shingles import shingle_set
from shelfspark.llm.steps import broadcast_if_small, measured, written
from shelfspark.sources.tables import table_path

BANDS, ROWS = 40, 5
SKETCH_BITS = 512
# The documents of a page have about this many shingles together, a quarter of a MB.
PAGE_SHINGLES = 32_768
# Documents that a task turns into sketches or sets at a time. It passes them on before the next.
TOGETHER = 500
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash binary, bands array<long>, odd array<long>"

_rng = np.random.default_rng(20)
# Shingles are hashes already, so an odd multiplier orders them anew for each sample.
_MULTIPLIERS = _rng.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Samples are taken from this many shingles at a time, which fits the processor's cache.
_BLOCK = 2048


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the 200 orders."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(keys), _BLOCK):
        np.minimum(least, (keys[at : at + _BLOCK, None] * _MULTIPLIERS).min(0), out=least)
    return least


def bands_and_sketches(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of a matrix of MinHash samples, one row per set."""
    mixed = (samples.astype(np.uint64) ^ _SALTS) * _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    bands = (mixed.reshape(-1, BANDS, ROWS) * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)).sum(2, dtype=np.uint64)
    bands = (bands ^ (bands >> np.uint64(31))) * _MIX
    cells = (mixed >> np.uint64(55)).astype(np.int64) + SKETCH_BITS * np.arange(len(samples))[:, None]
    parity = np.bincount(cells.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    odd = np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)
    return bands.view(np.int64), odd


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(at, TOGETHER)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts = batch.column(1).cast(pa.binary())
            sets = (shingle_set(text.as_py(), size) for text in texts)
            rows = [(len(s), xxh3_128_digest(s) if len(s) else None, minhash(s)) for s in sets]
            bands, odd = bands_and_sketches(np.stack([row[2] for row in rows]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([row[0] for row in rows], pa.int64()),
                    pa.array([row[1] for row in rows], pa.binary()),
                    _lists(bands),
                    _lists(odd),
                ],
                ["doc_id", "n_shingles", "set_hash", "bands", "odd"],
            )

    return run


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.int64()))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts = batch.column(1).cast(pa.binary())
            sets = [shingle_set(text.as_py(), size).view(np.int64) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return run


def differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity are expected to differ."""
    changed = 2 * BANDS * ROWS * (1 - similarity)
    return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** changed))


def near_duplicates(docs: DataFrame, shingle_words: int = 2, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that can
    be reached over links) and ``kept`` (whether that is the document itself). A document
    without words is linked with nothing. Rows that share a doc_id count as one document. A
    row without a doc_id is linked with nothing, has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = written(docs.mapInArrow(_sketches(shingle_words), SKETCH_SCHEMA), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node, named by their smallest doc_id.
    nodes = written(
        filled.groupBy("set_hash")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "odd")).alias("node"), F.count("*").alias("copies"))
        .select("set_hash", "copies", "node.*"),
        "sets",
    )
    members = _shared_buckets(nodes)
    copies = (
        filled.join(nodes.where("copies > 1").select("set_hash", F.col("doc_id").alias("first")), "set_hash")
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
        .where("a <> b")
    )
    groups = connected_components(_confirmed(_hub_pairs(members), docs, shingle_words, percent).unionByName(copies))
    joined = connected_components(_links_of_groups(members, groups, nodes, docs, shingle_words, percent))
    groups = _merged(groups, joined.toDF("component", "least"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _merged(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """Groups renamed after the least group (``least``) that they are joined with."""
    moved = groups.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component"))
    # Documents that had no link before are groups of their own.
    return moved.unionByName(joined.toDF("node", "component").join(groups, "node", "left_anti"))


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Band buckets that hold more than one node: ``key``, ``doc_id``, ``others``."""
    buckets = nodes.select(F.explode("bands").alias("key"), "doc_id")
    sizes = buckets.groupBy("key").agg(F.count("*").alias("others")).where("others > 1")
    return written(buckets.join(sizes, "key"), "buckets")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's hub, as distinct pairs ``a`` < ``b``."""
    meets = members.groupBy("doc_id").agg(F.sum("others").alias("meets"))
    members = members.join(meets, "doc_id")
    hubs = members.groupBy("key").agg(F.max(F.struct("meets", "doc_id")).alias("hub"))
    pairs = members.join(hubs, "key").select("doc_id", F.col("hub.doc_id").alias("hub")).where("doc_id <> hub")
    ordered = pairs.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    return written(ordered.distinct(), "pairs")


def _links_of_groups(
    members: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int
) -> DataFrame:
    """Pairs ``a``, ``b`` of groups that share a bucket and hold a similar pair of documents."""
    rows = written(_open_buckets(members, groups, nodes), "open-buckets")
    meetings = written(_meetings(rows, percent), "meetings")
    paged = rows.select("doc_id", "component", "home", "page").distinct()
    paged = paged.join(meetings.select("home", "page").distinct(), ["home", "page"])
    sets = _full_sets(paged.select("doc_id").union(meetings.select("doc_id")), docs, size)
    held = F.collect_list(F.struct("component", "shingles")).alias("held")
    pages = paged.join(sets, "doc_id").groupBy("home", "page").agg(held)
    similar = F.filter(
        "held",
        lambda other: (other["component"] < F.col("component"))
        & _sets_similar(F.col("shingles"), other["shingles"], percent),
    )
    return (
        meetings.join(sets, "doc_id")
        .join(pages, ["home", "page"])
        .select(F.col("component").alias("a"), F.explode(F.array_distinct(similar["component"])).alias("b"))
    )


def _open_buckets(members: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of buckets that still hold different groups, with sketches and pages.

    A document's page belongs to its fullest bucket, its ``home``.
    """
    labelled = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "others", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    open_keys = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("key")
    )
    rows = labelled.join(open_keys, "key")
    homes = rows.groupBy("doc_id").agg(F.max(F.struct("others", "key"))["key"].alias("home"))
    documents = homes.join(nodes.select("doc_id", "n_shingles", "odd"), "doc_id")
    weights = documents.groupBy("home").agg(F.sum("n_shingles").alias("weight"))
    page = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / PAGE_SHINGLES))
    paged = documents.join(weights, "home").withColumn("page", page).drop("weight")
    return rows.drop("others").join(paged, "doc_id")


def _meetings(rows: DataFrame, percent: int) -> DataFrame:
    """Documents with the pages that may hold a similar document of another group.

    Of two groups, the one with the larger name looks for the other.
    """
    held = F.collect_list(F.struct("component", "n_shingles", "odd")).alias("held")
    pages = rows.groupBy("key", "home", "page").agg(held)
    near = F.exists(
        "held",
        lambda other: (other["component"] < F.col("component"))
        & _sketches_similar(F.col("n_shingles"), F.col("odd"), other, percent),
    )
    found = rows.drop("home", "page").join(pages, "key").where(near)
    return found.select("doc_id", "component", "home", "page").distinct()


def _sketches_similar(n_shingles: Column, odd: Column, other: Column, percent: int) -> Column:
    """Whether two documents may be similar, by their sizes and sketches."""
    # Sampling and folding err by 0.04 on average, so by 0.2 once in some million pairs.
    most = differing_bits(max(percent / 100 - 0.2, 0))
    differing = sum(F.bit_count(odd[i].bitwiseXOR(other["odd"][i])) for i in range(SKETCH_BITS // 64))
    return _sizes_allow(n_shingles, other["n_shingles"], percent) & (differing <= most)


def _sets_similar(x: Column, y: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(x, y))
    return _sizes_allow(F.size(x), F.size(y), percent) & (
        100 * common >= percent * (F.size(x) + F.size(y) - common)
    )


def _sizes_allow(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _full_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of some documents, one for each doc_id."""
    ids, found = measured(ids.distinct(), "set-ids")
    chosen = docs.join(broadcast_if_small(ids, found["rows"]), "doc_id", "left_semi")
    sets, held = measured(chosen.mapInArrow(_sets(size), "doc_id long, shingles array<long>"), "full-sets")
    return sets if held["rows"] == found["rows"] else written(sets.dropDuplicates(["doc_id"]), "full-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, size)
    return (
        pairs.join(sets.toDF("a", "left_set"), "a")
        .join(sets.toDF("b", "right_set"), "b")
        .where(_sets_similar(F.col("left_set"), F.col("right_set"), percent))
        .select("a", "b")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
