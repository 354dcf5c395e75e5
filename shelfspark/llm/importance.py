"""Choosing the documents that resemble a target text collection, by importance resampling.

Words and runs of two and three words are hashed into buckets. A bucket's gain is the log ratio of its share in the
target to its share in the corpus, and a document weighs the sum over its runs. Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement, in proportion to their weights.

The cutoff is found without sorting the corpus. A quantile sketch gives two scores that should enclose it, exact
counts beyond them prove that they do or widen the bracket, and only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.steps import measured, written
from shelfspark.sources.tables import table_path

BUCKETS = 10_000
RUN_WORDS = 3
LEAST_WORDS = 20
# Percent of the documents of enough words that are drawn.
PERCENT = 5
SEED = 42
# Ranks by which the sketch may be wrong, as a share of the rows.
SKETCH_ERROR = 1e-3

# Digits, a-z and bytes beyond ASCII make words; A-Z are lower-cased.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_LENGTHS = 256
_shifts: list[np.ndarray] = []


def _shift_table() -> np.ndarray:
    """What the checksum of a text becomes, byte by byte of it, when so many more bytes follow."""
    if not _shifts:
        zeros = [bytes(length) for length in range(_LENGTHS)]
        table = [[[crc32(z, byte << 8 * i) ^ crc32(z) for byte in range(256)] for i in range(4)] for z in zeros]
        _shifts.append(np.array(table, np.uint32))
    return _shifts[0]


def _joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their parts and the lengths of the right ones."""
    table, left, lengths = _shift_table(), left.copy(), lengths.copy()
    while (more := np.flatnonzero(lengths > 0)).size:
        part, step = left[more], np.minimum(lengths[more], _LENGTHS - 1)
        moved = [table[step, i, (part >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
        left[more] = moved[0] ^ moved[1] ^ moved[2] ^ moved[3]
        lengths[more] -= step
    return left ^ right


def run_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of every run of one to three words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    if not words:
        return 0, np.array([], np.int64)
    sums = np.fromiter(map(crc32, words), np.uint32, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    spaced = _joined(np.full(len(words), crc32(b" "), np.uint32), sums, lengths)
    runs = [sums]
    for extra in range(1, min(RUN_WORDS, len(words))):
        runs.append(_joined(runs[-1][:-1], spaced[extra:], lengths[extra:] + 1))
    return len(words), np.concatenate(runs).astype(np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts += np.bincount(run_buckets(text.as_py())[1], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    counts[[row.bucket for row in rows]] = [row.n for row in rows]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of a nat is one unit. Every bucket counts once more than it occurs."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_buckets(text.as_py()) for text in batch.column(1).cast(pa.binary())]
            columns = [[n for n, _ in found], [len(x) for _, x in found], [int(gains[x].sum()) for _, x in found]]
            arrays = [batch.column(0), *(pa.array(column, pa.int64()) for column in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_features", "weight"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the seed and the id only, so that a rerun draws the same documents."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of at least 20 words, favouring those that resemble ``target``.

    Both tables need ``text``, ``docs`` also ``doc_id``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 for the highest score; null if not drawn). Of
    equal scores the smaller doc_id goes first, a missing one last. A text that is null or has no words weighs 0.
    Repeated rows are drawn each for itself.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = weighed(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    rows, seen = measured(
        rows.withColumn("_row", F.monotonically_increasing_id()), "scores", F.count_if(F.col("n_words") >= LEAST_WORDS).alias("able")
    )
    able, wanted = rows.where(F.col("n_words") >= LEAST_WORDS), percent * seen.get("able", 0) // 100
    names = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return rows.select(*names, F.lit(None).cast("long").alias("rank"))
    drawn = F.col("n_words") >= LEAST_WORDS
    drawn = drawn & _up_to(_cutoff(able, wanted, seen["able"]))
    ranked = in_order(rows.where(drawn), _order()).select(*names, "rank")
    return ranked.unionByName(rows.where(~drawn).select(*names, F.lit(None).cast("long").alias("rank")))


def _order() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("_row").asc()]


def _up_to(last: tuple) -> Column:
    """Whether a row comes before ``last`` (score, doc_id, row) in the order of the draw, or is it."""
    score, doc_id, row = map(F.lit, last)
    number = F.col("_row") <= row
    if last[1] is None:
        tied = F.col("doc_id").isNotNull() | number
    else:
        tied = F.coalesce((F.col("doc_id") < doc_id) | ((F.col("doc_id") == doc_id) & number), F.lit(False))
    return (F.col("score") > score) | ((F.col("score") == score) & tied)


def _cutoff(rows: DataFrame, wanted: int, count: int) -> tuple:
    """The row that comes at place ``wanted`` in the order of the draw."""
    error = SKETCH_ERROR
    while True:
        place = 1 - wanted / count
        ends = [max(place - 2 * error, 0.0), min(place + 2 * error, 1.0)]
        low, high = rows.agg(F.percentile_approx("score", ends, int(2 / SKETCH_ERROR))).first()[0]
        if ends == [0.0, 1.0]:
            low, high = rows.agg(F.min("score"), F.max("score")).first()
        above, enough = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= enough:
            break
        error *= 4
    inside = in_order(rows.where(F.col("score").between(low, high)), _order())
    last = inside.where(F.col("rank") == wanted - above).select("score", "doc_id", "_row").first()
    return tuple(last)


def in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add every row's place in a total order as ``rank``, sorting in parallel.

    The sorted rows are written in ranges. A row's place is its place in its range after the rows of the ranges before.
    """
    # This function numbers the rows of a partition from 0, in its lower 33 bits.
    place = F.monotonically_increasing_id()
    ranges = written(rows.orderBy(*order).withColumn("_place", place), "ranges")
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND(2**33 - 1)
    # One row per sorted range.
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranges.groupBy(part.alias("_part")).count().select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    ranges = ranges.withColumn("_part", part).join(F.broadcast(counts), "_part")
    return ranges.withColumn("rank", F.col("_before") + within + 1).drop("_part", "_place", "_before")


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weights and ranks of all documents, drawn towards the texts of ``benchmark``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return resample(docs, spark.read.parquet(table_path(folder, "benchmark")))
