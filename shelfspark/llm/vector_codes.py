"""Compressing vectors to a few bytes: each part of a vector is named by the nearest entry of a codebook.

The codebooks are learned by Lloyd's rounds. A part lives with the owner of its entry, a row that holds many parts of
one position and entry; large entries have several owners. An owner adds up its residents for the new entry, then
compares them with the new codebook. Only the parts that change their entry leave, and only they are shuffled.

Components are whole numbers (1024 times the original, rounded down), so all sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.steps import broadcast_if_small, discard, measured, written
from shelfspark.sources.tables import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Larger components count as this one, so that distances stay exact in 64 bits.
LARGEST = 2**27
# Components that one owner holds, about.
OWNED = 1 << 14

OWNER_SCHEMA = "position int, entry int, salt int, parts array<int>"


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix of scaled whole numbers."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and the squared distance."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0), 1)
    # Doubles are exact up to 2**53 and multiply much faster than integers.
    kind = np.float64 if 4 * max(parts.shape[1], 1) * int(largest) ** 2 < 2**53 else np.int64
    found, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    entries = entries.astype(kind)
    for at in range(0, len(parts), 4096):
        part = parts[at : at + 4096].astype(kind)
        distances = (part**2).sum(1)[:, None] - 2 * (part @ entries.T) + (entries**2).sum(1)
        found[at : at + 4096] = distances.argmin(1)
        errors[at : at + 4096] = distances.min(1)
    return found, errors


def _cuts(width: int) -> list[slice]:
    ends = [width * i // PARTS for i in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _sorted_out(position: int, parts: np.ndarray, entries: np.ndarray, salt: int) -> Iterator[tuple]:
    """Parts gathered by their entry, as rows for the entries' owners."""
    order = np.argsort(entries, kind="stable")
    firsts = np.flatnonzero(np.diff(entries[order])) + 1
    for at in np.split(order, firsts) if len(order) else []:
        yield position, int(entries[at[0]]), salt, parts[at].ravel().astype(np.int32)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    arrays = [pa.array(column, pa.int32()) for column in columns[:3]] + [pa.array(columns[3], pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays(arrays, ["position", "entry", "salt", "parts"])


def learn_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Learn one codebook per position from ``embedding``, beginning with the vectors ``first``."""
    width = first.shape[1]
    books = [first[:, cut] for cut in _cuts(width)]

    def settle(books: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for salt, batch in enumerate(batches, TaskContext.get().partitionId()):
            numbers = whole_numbers(batch.column(0), width)
            for i, cut in enumerate(_cuts(width)):
                parts = numbers[:, cut]
                yield _batch(list(_sorted_out(i, parts, nearest(parts, books[i])[0], salt)))

    def resettle(books: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            for i, entry, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
                parts = np.asarray(parts.values).reshape(-1, books[i].shape[1])
                found = nearest(parts, books[i])[0]
                stay = found == entry
                # Residents have no salt, for they aren't dealt out.
                rows = [(i, entry, None, parts[stay].ravel())] if stay.any() else []
                yield _batch(rows + list(_sorted_out(i, parts[~stay], found[~stay], salt)))

    moved = written(vectors.select("embedding").mapInArrow(partial(settle, books), OWNER_SCHEMA), "parts")
    for left in reversed(range(rounds)):
        owners = written(moved.where("salt is null").unionByName(_with_owners(moved)), "owners")
        discard(moved)
        books = _updated(owners, books)
        if left:
            moved = written(owners.mapInArrow(partial(resettle, books), OWNER_SCHEMA), "parts")
        discard(owners)
    return books


def _with_owners(moved: DataFrame) -> DataFrame:
    """Parts that moved, brought together with their new owners. An entry that many move to has several."""
    moved = moved.where("salt is not null")
    # One row per entry of the codebooks.
    owners = moved.groupBy("position", "entry").agg(F.ceil(F.sum(F.size("parts")) / OWNED).alias("owners"))
    dealt = moved.join(F.broadcast(owners), ["position", "entry"]).withColumn("salt", F.pmod("salt", "owners").cast("int"))
    return dealt.groupBy("position", "entry", "salt").agg(F.flatten(F.collect_list("parts")).alias("parts"))


def _updated(owners: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down. Entries without parts stay."""
    widths = [book.shape[1] for book in books]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), width + 1), np.int64) for book, width in zip(books, widths)]
        for batch in batches:
            for i, entry, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
                parts = np.asarray(parts.values, np.int64).reshape(-1, widths[i])
                sums[i][entry] += np.append(parts.sum(0), len(parts))
        rows = [(i, int(entry), table[entry]) for i, table in enumerate(sums) for entry in np.flatnonzero(table[:, -1])]
        columns = list(zip(*rows)) or [()] * 3
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["position", "entry", "sums"])

    cells = owners.mapInArrow(run, "position int, entry int, sums array<long>").select("position", "entry", F.posexplode("sums"))
    # As many rows as the codebooks have components.
    totals = cells.groupBy("position", "entry", "pos").agg(F.sum("col").alias("total")).collect()
    sums = [np.zeros((len(book), width + 1), np.int64) for book, width in zip(books, widths)]
    for row in totals:
        sums[row.position][row.entry, row.pos] = row.total
    counts = [table[:, -1:] for table in sums]
    return [np.where(n > 0, table[:, :-1] // np.maximum(n, 1), book) for table, n, book in zip(sums, counts, books)]


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``code`` (two hex digits per part) and ``error`` of ``embedding``, beside the other columns."""
    width = sum(book.shape[1] for book in books)

    @F.arrow_udf("struct<code:string,error:long>")
    def run(rows: pa.Array) -> pa.Array:
        numbers = whole_numbers(rows, width)
        found = [nearest(numbers[:, cut], book) for cut, book in zip(_cuts(width), books)]
        codes = np.stack([entries for entries, _ in found], 1).astype(np.uint8)
        errors = np.sum([errors for _, errors in found], 0)
        return pa.StructArray.from_arrays([pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    return vectors.withColumn("_found", run("embedding")).select("*", "_found.*").drop("_found", "embedding")


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Learn codebooks from all vectors and return every vector's code.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows whose vector is null or
    holds null or non-finite components are left out, and so are vectors of another length than most have. Vectors of fewer
    than four components are filled up with zeros. Returns
    ``vec_id``, ``code``, ``error`` (squared distance to the entries), ``label_error`` (errors added up over the rows
    of a label, those without one together) and ``codebooks_sha256`` (of all components, joined by commas). Repeated
    rows each count. Codebooks start from the 256 smallest vec_ids, or all if there are fewer.
    """
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & sound)
    missing = F.greatest(PARTS - F.size("embedding"), F.lit(0))
    kept = kept.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), missing)))
    lengths = kept.groupBy(F.size("embedding").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return kept.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in _RESULT))
    kept = kept.where(F.size("embedding") == usual.width)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    first = whole_numbers(pa.array([row.embedding for row in first], pa.list_(pa.float64())), usual.width)
    books = learn_codebooks(kept, first, rounds)
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    codes = written(encode_vectors(kept, books), "codes")
    labels, seen = measured(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "labels")
    labels = broadcast_if_small(labels.withColumnRenamed("label", "_label"), seen["rows"])
    joined = codes.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


_RESULT = [("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string")]


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors of ``embeddings``."""
    return compress_vectors(spark.read.parquet(table_path(folder, "embeddings")))
