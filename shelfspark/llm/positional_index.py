"""A distributed positional inverted index, searched for exact phrases and for words close together.

The index is cut into segments of whole documents. A segment holds, for every term, the
sorted positions at which it occurs, stored as gaps. A phrase is looked up in every segment on
its own: the positions of its rarest term, moved back by the term's place in the phrase, are
candidate starts, and every further term, from rare to common, strikes out those it does
not fit. Most phrases lack a term in most segments and cost nothing more than noticing that.

A word is a run of digits, letters a-z and characters beyond ASCII; A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfspark.llm.steps import written

INDEX_SCHEMA = "segment long, term long, gaps array<int>, doc_ids array<long>"
MATCH_SCHEMA = "segment long, place int, phrase int, first int, last int"
SEGMENT_WORDS = 4_000_000
# Bytes of phrase text that are searched for at once and sent to every executor.
BLOCK_BYTES = 16 << 20

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a UTF-8 text."""
    words = (text or b"").translate(_WORD_BYTES).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Index ``doc_id`` and ``text`` of every row of ``docs`` and write the index.

    A segment has one row per term, and one with a null term that lists its documents and
    their first positions. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids.append(doc_id.as_py())
                parts.append(terms(text.as_py()))
                size += len(parts[-1])
                if size >= segment_words:
                    yield from _segment(segment, ids, parts)
                    segment, ids, parts, size = segment + 1, [], [], 0
        if ids:
            yield from _segment(segment, ids, parts)

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_SCHEMA), "index")


def _segment(segment: int, ids: list, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(part) for part in parts])
    # One position is left free after every document, so that no phrase runs across.
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    yield _index_rows(segment, pa.array([None], pa.int64()), np.diff(starts, prepend=0), [0, len(starts)], [ids])
    every, ends = np.concatenate(parts), np.cumsum(lengths)
    parts.clear()
    # Sorting takes several times the memory of what is sorted, so it is done for an eighth of all terms at a time.
    eighths = (every >> 61).astype(np.int8)
    for eighth in range(-4, 4):
        places = np.flatnonzero(eighths == eighth)
        found, positions = every[places], (places + np.searchsorted(ends, places, "right")).astype(np.int32)
        order = np.argsort(found, kind="stable")
        found, positions = found[order], positions[order]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.array([], int)
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[first] = positions[first]
        for at in range(0, len(first), 50_000):
            bounds = np.append(first, len(found))[at : at + 50_001]
            yield _index_rows(
                segment, pa.array(found[bounds[:-1]]), gaps[bounds[0] : bounds[-1]], bounds - bounds[0], [None] * (len(bounds) - 1)
            )


def _index_rows(segment: int, term: pa.Array, gaps: np.ndarray, offsets, doc_ids: list) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(gaps, pa.int32()))
    columns = [pa.array(np.full(len(term), segment)), term, lists, pa.array(doc_ids, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["segment", "term", "gaps", "doc_ids"])


def indexed_documents(index: DataFrame) -> DataFrame:
    """The documents of an index: ``segment``, ``place`` in it, ``doc_id`` and ``n_words``."""
    listed = index.where("term is null").select("segment", "gaps", F.posexplode("doc_ids").alias("place", "doc_id"))
    words = F.element_at("gaps", F.col("place") + 2) - 1
    return listed.select("segment", "place", "doc_id", words.cast("long").alias("n_words"))


class Postings:
    """The position lists of one segment, for the terms that are looked for."""

    def __init__(self, rows: pd.DataFrame):
        documents = rows.documents.to_numpy(bool)
        self.starts = np.cumsum(rows.gaps[documents].iloc[0])
        lists = rows[~documents].sort_values("term")
        self.terms = lists.term.to_numpy(np.int64)
        self.lists = [np.cumsum(gaps, dtype=np.int64) for gaps in lists.gaps]
        self.counts = np.array([len(positions) for positions in self.lists], np.int64)

    def find(self, windows: np.ndarray, within: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row of ``windows``, start positions) for every row of terms that occurs.

        By default a row's terms follow one another. With ``within``, they all occur, in
        any order, in so many consecutive words from the start.
        """
        if not len(self.terms):
            return
        slots = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        for row in np.flatnonzero((self.terms[slots] == windows).all(1)):
            slot = slots[row]
            order = np.argsort(self.counts[slot], kind="stable")
            starts = self.lists[slot[order[0]]]
            if within:
                starts = np.unique((starts[:, None] - np.arange(within)).ravel())
                starts = self._in_one_document(starts[starts >= 0], within)
            else:
                starts = starts - order[0]
            for place in order if within else order[1:]:
                if not len(starts):
                    break
                positions = self.lists[slot[place]]
                wanted = starts if within else starts + place
                at = np.searchsorted(positions, wanted)
                near = positions[np.minimum(at, len(positions) - 1)]
                starts = starts[(near >= wanted) & (near < wanted + (within or 1))]
            if len(starts):
                yield row, starts

    def _in_one_document(self, starts: np.ndarray, within: int) -> np.ndarray:
        """Starts of windows that end in the document they begin in, or fill all of it."""
        place = np.searchsorted(self.starts, starts, "right") - 1
        last = self.starts[np.minimum(place + 1, len(self.starts) - 1)] - 1
        return starts[(starts + within <= last) | (starts == self.starts[place])]


def _windows(phrases: list[tuple[int, np.ndarray]], size: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of equal length as (phrase number of each row, matrix of terms)."""
    by_length: dict[int, list] = {}
    for number, words in phrases:
        length = min(size or len(words), len(words))
        if length:
            view = np.lib.stride_tricks.sliding_window_view(words, length)
            by_length.setdefault(length, []).append((np.full(len(view), number), view))
    for found in by_length.values():
        yield np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def search(index: DataFrame, phrases: DataFrame, window: int | None = None, within: int | None = None) -> DataFrame:
    """Find where the texts of ``phrases`` (``phrase_id``, ``text``) occur in an index.

    With ``window``, every run of so many words of a phrase is looked for by itself; a phrase of fewer words is
    looked for whole. With ``within``, a phrase occurs where all its words lie among so many
    consecutive words of a document, in any order. Returns ``segment``, ``place`` (see
    :func:`indexed_documents`), ``phrase_id``, ``first`` and ``last``: each stretch of words in a
    document that occurrences of the phrase cover. Phrases are searched for in blocks of a
    limited size. A phrase without words occurs nowhere.
    """
    spark = index.sparkSession
    size = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("phrase_id", "text"), F.lit(blocks)) == block)
        rows = part.select("phrase_id", "text").toArrow()
        listed = [(i, terms(text.encode())) for i, text in enumerate(rows["text"].to_pylist()) if text]
        # From an Arrow table, as from a list Spark would start more Python processes in every executor.
        names = spark.createDataFrame(pa.table({"phrase": pa.array(range(len(rows)), pa.int32()), "phrase_id": rows["phrase_id"]}))
        sent = spark.sparkContext.broadcast(listed)
        matches = _search_block(index, listed, sent, window, within).join(F.broadcast(names), "phrase").drop("phrase")
        if blocks > 1:
            # Only one block's phrases are held at a time.
            matches = written(matches, "matches")
            sent.destroy()
        found = matches if found is None else found.unionByName(matches)
    return found


def _search_block(
    index: DataFrame, phrases: list, sent: Broadcast, window: int | None, within: int | None
) -> DataFrame:
    spark = index.sparkSession
    wanted = np.unique(np.concatenate([np.array([], np.int64), *(words for _, words in phrases)]))
    wanted = spark.createDataFrame(pa.table({"term": wanted}))
    lists = index.join(F.broadcast(wanted), "term", "left_semi").unionByName(index.where("term is null"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        postings = Postings(rows)
        found = []
        for numbers, windows in _windows(sent.value, window):
            for row, starts in postings.find(windows, within):
                ends = starts + (within or windows.shape[1])
                found.append(np.stack([np.full(len(starts), numbers[row]), starts, ends]))
        if not found:
            return pd.DataFrame(columns=["segment", "place", "phrase", "first", "last"])
        phrase, first, last = _stretches(*np.concatenate(found, 1), postings.starts)
        place = np.searchsorted(postings.starts, first, "right") - 1
        begin = postings.starts[place]
        last = np.minimum(last, postings.starts[place + 1] - 1)
        return pd.DataFrame(
            {"segment": rows.segment.iloc[0], "place": place, "phrase": phrase, "first": first - begin, "last": last - begin - 1}
        )

    # pandas would turn a column with nulls into floats and lose the last bits of the terms.
    lists = lists.select(
        "segment", F.coalesce("term", F.lit(0)).alias("term"), F.col("term").isNull().alias("documents"), "gaps"
    )
    return lists.groupBy("segment").applyInPandas(run, MATCH_SCHEMA)


def _stretches(phrase: np.ndarray, first: np.ndarray, last: np.ndarray, starts: np.ndarray) -> tuple:
    """Join occurrences of a phrase that overlap or touch within a document."""
    order = np.lexsort((first, phrase))
    phrase, first, last = phrase[order], first[order], last[order]
    # Occurrences of a phrase have one length or come from one run of windows, so ends rise with starts.
    last = np.maximum.accumulate(last + phrase * (starts[-1] + 1)) - phrase * (starts[-1] + 1)
    place = np.searchsorted(starts, first, "right")
    new = np.append(True, (phrase[1:] != phrase[:-1]) | (place[1:] != place[:-1]) | (first[1:] > last[:-1]))
    return phrase[new], first[new], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]
