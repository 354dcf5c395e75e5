"""Byte-level BPE: texts to token ids and back, by a given file of ranks.

A text is split into pieces by a pattern, and every piece is encoded on its own. A piece that is a token is done. The
others are laid out as rows of padded matrices, one matrix for each range of lengths. In every round each row merges
its leftmost pair of lowest rank, which a hash table of all pairs gives, and closes the gap. Rows without a pair left
are done. Pieces repeat a lot, so a worker remembers the ones it has seen.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.tables import table_path

# The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"

# Each matrix holds pieces of the same number of bytes, rounded up to eights. Longer pieces than this are merged one by one.
LONGEST = 256
_MATRIX_CELLS = 1 << 20
# Characters of a text that are split at a time, and pieces that a worker remembers.
_SLICE = 1 << 20
_REMEMBERED = 1 << 19

_NONE = np.int32(2**31 - 1)
_EMPTY = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BREAK = regex.compile(r"(?<=\S)\s")


class PairTable:
    """A hash table from two neighbouring tokens to the rank of the token that they form."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys = np.array([key for key, _ in pairs], np.uint64)
        merged = np.array([rank for _, rank in pairs], np.int32)
        self.bits = np.uint64(64 - max(4 * len(pairs), 16).bit_length())
        size = 1 << (64 - int(self.bits))
        self.keys, self.merged = np.full(size, _EMPTY), np.full(size, _NONE)
        self.probes = 0
        while len(keys):
            # The first key that asks for a free slot gets it, the others try the next slot.
            slots = self._slots(keys, self.probes)
            free = np.flatnonzero(self.merged[slots] == _NONE)
            taken = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[taken]], self.merged[slots[taken]] = keys[taken], merged[taken]
            keys, merged = np.delete(keys, taken), np.delete(merged, taken)
            self.probes += 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (((keys * _MIX) >> self.bits).astype(np.int64) + probe) & (len(self.keys) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair merges to, or the largest integer if it doesn't. Padding is -1."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(2**32 - 1)).ravel()
        slots = self._slots(keys, 0)
        held = self.keys[slots]
        found = np.where(held == keys, self.merged[slots], _NONE)
        probe, open_keys = 1, np.flatnonzero((held != keys) & (held != _EMPTY))
        while len(open_keys) and probe < self.probes:
            slots = self._slots(keys[open_keys], probe)
            held = self.keys[slots]
            hit = held == keys[open_keys]
            found[open_keys[hit]] = self.merged[slots[hit]]
            probe, open_keys = probe + 1, open_keys[~hit & (held != _EMPTY)]
        return found.reshape(left.shape)


class Tokenizer:
    """Encodes and decodes by ranks: lines of a token in base64, a space and its rank."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.pairs = PairTable(self.ids)
        self.pattern = regex.compile(PATTERN)
        self.single = np.array([self.ids[bytes([byte])] for byte in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        ids: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for number, text in enumerate(texts):
            for part in _slices(text):
                held.append((number, self.pattern.findall(part)))
                size += len(part)
                if size >= _SLICE:
                    self._encode_pieces(held, ids)
                    held, size = [], 0
        self._encode_pieces(held, ids)
        return [np.frombuffer(b"".join(parts), np.int32) for parts in ids]

    def _encode_pieces(self, held: list[tuple[int, list[str]]], ids: list[list[bytes]]) -> None:
        """Add the ids of the pieces of some texts, learning all new pieces at once."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        self._learn(list(set().union(*(pieces for _, pieces in held)).difference(self.known)))
        for number, pieces in held:
            ids[number].append(b"".join(map(self.known.__getitem__, pieces)))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Their ids are kept as bytes, which join fast."""
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if (token := self.ids.get(data)) is not None:
                self.known[piece] = token.to_bytes(4, "little")
            else:
                rows.setdefault((len(data) - 1) >> 3, []).append((piece, data))
        for eights, found in rows.items():
            if 8 * eights >= LONGEST:
                self.known.update((piece, self.merge_long(data).tobytes()) for piece, data in found)
                continue
            step = _MATRIX_CELLS // (8 * eights + 8)
            for at in range(0, len(found), step):
                names, part = zip(*found[at : at + step])
                tokens, lengths = self.merge_rows(part, 8 * eights + 8)
                ids, ends = tokens.tobytes(), (4 * np.cumsum(lengths)).tolist()
                self.known.update(zip(names, map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def merge_rows(self, pieces: tuple[bytes, ...], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes, all at once. Returns all ids in a row, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(width)
        filled = columns < lengths[:, None]
        tokens = np.full(filled.shape, np.int32(-1))
        tokens[filled] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        # The last column has no right neighbour, so its rank stays the largest integer.
        ranks = np.full(filled.shape, _NONE)
        ranks[:, :-1] = self.pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        rows, done, done_lengths = np.arange(len(pieces)), np.empty_like(tokens), np.zeros_like(lengths)
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            over = lowest == _NONE
            done[rows[over]], done_lengths[rows[over]] = tokens[over], lengths[over]
            live = np.flatnonzero(~over)
            rows, lengths, at, lowest, every = rows[live], lengths[live] - 1, at[live], lowest[live], np.arange(len(live))
            # Every cell after the merged pair moves one to the left.
            source = live[:, None] * width + np.minimum(columns + (columns > at[:, None]), width - 1)
            tokens, ranks = tokens.ravel()[source], ranks.ravel()[source]
            tokens[every, at] = lowest
            tokens[every, lengths] = -1
            ranks[every, lengths] = _NONE
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.pairs.ranks(tokens[inner, at[inner] - 1], lowest[inner])
            ranks[every, at] = _NONE
            inner = np.flatnonzero(at + 1 < lengths)
            ranks[inner, at[inner]] = self.pairs.ranks(lowest[inner], tokens[inner, at[inner] + 1])
        return done[columns < done_lengths[:, None]], done_lengths

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long piece. Each round merges all places of the pair of lowest rank, from left to right."""
        tokens = self.single[np.frombuffer(piece, np.uint8)]
        ranks = np.append(self.pairs.ranks(tokens[:-1], tokens[1:]), _NONE)
        while (lowest := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == lowest)
            # Of pairs that overlap, every other one is merged, beginning with the first.
            first = np.append(True, np.diff(at) > 1)
            starts = np.maximum.accumulate(np.where(first, at, 0))
            new_tokens, new_ranks, places = self._merged(tokens, ranks, at[(at - starts) % 2 == 0], lowest)
            if min(new_ranks[places].min(), new_ranks[np.maximum(places - 1, 0)].min()) < lowest:
                # A new pair goes before the rest of the old ones.
                new_tokens, new_ranks, _ = self._merged(tokens, ranks, at[:1], lowest)
            tokens, ranks = new_tokens, new_ranks
        return tokens

    def _merged(self, tokens: np.ndarray, ranks: np.ndarray, at: np.ndarray, lowest: np.int32) -> tuple:
        """Tokens and ranks after merges at ``at``, and where the new tokens are."""
        kept = np.ones(len(tokens), bool)
        kept[at + 1] = False
        tokens, ranks = np.where(np.isin(np.arange(len(tokens)), at), lowest, tokens)[kept], ranks[kept]
        places = at - np.arange(len(at))
        for left in (places, places[places > 0] - 1):
            inside = left[left + 1 < len(tokens)]
            ranks[left] = _NONE
            ranks[inside] = self.pairs.ranks(tokens[inside], tokens[inside + 1])
        return tokens, ranks, places

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _slices(text: str) -> Iterator[str]:
    """Cut a long text before white space that follows other characters, where pieces always end."""
    at = 0
    while len(text) - at > _SLICE and (found := _BREAK.search(text, at + _SLICE)):
        yield text[at : found.start()]
        at = found.start()
    yield text[at:]


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> Tokenizer:
    """One tokenizer for each rank file in a Python worker."""
    return Tokenizer(ranks)


def encoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and the token ids (``ids``, an array of INT) of every row; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _tokenizer(ranks).encode([text or "" for text in batch.column(1).to_pylist()])
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.array(np.concatenate([np.array([], np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes (BINARY) of an array of token ids."""

    @F.arrow_udf("binary")
    def run(rows: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(ranks)
        return pa.array([tokenizer.decode(np.array(ids.values)) if ids.is_valid else None for ids in rows], pa.binary())

    return run(ids)


def read_ranks(path: str) -> bytes:
    """The content of a rank file that the driver can open. It is sent to the workers, which may not have it."""
    with open(path, "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode the ``text`` of every row, decode the ids, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by a space) and ``decoded_sha256``
    (of the decoded bytes). A null or empty text has no tokens. Repeated rows each count; other columns are ignored.
    """
    return encoded(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token digests of every document. The ranks default to those in the folder TOKENIZER_DIR."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return token_digests(spark.read.parquet(table_path(folder, "documents")), ranks)
