"""Tokens, importance resampling and vector codes against plain versions, on made-up rows with odd ones among them."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfspark.llm import byte_pairs, importance, vector_codes


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=table, special_tokens={})


def test_tokens_match_the_library(spark, ranks, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdehinorst'  \n09é", k=rng.randint(1, 300))) for _ in range(300)]
    # A piece far longer than any matrix, text without letters, and letters of many bytes.
    texts += ["".join(rng.choices("aeinrst", k=20_000)), "a" * 999, " \n\t " * 50, "<|endoftext|>", "東京は日本の首都です" * 40, "🙂‍↔️\x1c\x85", "word " * 5000, "", None]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in byte_pairs.token_digests(docs, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want = (len(ids), digest(" ".join(map(str, ids))), digest(text or ""))
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == want, text
    assert byte_pairs.token_digests(docs.limit(0), ranks).count() == 0


def test_long_texts_are_cut_between_pieces(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_SLICE", 7)
    text = "It's  a   long\n\n text, with 12 numbers  and   spaces   " * 20
    assert byte_pairs.Tokenizer(ranks).encode([text, ""])[0].tolist() == library.encode_ordinary(text)


def plain_draw(docs, target, percent):
    """Every step of the draw on Python lists."""

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    bucket = lambda run: crc32(run.encode()) % 10_000
    s = Counter(bucket(run) for _, text in docs for run in runs(text)[1])
    t = Counter(bucket(run) for text in target for run in runs(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(gain(bucket(run)) for run in found)
        h = int(digest(f"42:{doc_id}")[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_draw_matches_a_plain_one(spark, percent, monkeypatch):
    # So small an error leaves the first bracket wrong at times, and it has to be widened.
    monkeypatch.setattr(importance, "SKETCH_ERROR", 1e-5)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcDEé1", k=rng.randint(1, 6))) for _ in range(200)] + ["x" * 700]
    docs = [(i, " ,".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(i + 1000, docs[5][1]) for i in range(100)] + [(5000, None), (5001, ""), (5002, "a-b"), (5003, " ".join(words * 20))]
    target = [" ".join(rng.choices(words[:40], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, weight int, _row int")
    found = importance.resample(frame, spark.createDataFrame([(text,) for text in target], "text string"), percent)
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()) == plain_draw(docs, target, percent)


def test_draw_of_odd_rows(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(None, text)] * 30 + [(7, text)] * 30, "doc_id long, text string")
    drawn = importance.resample(docs, docs.limit(0), 50).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 31))
    assert importance.resample(docs.limit(0), docs).count() == 0


def plain_codes(rows):
    """Lloyd's rounds on whole numbers, one vector after another."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 4
    part = lambda v, i: v[i * size : i * size + size]
    books = [[part(v, i) for _, v in kept[:256]] for i in range(4)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for i, book in enumerate(books):
            members = sorted((near(part(v, i), book)[1], part(v, i)) for _, v in kept)
            for k, group in groupby(members, lambda member: member[0]):
                columns = list(zip(*(x for _, x in group)))
                book[k] = [sum(column) // len(column) for column in columns]
    found = {i: [near(part(v, p), books[p]) for p in range(4)] for i, v in kept}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, digest(
        ",".join(str(x) for book in books for entry in book for x in entry)
    )


def test_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNED", 60)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    rows = [(i * 2, (centres[i % 12] + rng.normal(size=8) / 5).astype(np.float32).tolist(), i % 5 or None) for i in range(500)]
    # A third of all vectors are equal, and some take no part.
    rows += [(10_000 + i, rows[0][1], 9) for i in range(250)]
    rows += [(1, None, 1), (3, [None] * 8, 1), (5, [math.nan] * 8, 1), (7, [math.inf] + [0.0] * 7, None)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, label int, entry string").repartition(5)
    found = vector_codes.compress_vectors(frame).collect()
    codes, books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == 750
    assert {r.codebooks_sha256 for r in found} == {books}
    labels, sums = {i: label for i, _, label in rows}, Counter()
    for i, (_, error) in codes.items():
        sums[labels[i]] += error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in found)


def test_codes_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [3.0, 2.0], 1), (4, [1.0] * 9, 1), (5, [], 1)]
    frame = spark.createDataFrame(rows, schema)
    # The vectors of two and of no components are filled up to four.
    assert {(r.vec_id, r.error) for r in vector_codes.compress_vectors(frame).collect()} == {(1, 0), (None, 0), (5, 0)}
    assert vector_codes.compress_vectors(frame.limit(0)).count() == 0
    large = spark.createDataFrame([(i, [1e30 * (-1) ** i] * 4, 1) for i in range(3)], schema)
    assert [r.error for r in vector_codes.compress_vectors(large).collect()] == [0, 0, 0]
