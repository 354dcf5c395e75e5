"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over character n-grams
learns which languages have it set. A text gets the language whose codeword has
the smallest total logistic loss against the classifiers' outputs, so single classifiers may err.
When another codeword is nearly as close, the text is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.steps import broadcast_if_small, measured
from shelfspark.sources.tables import table_path

UNDETERMINED = "und"
FEATURES = 4096
# Documents that the classifiers are fitted on, shared evenly by the languages.
SAMPLE_ROWS = 3000
# Bits of a codeword if the languages are too many to use every way of parting them.
CODE_BITS = 31
ROUNDS = 300
# A text is ambiguous if the best language is less likely than this.
SURE = 0.6
# A text fits no language if its nearest codeword has more than this share of the loss that
# classifiers without any opinion would have.
UNFIT = 0.6
# Characters of the passages by which a text that fits no language as a whole is judged again. A text
# with fewer letters than SHORT says too little to be refused.
PASSAGE = 200
SHORT = 20
# Characters turned into n-grams at a time.
PIECE = 1 << 20
_ROWS = 256

_LETTERS: list[np.ndarray] = []


@dataclass(frozen=True)
class LanguageModel:
    """``languages``, their codewords (-1 or 1) and one linear classifier per bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _letters() -> np.ndarray:
    """Which code points are letters; worked out once in every process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed 1-, 2- and 3-grams, or None without any letter.

    Case does not count, and every run of other characters than letters is one space.
    """
    counts = np.zeros(FEATURES)
    for at in range(0, len(text or ""), PIECE):
        codes = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(32))
        codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        if len(codes) < 3:
            continue
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
        for grams in (one, two, three):
            counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else None


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language.

    Up to six languages get every way of parting them in two as a bit. For more, the bits
    are the most spread out of many random choices.
    """
    if not languages:
        return np.zeros((0, 0), int)
    if languages <= 6:
        splits = [{0, *rest} for n in range(languages - 1) for rest in combinations(range(1, languages), n)]
        return np.array([[1 if row in split else -1 for split in splits] for row in range(languages)]).reshape(languages, -1)
    rng = np.random.default_rng(11)
    bits = max(CODE_BITS, 4 * languages.bit_length())
    tries = (rng.integers(0, 2, (languages, bits)) * 2 - 1 for _ in range(200))
    # A large inner product means two close codewords; every bit must also part some languages.
    return min(tries, key=lambda c: ((np.abs(c.sum(0)) == languages).any(), np.max(c @ c.T - bits * np.eye(languages))))


def fit(labels: list[str], profiles: np.ndarray) -> LanguageModel:
    """Fit the classifiers by accelerated gradient descent on the logistic loss."""
    languages = tuple(sorted(set(labels)))
    codes = codewords(len(languages))
    wanted = codes[[languages.index(label) for label in labels]].astype(np.float32)
    mean = profiles.mean(0) if len(profiles) else np.zeros(FEATURES, np.float32)
    x = np.hstack([profiles - mean, np.full((len(profiles), 1), 0.1, np.float32)])
    direction = np.ones(FEATURES + 1, np.float32)
    for _ in range(20):
        direction = x.T @ (x @ direction)
        direction /= max(np.linalg.norm(direction), 1e-12)
    step = 4 / max(np.linalg.norm(x @ direction) ** 2, 1e-9)
    weights = ahead = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
    for i in range(ROUNDS if codes.shape[1] else 0):
        slope = -wanted / (1 + np.exp(np.clip(wanted * (x @ ahead), -30, 30)))
        new = ahead - step * (x.T @ slope + 1e-4 * len(x) * 0.01 * ahead)
        weights, ahead = new, new + i / (i + 3) * (new - weights)
    return LanguageModel(languages, codes, weights[:-1], 0.1 * weights[-1] - mean @ weights[:-1])


def decode(model: LanguageModel, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest codeword for each profile, how likely it is against the others, and whether it fits."""
    margins = (profiles @ model.weights + model.offset)[:, None, :] * model.codes
    loss = np.logaddexp(0, -margins).sum(2)
    least = loss.min(1, keepdims=True)
    return loss.argmin(1), 1 / np.exp(least - loss).sum(1), least[:, 0] <= UNFIT * np.log(2) * model.codes.shape[1]


def _fits_in_part(model: LanguageModel, text: str) -> bool:
    """Whether a text is too short to be refused, or half of its passages are in some language each."""
    if len(text) < PIECE and sum(map(str.isalpha, text)) < SHORT:
        return True
    passages = (ngram_profile(text[at : at + PASSAGE]) for at in range(0, len(text), PASSAGE))
    fits = [decode(model, profile[None])[2][0] for profile in passages if profile is not None]
    return 2 * sum(fits) >= len(fits)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang.as_py(), ngram_profile(text.as_py())) for lang, text in zip(*batch.columns)]
        rows = [(lang, profile.tobytes()) for lang, profile in rows if profile is not None]
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "profile": profile} for lang, profile in rows],
            pa.schema([("lang", pa.string()), ("profile", pa.binary())]),
        )


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn the languages of ``docs`` (``doc_id``, ``lang``, ``text``).

    At most ``sample_rows`` documents are used, picked by a hash of their id, as many of
    each language. Rows with a null language or no letters in the text are passed over.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts, seen = measured(labelled.groupBy("lang").count(), "languages")
    quota = max(sample_rows // max(seen["rows"], 1), 1)
    # Hashes are uniform, so this range holds about four times the quota; only that much is sorted.
    near = counts.select("lang", (F.lit(4.0 * quota) / F.col("count")).alias("part"))
    key = F.xxhash64("doc_id")
    close = labelled.join(broadcast_if_small(near, seen["rows"]), "lang").where(key / F.lit(2.0**64) + 0.5 <= F.col("part"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(key, "doc_id", F.xxhash64("text")))
    sample = close.withColumn("place", place).where(F.col("place") <= quota)
    rows = sample.select("lang", "text").mapInArrow(_profiles, "lang string, profile binary").collect()
    rows = sorted((row.lang, bytes(row.profile)) for row in rows)
    profiles = np.frombuffer(b"".join(row[1] for row in rows), np.float32).reshape(-1, FEATURES)
    return fit([row[0] for row in rows], profiles)


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of a text as a struct of ``lang``, ``score`` (0 to 1), ``ambiguous`` and ``fits``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language. ``fits`` is false for them and for texts that resemble none of the languages,
    as a whole and in passages, such as encoded data; these still get the nearest language.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean, fits boolean")
    def run(texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        fits = np.zeros(len(texts), bool)
        for at in range(0, len(texts), _ROWS):
            # Only these texts are Python strings at the same time.
            part = texts.slice(at, _ROWS).to_pylist()
            profiles = [ngram_profile(text) for text in part]
            known = [i for i, profile in enumerate(profiles) if profile is not None]
            if known and model.languages:
                best, likely, near = decode(model, np.stack([profiles[i] for i in known]))
                langs[at + np.array(known)] = np.array(model.languages, object)[best]
                scores[at + np.array(known)] = likely
                fits[at + np.array(known)] = near
                for i in np.array(known)[~near]:
                    fits[at + i] = _fits_in_part(model, part[i])
        columns = [pa.array(langs, pa.string()), pa.array(scores), pa.array(scores < SURE), pa.array(fits)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "ambiguous", "fits"])

    return run(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which no model is trained on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train on three quarters of ``docs`` and identify the language of all of them.

    Uses ``doc_id``, ``lang`` and ``text`` and ignores other columns. Returns per row ``doc_id``,
    ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``. Rows without a doc_id are not trained on.
    """
    docs = docs.select("doc_id", "lang", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return predict_languages(spark.read.parquet(table_path(folder, "documents")))
