"""Finding licence statements in documents with a trained paragraph classifier.

Logistic regressions over hashed words and word pairs, one per licence family, judge every passage of a paragraph that
could speak of a licence. They learn from the templates below, varied at random, and from paragraphs of the corpus. A family that
they find counts only if the passage also holds most of one of its templates. A passage that states a licence, but none of these,
is reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfspark.sources.tables import table_path

# Ways in which works usually name their licence, by family.
TEMPLATES = {
    "Apache-2.0": ["licensed under the apache license version 2.0", "apache license version 2.0 january 2004"],
    "MIT": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "GPL": ["licensed under the gnu general public license version 3", "under the terms of the gnu general public license as published by the free software foundation"],
    "LGPL": ["licensed under the gnu lesser general public license version 3"],
    "AGPL": ["licensed under the gnu affero general public license version 3"],
    "BSD": ["released under the bsd 3 clause license", "redistribution and use in source and binary forms with or without modification are permitted"],
    "MPL-2.0": ["subject to the terms of the mozilla public license version 2.0"],
    "CC-BY": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "CC-BY-SA": ["licensed under cc by sa 4.0", "licensed under a creative commons attribution sharealike 4.0 international license"],
    "CC-BY-NC": ["licensed under cc by nc 4.0", "licensed under a creative commons attribution noncommercial 4.0 international license"],
    "CC0": ["released under cc0 1.0 universal public domain dedication"],
}
# Short names, which also stand alone or in a list of licences.
SHORT_NAMES = {
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0"],
    "MIT": ["mit license", "mit licensed"],
    "GPL": ["gnu general public license", "gnu gpl", "gplv2", "gplv3", "gpl 2.0", "gpl 3.0", "gpl v2", "gpl v3", "gpl version 3", "gpl license"],
    "LGPL": ["gnu lesser general public license", "gnu lgpl", "lgplv2", "lgplv3", "lgpl 2.1", "lgpl 3.0", "lgpl v3"],
    "AGPL": ["gnu affero general public license", "gnu agpl", "agplv3", "agpl 3.0", "agpl v3"],
    "BSD": ["bsd 3 clause", "bsd 2 clause", "3 clause bsd", "2 clause bsd", "bsd license"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mpl 2.0"],
    "CC-BY": ["creative commons attribution 4.0", "creative commons attribution license", "cc by 4.0", "cc by 3.0"],
    "CC-BY-SA": ["creative commons attribution sharealike", "creative commons attribution share alike", "cc by sa"],
    "CC-BY-NC": ["creative commons attribution noncommercial", "creative commons attribution non commercial", "cc by nc"],
    "CC0": ["cc0 1.0", "cc0"],
}
TEMPLATES = {family: texts + SHORT_NAMES[family] for family, texts in TEMPLATES.items()}
# Names that mean a licence only after one of the leads, in a list or alone.
BARE_NAMES = {"apache 2.0", "mpl 2.0"}
LEADS = ["licensed under", "released under", "available under", "distributed under the", "license", "dual licensed under"]
# Names of no family, to learn what any licence statement looks like.
OTHER_NAMES = "acme falcon northwind zebra harbour vendor proprietary community research custom isc zlib".split()
OTHER_FORMS = [
    "licensed under the {} license",
    "released under the {} public license version 1",
    "licensed under {} terms 2.0",
    "the {} license applies to this code",
    "distributed under the terms of the {} license",
    "this software is covered by the {} license agreement",
    "or the {} license",
    "and under the {} license",
]
# What else is called a license.
EVERYDAY = [
    "driver s license", "license plate", "license plates", "fishing license", "marriage license", "business license", "poetic license", "will license", "license a",
    "licensed electrician", "licensed driver", "license fee", "license to drive", "license to practise", "lost the license",
    "see the license file", "in compliance with the license", "copy of the license", "under the license", "license for details", "license text",
    "license expired", "renew a license", "hunting license", "license number", "his license was revoked",
]
UNKNOWN = "unknown"
# Every template and form has one of these, so a text without them needs no classifier.
MARKS = r"(?i)licen[sc]e|permission\s+is\s+hereby|redistribution\s+and\s+use|apache|cc0|creative\s+commons|\bcc[\s-]by\b|gpl|\bgnu\b|\bbsd\b|mozilla|\bmpl\b"
# How the words begin that these marks consist of.
MARK_WORDS = ("licens", "permission", "redistribution", "apache", "cc", "creative", "gpl", "lgpl", "agpl", "gnu", "bsd", "mozilla", "mpl")

FEATURES = 1 << 14
VARIANTS = 60
# Corpus paragraphs that teach what no licence looks like.
SAMPLE_ROWS = 2000
# Share of a template's word pairs that a paragraph must hold.
CONFIRMED = 0.7
# Words of a passage before its first and after its last mark, and between the first and last mark at most.
BEFORE, AFTER, LONGEST = 8, 16, 64
# Share of held-out passages above a family's least probability that must be of the family.
PRECISION = 0.99

# A word that stands for all those that no template or form has.
OTHER = "*"

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
# A single mark before a space and a letter. Marks strewn into a statement don't end it.
_SENTENCE_END = re.compile(r"(?<![.!?])[.!?](?=\s+[^\W\d_])")


def words(text: str) -> list[str]:
    return ["license" if word == "licence" else word for word in _WORD.findall(text.lower())]


KNOWN_WORDS = {
    word
    for text in [*(text for texts in TEMPLATES.values() for text in texts), *LEADS, *OTHER_FORMS, *EVERYDAY]
    for word in words(text)
}


def passages(text: str) -> Iterator[list[str]]:
    """The passages of a text that could speak of a licence.

    They may run over line breaks, but not over blank lines or the end of a sentence.
    """
    for paragraph in re.split(r"\n\s*\n", text):
        for sentence in _SENTENCE_END.split(paragraph):
            tokens = words(sentence)
            first = last = None
            for at, token in enumerate(tokens):
                if token.startswith(MARK_WORDS):
                    if first is not None and (at - last > AFTER or at - first > LONGEST):
                        yield tokens[max(first - BEFORE, 0) : last + AFTER + 1]
                        first = None
                    first, last = at if first is None else first, at
            if first is not None:
                yield tokens[max(first - BEFORE, 0) : last + AFTER + 1]


def pairs(tokens: list[str]) -> set[tuple[str, str]]:
    return set(zip(tokens, tokens[1:]))


def features(tokens: list[str]) -> np.ndarray:
    """Distinct feature numbers of the words and word pairs, the passage's ends included."""
    tokens = [token if token in KNOWN_WORDS else OTHER for token in tokens]
    grams = {*tokens, *map(" ".join, zip(["<", *tokens], [*tokens, ">"]))}
    return np.unique(np.fromiter((xxh3_64_intdigest(gram) % FEATURES for gram in grams), np.int64, len(grams)))


@dataclass(frozen=True)
class LicenceModel:
    """Families, a weight per feature and family, and the least probability of each family."""

    families: tuple[str, ...]
    weights: np.ndarray
    least: np.ndarray

    def predict(self, tokens: list[str]) -> set[str]:
        """The families that a passage speaks of."""
        return {self.families[i] for i in np.flatnonzero(_likely(self.weights, features(tokens)) >= self.least)}


def _likely(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[found].sum(0) / np.sqrt(len(found))))


def examples(paragraphs: list[str], rng: np.random.Generator) -> list[tuple[set[str], list[str]]]:
    """Passages to learn from, with the families they speak of."""
    filler = [word for text in paragraphs for word in words(text)[:LONGEST]] or ["text"]

    def within(text: str, most: int = 24) -> list[str]:
        around = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, most + 1))]
        cut = rng.integers(0, len(around) + 1)
        return around[:cut] + words(text) + around[cut:]

    def stated(text: str) -> str:
        return f"{rng.choice(LEADS)} {text}" if text in BARE_NAMES or rng.random() < 0.3 else text

    made = []
    named = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    for family, text in named:
        for _ in range(VARIANTS):
            tokens = within(stated(text))
            if len(words(text)) > 4 and rng.random() < 0.3:
                tokens.pop(rng.integers(len(tokens)))
            made.append(({family}, tokens))
            other, more = named[rng.integers(len(named))]
            made.append(({family, other}, within(f"{stated(text)} {rng.choice(['or', 'and'])} the {more}", 4)))
        made += [({family}, words(text))] * (VARIANTS // 4)
        if text in BARE_NAMES:
            for before in ("", "the", "see the", "our", "with the", "an"):
                for i in rng.integers(0, len(filler), VARIANTS):
                    made.append((set(), [*filler[i : i + i % 4], *words(before), *words(text), *filler[i : i + 1 + i % 9]]))
    for form in OTHER_FORMS:
        for name in [*OTHER_NAMES, *rng.choice(filler, 3 * len(OTHER_NAMES))]:
            made += [({UNKNOWN}, within(form.format(name))) for _ in range(3)]
    made += [(set(), within(text)) for text in EVERYDAY for _ in range(VARIANTS)]
    made += [(set(), [word, *within("")]) for word in ("license", "permission", "apache", "creative", "mozilla", "gnu") for _ in range(VARIANTS // 4)]
    made += [(set(), words(text)[:LONGEST]) for text in paragraphs]
    return [(families, tokens) for families, tokens in made if tokens]


def train(paragraphs: list[str], seed: int = 3) -> LicenceModel:
    """Fit on varied templates and on ``paragraphs`` without a licence.

    A quarter of the examples is held out. They set the least probability of each family, so that nearly all passages
    above it are of that family.
    """
    rng = np.random.default_rng(seed)
    families = (*TEMPLATES, UNKNOWN)
    made = examples(paragraphs, rng)
    made = [(np.array([family in of for family in families]), features(tokens)) for of, tokens in (made[i] for i in rng.permutation(len(made)))]
    held, fitted = made[: len(made) // 4], made[len(made) // 4 :]
    weights, squares = np.zeros((FEATURES, len(families)), np.float32), np.full((FEATURES, len(families)), 1e-3, np.float32)
    for _ in range(6):
        for of, found in fitted:
            slope = (_likely(weights, found) - of) / np.sqrt(len(found))
            squares[found] += slope**2
            weights[found] -= slope / np.sqrt(squares[found])
    scores, truth = np.array([_likely(weights, found) for _, found in held]), np.array([of for of, _ in held])
    least = np.full(len(families), 0.5)
    for i in range(len(families)):
        order = np.argsort(-scores[:, i])
        right = np.cumsum(truth[order, i]) / np.arange(1, len(order) + 1)
        sure = np.flatnonzero(right >= PRECISION)
        least[i] = max(scores[order[sure[-1]], i], 0.5) if len(sure) else 1.0
    return LicenceModel(families, weights, least)


def _grams(tokens: list[str]) -> set[tuple[str, ...]]:
    """The word pairs of a template, or its only word."""
    return pairs(tokens) or {tuple(tokens)}


PATTERNS = [(family, len(words(text)), _grams(words(text))) for family, texts in TEMPLATES.items() for text in texts]


def _held(tokens: list[str]) -> list[tuple[int, int, int, str]]:
    """Stretches of a passage that hold most of a template: word pairs held, start, end and family."""
    places: dict[tuple[str, ...], list[int]] = {}
    for at, token in enumerate(tokens):
        places.setdefault((token,), []).append(at)
        places.setdefault((token, *tokens[at + 1 : at + 2]), []).append(at)
    found = []
    for family, length, grams in PATTERNS:
        needed = CONFIRMED * len(grams)
        if sum(gram in places for gram in grams) < needed:
            continue
        hits = sorted((at, gram) for gram in grams for at in set(places.get(gram, ())))
        for i, (start, _) in enumerate(hits):
            near = [hit for hit in hits[i : i + 2 * length] if hit[0] <= start + length]
            held = len({gram for _, gram in near})
            if held >= needed:
                found.append((held, start, near[-1][0] + min(length, 2), family))
    return found


def confirmed(tokens: list[str], families: set[str]) -> list[tuple[int, int, str]]:
    """Statements of predicted families that a template confirms: start, end and family.

    Of those that overlap, the fullest counts. If that is of a family not predicted, the others don't count either.
    """
    taken: list[tuple[int, int, str]] = []
    for _, start, end, family in sorted(_held(tokens), key=lambda c: (-c[0], c[2] - c[1], c[1])):
        if all(end <= a or start >= b for a, b, _ in taken):
            taken.append((start, end, family))
    return [statement for statement in taken if statement[2] in families]


def statements(text: str | None, model: LicenceModel) -> list[str]:
    """The licences stated in a text, sorted, each once."""
    found = set()
    for tokens in passages(text or ""):
        families = model.predict(tokens)
        if not families:
            continue
        known = confirmed(tokens, families)
        found.update(family for _, _, family in known)
        if known:
            # What else the passage states shows without the words of the known statements.
            covered = {at for start, end, _ in known for at in range(start - 3, end)}
            rest = [token for at, token in enumerate(tokens) if at not in covered]
            families = model.predict(rest) if any(token.startswith("licens") for token in rest) else set()
        if UNKNOWN in families:
            found.add(UNKNOWN)
    return sorted(found)


def scan_licences(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Find the licences that documents state.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. At most ``sample_rows`` documents, picked by a hash of
    their id, give a paragraph each to learn from. Returns per row ``doc_id``, ``licences`` (sorted; empty for
    a null text and for one that states none) and ``licensed``.
    """
    docs = docs.select("doc_id", "text")
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.join(F.broadcast(ids), "doc_id", "left_semi").where(~F.col("text").rlike(MARKS))
    # One paragraph of each text, and of a very long one no more than a window can hold.
    rows = sample.select("doc_id", F.substring(F.substring_index("text", "\n", 1), 1, 2000).alias("text")).collect()
    model = train([row.text for row in sorted(rows)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statements(text.as_py(), model) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["doc_id", "licences"])

    marked = F.when(F.col("text").rlike(MARKS), F.col("text")).alias("text")
    found = docs.select(F.col("doc_id").cast("long"), marked).mapInArrow(run, "doc_id long, licences array<string>")
    return found.withColumn("licensed", F.size("licences") > 0)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licences(spark.read.parquet(table_path(folder, "documents")))
