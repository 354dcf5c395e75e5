"""Operators over documents against brute-force versions, on made-up rows with odd ones among them."""

import random
import tracemalloc
from collections import defaultdict
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import language, licences, near_duplicates, sharding
from shelfspark.llm.decontamination import contamination
from shelfspark.llm.mixing import mix_sources, mixed_documents, target_words
from shelfspark.llm.positional_index import _segment, build_index, indexed_documents, search
from shelfspark.llm.steps import BATCH_CONF, written

# Extra columns have the names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, key string, shard string, component int"


def make_docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 1, "x", "y", 2) for i, text, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = []
    for i in range(40):
        base = text(rng.randint(5, 80))
        rows.append(base)
        for _ in range(i % 4):
            copy = base.split()
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", "  \n\t", "One", "one", "ONE two", "É é   x", text(30_000)]
    return [(i * 3, row, [None, "aa", "bb"][i % 3], [None, "s1", "s2", "s3"][i % 4]) for i, row in enumerate(rows)]


def test_near_duplicates_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(make_docs(spark, rows)).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {doc: new if root == old else root for doc, root in group.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())


def test_near_duplicates_of_odd_rows(spark):
    docs = make_docs(spark, [(None, "a b c", None, None), (2, "a b c", None, None), (2, "a b c", None, None), (1, "A b c", None, None)])
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_contamination_matches_brute_force(spark, rows):
    texts = {i: text for i, text, *_ in rows}
    items = [(1, " ".join(texts[0].split()[2:30])), (2, "one TWO"), (3, None), (4, "..."), (12, texts[30]), (None, "é")]
    items = spark.createDataFrame(items, "item_id long, text string")
    import re

    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    windows = defaultdict(set)
    for item in items.collect():
        words = split(item.text)
        size = min(4, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(item.item_id)
    for r in contamination(make_docs(spark, rows), items, window=4).collect():
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= ids
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(str(i) for i in found if i is not None)), r
        assert r.contaminated == bool(hit)


def test_proximity(spark):
    texts = ["a x b y c", "c b a", "a b", "a x x x x b c", "b c a b"]
    index = build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    phrases = spark.createDataFrame([("p", "a b c")], "phrase_id string, text string")
    found = search(index, phrases, within=5).join(indexed_documents(index), ["segment", "place"])
    assert sorted(r.doc_id for r in found.select("doc_id").distinct().collect()) == [0, 1, 4]
    exact = search(index, spark.createDataFrame([("p", "b")], "phrase_id string, text string"))
    spots = sorted((r.place, r.first, r.last) for r in exact.collect())
    assert spots == [(0, 2, 2), (1, 1, 1), (2, 1, 1), (3, 5, 5), (4, 0, 0), (4, 3, 3)]


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 100, "b": 900, "c": 40, "d": 5, "e": 0}
    weights = dict(zip(sizes, (3, 1, 2, 3, 1)))
    rows = [(name, weights[name], size) for name, size in sizes.items()]
    got = {r.source: r.target for r in target_words(spark.createDataFrame(rows, "source string, weight int, words long")).collect()}
    want, still, rest = {}, set(sizes), 1.5 * sum(sizes.values())
    while still:
        share = {name: rest * weights[name] / sum(weights[n] for n in still) for name in still}
        full = {name for name in still if share[name] >= 2 * sizes[name]}
        want |= {name: 2.0 * sizes[name] for name in full} if full else share
        rest -= sum(2 * sizes[name] for name in full)
        still = still - full if full else set()
    assert got == pytest.approx(want)


def test_mix_takes_each_target(spark, rows):
    docs = make_docs(spark, rows)
    mixed = mix_sources(docs, range_rows=7)
    taken = defaultdict(int)
    for r in mixed.collect():
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source, int(r.target)] += r.taken
    assert len(taken) == 4 and all(total == target for (_, target), total in taken.items())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs.repartition(5), range_rows=7).collect()))
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_stages_keep_different_texts_without_or_with_shared_ids(spark, tmp_path):
    texts = ["red fox runs over the hill at dawn", "a boat lies in the harbour all winter", "she reads the letter twice and smiles", "bread rises slowly in the cold kitchen"]
    leak = "the secret question asks how many stars are seen"
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (3, texts[3]), (None, leak), (7, leak + " tonight")]
    docs = make_docs(spark, [(i, text, None, "s") for i, text in rows])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, once, str(tmp_path))
    want = [(None, texts[0]), (None, texts[1]), (3, texts[3]), (7, texts[2])]
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(want, key=str)
    mixed = mixed_documents(clean, share=2.0)
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == sorted(want * 2, key=str)


def test_pipeline_on_odd_rows(spark, tmp_path):
    english = "the boat of the old man lies in the harbour and the sea is calm this morning "
    german = "der alte Mann und das Boot liegen im Hafen und die See ist heute ruhig und klar "
    spanish = "el barco del viejo pescador está en el puerto y la mañana es muy tranquila sobre las olas "
    rng = random.Random(2)
    mixed = lambda text: " ".join(rng.choices(text.split(), k=30))
    made = [(i, mixed([german, english, spanish][i % 3]), ["de", "en", "es"][i % 3], "s") for i in range(300)]
    made += [(901, None, None, None), (902, "", "en", "s"), (None, made[1][1], None, None), (903, made[0][1] + made[1][1], None, "s")]
    # Columns named like those that the stages add.
    docs = make_docs(spark, made).withColumns({name: F.lit(1) for name in ("_row", "_round", "kept", "first")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, made[3][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    known = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()}
    assert known == {i for i, *_ in made} - {901, 902}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= known - {None, 3} and len({r.doc_id for r in result}) > 100
    empty = tmp_path / "empty"
    docs.limit(0).write.parquet(str(empty / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(empty / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0


def test_texts_in_no_learned_language_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    foreign = " ".join(random.Random(3).choices("привет как дела сегодня хорошая погода и мы идём домой".split(), k=300))
    more = spark.createDataFrame([(-1, foreign, None, None, 1)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), sf001).select("doc_id").collect()}
    assert -1 not in kept and len(kept) >= docs.count() - 1


def test_phrases_in_several_blocks(spark, monkeypatch):
    from shelfspark.llm import positional_index

    index = build_index(spark.createDataFrame([(1, "a b c d"), (2, None), (3, "")], "doc_id long, text string"))
    phrases = spark.createDataFrame([(i, text) for i, text in enumerate(["a b", "c d", "b d", "d"])], "phrase_id long, text string")
    want = sorted(map(str, search(index, phrases).collect()))
    monkeypatch.setattr(positional_index, "BLOCK_BYTES", 3)
    assert sorted(map(str, search(index, phrases).collect())) == want and len(want) == 3
    assert search(index, phrases.limit(0)).count() == 0


def test_shards_fit_and_split_only_where_needed(spark, rows):
    docs = make_docs(spark, rows + [(7, "same text", None, None)] * 50)
    placed = sharding.assign_shards(docs, limit=300).collect()
    assert len(placed) == len(rows) + 50
    shards = defaultdict(list)
    for r in placed:
        assert r.text_bytes == len((r.text or "").encode())
        shards[r.shard].append(r)
    for members in shards.values():
        size = sum(r.text_bytes for r in members)
        assert {r.shard_bytes for r in members} == {size}
        assert size <= 300 or len(members) == 1
    whole = {name for name in shards if "-" not in name}
    for name in whole:
        if len(name) > 1:
            beside = [r for other in shards if other.startswith(name[:-1]) for r in shards[other]]
            assert sum(r.text_bytes for r in beside) > 300
    assert {r.shard for r in sharding.assign_shards(docs).collect()} == {"s"}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "lh", "ou"], "dd": ["ka", "ung", "ou"]}
    rows = []
    for i in range(600):
        lang = rng.choice(list(syllables))
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 60)))
        rows.append((i, text.upper() if i % 9 == 0 else text, lang if i % 7 else None, None))
    truth = {i: lang for i, _, lang, _ in rows if lang}
    rows += [(1000, None, "aa", None), (1001, "12 %% 3", "aa", None), (1002, "", None, None)]
    found = {r.doc_id: r for r in language.predict_languages(make_docs(spark, rows)).collect()}
    held = [i for i in truth if found[i].held_out]
    assert len(held) > 80 and sum(found[i].lang_pred == truth[i] for i in held) >= 0.97 * len(held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    unlabelled = make_docs(spark, [(1, "some text", None, None)])
    assert [r.lang_pred for r in language.predict_languages(unlabelled).collect()] == ["und"]


def test_codewords_tell_languages_apart():
    for n in (2, 3, 6, 7, 40):
        codes = language.codewords(n)
        assert min((a != b).sum() for a, b in combinations(codes, 2)) >= (1 if n < 4 else 4)


def test_licences(spark):
    texts = [
        ("Released under the MIT License.", ["MIT"]),
        ("LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.", ["Apache-2.0"]),
        ("A story.\n" + "word " * 200 + "Licensed under CC BY-NC 4.0. " + "word " * 200, ["CC-BY-NC"]),
        ("Licensed under the Zircon License.", ["unknown"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
        ("Released under the MIT License.\n" + "word " * 100 + "\nLicensed under the Zircon License.", ["MIT", "unknown"]),
        ("This work is licensed under a Creative Commons\nAttribution 4.0 International License", ["CC-BY"]),
        ("Creative Commons Attribution 4.0 International", ["CC-BY"]),
        ("GPLv3", ["GPL"]),
        ("BSD-3-Clause", ["BSD"]),
        ("Licensed under the GNU Lesser General Public License, version 3.", ["LGPL"]),
        ("My driver's license expired last week, so I walked.", []),
        ("He studied at the MIT. License plates were on the wall.", []),
        ("See the apache 2.0 helicopters fly", []),
        ("The ISC License applies to this code.", ["unknown"]),
        ("Licensed under the MIT License or the Zircon License.", ["MIT", "unknown"]),
        ("License: Apache 2.0", ["Apache-2.0"]),
        ("Released under the MIT License " * 20_000, ["MIT"]),
        (None, []),
        ("", []),
    ]
    filler = [(100 + i, f"the cat {i} sat on the mat and looked at rain", None, None) for i in range(50)]
    docs = make_docs(spark, [(i, text, None, None) for i, (text, _) in enumerate(texts)] + filler)
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [want for _, want in texts]
    assert not any(found[100 + i] for i in range(50))
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_licence_classifier_on_passages_it_never_saw():
    rng = random.Random(8)
    filler = "a river runs past old stone houses while people walk their dogs and talk about rain".split()
    text = lambda: " ".join(rng.choices(filler, k=rng.randint(3, 12)))
    model = licences.train([text() for _ in range(200)], seed=1)
    made = licences.examples([text() for _ in range(200)], np.random.default_rng(99))
    right = wrong = missed = 0
    for families, tokens in made:
        found = model.predict(tokens)
        right, wrong, missed = right + len(found & families), wrong + len(found - families), missed + len(families - found)
    assert right >= 0.98 * (right + wrong) and right >= 0.95 * (right + missed)


@pytest.mark.parametrize("step", [near_duplicates._sketches, near_duplicates._sets])
def test_documents_are_hashed_a_few_at_a_time(step):
    texts = [" ".join(f"w{i * j % 977}" for j in range(300)) for i in range(6000)]
    batch = pa.record_batch({"doc_id": pa.array(range(6000)), "text": pa.array(texts)})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in step(2)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 6000
    assert most < 10e6


def test_an_index_segment_is_sorted_in_little_memory():
    rng = np.random.default_rng(6)
    vocabulary = np.unique(rng.integers(-(2**63), 2**63 - 1, 1000))
    tracemalloc.start()
    try:
        parts = [vocabulary, *(rng.choice(vocabulary, 1000) for _ in range(2000))]
        rows = sum(part.num_rows for part in _segment(0, list(range(len(parts))), parts))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1 + len(vocabulary)
    # The terms take 16 MB, twice while they are joined.
    assert most < 40e6


def test_python_gets_long_texts_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    sizes = texts.mapInArrow(measure, "rows long, bytes long")
    found = written(sizes, "batches").agg(F.sum("rows").alias("rows"), F.max("bytes").alias("most")).first()
    assert found.rows == 4000
    assert found.most < 4e6
    assert spark.conf.get(BATCH_CONF, None) is None
    spark.conf.set(BATCH_CONF, "8m")
    try:
        assert written(sizes, "batches").agg(F.max("bytes")).first()[0] > 4e6
        assert spark.conf.get(BATCH_CONF) == "8m"
    finally:
        spark.conf.unset(BATCH_CONF)


def test_languages_are_identified_in_small_batches(spark, sf001, monkeypatch):
    most = spark.sparkContext.accumulator(0)

    def counted(text, model):
        @F.arrow_udf("fits boolean")
        def run(texts: pa.Array) -> pa.Array:
            if texts.nbytes > 4e6:
                most.add(1)
            return pa.StructArray.from_arrays([pa.array([True] * len(texts))], ["fits"])

        return run(text)

    monkeypatch.setattr(corpus_pipeline, "identify", counted)
    docs = spark.range(0, 4000, 1, 1).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(F.repeat(F.lit("word "), 1000), "id").alias("text")
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, sf001).count() == 4000
    assert most.value == 0
