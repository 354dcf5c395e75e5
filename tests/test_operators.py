"""Operators against brute force on small tables built here, with hot keys, NULLs and
repeated rows."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from shelfspark.operators import copies
from shelfspark.operators.dominant import dominant_label, majority_of_two
from shelfspark.operators.links import join_folded, link_weights
from shelfspark.operators.pairs import pairs_within_groups
from shelfspark.operators.shares import share_of_total, share_within


def _hot_links(seed=7):
    """Made-up link rows: one hot customer, many ordinary ones, NULLs."""
    rng = random.Random(seed)
    rows = [(1, rng.randrange(40)) for _ in range(300)]  # a house account with many links
    rows += [(rng.randrange(2, 60), rng.randrange(40)) for _ in range(300)]
    rows += [(5, None), (5, None), (None, 3)]
    return rows


def test_join_folded_equals_plain_join(spark):
    big_rows = _hot_links()
    small_rows = [(c, m) for c in range(0, 60) for m in range(c % 4)] + [(1, 9), (1, 9), (None, 1)]
    big = spark.createDataFrame(big_rows, "customer_id long, store_id long")
    small = spark.createDataFrame(small_rows, "customer_id long, media long")
    joined = join_folded(big, "customer_id", small).select("customer_id", "store_id", "media")
    want = Counter((c, s, m) for c, s in big_rows for c2, m in small_rows if c is not None and c == c2)
    assert Counter(map(tuple, joined.collect())) == want


def test_pairs_within_groups_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(1, f"b{rng.randrange(30)}") for _ in range(200)]  # one customer bought almost all
    rows += [(c, f"b{rng.randrange(30)}") for c in range(2, 40) for _ in range(rng.randrange(4))]
    rows += [(7, None), (None, "b1"), (8, "b2"), (8, "b2")]
    df = spark.createDataFrame(rows, "customer_id long, brand string")
    for block in (1, 4, 1000):
        got = Counter(
            tuple(r) for r in pairs_within_groups(df, "customer_id", "brand", block).collect()
        )
        groups = {}
        for c, b in rows:
            if c is not None and b is not None:
                groups.setdefault(c, set()).add(b)
        want = Counter(
            (c, a, b) for c, items in groups.items() for a, b in itertools.combinations(sorted(items), 2)
        )
        assert got == want, block


def test_shares(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 1), ("b", 1, 0), ("b", 2, 0), ("c", 1, 4)], "g string, k long, n long")
    within = {(r.g, r.k): r.s for r in share_within(df, ["g"], "n", "s").collect()}
    assert within[("a", 1)] == 0.75 and within[("a", 2)] == 0.25
    assert within[("b", 1)] is None
    assert within[("c", 1)] == 1.0
    total = {(r.g, r.k): r.s for r in share_of_total(df, "n", "s").collect()}
    assert abs(sum(total.values()) - 1.0) < 1e-12


def test_dominant_label_ties_and_zero_counts(spark):
    df = spark.createDataFrame([(1, 3, 3, 0, 0), (2, 0, 0, 0, 0), (3, None, 1, 2, 5)], "id long, a long, b long, m long, f long")
    out = {
        r.id: (r.label, r.gender)
        for r in df.select(
            "id",
            dominant_label([("A", F.col("a")), ("B", F.col("b"))]).alias("label"),
            majority_of_two("M", F.col("m"), "F", F.col("f")).alias("gender"),
        ).collect()
    }
    assert out == {1: ("A", "F"), 2: ("A", "F"), 3: ("B", "F")}


def test_link_weights_count_repeats(spark):
    df = spark.createDataFrame([(1, "TV"), (1, "TV"), (1, None), (2, "TV")], "customer_id long, media_type string")
    got = {(r.customer_id, r.media_type): r.w for r in link_weights(df, ["customer_id", "media_type"]).collect()}
    assert got == {(1, "TV"): 2, (1, None): 1, (2, "TV"): 1}


def test_copies_are_compared_in_parts_of_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(copies, "COMPARED_ROWS", 100)
    once = copies.without_copies(spark.range(5000).selectExpr("id % 4000 as id", "id % 4000 * 2 as twice"), "id")
    assert sorted((r.id, r.twice) for r in once.collect()) == [(i, 2 * i) for i in range(4000)]
    assert max(r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()) < 200
