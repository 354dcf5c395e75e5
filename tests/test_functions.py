"""Exact rounding, display text and calendar helpers, checked against Python's exact
arithmetic on many values at once."""

import datetime as dt
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.functions.formatting import (
    double_label,
    hundredths_half_even,
    percent_text,
    round2_half_even,
)
from shelfspark.functions.time import delay_seconds, month_start, utc_date

TIE_CASES = [1.015, 0.125, 0.375, 2.675, 1.005, 5.5, 2.0, -0.125, -1.015, 0.0, 12.345, 1e7 + 0.005]


def _python_label(x: float) -> str:
    # Adding 0.0 prints a rounded negative zero as 0.0, as the Spark label does.
    return repr(round(x, 2) + 0.0) + "M"


def _rounding_rows(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return df.select(
        "x",
        round2_half_even(F.col("x")).alias("r"),
        hundredths_half_even(F.col("x")).alias("n"),
        double_label(F.col("x"), "M").alias("label"),
    ).collect()


def test_rounding_matches_python_on_ties(spark):
    for row in _rounding_rows(spark, TIE_CASES):
        assert row.r == round(row.x, 2), row
        if abs(row.x) < 1e7:
            assert row.label == _python_label(row.x), row


def test_rounding_examples(spark):
    rows = {r.x: r for r in _rounding_rows(spark, [1.015, 0.125, 5.5, 2.0, 12345678.905])}
    assert rows[1.015].r == 1.01
    assert rows[0.125].r == 0.12
    assert rows[5.5].label == "5.5M"
    assert rows[2.0].label == "2.0M"
    # Large values keep plain notation rather than switching to exponent form.
    assert rows[12345678.905].label in ("12345678.9M", "12345678.91M")


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            st.integers(min_value=-10**8, max_value=10**8).map(lambda k: k / 1000),
            st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 8),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_rounding_property(spark, values):
    for row in _rounding_rows(spark, values):
        assert row.r == round(row.x, 2), row
        # Fraction is the double's exact value; round() on it sends halves to even.
        assert row.n == round(Fraction(row.x) * 100), row
        assert row.label == _python_label(row.x), row


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=10**9), st.integers(min_value=1, max_value=10**9)),
        min_size=1,
        max_size=50,
    )
)
def test_percent_text_property(spark, pairs):
    pairs = [(min(n, t), t) for n, t in pairs]
    df = spark.createDataFrame(pairs, "n long, t long")
    for row in df.select("n", "t", percent_text(F.col("n"), F.col("t")).alias("p")).collect():
        exact = Fraction(row.n * 10000, row.t)
        b = math.floor(exact + Fraction(1, 2))
        assert row.p == f"{b // 100}.{b % 100:02d}%", row


def test_percent_text_examples(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (0, 5), (5, 5), (3, 0)], "n long, t long")
    got = [r.p for r in df.select(percent_text(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == ["14.38%", "12.50%", "0.00%", "100.00%", None]


def test_utc_calendar_ignores_session_zone(spark):
    ts = dt.datetime(2026, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, ts + dt.timedelta(hours=49, microseconds=1))], "a timestamp, b timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(
            utc_date("a").alias("d"), month_start("a").alias("m"), delay_seconds("b", "a").alias("s")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2026, 3, 31)
    assert row.m == dt.date(2026, 3, 1)
    assert row.s == 49 * 3600
