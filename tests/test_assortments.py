"""Bundles, recommendations, quantiles and silent tills against exhaustive versions, on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.plans import sales_reports
from shelfspark.schema import SALES_FACT
from shelfspark.streaming.silence import stream_silent_tills


def sales(spark, rows):
    """Till lines from (store_id, amount, arrival); each is sold when it arrives."""
    filled = [(i, store, amount, None, None, at, at) for i, (store, amount, at) in enumerate(rows)]
    return spark.createDataFrame(filled, SALES_FACT)


def test_quantiles_are_within_half_a_percent(spark):
    rng = random.Random(3)
    at = dt.datetime(2026, 1, 1)
    amounts = {1: [round(rng.lognormvariate(3, 2), 4) for _ in range(40_000)], 2: [5.0] * 3000 + [1.25], 3: [-7.5], 4: [99_999_999_999_999.1234]}
    rows = [(store, Decimal(f"{x:.4f}"), at) for store, held in amounts.items() for x in held] + [(5, None, at), (None, Decimal(1), at)]
    got = {r.store_id: r for r in sales_reports.sale_amount_quantiles(spark, {"sales_fact": sales(spark, rows)}).collect()}
    assert set(got) == set(amounts)
    for store, held in amounts.items():
        held = [Decimal(f"{x:.4f}") for x in held]
        assert got[store].amounts == len(held)
        for share, found in ((0.5, got[store].median_sales), (0.9, got[store].p90_sales), (0.99, got[store].p99_sales)):
            assert found in held
            assert sum(x < found for x in held) <= (share + 0.005) * len(held) and sum(x <= found for x in held) >= (share - 0.005) * len(held)


@pytest.mark.parametrize("files", [1, 4])
def test_silent_tills(spark, tmp_path, files):
    rng = random.Random(4)
    start, hours = dt.datetime(2026, 3, 1), lambda n: dt.timedelta(hours=n)
    # Store 9 is silent for exactly 48 hours, which is no alert, then a second longer.
    rows = [(9, start), (9, start + hours(48)), (9, start + hours(96) + dt.timedelta(seconds=1))]
    rows += [(rng.choice([1, 1, 2, 3, 4]), start + hours(rng.uniform(0, 900))) for _ in range(60)]
    rows.append((None, start + hours(1000)))
    rows.sort(key=lambda row: row[1])
    last, want, arrivals = rows[-1][1], set(), defaultdict(list)
    for store, at in rows:
        arrivals[store].append(at)
    for store, times in arrivals.items():
        for at, after in zip(times, [*times[1:], None]):
            if store and last - at > hours(48) and (after is None or after - at > hours(48)):
                want.add((store, at))
    folder, size = tmp_path / "tables", -(-len(rows) // files)
    for i in range(files):
        part = [(store, None, at) for store, at in rows[i * size : (i + 1) * size]]
        sales(spark, part + part[:2]).coalesce(1).write.mode("append").parquet(str(folder / "sales_fact.parquet"))
        # Each call goes on where the one before stopped.
        found = stream_silent_tills(spark, str(folder), str(tmp_path / "out"), max_files_per_trigger=1).collect()
    assert Counter((r.store_id, r.silent_since) for r in found) == Counter(want) and (9, start + hours(48)) in want
