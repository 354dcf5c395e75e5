"""Store sales forecasts: exact weekly patterns, short histories and withheld sales."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfspark.plans.forecast import forecast_store_sales
from shelfspark.schema import SALES_FACT
from shelfspark.sources.tables import read_table

START = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def sales_rows(spark, sales):
    """Made-up till lines from (store, day, amount)."""
    rows = []
    for i, (store, day, amount) in enumerate(sales):
        at = START + dt.timedelta(days=day)
        rows.append((i, store, None if amount is None else Decimal(amount), None, "USA", at, at))
    return {"sales_fact": spark.createDataFrame(rows + rows[:3], SALES_FACT)}


def test_weekly_pattern_and_short_histories(spark):
    pattern = [10, 0, 30, 20, 50, 0, 5]
    sales = [(1, day, pattern[day % 7]) for day in range(59) if pattern[day % 7]]
    # Store 2 sold on the last two days only; store 3 has no known amount.
    sales += [(2, 57, 4), (2, 58, 8), (3, 40, None), (None, 58, 7)]
    got = defaultdict(dict)
    for row in forecast_store_sales(spark, sales_rows(spark, sales)).collect():
        got[row.store_id][(row.sale_date - START.date()).days] = row.forecast_sales
    assert set(got) == {1, 2, 3}
    assert got[1] == pytest.approx({day: pattern[day % 7] for day in range(59, 87)})
    # Two days say nothing about weekdays.
    assert got[2] == pytest.approx({day: 6 for day in range(59, 87)})
    assert set(got[3].values()) == {0.0}


@pytest.mark.parametrize("weeks", [1, 2, 3])
def test_short_noisy_histories_stay_near_the_mean(spark, weeks):
    rng = random.Random(weeks)
    days = {(store, day): rng.randint(50, 150) for store in range(60) for day in range(7 * weeks + 28)}
    sales = [(store, day, amount) for (store, day), amount in days.items() if day < 7 * weeks]
    means = {store: sum(days[store, day] for day in range(7 * weeks)) / (7 * weeks) for store in range(60)}
    error = mean_error = 0.0
    for row in forecast_store_sales(spark, sales_rows(spark, sales)).collect():
        sold = days[row.store_id, (row.sale_date - START.date()).days]
        error += abs(row.forecast_sales - sold)
        mean_error += abs(means[row.store_id] - sold)
    assert error <= 1.1 * mean_error


def test_withheld_days_are_met_about_as_well_as_by_the_mean(spark, sf001):
    rows = read_table(spark, sf001, "sales_fact").where("store_id is not null").dropDuplicates(["sale_id"])
    daily = defaultdict(float)
    for row in rows.selectExpr("store_id", "date(sold_at) as day", "store_sales").collect():
        daily[row.store_id, row.day] += float(row.store_sales or 0)
    last = max(day for _, day in daily) - dt.timedelta(days=28)
    past = rows.where(f"date(sold_at) <= date'{last}'")
    error = mean_error = 0.0
    means = {}
    for store in {s for s, _ in daily}:
        days = [day for s, day in daily if s == store and day <= last]
        if days:
            total = sum(daily[store, day] for day in days)
            means[store] = total / ((last - min(days)).days + 1)
    forecast = forecast_store_sales(spark, {"sales_fact": past}).collect()
    assert len(forecast) == 28 * len(means)
    for row in forecast:
        sold = daily.get((row.store_id, row.sale_date), 0.0)
        error += abs(row.forecast_sales - sold)
        mean_error += abs(means[row.store_id] - sold)
    assert error <= 1.1 * mean_error
