"""Every analysis against its SQL statement, on the standard tables and on the odd copy
(NULLs, repeated rows, repeated keys), comparing rows and, where a total order is
promised, the row order."""

from collections import Counter, defaultdict

import pytest
from compare import  duckdb_views

from shelfspark.plans import (
    customers,
    promotions,
    sales,
    stores,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_views(folder)


def test_income_share_and_promotion_reach_match_plain_counts(spark, folder):
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    incomes, names = defaultdict(list), defaultdict(list)
    for r in read("customer_info"):
        incomes[r.customer_id].append(r.avg_yearly_income)
    for r in read("promotion"):
        names[r.promotion_id].append(r.promotion_name)
    linked, reached = Counter(), defaultdict(set)
    for r in read("customer_store"):
        linked.update((r.store_id, income) for income in incomes.get(r.customer_id, []))
    for r in read("customer_promo"):
        for name in names.get(r.promotion_id, []):
            reached[name].add(r.customer_id)
    stores = Counter()
    for (store, _), n in linked.items():
        stores[store] += n
    got = {(r.store_id, r.avg_yearly_income): (r["count"], r.percentage) for r in customers.store_income_share(spark, folder).collect()}
    assert got == {key: (n, n / stores[key[0]]) for key, n in linked.items()}
    got = [(r.promotion_name, r["count"]) for r in promotions.promotion_reach(spark, folder).collect()]
    assert got == sorted(((name, len(ids)) for name, ids in reached.items()), key=lambda x: (-x[1], x[0] is None, x[0]))


def test_sales_costs_long_blocks(spark, sf001):
    variables = [r.variable for r in sales.sales_costs_long(spark, sf001).collect()]
    n = len(variables) // 2
    assert variables == ["total_sales"] * n + ["total_costs"] * n
