"""Hand-worked results on a tiny table set built here: NULL attributes and keys, orphan ids,
repeated links, two promotion ids sharing a name, an unused promotion, a store without
sales and a sale without a store. Rows are compared in order where the order is defined."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfspark.plans import brands, customers, media, overview, promotions, sales, stores
from shelfspark.schema import READABLE_SCHEMAS
from shelfspark.sources.tables import RetailTables

D = Decimal
T0 = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up rows for the test; expected results below were worked out by hand from them.
ROWS = {
    "customer_info": [
        (1, "M", "Graduate Degree", "$10K - $30K"),
        (2, "F", "Bachelors Degree", "$150K +"),
        (3, "M", "Bachelors Degree", "$10K - $30K"),
        (4, "F", "Partial College", "$110K - $130K"),
        (5, None, None, None),
        (6, "M", "High School Degree", "$30K - $50K"),
        (7, "F", "Partial High School", "$30K - $50K"),
        (8, "F", "Partial College", "$10K - $30K"),
    ],
    "store_info": [
        (10, "Express", None, "CA", 41000),
        (1, "Supermarket", "Alder", "WA", 30000),
        (2, "Hypermarket", "Alder", "WA", 9000),
        (3, "Supermarket", "Birch", "OR", 28000),
    ],
    "food_info": [
        (1, "Acme", D("2.50"), "oats"),
        (2, "Acme", D("4.00"), "rice"),
        (3, "Bolt", D("1.25"), "tea"),
        (4, "Cove", D("3.10"), "jam"),
        (5, "Dune", D("0.99"), "salt"),
    ],
    "promotion": [(1, "Spring"), (2, "Spring"), (3, "Winter"), (4, "Unused")],
    "sales_fact": [
        (101, 1, D("10.00"), D("4.00"), "USA", T0, T0 + dt.timedelta(minutes=3)),
        (102, 1, D("5.50"), D("2.25"), "Canada", T0, T0 + dt.timedelta(days=3)),
        (103, 2, D("7.00"), None, "USA", T0, T0 + dt.timedelta(minutes=1)),
        (104, 10, D("3.00"), D("1.00"), "USA", T0, T0 + dt.timedelta(hours=48)),
        (105, None, D("2.00"), D("0.75"), "USA", T0, T0 + dt.timedelta(days=5)),
    ],
    "customer_food": [(1, 1), (1, 2), (2, 1), (3, 1), (1, 3), (2, 3), (5, 4), (4, 99)],
    "food_store": [(1, 1), (2, 1), (3, 1), (99, 1), (3, 2), (4, 2)],
    "customer_store": [(1, 1), (1, 2), (2, 1), (3, 1), (4, 2), (5, 1)],
    "customer_promo": [(1, 1), (1, 2), (2, 1), (2, 3), (4, 3), (6, 1), (3, 99)],
    "customer_media": [(1, "TV"), (1, "TV"), (1, "Radio"), (2, "TV"), (3, None)],
}


def make_tables(spark, rows):
    return RetailTables(
        spark,
        frames={n: spark.createDataFrame(r, READABLE_SCHEMAS[n]) for n, r in rows.items()},
    )


@pytest.fixture(scope="module")
def tiny(spark):
    return make_tables(spark, ROWS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_headlines(spark, tiny):
    assert rows(overview.overview_counts(spark, tiny)) == [(8, 4, 5)]
    assert rows(overview.avg_sales_costs(spark, tiny)) == [(5.5, 2.0, "5.5M", "2.0M")]
    assert [r[0] for r in rows(overview.store_directory(spark, tiny))] == [1, 2, 3, 10]


def test_item_popularity(spark, tiny):
    assert rows(brands.item_popularity(spark, tiny)) == [
        (1, "Acme", D("2.50"), 3),
        (3, "Bolt", D("1.25"), 2),
        (2, "Acme", D("4.00"), 1),
        (4, "Cove", D("3.10"), 1),
    ]


def test_top_brands_per_store(spark, tiny):
    assert rows(brands.top_brands_per_store(spark, tiny)) == [
        (1, "Acme", 2),
        (1, "Bolt", 1),
        (1, None, 1),
        (2, "Bolt", 1),
        (2, "Cove", 1),
    ]
    assert rows(brands.top_brands_per_store(spark, tiny, k=2)) == [
        (1, "Acme", 2),
        (1, "Bolt", 1),
        (2, "Bolt", 1),
        (2, "Cove", 1),
    ]


def test_income_profile_and_share(spark, tiny):
    assert rows(customers.income_profile(spark, tiny)) == [
        ("$10K - $30K", 3, "37.50%"),
        ("$30K - $50K", 2, "25.00%"),
        ("$110K - $130K", 1, "12.50%"),
        ("$150K +", 1, "12.50%"),
        (None, 1, "12.50%"),
    ]
    assert rows(customers.income_share(spark, tiny)) == [
        ("$10K - $30K", 3, 0.375),
        ("$30K - $50K", 2, 0.25),
        ("$110K - $130K", 1, 0.125),
        ("$150K +", 1, 0.125),
        (None, 1, 0.125),
    ]


def test_brand_customer_profile(spark, tiny):
    # Acme: purchase weighting; Bolt: ties to the earliest listed; Cove: all counts zero.
    assert sorted(rows(brands.brand_customer_profile(spark, tiny))) == [
        ("Acme", "M", "Graduate Degree", "$10K - $30K"),
        ("Bolt", "F", "Graduate Degree", "$150K +"),
        ("Cove", "F", "Graduate Degree", "$150K +"),
    ]


def test_media(spark, tiny):
    assert rows(media.media_reach(spark, tiny)) == [("TV", 2), ("Radio", 1), (None, 1)]
    assert rows(media.media_usage(spark, tiny)) == [("TV", 3), ("Radio", 1), (None, 0)]
    # Multiplicities multiply: customer 1 has two TV rows and two Spring ids.
    assert rows(media.top_media_promos_per_store(spark, tiny)) == [
        (1, "TV", "Spring", 5),
        (1, "Radio", "Spring", 2),
        (1, "TV", "Winter", 1),
        (2, "TV", "Spring", 4),
        (2, "Radio", "Spring", 2),
    ]


def test_promotion_reach(spark, tiny):
    assert rows(promotions.promotion_reach(spark, tiny)) == [("Spring", 3), ("Winter", 2)]


def test_sales_by_store(spark, tiny):
    assert sorted(rows(sales.sales_by_store(spark, tiny))) == [
        ("1", D("15.5000")),
        ("10", D("3.0000")),
        ("2", D("7.0000")),
    ]
    assert sorted(rows(sales.costs_by_store(spark, tiny))) == [("1", D("6.2500")), ("10", D("1.0000"))]
    long = rows(sales.sales_costs_long(spark, tiny))
    assert [r[1] for r in long] == ["total_sales", "total_sales", "total_costs", "total_costs"]
    assert sorted(long) == [
        ("1", "total_costs", D("6.2500")),
        ("1", "total_sales", D("15.5000")),
        ("10", "total_costs", D("1.0000")),
        ("10", "total_sales", D("3.0000")),
    ]


def test_store_income(spark, tiny):
    assert sorted(rows(customers.store_income_share(spark, tiny)), key=str) == sorted(
        [
            (1, "$10K - $30K", 2, 0.5),
            (1, "$150K +", 1, 0.25),
            (1, None, 1, 0.25),
            (2, "$10K - $30K", 1, 0.5),
            (2, "$110K - $130K", 1, 0.5),
        ],
        key=str,
    )
    matrix = {r[0]: r[1:] for r in rows(customers.store_income_matrix(spark, tiny))}
    assert matrix[1] == (0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.25, 0.25)
    assert matrix[2] == (0.5, 0.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 0.0)
    counts = {r[0]: r[1:] for r in rows(customers.store_income_count_matrix(spark, tiny))}
    assert counts[1] == (2, 0, 0, 0, 0, 0, 0, 1, 1)
    assert counts[2] == (1, 0, 0, 0, 0, 1, 0, 0, 0)
    long = rows(customers.store_income_long(spark, tiny))
    assert len(long) == 16 and sum(r[2] for r in long) == 5


def test_store_locations(spark, tiny):
    assert sorted(rows(stores.store_locations(spark, tiny)), key=str) == sorted(
        [
            (1, "Supermarket", "Alder", "WA", 30000, "USA"),
            (1, "Supermarket", "Alder", "WA", 30000, "Canada"),
            (2, "Hypermarket", "Alder", "WA", 9000, "USA"),
            (3, "Supermarket", "Birch", "OR", 28000, None),
            (10, "Express", None, "CA", 41000, "USA"),
        ],
        key=str,
    )
    assert sorted(rows(stores.stores_per_city(spark, tiny))) == [("Alder", "WA", 3), ("Birch", "OR", 1)]


def test_late_arrivals(spark, tiny):
    # Exactly 48 hours is not late; three and five days are.
    assert rows(sales.late_arrivals_by_store(spark, tiny)) == [
        (1, 1, 2, 3 * 86400),
        (None, 1, 1, 5 * 86400),
    ]


def test_empty_tables(spark):
    empty = make_tables(spark, {n: [] for n in ROWS})
    assert rows(overview.overview_counts(spark, empty)) == [(0, 0, 0)]
    assert rows(overview.avg_sales_costs(spark, empty)) == [(None, None, None, None)]
    for fn in (
        customers.income_profile,
        brands.top_brands_per_store,
        media.top_media_promos_per_store,
        sales.sales_costs_long,
        customers.store_income_matrix,
        brands.brand_pair_cooccurrence,
        stores.store_scorecard,
    ):
        assert rows(fn(spark, empty)) == [], fn.__name__


def test_rounding_tie_and_unknown_band(spark):
    people = [(i, "M", "Graduate Degree", "$10K - $30K") for i in range(23)]
    people += [(100 + i, "F", "Partial College", "$30K - $50K") for i in range(136)]
    people += [(999, "F", "Partial College", "other")]
    tables = make_tables(spark, {**{n: [] for n in ROWS}, "customer_info": people})
    profile = rows(customers.income_profile(spark, tables))
    assert profile[0] == ("$10K - $30K", 23, "14.38%")
    assert profile[-1][0] == "other"


def test_unknown_band_goes_to_other_and_never_wins(spark):
    # Made-up rows: buyers with an unlisted band, a padded band and a listed band.
    data = {n: [] for n in ROWS}
    data["customer_info"] = [
        (1, "M", "Graduate Degree", "other"),
        (2, "F", "Bachelors Degree", " $30K - $50K"),
        (3, "F", None, "$150K +"),
    ]
    data["food_info"] = [(1, "Acme", D("1.00"), "oats")]
    data["customer_food"] = [(1, 1), (1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]
    data["customer_store"] = [(1, 7), (2, 7), (3, 7)]
    tables = make_tables(spark, data)
    # Gender ties 3 to 3, so F; only the listed $150K + band can win.
    assert rows(brands.brand_customer_profile(spark, tables)) == [
        ("Acme", "F", "Graduate Degree", "$150K +")
    ]
    assert rows(customers.store_income_count_matrix(spark, tables)) == [
        (7, 0, 0, 0, 0, 0, 0, 0, 1, 2)
    ]


def test_brand_margin_gaps_and_promotion_response(spark):
    # Line 101 is delivered twice, as is its food; 103 has no cost; 102's food is unknown.
    tables = make_tables(
        spark,
        {
            **ROWS,
            "sales_fact": ROWS["sales_fact"] + ROWS["sales_fact"][:1],
            "sale_food": [(101, 1), (101, 1), (102, 99), (103, 1), (104, 2), (999, 3)],
        },
    )
    assert set(rows(brands.brand_margin(spark, tables))) == {
        ("Acme", 2, D("13.0000"), D("5.0000"), D("8.0000"), 8 / 13),
        (None, 2, D("7.5000"), D("3.0000"), D("4.5000"), 0.6),
    }
    # Store 1 stocks Acme and Bolt, store 2 Bolt and Cove.
    assert set(rows(brands.brand_gaps_per_store(spark, tables))) == {(1, "Cove", 1), (2, "Acme", 1)}
    # Purchases: customer 1 three, 2 two, 3, 4 and 5 one each, the other three none.
    assert set(rows(promotions.promotion_response(spark, tables))) == {
        ("Spring", 3, 5 / 3, 5, 3 / 5),
        ("Winter", 2, 1.5, 6, 5 / 6),
        ("Unused", 0, None, 8, 1.0),
    }
