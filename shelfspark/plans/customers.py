"""Customer segments: income, education and gender profiles, per-store income mixes and
each store's typical customer.

customer_info may hold a customer twice (exported copies) and link tables repeat pairs, so
counts here are of joined rows, as a SQL join would count them. Repeats are collapsed into
weights first (``link_weights``) and multiplied back, which gives the same numbers while
joining far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.formatting import fraction, percent_text
from shelfspark.functions.ordering import listed_order
from shelfspark.operators.dominant import dominant_label, majority_of_two
from shelfspark.operators.links import link_weights
from shelfspark.operators.reshape import conditional_sums, other_sum, to_long
from shelfspark.operators.shares import share_within, with_grand_total
from shelfspark.schema import (
    EDUCATION_LEVELS,
    GENDERS,
    INCOME_BANDS,
    INCOME_STEMS,
    INCOME_TIE_ORDER,
)
from shelfspark.sources.tables import Tables, as_tables


# ---------------------------------------------------------------------------------------
# One-attribute profiles
# ---------------------------------------------------------------------------------------


def _attribute_counts(t, col: str) -> DataFrame:
    return t["customer_info"].groupBy(col).agg(
        F.count("customer_id").alias("number_of_customers")
    )


def _percent_profile(
    spark: SparkSession,
    tables: Tables,
    col: str,
    order: Sequence[str],
) -> DataFrame:
    t = as_tables(spark, tables)
    counts = with_grand_total(_attribute_counts(t, col), "number_of_customers", "_total")
    return counts.select(
        col,
        "number_of_customers",
        percent_text(F.col("number_of_customers"), F.col("_total")).alias("percentage"),
    ).orderBy(*listed_order(col, order))


def income_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Customers per income band with a two-decimal percentage text, bands in order, other
    values after them by code point, NULL last."""
    return _percent_profile(spark, tables, "avg_yearly_income", INCOME_BANDS)


def education_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Customers per education level with a two-decimal percentage text, in list order."""
    return _percent_profile(spark, tables, "education", EDUCATION_LEVELS)


def gender_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Customers per recorded gender with a two-decimal percentage text: M, F, others."""
    return _percent_profile(spark, tables, "gender", GENDERS)


def income_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Customers per income band and their unrounded share of all customers, in band order."""
    t = as_tables(spark, tables)
    counts = with_grand_total(
        _attribute_counts(t, "avg_yearly_income"), "number_of_customers", "_total"
    )
    return counts.select(
        "avg_yearly_income",
        "number_of_customers",
        fraction(F.col("number_of_customers"), F.col("_total")).alias("percentage"),
    ).orderBy(*listed_order("avg_yearly_income", INCOME_BANDS))


# ---------------------------------------------------------------------------------------
# Per-store income mix
# ---------------------------------------------------------------------------------------


def store_customer_bands(t) -> DataFrame:
    """(store_id, avg_yearly_income, w): joined customer_store x customer_info rows,
    collapsed by weight. A NULL store_id is kept as a store."""
    links = link_weights(t["customer_store"], ["customer_id", "store_id"], "_wl")
    people = link_weights(t["customer_info"], ["customer_id", "avg_yearly_income"], "_wc")
    return links.join(people, "customer_id").select(
        "store_id", "avg_yearly_income", (F.col("_wl") * F.col("_wc")).alias("w")
    )


def store_band_counts(t) -> DataFrame:
    """(store_id, avg_yearly_income, count): joined customer rows per store and band."""
    return store_customer_bands(t).groupBy("store_id", "avg_yearly_income").agg(
        F.sum("w").alias("count")
    )


def share_view(band_counts: DataFrame) -> DataFrame:
    """``store_income_share`` from per-store band counts."""
    return share_within(band_counts, ["store_id"], "count", "percentage")


def matrix_view(band_counts: DataFrame, shares: bool) -> DataFrame:
    """The wide per-store band table (counts, or shares of the store's rows) from per-store
    band counts."""
    counts = band_counts.withColumnRenamed("count", "w").groupBy("store_id").agg(
        *_band_matrix_aggs("count"), F.sum("w").alias("_total")
    )
    if not shares:
        return counts.drop("_total")
    return counts.select(
        "store_id",
        *[
            fraction(F.col(c), F.col("_total")).alias(s)
            for c, s in zip(_band_columns("count"), _band_columns("share"))
        ],
    )


def store_income_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each store's joined customer rows per income band and the band's share of them."""
    return share_view(store_band_counts(as_tables(spark, tables)))


def _band_matrix_aggs(suffix: str) -> list[Column]:
    band = F.col("avg_yearly_income")
    named = [(b, f"income_{s}_{suffix}") for b, s in zip(INCOME_BANDS, INCOME_STEMS)]
    return conditional_sums(band, F.col("w"), named) + [
        other_sum(band, F.col("w"), INCOME_BANDS, f"income_other_{suffix}")
    ]


def _band_columns(suffix: str) -> list[str]:
    return [f"income_{s}_{suffix}" for s in INCOME_STEMS] + [f"income_other_{suffix}"]


def store_income_count_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Joined customer rows per store and income band in wide form: one column per
    standard band plus one for every other value (NULL included), zero where absent."""
    t = as_tables(spark, tables)
    return store_customer_bands(t).groupBy("store_id").agg(*_band_matrix_aggs("count"))


def store_income_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """The per-store income shares in wide form; each row's cells sum to 1."""
    t = as_tables(spark, tables)
    counts = store_customer_bands(t).groupBy("store_id").agg(
        *_band_matrix_aggs("count"), F.sum("w").alias("_total")
    )
    return counts.select(
        "store_id",
        *[
            fraction(F.col(c), F.col("_total")).alias(s)
            for c, s in zip(_band_columns("count"), _band_columns("share"))
        ],
    )


def store_income_long(spark: SparkSession, tables: Tables) -> DataFrame:
    """The store-by-band count matrix back in long form: eight rows per store, one per
    standard band, zeros included; other values are not reported."""
    wide = store_income_count_matrix(spark, tables)
    band_cols = [f"income_{s}_count" for s in INCOME_STEMS]
    long = to_long(wide, ["store_id"], band_cols, "_column", "count")
    label = F.create_map(*[x for c, b in zip(band_cols, INCOME_BANDS) for x in (F.lit(c), F.lit(b))])
    return long.select(
        "store_id", label[F.col("_column")].alias("avg_yearly_income"), "count"
    )


# ---------------------------------------------------------------------------------------
# Typical customer of a group
# ---------------------------------------------------------------------------------------

GENDER_COLUMNS = (("M", "male"), ("F", "female"))
EDUCATION_COLUMNS = tuple(
    zip(
        EDUCATION_LEVELS,
        ("grad", "partial_college", "high_school", "bachelors", "partial_high_school"),
    )
)
INCOME_COLUMNS = tuple(
    zip(
        INCOME_BANDS,
        (
            "inc_10_30",
            "inc_30_50",
            "inc_50_70",
            "inc_70_90",
            "inc_90_110",
            "inc_110_130",
            "inc_130_150",
            "inc_150_plus",
        ),
    )
)
PROFILE_COUNT_COLUMNS = tuple(
    name for _, name in GENDER_COLUMNS + EDUCATION_COLUMNS + INCOME_COLUMNS
)


def customer_attribute_counts(customer_info: DataFrame) -> DataFrame:
    """One row per customer_id: its number of customer_info rows (``total_rows``) and how
    many of them carry each listed gender, education and income value exactly."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for col, pairs in (
        ("gender", GENDER_COLUMNS),
        ("education", EDUCATION_COLUMNS),
        ("avg_yearly_income", INCOME_COLUMNS),
    ):
        aggs += [F.count_if(F.col(col) == F.lit(v)).alias(name) for v, name in pairs]
    return customer_info.groupBy("customer_id").agg(*aggs)


def weighted_profile_counts(links: DataFrame, group: str, customer_info: DataFrame) -> DataFrame:
    """Profile counts per ``group`` from weighted links ``(customer_id, group, w)``.

    Each group's count of joined rows with an attribute value is the sum over its
    customers of link weight times that customer's matching customer_info rows. Customers
    arrive as one row each, so a house account with many links joins one row, not many.
    """
    attrs = customer_attribute_counts(customer_info)
    joined = links.join(attrs, "customer_id")
    return joined.groupBy(group).agg(
        *[
            F.sum(F.col("w") * F.col(c)).alias(c)
            for c in ("total_rows",) + PROFILE_COUNT_COLUMNS
        ]
    )


def dominant_profile_columns() -> list[Column]:
    """Most common gender, education and income band from profile count columns."""
    return [
        majority_of_two("M", F.col("male"), "F", F.col("female")).alias("main_customer_gender"),
        dominant_label([(v, F.col(c)) for v, c in EDUCATION_COLUMNS]).alias(
            "main_customer_education"
        ),
        dominant_label(
            [(v, F.col(dict(INCOME_COLUMNS)[v])) for v in INCOME_TIE_ORDER]
        ).alias("main_customer_avg_yearly_income"),
    ]


def store_dominant_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each store's most common customer gender, education and income band, weighted by
    link rows. Gender is M only when M strictly outnumbers F; listed values only win."""
    t = as_tables(spark, tables)
    links = link_weights(t["customer_store"], ["customer_id", "store_id"], "w")
    counts = weighted_profile_counts(links, "store_id", t["customer_info"])
    return counts.select("store_id", *dominant_profile_columns())


# ---------------------------------------------------------------------------------------
# Per-customer activity
# ---------------------------------------------------------------------------------------


def customer_activity_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per customer account: purchase rows and distinct foods, stores, promotions
    and media it is linked to; 0 where it has none.

    Every per-customer aggregate is hash-partitioned on customer_id, so the four left joins
    onto the account list line up partition by partition.
    """
    t = as_tables(spark, tables)
    accounts = t["customer_info"].select("customer_id").distinct()
    food = t["customer_food"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.countDistinct("food_id").alias("foods")
    )
    stores = t["customer_store"].groupBy("customer_id").agg(
        F.countDistinct("store_id").alias("stores")
    )
    promos = t["customer_promo"].groupBy("customer_id").agg(
        F.countDistinct("promotion_id").alias("promotions")
    )
    media = t["customer_media"].groupBy("customer_id").agg(
        F.countDistinct("media_type").alias("media")
    )
    joined = (
        accounts.join(food, "customer_id", "left")
        .join(stores, "customer_id", "left")
        .join(promos, "customer_id", "left")
        .join(media, "customer_id", "left")
    )
    counts = ["purchases", "foods", "stores", "promotions", "media"]
    return joined.select(
        "customer_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
