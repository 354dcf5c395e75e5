"""Advertising media: reach, usage, and how media combine with promotions and stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.links import join_folded, link_weights
from shelfspark.operators.shares import share_within
from shelfspark.operators.topk import top_k_per_group
from shelfspark.schema import MEDIA_COLUMNS, MEDIA_TYPES
from shelfspark.sources.tables import Tables, as_tables

# Size of the HyperLogLog sketches behind the approximate reach: 2**14 buckets give a
# relative standard error of about 0.8%, which keeps estimates well inside a 5% tolerance
# even over many groups (one per store).
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-NULL values of ``col`` from a mergeable HyperLogLog sketch
    (Apache DataSketches): fixed-size per group and task, so no value is shuffled."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def media_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Distinct customers per advertising medium (exact text), most reached first.

    Spark plans the distinct count in two stages keyed first by (medium, customer), so a
    medium used by most customers is still counted across many tasks.
    """
    t = as_tables(spark, tables)
    reach = t["customer_media"].groupBy("media_type").agg(
        F.countDistinct("customer_id").alias("customer_count")
    )
    return reach.orderBy(F.col("customer_count").desc(), F.col("media_type").asc_nulls_last())


def approx_media_reach(spark: SparkSession, tables: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per medium from mergeable sketches: one fixed-size
    sketch per medium and task, no shuffle of customer ids."""
    t = as_tables(spark, tables)
    reach = t["customer_media"].groupBy("media_type").agg(
        approx_distinct("customer_id", lg_k).alias("customer_count")
    )
    return reach.orderBy(F.col("customer_count").desc(), F.col("media_type").asc_nulls_last())


def media_usage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rows per medium, repeats counted; the NULL medium appears with 0."""
    t = as_tables(spark, tables)
    usage = t["customer_media"].groupBy("media_type").agg(
        F.count("media_type").alias("number_of_customer")
    )
    return usage.orderBy(
        F.col("number_of_customer").desc(), F.col("media_type").asc_nulls_last()
    )


def _media_and_promo_weights(t) -> tuple[DataFrame, DataFrame]:
    """Each customer's media rows per medium (``_wm``) and promotion rows per name (``_wp``).

    Media and promotion names are small closed sets, so even the house account has few rows.
    """
    media = link_weights(t["customer_media"], ["customer_id", "media_type"], "_wm")
    promos = t["customer_promo"].join(
        t["promotion"].select("promotion_id", "promotion_name"), "promotion_id"
    )
    return media, link_weights(promos, ["customer_id", "promotion_name"], "_wp")


def customer_media_promo_weights(t) -> DataFrame:
    """(customer_id, media_type, promotion_name, w): for each customer, its media rows
    times its promotion rows of each name (ids sharing a name merge)."""
    media, names = _media_and_promo_weights(t)
    return media.join(names, "customer_id").select(
        "customer_id",
        "media_type",
        "promotion_name",
        (F.col("_wm") * F.col("_wp")).alias("w"),
    )


def top_media_promos_per_store(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (medium, promotion name) pairs per store, counting joined
    customer_media x customer_promo x customer_store rows.

    Each link is collapsed to weights first, so the counts are exact sums of weight
    products. A customer's media and promotions ride along its store links as arrays and
    are multiplied out only after the links are spread over all tasks (``join_folded``).
    """
    t = as_tables(spark, tables)
    stores = link_weights(t["customer_store"], ["customer_id", "store_id"], "_ws")
    joined = join_folded(stores, "customer_id", *_media_and_promo_weights(t))
    counts = joined.groupBy("store_id", "media_type", "promotion_name").agg(
        F.sum(F.col("_ws") * F.col("_wm") * F.col("_wp")).alias("customer_count")
    )
    top = top_k_per_group(
        counts,
        ["store_id"],
        [
            F.col("customer_count").desc(),
            F.col("media_type").asc_nulls_last(),
            F.col("promotion_name").asc_nulls_last(),
        ],
        k,
        rank_col="_rank",
    )
    return top.orderBy(F.col("store_id").asc_nulls_last(), F.col("_rank")).select(
        "store_id", "media_type", "promotion_name", "customer_count"
    )


def media_promo_cooccurrence(spark: SparkSession, tables: Tables) -> DataFrame:
    """For every (medium, promotion name): joined customer rows and distinct customers."""
    t = as_tables(spark, tables)
    pairs = customer_media_promo_weights(t).groupBy("media_type", "promotion_name").agg(
        F.sum("w").alias("joined_rows"), F.count(F.lit(1)).alias("distinct_customers")
    )
    return pairs.orderBy(
        F.col("joined_rows").desc(),
        F.col("media_type").asc_nulls_last(),
        F.col("promotion_name").asc_nulls_last(),
    )


def customer_media_flags(t) -> DataFrame:
    """One row per customer with a customer_media row: a boolean column per standard medium
    (``MEDIA_COLUMNS``), true when the customer has that exact media_type."""
    return t["customer_media"].groupBy("customer_id").agg(
        *[
            F.max(F.coalesce(F.col("media_type") == F.lit(m), F.lit(False))).alias(c)
            for m, c in zip(MEDIA_TYPES, MEDIA_COLUMNS)
        ]
    )


def store_media_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Distinct customers per store and standard medium, one column per medium.

    Media are first folded into one row of flags per customer, so the join with store
    links adds no rows: a customer linked to many stores is one row on the media side.
    """
    t = as_tables(spark, tables)
    flags = customer_media_flags(t)
    stores = t["customer_store"].select("customer_id", "store_id").distinct()
    joined = stores.join(flags, "customer_id")
    return joined.groupBy("store_id").agg(
        *[F.count_if(F.col(c)).alias(c) for c in MEDIA_COLUMNS]
    )


def media_mix_per_income_band(spark: SparkSession, tables: Tables) -> DataFrame:
    """Distinct customers per income band and medium, and each medium's share of its band.

    Both sides are distinct per customer before the join, so every joined row is a distinct
    (customer, band, medium) and a plain row count is the distinct-customer count.
    """
    t = as_tables(spark, tables)
    bands = t["customer_info"].select("customer_id", "avg_yearly_income").distinct()
    media = t["customer_media"].select("customer_id", "media_type").distinct()
    counts = media.join(bands, "customer_id").groupBy("avg_yearly_income", "media_type").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return share_within(counts, ["avg_yearly_income"], "customers", "share")
