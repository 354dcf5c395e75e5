"""Promotion reach, overall and per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.links import join_folded
from shelfspark.operators.topk import top_k_per_group
from shelfspark.plans.media import SKETCH_LG_K, approx_distinct, customer_media_flags
from shelfspark.schema import MEDIA_COLUMNS, MEDIA_TYPES
from shelfspark.sources.tables import Tables, as_tables


def _promotion_links(t) -> DataFrame:
    """customer_promo rows of known promotions, with the promotion's name."""
    names = t["promotion"].select("promotion_id", "promotion_name")
    return t["customer_promo"].join(names, "promotion_id")


def promotion_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Distinct customers reached by each promotion name, most reached first; ids sharing a
    name merge and unused promotions are absent."""
    t = as_tables(spark, tables)
    reach = _promotion_links(t).groupBy("promotion_name").agg(
        F.countDistinct("customer_id").alias("count")
    )
    return reach.orderBy(F.col("count").desc(), F.col("promotion_name").asc_nulls_last())


def approx_promotion_reach(
    spark: SparkSession,
    tables: Tables,
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Estimated distinct customers per promotion name from HyperLogLog sketches."""
    t = as_tables(spark, tables)
    reach = _promotion_links(t).groupBy("promotion_name").agg(
        approx_distinct("customer_id", lg_k).alias("count")
    )
    return reach.orderBy(F.col("count").desc(), F.col("promotion_name").asc_nulls_last())


def top_promotions_per_store(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` promotion names reaching most distinct customers of each store.

    Store links and promotion names are made distinct per customer and multiplied out
    only after the links are spread over all tasks (``join_folded``).
    """
    t = as_tables(spark, tables)
    names = _promotion_links(t).select("customer_id", "promotion_name").distinct()
    stores = t["customer_store"].select("customer_id", "store_id").distinct()
    joined = join_folded(stores, "customer_id", names)
    counts = joined.groupBy("store_id", "promotion_name").agg(
        F.count(F.lit(1)).alias("customers")
    )
    top = top_k_per_group(
        counts,
        ["store_id"],
        [F.col("customers").desc(), F.col("promotion_name").asc_nulls_last()],
        k,
    )
    return top.select("store_id", "rank", "promotion_name", "customers").orderBy(
        F.col("store_id").asc_nulls_last(), F.col("rank")
    )


def promotion_media_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """For each promotion name and standard medium: the promotion's reached customers who
    use the medium, and their share of all customers the promotion reached.

    Media are folded into one row of flags per customer first, so joining them to the
    promotion links adds no rows, however many media a customer uses.
    """
    t = as_tables(spark, tables)
    reached = _promotion_links(t).select("customer_id", "promotion_name").distinct()
    flags = customer_media_flags(t)
    per_name = reached.join(flags, "customer_id", "left").groupBy("promotion_name").agg(
        F.count(F.lit(1)).alias("_reached"),
        *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in MEDIA_COLUMNS],
    )
    long = per_name.unpivot(["promotion_name", "_reached"], list(MEDIA_COLUMNS), "_column", "customers")
    label = F.create_map(*[x for m, c in zip(MEDIA_TYPES, MEDIA_COLUMNS) for x in (F.lit(c), F.lit(m))])
    return long.select(
        "promotion_name",
        label[F.col("_column")].alias("media_type"),
        "customers",
        (F.col("customers") / F.col("_reached")).alias("share"),
    )


def promotion_response(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean purchases of the customers that each promotion name reached, beside those of all
    other customers.

    Customers are those on record; one without purchases counts as zero. The others' figures
    are the overall ones less those of the reached, so no pass per promotion is needed.
    """
    t = as_tables(spark, tables)
    counts = t["customer_food"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("bought"))
    customers = (
        t["customer_info"]
        .select("customer_id")
        .distinct()
        .join(counts, "customer_id", "left")
        .select("customer_id", F.coalesce("bought", F.lit(0)).alias("bought"))
    )
    overall = customers.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bought"), F.lit(0)).alias("all_bought"))
    reached = (
        _promotion_links(t)
        .select("promotion_name", "customer_id")
        .distinct()
        .join(customers, "customer_id")
        .groupBy(F.col("promotion_name").alias("reached_name"))
        .agg(F.count(F.lit(1)).alias("reached_n"), F.sum("bought").alias("reached_bought"))
    )
    names = t["promotion"].select("promotion_name").distinct()
    n = F.coalesce("reached_n", F.lit(0))
    bought = F.coalesce("reached_bought", F.lit(0))
    return (
        names.join(reached, F.col("promotion_name").eqNullSafe(F.col("reached_name")), "left")
        .crossJoin(F.broadcast(overall))
        .select(
            "promotion_name",
            n.alias("reached_customers"),
            F.try_divide(bought, n).alias("reached_mean_purchases"),
            (F.col("n") - n).alias("other_customers"),
            F.try_divide(F.col("all_bought") - bought, F.col("n") - n).alias("other_mean_purchases"),
        )
    )
