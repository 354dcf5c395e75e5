"""Products and brands: what sells, what each store stocks, and who buys which brand.

Purchases and stocking rows are joined to food_info first (a dimension, broadcast by the
planner while its estimated size is under the broadcast threshold, shuffled otherwise) and
aggregated right after, so every later step works on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.ordering import listed_order
from shelfspark.operators.copies import without_copies
from shelfspark.operators.links import link_weights
from shelfspark.operators.pairs import pairs_within_groups
from shelfspark.operators.shares import share_within
from shelfspark.operators.topk import top_k_per_group
from shelfspark.plans.customers import (
    PROFILE_COUNT_COLUMNS,
    dominant_profile_columns,
    weighted_profile_counts,
)
from shelfspark.schema import INCOME_BANDS
from shelfspark.sources.tables import Tables, as_tables

# Brands of one customer that travel together when they meet the customer's stores.
BRANDS_PER_ARRAY = 1000


def _purchases_with_brand(t) -> DataFrame:
    """customer_food rows of known foods, with the food's brand (which may be NULL)."""
    brands = t["food_info"].select("food_id", "brand_name")
    return t["customer_food"].join(brands, "food_id")


def _stocking_with_brand(t) -> DataFrame:
    """food_store rows with the food's brand; unknown foods get a NULL brand."""
    brands = t["food_info"].select("food_id", "brand_name")
    return t["food_store"].join(brands, "food_id", "left")


def item_popularity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Purchase rows per food with its brand and suggested retail price, most bought first.

    Purchases are counted per food_id before the join, so food_info meets one row per food
    rather than every purchase; the per-food counts are already partitioned by food_id,
    which the final grouping reuses without another shuffle.
    """
    t = as_tables(spark, tables)
    per_food = (
        t["customer_food"]
        .where(F.col("food_id").isNotNull())
        .groupBy("food_id")
        .agg(F.count("customer_id").alias("_n"))
    )
    foods = t["food_info"].select("food_id", "brand_name", "srp")
    grouped = per_food.join(foods, "food_id").groupBy("food_id", "brand_name", "srp").agg(
        F.sum("_n").alias("number_of_people_purchasing")
    )
    return grouped.select(
        "food_id",
        "brand_name",
        F.col("srp").alias("suggested_retail_price"),
        "number_of_people_purchasing",
    ).orderBy(F.col("number_of_people_purchasing").desc(), F.col("food_id").asc())


def store_brand_counts(t) -> DataFrame:
    """(store_id, brand_name, rows): stocking rows per store and brand."""
    return _stocking_with_brand(t).groupBy("store_id", "brand_name").agg(
        F.count(F.lit(1)).alias("rows")
    )


def top_brands_per_store(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` brands stocked most often in each store, by stocking rows.

    Ties break by brand in code-point order with NULL last, so the cut is deterministic.
    """
    t = as_tables(spark, tables)
    counts = store_brand_counts(t).withColumnRenamed("rows", "brand_popularity")
    top = top_k_per_group(
        counts,
        ["store_id"],
        [F.col("brand_popularity").desc(), F.col("brand_name").asc_nulls_last()],
        k,
        rank_col="_rank",
    )
    return top.orderBy(F.col("store_id").asc_nulls_last(), F.col("_rank")).select(
        "store_id", "brand_name", "brand_popularity"
    )


def brand_share_per_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every brand's share of a store's stocking rows, with no top-k cut."""
    t = as_tables(spark, tables)
    counts = store_brand_counts(t).withColumnRenamed("rows", "food_rows")
    return share_within(counts, ["store_id"], "food_rows", "share")


def customer_brand_weights(t) -> DataFrame:
    """(customer_id, brand_name, w): purchase rows per customer and brand."""
    return link_weights(_purchases_with_brand(t), ["customer_id", "brand_name"], "w")


def brand_profile_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per brand, joined purchase rows in total and by buyer gender, education and income
    band: the full counts behind the brand customer profile."""
    t = as_tables(spark, tables)
    counts = weighted_profile_counts(customer_brand_weights(t), "brand_name", t["customer_info"])
    return counts.select("brand_name", "total_rows", *PROFILE_COUNT_COLUMNS)


def brand_customer_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """For each brand, its buyers' most common gender, education and income band, weighted
    by purchase rows (and by repeated customer rows)."""
    t = as_tables(spark, tables)
    counts = weighted_profile_counts(customer_brand_weights(t), "brand_name", t["customer_info"])
    return counts.select("brand_name", *dominant_profile_columns())


def brand_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Purchase rows and distinct buying customers per brand, most customers first.

    Two explicit stages, (brand, customer) then brand, keep the distinct count skew-safe:
    a brand bought by a third of all customers still spreads over many tasks in stage one.
    """
    t = as_tables(spark, tables)
    per_customer = customer_brand_weights(t)
    per_brand = per_customer.groupBy("brand_name").agg(
        F.sum("w").alias("purchase_rows"), F.count("customer_id").alias("distinct_customers")
    )
    return per_brand.orderBy(
        F.col("distinct_customers").desc(),
        F.col("purchase_rows").desc(),
        F.col("brand_name").asc_nulls_last(),
    )


def top_brands_per_income_band(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` brands with most purchase rows within each customer income band."""
    t = as_tables(spark, tables)
    bands = link_weights(t["customer_info"], ["customer_id", "avg_yearly_income"], "_wc")
    joined = customer_brand_weights(t).join(bands, "customer_id")
    counts = joined.groupBy("avg_yearly_income", "brand_name").agg(
        F.sum(F.col("w") * F.col("_wc")).alias("purchase_rows")
    )
    top = top_k_per_group(
        counts,
        ["avg_yearly_income"],
        [F.col("purchase_rows").desc(), F.col("brand_name").asc_nulls_last()],
        k,
    )
    return top.select("avg_yearly_income", "rank", "brand_name", "purchase_rows").orderBy(
        *listed_order("avg_yearly_income", INCOME_BANDS), F.col("rank")
    )


def brand_pair_cooccurrence(
    spark: SparkSession,
    tables: Tables,
    block_size: int = 2048,
) -> DataFrame:
    """For each pair of different brands, the customers who bought both.

    The pairs of a customer's brands are generated in blocks (``pairs_within_groups``), so
    a house account that bought nearly every brand is spread over many tasks.
    """
    t = as_tables(spark, tables)
    bought = _purchases_with_brand(t).select("customer_id", "brand_name")
    pairs = pairs_within_groups(
        bought, "customer_id", "brand_name", block_size, left="brand_a", right="brand_b"
    )
    counts = pairs.groupBy("brand_a", "brand_b").agg(F.count(F.lit(1)).alias("customers"))
    return counts.orderBy(F.col("customers").desc(), F.col("brand_a"), F.col("brand_b"))


def brand_store_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """How widely each brand is stocked: the distinct stores holding any of its foods, and
    that number as a share of all stores that stock anything. Widest first."""
    t = as_tables(spark, tables)
    stocked = _stocking_with_brand(t).where(
        F.col("store_id").isNotNull() & F.col("brand_name").isNotNull()
    )
    per_brand = stocked.groupBy("brand_name").agg(F.countDistinct("store_id").alias("stores"))
    all_stores = (
        t["food_store"]
        .where(F.col("store_id").isNotNull())
        .agg(F.countDistinct("store_id").alias("_stocking_stores"))
    )
    return (
        per_brand.crossJoin(F.broadcast(all_stores))
        .select(
            "brand_name",
            "stores",
            (F.col("stores") / F.col("_stocking_stores")).alias("store_share"),
        )
        .orderBy(F.col("stores").desc(), F.col("brand_name").asc())
    )


def brand_margin(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sales, cost of goods and gross margin per brand, over till lines whose sales and cost
    are both known.

    A line or its food delivered more than once counts once. Lines whose food is missing,
    unknown or without a brand make up the NULL brand. Lines are totalled per food before
    food_info joins, so a food sold very often does not weigh on one task.
    """
    t = as_tables(spark, tables)
    known = t["sales_fact"].where(F.col("store_sales").isNotNull() & F.col("store_cost").isNotNull())
    lines = without_copies(known.select("sale_id", "store_sales", "store_cost"), "sale_id")
    foods = without_copies(t["sale_food"], "sale_id")
    per_food = lines.join(foods, "sale_id", "left").groupBy("food_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("store_sales").alias("sales"), F.sum("store_cost").alias("costs")
    )
    totals = (
        per_food.join(t["food_info"].select("food_id", "brand_name"), "food_id", "left")
        .groupBy("brand_name")
        .agg(
            F.sum("lines").alias("sale_rows"),
            F.sum("sales").cast("decimal(28,4)").alias("total_sales"),
            F.sum("costs").cast("decimal(28,4)").alias("total_costs"),
        )
    )
    margin = (F.col("total_sales") - F.col("total_costs")).cast("decimal(28,4)")
    ratio = F.try_divide(margin.cast("double"), F.col("total_sales").cast("double"))
    return totals.select("*", margin.alias("gross_margin"), ratio.alias("margin_ratio"))


def brand_gaps_per_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Brands that a store's customers buy but the store does not stock, with the number of
    those customers.

    A customer's brands are folded into arrays of about ``BRANDS_PER_ARRAY``, and the store
    links are dealt out before the arrays unfold, so a customer with very many stores and
    brands is spread over all tasks.
    """
    t = as_tables(spark, tables)
    bought = (
        _purchases_with_brand(t).where(F.col("brand_name").isNotNull()).select("customer_id", "brand_name").distinct()
    )
    arrays = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / BRANDS_PER_ARRAY).alias("arrays"))
    folded = (
        bought.join(arrays, "customer_id")
        .groupBy("customer_id", F.pmod(F.xxhash64("brand_name"), F.col("arrays")).alias("array_no"))
        .agg(F.collect_list("brand_name").alias("brands"))
    )
    stores = t["store_info"].select("store_id").distinct()
    links = t["customer_store"].select("customer_id", "store_id").distinct().join(stores, "store_id", "left_semi")
    # A given number of partitions keeps them from being merged for the little they hold yet.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = (
        links.join(folded, "customer_id")
        .repartition(parts, "store_id", "customer_id", "array_no")
        .select("store_id", F.explode("brands").alias("brand_name"))
        .groupBy("store_id", "brand_name")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    stocked = _stocking_with_brand(t).select("store_id", "brand_name").distinct()
    return wanted.join(stocked, ["store_id", "brand_name"], "left_anti")
