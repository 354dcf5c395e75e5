"""Store-level views: locations for the map, a per-store scorecard and customer reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans.media import SKETCH_LG_K, approx_distinct
from shelfspark.plans.sales import MONEY
from shelfspark.sources.tables import Tables, as_tables

LOCATION_COLUMNS = (
    "store_id",
    "store_type",
    "store_city",
    "store_state",
    "store_sqft",
    "sales_country",
)


def store_locations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each store's directory row with every country it sells in; stores without sales
    appear once with a NULL country.

    Sales are reduced to distinct (store, country) pairs before the join, a few rows per
    store however many till lines there are.
    """
    t = as_tables(spark, tables)
    countries = (
        t["sales_fact"]
        .where(F.col("store_id").isNotNull())
        .select("store_id", "sales_country")
        .distinct()
    )
    joined = t["store_info"].join(countries, "store_id", "left")
    return joined.select(*LOCATION_COLUMNS).distinct()


def cities_view(locations: DataFrame) -> DataFrame:
    """Rows per (city, state) of a ``store_locations`` table, NULL cities and states left out."""
    located = locations.where(F.col("store_city").isNotNull() & F.col("store_state").isNotNull())
    return located.groupBy("store_city", "store_state").agg(F.count(F.lit(1)).alias("count"))


def stores_per_city(spark: SparkSession, tables: Tables) -> DataFrame:
    """Store-and-country rows per (city, state) for placing stores on a map; rows with a
    NULL city or state are left out."""
    return cities_view(store_locations(spark, tables))


def store_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per store_info row: sales rows, sales and cost totals, distinct linked
    customers and distinct stocked foods.

    The three per-store aggregates come out hash-partitioned on store_id, so joining them
    onto the directory needs no further shuffle of their rows.
    """
    t = as_tables(spark, tables)
    sales = (
        t["sales_fact"]
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("sales_rows"),
            F.sum("store_sales").cast(MONEY).alias("total_sales"),
            F.sum("store_cost").cast(MONEY).alias("total_costs"),
        )
    )
    customers = (
        t["customer_store"]
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.countDistinct("customer_id").alias("customers"))
    )
    foods = (
        t["food_store"]
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.countDistinct("food_id").alias("foods"))
    )
    joined = (
        t["store_info"]
        .select("store_id", "store_type")
        .join(sales, "store_id", "left")
        .join(customers, "store_id", "left")
        .join(foods, "store_id", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "store_id",
        "store_type",
        F.coalesce(F.col("sales_rows"), zero).alias("sales_rows"),
        "total_sales",
        "total_costs",
        F.coalesce(F.col("customers"), zero).alias("customers"),
        F.coalesce(F.col("foods"), zero).alias("foods"),
    )


def approx_store_customers(
    spark: SparkSession,
    tables: Tables,
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Estimated distinct linked customers per store (NULL store included)."""
    t = as_tables(spark, tables)
    return t["customer_store"].groupBy("store_id").agg(
        approx_distinct("customer_id", lg_k).alias("customers")
    )
