"""Headline numbers and the store list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.formatting import double_label, round2_half_even
from shelfspark.sources.tables import Tables, as_tables


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def overview_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rows of customer_info, store_info and food_info, as one row.

    Every row counts, repeats included. Each count reads only Parquet footers.
    """
    t = as_tables(spark, tables)
    return (
        _row_count(t["customer_info"], "total_customer")
        .crossJoin(_row_count(t["store_info"], "total_store"))
        .crossJoin(_row_count(t["food_info"], "total_food"))
    )


def _exact_mean(col: str) -> Column:
    """Mean of the non-NULL values, from the exact decimal sum, as a double; NULL if none."""
    return F.try_divide(F.sum(col), F.count(col)).cast("double")


def avg_sales_costs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean store_sales and store_cost per sales row, rounded for display.

    Each mean skips only its own NULLs and counts every row, repeats and refunds included.
    The means are rounded to two places (halves to even on the double's exact value) and
    labelled with an ``M`` suffix, without scaling: 5.5 -> "5.5M".
    """
    t = as_tables(spark, tables)
    means = t["sales_fact"].agg(
        _exact_mean("store_sales").alias("_sales"), _exact_mean("store_cost").alias("_costs")
    )
    return means.select(
        round2_half_even(F.col("_sales")).alias("avg_sales"),
        round2_half_even(F.col("_costs")).alias("avg_costs"),
        double_label(F.col("_sales"), "M").alias("avg_sales_label"),
        double_label(F.col("_costs"), "M").alias("avg_costs_label"),
    )


def store_directory(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every store_info row, unchanged, ordered by store_id with NULL ids last."""
    t = as_tables(spark, tables)
    return t["store_info"].select(
        "store_id", "store_type", "store_city", "store_state", "store_sqft"
    ).orderBy(F.col("store_id").asc_nulls_last())
