"""Cleaned copies of the retail tables: one spelling per category value, no repeated deliveries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schema import READABLE_SCHEMAS
from shelfspark.session import work_dir
from shelfspark.sinks.publish import JobRun
from shelfspark.sources.tables import Tables, as_tables

CATEGORY_COLUMNS = {
    "customer_info": ("gender", "education", "avg_yearly_income"),
    "food_info": ("brand_name",),
    "promotion": ("promotion_name",),
    "sales_fact": ("sales_country",),
    "customer_media": ("media_type",),
}
# Tables whose equal rows are repeated deliveries; in the others a repeated row is a fact.
DELIVERED_ONCE = ("customer_info", "sales_fact", "sale_food")


def spelling_changes(df: DataFrame, column: str) -> DataFrame:
    """Spellings of ``column`` to replace: ``old_value``, ``new_value``, ``changed_rows``.

    Values that are equal without case and white space are one value. It takes its most
    frequent spelling, of equally frequent ones the first in code-point order.
    """
    spellings = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("old_value"))
        .agg(F.count(F.lit(1)).alias("changed_rows"))
        .withColumn("value", F.regexp_replace(F.lower("old_value"), r"(?U)\s", ""))
    )
    usual = spellings.groupBy("value").agg(
        F.min(F.struct(-F.col("changed_rows"), F.col("old_value").alias("text")))["text"].alias("new_value")
    )
    return spellings.join(usual, "value").where("old_value <> new_value").select("old_value", "new_value", "changed_rows")


def clean_retail_tables(
    spark: SparkSession, tables: Tables, out: str | None = None, concurrent_jobs: int = 4
) -> DataFrame:
    """Write a cleaned copy of every retail table to ``<out>/<table>.parquet``, where any
    analysis can read it, and return the spellings that were replaced.

    Category values take one spelling each (see ``spelling_changes``). Equal rows of
    customer_info, sales_fact and sale_food are kept once. All else is copied unchanged. The
    report (table_name, column_name, old_value, new_value, changed_rows) is also written to
    ``<out>/changes``. A rerun finishes a stopped run and replaces a finished one.
    """
    out = out or work_dir(spark, "clean_retail_tables")
    run = JobRun(spark, out)
    t = as_tables(spark, tables)
    found = [
        spelling_changes(t[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, columns in CATEGORY_COLUMNS.items()
        for column in columns
    ]
    run.publish(reduce(DataFrame.unionByName, found), "changes")
    changes = spark.read.parquet(f"{out}/changes")

    def write(table: str) -> None:
        run.publish(_cleaned(t[table], table, changes), f"{table}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        list(pool.map(write, READABLE_SCHEMAS))
    run.finish()
    return changes


def _cleaned(df: DataFrame, table: str, changes: DataFrame) -> DataFrame:
    columns = df.columns
    for column in CATEGORY_COLUMNS.get(table, ()):
        renamed = changes.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(
            F.col("old_value").alias(column), "new_value"
        )
        value = F.coalesce("new_value", column)
        df = df.join(renamed, column, "left").withColumn(column, value).drop("new_value")
    df = df.select(columns)
    return df.distinct() if table in DELIVERED_ONCE else df
