"""Differences between two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.sources.tables import Tables, as_tables


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The distinct rows that two deliveries of a table hold in different numbers.

    Adds ``change`` (``added`` or ``removed`` if only one delivery has the row's ``key``, else ``changed``),
    ``old_copies`` and ``new_copies``. Taking the old copies out of the old delivery and putting the new ones in gives
    the new delivery. NULL equals NULL.
    """
    columns = old.columns
    both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    rows = both.groupBy(*columns).agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies"))
    same_key = Window.partitionBy(key)
    change = F.when(F.sum("old_copies").over(same_key) == 0, "added").when(F.sum("new_copies").over(same_key) == 0, "removed")
    marked = rows.withColumn("change", change.otherwise("changed")).where("old_copies <> new_copies")
    return marked.select(*columns, "change", "old_copies", "new_copies")


def table_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Customer rows that the next export adds, removes or changes."""
    t = as_tables(spark, tables)
    return changed_rows(t["customer_info"], t["customer_info_next"], "customer_id")
