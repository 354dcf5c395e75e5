"""Dashboard pages: each builds the tables behind one page, writes the ones the page
shows, and returns its main table.

Where a page shows several views of one aggregate, the aggregate is computed once and
checkpointed to the shared checkpoint folder; the views are then cut from it, so the fact
table is scanned once per page and a lost executor costs a re-read of the small checkpoint,
not a recomputation from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans import customers, overview, sales, stores
from shelfspark.session import checkpoint_root, work_dir
from shelfspark.sinks.publish import publish
from shelfspark.sources.tables import Tables, as_tables


def overview_page(spark: SparkSession, tables: Tables) -> DataFrame:
    """Headline metrics: counts of customers, stores and foods, and mean sales and cost per
    sales row with display labels, as one row."""
    t = as_tables(spark, tables)
    return overview.overview_counts(spark, t).crossJoin(overview.avg_sales_costs(spark, t))


def sales_costs_page(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Totals of sales and of costs per store for side-by-side charts.

    Writes ``sales_by_store``, ``costs_by_store`` and ``sales_costs_long`` under ``out`` and
    returns the store table holding both totals.
    """
    out = out or work_dir(spark, "sales_costs_page")
    checkpoint_root(spark)
    totals = sales.store_totals(spark, tables).checkpoint(eager=True)
    merged = sales.merged_view(totals)
    publish(spark, sales.sales_view(totals), f"{out}/sales_by_store", replace=True)
    publish(spark, sales.costs_view(totals), f"{out}/costs_by_store", replace=True)
    publish(spark, sales.long_view(merged), f"{out}/sales_costs_long", replace=True)
    return merged


def customer_segment_page(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Share of customers per income band overall, and per store in long and wide form.

    Writes ``income_share``, ``store_income_share`` and ``store_income_matrix`` under
    ``out`` and returns the overall shares. The per-store band counts behind both store
    tables are computed once.
    """
    out = out or work_dir(spark, "customer_segment_page")
    checkpoint_root(spark)
    t = as_tables(spark, tables)
    overall = customers.income_share(spark, t)
    band_counts = customers.store_band_counts(t).checkpoint(eager=True)
    publish(spark, overall, f"{out}/income_share", replace=True)
    publish(spark, customers.share_view(band_counts), f"{out}/store_income_share", replace=True)
    publish(spark, customers.matrix_view(band_counts, shares=True), f"{out}/store_income_matrix", replace=True)
    return overall


def store_map_page(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Store rows with the countries they sell in (written as ``store_locations``), and the
    number of such rows per city and state, which is returned."""
    out = out or work_dir(spark, "store_map_page")
    path = f"{out}/store_locations"
    publish(spark, stores.store_locations(spark, tables), path, replace=True)
    return stores.cities_view(spark.read.parquet(path))

