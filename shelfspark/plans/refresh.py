"""Recompute every dashboard analysis and publish each result as its own table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans import customers, sales, stores
from shelfspark.plans.catalog import DASHBOARD_ANALYSES, run_analysis
from shelfspark.session import checkpoint_root, work_dir
from shelfspark.sinks.publish import JobRun
from shelfspark.sources.tables import Tables, as_tables


def _shared_builders(
    spark: SparkSession, t, missing: set[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Builders for the analyses that share an intermediate result.

    The per-store sales totals feed three tables and the per-store income-band counts three
    more; each is computed once (checkpointed to the shared folder) when any table that
    needs it is missing. The city counts are read from the published store locations.
    """
    builders: dict[str, Callable[[], DataFrame]] = {}
    if missing & {"sales_by_store", "costs_by_store", "sales_costs_long"}:
        totals = sales.store_totals(spark, t).checkpoint(eager=True)
        builders["sales_by_store"] = lambda: sales.sales_view(totals)
        builders["costs_by_store"] = lambda: sales.costs_view(totals)
        builders["sales_costs_long"] = lambda: sales.long_view(sales.merged_view(totals))
    if missing & {"store_income_share", "store_income_matrix", "store_income_count_matrix"}:
        bands = customers.store_band_counts(t).checkpoint(eager=True)
        builders["store_income_share"] = lambda: customers.share_view(bands)
        builders["store_income_matrix"] = lambda: customers.matrix_view(bands, shares=True)
        builders["store_income_count_matrix"] = lambda: customers.matrix_view(bands, shares=False)
    return builders


def dashboard_refresh(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    names=DASHBOARD_ANALYSES,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Write each analysis to ``<out>/<name>`` and return ``(analysis_name, row_count)``.

    A table appears under its final name only once completely written. Rerunning with the
    same ``out`` after a stop finishes the missing tables; after a finished run it replaces
    them all from the current input. Analyses that share an intermediate
    result are cut from one computation of it, so the sales feed is not scanned once per
    table; ``stores_per_city`` is counted from the published ``store_locations`` table,
    which is therefore written whenever it is needed. The remaining work is independent, so up to ``concurrent_jobs`` tables are
    submitted to Spark at once. The row counts are read back from the published tables
    (Parquet footers), all in one job.
    """
    out = out or work_dir(spark, "dashboard_refresh")
    checkpoint_root(spark)
    t = as_tables(spark, tables)
    names = list(names)
    run = JobRun(spark, out)
    missing = {n for n in names if not run.has(n)}
    builders = _shared_builders(spark, t, missing)
    if "stores_per_city" in missing:
        locations = f"{out}/store_locations"
        run.publish(run_analysis(spark, t, "store_locations"), "store_locations")
        builders["stores_per_city"] = lambda: stores.cities_view(spark.read.parquet(locations))

    def build(name: str) -> DataFrame:
        return builders[name]() if name in builders else run_analysis(spark, t, name)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        done = [
            pool.submit(lambda n: run.has(n) or run.publish(build(n), n), n)
            for n in names
            if n in missing
        ]
        for future in done:
            future.result()
    run.finish()
    counts = [
        spark.read.parquet(f"{out}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("analysis_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
