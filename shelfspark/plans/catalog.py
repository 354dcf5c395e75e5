"""The catalog of named analyses: what a user can pick in the query viewer, and export.

Each entry maps a name to its function and a one-line description. The query-viewer menu is
a fixed selection from it, in menu order.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans import (
    assortments,
    brands,
    customers,
    deliveries,
    forecast,
    media,
    overview,
    promotions,
    sales,
    sales_history,
    sales_reports,
    store_network,
    stores,
)
from shelfspark.plans.adhoc import run_readonly_sql
from shelfspark.plans.statements import query_text
from shelfspark.session import work_dir
from shelfspark.sinks.csv import write_csv_lines
from shelfspark.sources.tables import Tables, as_tables


@dataclass(frozen=True)
class Analysis:
    name: str
    run: Callable[..., DataFrame]
    description: str


def _entries() -> list[Analysis]:
    a = Analysis
    return [
        a("overview_counts", overview.overview_counts, "Customers, stores and foods on record"),
        a("avg_sales_costs", overview.avg_sales_costs, "Mean sales and cost per sales row"),
        a("store_directory", overview.store_directory, "Store information"),
        a("item_popularity", brands.item_popularity, "Most purchased items of all stores"),
        a("top_brands_per_store", brands.top_brands_per_store, "Top 10 brands stocked per store"),
        a("income_profile", customers.income_profile, "Customer profile by income level"),
        a("brand_customer_profile", brands.brand_customer_profile, "Main customer of each brand"),
        a("media_reach", media.media_reach, "Popular media types"),
        a(
            "top_media_promos_per_store",
            media.top_media_promos_per_store,
            "Top 10 promotion and media combinations per store",
        ),
        a("sales_by_store", sales.sales_by_store, "Total sales by store"),
        a("costs_by_store", sales.costs_by_store, "Total costs by store"),
        a("sales_costs_long", sales.sales_costs_long, "Sales and costs by store, long form"),
        a("income_share", customers.income_share, "Share of customers per income band"),
        a("store_income_share", customers.store_income_share, "Income mix of each store"),
        a("store_income_matrix", customers.store_income_matrix, "Income mix per store, wide"),
        a("media_usage", media.media_usage, "Rows per advertising medium"),
        a("promotion_reach", promotions.promotion_reach, "Customers reached per promotion"),
        a("store_locations", stores.store_locations, "Stores with the countries they sell in"),
        a("stores_per_city", stores.stores_per_city, "Store rows per city and state"),
        a(
            "store_income_count_matrix",
            customers.store_income_count_matrix,
            "Customer rows per store and income band, wide",
        ),
        a("brand_reach", brands.brand_reach, "Purchase rows and buyers per brand"),
        a(
            "top_brands_per_income_band",
            brands.top_brands_per_income_band,
            "Top 10 brands within each income band",
        ),
        a("brand_share_per_store", brands.brand_share_per_store, "Each brand's share of a store"),
        a("store_sales_share", sales.store_sales_share, "Each store's share of chain sales"),
        a("store_dominant_profile", customers.store_dominant_profile, "Main customer of each store"),
        a("education_profile", customers.education_profile, "Customer profile by education"),
        a("gender_profile", customers.gender_profile, "Customer profile by gender"),
        a(
            "media_promo_cooccurrence",
            media.media_promo_cooccurrence,
            "Customers having each medium and promotion",
        ),
        a("brand_pair_cooccurrence", brands.brand_pair_cooccurrence, "Brands bought together"),
        a("store_media_matrix", media.store_media_matrix, "Customers per store and medium, wide"),
        a("store_scorecard", stores.store_scorecard, "Per-store sales, customers and foods"),
        a(
            "sales_by_store_type_state",
            sales.sales_by_store_type_state,
            "Sales per store type and state",
        ),
        a("sales_by_country", sales.sales_by_country, "Sales per recorded country"),
        a(
            "customer_activity_summary",
            customers.customer_activity_summary,
            "Links and purchases per customer",
        ),
        a(
            "media_mix_per_income_band",
            media.media_mix_per_income_band,
            "Media used within each income band",
        ),
        a(
            "top_promotions_per_store",
            promotions.top_promotions_per_store,
            "Top 10 promotions per store by customers reached",
        ),
        a("store_income_long", customers.store_income_long, "Customer rows per store and band"),
        a("brand_profile_counts", brands.brand_profile_counts, "Buyer counts behind brand profiles"),
        a("late_arrivals_by_store", sales.late_arrivals_by_store, "Late till lines per store"),
        a("monthly_store_sales", sales.monthly_store_sales, "Sales per store and month"),
        a("store_margin", sales.store_margin, "Gross margin per store"),
        a("refunds_by_store", sales.refunds_by_store, "Refund lines per store"),
        a(
            "redelivered_sales_by_store",
            sales.redelivered_sales_by_store,
            "Till lines delivered twice, per store",
        ),
        a("brand_store_coverage", brands.brand_store_coverage, "Stores stocking each brand"),
        a("store_margin_trend", sales.store_margin_trend, "Gross margin per store and month"),
        a(
            "promotion_media_overlap",
            promotions.promotion_media_overlap,
            "Media used by each promotion's customers",
        ),
        a("brand_margin", brands.brand_margin, "Gross margin per brand"),
        a("brand_gaps_per_store", brands.brand_gaps_per_store, "Brands bought by a store's customers but not stocked"),
        a("promotion_response", promotions.promotion_response, "Purchases of customers reached and not reached"),
        a("forecast_store_sales", forecast.forecast_store_sales, "Daily sales per store for the next 28 days"),
        a("sales_known_at_close", sales_history.sales_known_at_close, "Sales of a day as known at later closes"),
        a("till_outages_per_store", sales_history.till_outages_per_store, "Unusually long gaps between a store's sales"),
        a("rolling_store_sales", sales_history.rolling_store_sales, "Sales per store over 28 days"),
        a("sales_subtotals", sales_reports.sales_subtotals, "Sales by country, state and type with all subtotals"),
        a("sale_amount_quantiles", sales_reports.sale_amount_quantiles, "Median and high percentiles of till amounts"),
        a("table_changes", deliveries.table_changes, "Customer rows that the next export changes"),
        a("similar_stores", assortments.similar_stores, "Stores with largely the same foods"),
        a("food_bundles", assortments.food_bundles, "Sets of foods that many customers bought"),
        a("recommend_foods", assortments.recommend_foods, "Ten foods for each customer to try"),
        a("customer_taste_segments", assortments.customer_taste_segments, "Customers in eight segments that buy alike"),
        a("store_map_markers", store_network.store_map_markers, "Map markers at the recorded store positions"),
        a("store_closure_impact", store_network.store_closure_impact, "Customers of one store only, and the nearest other store"),
        a("approx_media_reach", media.approx_media_reach, "Estimated customers per medium"),
        a(
            "approx_promotion_reach",
            promotions.approx_promotion_reach,
            "Estimated customers per promotion",
        ),
        a("approx_store_customers", stores.approx_store_customers, "Estimated customers per store"),
    ]


ANALYSES: dict[str, Analysis] = {e.name: e for e in _entries()}

# The query viewer's menu, in order.
QUERY_VIEWER_MENU = (
    "store_directory",
    "item_popularity",
    "top_brands_per_store",
    "income_profile",
    "brand_customer_profile",
    "media_reach",
    "top_media_promos_per_store",
)

# The analyses behind the dashboard pages, refreshed together.
DASHBOARD_ANALYSES = (
    "overview_counts",
    "avg_sales_costs",
    "store_directory",
    "item_popularity",
    "top_brands_per_store",
    "income_profile",
    "brand_customer_profile",
    "media_reach",
    "top_media_promos_per_store",
    "sales_by_store",
    "costs_by_store",
    "sales_costs_long",
    "income_share",
    "store_income_share",
    "store_income_matrix",
    "media_usage",
    "promotion_reach",
    "store_locations",
    "stores_per_city",
    "store_income_count_matrix",
)


def run_analysis(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Run the analysis registered under ``name``."""
    if name not in ANALYSES:
        raise KeyError(f"unknown analysis {name!r}; known: {', '.join(ANALYSES)}")
    return ANALYSES[name].run(spark, tables)


def definition(name: str) -> str:
    """What analysis ``name`` computes, for display beside its result: for those of the query viewer
    a query that can be pasted into the ad-hoc box, otherwise the description and docstring."""
    if name not in ANALYSES:
        raise KeyError(f"unknown analysis {name!r}")
    if text := query_text(name):
        return text
    entry = ANALYSES[name]
    return f"{entry.description}\n\n{inspect.getdoc(entry.run) or ''}".strip()


def named_query_catalog(spark: SparkSession, tables: Tables) -> DataFrame:
    """The query viewer's menu: position, name, output columns and current row count.

    The counts are computed by Spark in one job, as a union of one-row aggregates over each
    analysis (sorts under a count are dropped by the optimizer); only the column names,
    known from the plans, come from the driver.
    """
    t = as_tables(spark, tables)
    rows = []
    for position, name in enumerate(QUERY_VIEWER_MENU, start=1):
        df = run_analysis(spark, t, name)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(position).cast("int").alias("position"),
                F.lit(name).alias("query_name"),
                F.array(*[F.lit(c) for c in df.columns]).alias("output_columns"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, rows)


def named_query_definitions(spark: SparkSession, tables: Tables) -> DataFrame:
    """The query text of every analysis in the query viewer, and the rows that it returns now.

    Each text is run through the read-only gate for ad-hoc queries, as a user would run it.
    """
    rows = []
    for name in QUERY_VIEWER_MENU:
        text = query_text(name)
        count = run_readonly_sql(spark, tables, text).agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(count.select(F.lit(name).alias("query_name"), F.lit(text).alias("definition"), "row_count"))
    return reduce(DataFrame.unionByName, rows)


def export_query_csv(
    spark: SparkSession,
    tables: Tables,
    name: str = "top_brands_per_store",
    out: str | None = None,
) -> DataFrame:
    """Run analysis ``name`` and write it as CSV text for download (header line, no index
    column, rows in result order); return the written lines as ``(line_no, line)``."""
    target = out or f"{work_dir(spark, 'export_query_csv')}/{name}.csv"
    return write_csv_lines(spark, run_analysis(spark, tables, name), target)
