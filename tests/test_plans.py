"""Physical-plan properties the analyses rely on for scale."""

import inspect

import pytest

from shelfspark.plans import brands, customers, media, overview, promotions, sales, stores

ANALYSIS_MODULES = (overview, sales, customers, brands, media, promotions, stores)


def _analyses():
    for module in ANALYSIS_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables"]:
                yield name, fn


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", sorted(_analyses()))
def test_no_python_in_plans(spark, sf0001, name, fn):
    plan = physical_plan(fn(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


@pytest.mark.parametrize(
    "fn",
    [
        brands.top_brands_per_store,
        brands.top_brands_per_income_band,
        media.top_media_promos_per_store,
        promotions.top_promotions_per_store,
    ],
)
def test_top_k_limits_before_the_shuffle(spark, sf0001, fn):
    plan = physical_plan(fn(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_long_form_scans_sales_once(spark, sf0001):
    plan = physical_plan(sales.sales_costs_long(spark, sf0001))
    assert plan.count("sales_fact.parquet") == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = physical_plan(sales.sales_by_store(spark, sf0001))
    assert "ReadSchema: struct<store_id:bigint,store_sales:decimal(18,4)>" in plan
    assert "IsNotNull(store_id)" in plan
    plan = physical_plan(media.media_usage(spark, sf0001))
    assert "ReadSchema: struct<media_type:string>" in plan


def test_distinct_counts_run_in_two_stages(spark, sf0001):
    plan = physical_plan(media.media_reach(spark, sf0001))
    # Stage one is keyed by (medium, customer); only partial counts reach the medium key.
    assert "keys=[media_type#" in plan and "customer_id#" in plan
    assert plan.count("Exchange hashpartitioning") >= 2
