"""Physical plans: no Python in the hot path, filters reach the scan, top-k without a global sort."""

import pytest

from gpumeter.plans import analytics, storage


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name",
    ["hourly_usage", "job_usage_enriched", "job_billing_enriched", "kpi_headline", "memory_per_utilization_box",
     "late_sample_report", "filter_fact", "top_jobs", "approx_node_utilization_quantiles"],
)
def test_no_python_operators(spark, sf0001, name):
    plan = _plan(getattr(analytics, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_validation_has_no_python_operators(spark, sf0001):
    plan = _plan(storage.validate_fact(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filter_fact_pushes_filters_to_the_scan(spark, sf0001):
    df = analytics.filter_fact(spark, sf0001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "gpu_utilization_percent" in plan.split("PushedFilters")[1]


def test_top_jobs_is_a_top_k(spark, sf0001):
    plan = _plan(analytics.top_jobs(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(analytics.idle_gpu_hours(spark, sf0001))
    assert "memory_used_gb" not in plan and "usage_category" not in plan
