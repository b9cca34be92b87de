"""Scheduled run, exports, snapshots and fact maintenance: outputs, reruns and counts."""

import os

import pytest
from pyspark.sql import functions as F

from gpumeter.plans import analytics, publishing
from gpumeter.sources import exports, tables


@pytest.fixture(scope="module")
def expected_counts(spark, sf0001):
    results = publishing.run_results(tables.fact_history(spark, sf0001))
    return {name: df.count() for name, df in results.items()}


def test_aggregation_run_reports_and_replaces(spark, sf0001, scratch, expected_counts):
    for _ in range(2):
        summary = {r.result_name: r for r in publishing.aggregation_run(spark, sf0001, scratch, "run-1").collect()}
    assert {k: v.records for k, v in summary.items()} == expected_counts
    total = analytics.kpi_headline(spark, sf0001).first().total_cost
    assert summary["billing"].total_cost == pytest.approx(total)
    assert all(summary[k].total_cost is None for k in expected_counts if k != "billing")
    snap = spark.read.parquet(os.path.join(scratch, "billing_agg"))
    assert snap.select("run_id").distinct().count() == 1 and snap.count() == expected_counts["billing"]
    csv = exports.read_csv_export(spark, os.path.join(scratch, "exports", "hourly_usage"))
    assert csv.count() == expected_counts["hourly_usage"] and "time_period" in csv.columns


def test_publish_snapshots_keep_one_copy_per_run(spark, sf0001, scratch, expected_counts):
    rows = publishing.publish_snapshots(spark, sf0001, scratch).collect()
    assert sorted({(r.table_name, r.run_id) for r in rows}) == sorted(
        (f"{name}_agg", run) for name in expected_counts for run in ("r1", "r2")
    )
    assert all(r.rows == expected_counts[r.table_name[: -len("_agg")]] for r in rows)


def test_export_has_one_header_line(spark, scratch):
    path = os.path.join(scratch, "rows")
    exports.export_csv(spark.range(0, 5000, 1, 7).toDF("n"), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines.count("n") == 1 and len(lines) == 5001


def test_export_csv_overwrites_even_when_empty(spark, sf0001, scratch):
    path = os.path.join(scratch, "x")
    exports.export_csv(spark.range(5).toDF("n"), path)
    exports.export_csv(spark.range(0).toDF("n"), path)
    back = exports.read_csv_export(spark, path)
    assert back.count() == 0 and back.columns == ["n"]


def test_backfill_rerun_keeps_counts(spark, sf0001, scratch):
    first = {r.event_date: r.rows for r in publishing.backfill_fact_history(spark, sf0001, scratch).collect()}
    second = {r.event_date: r.rows for r in publishing.backfill_fact_history(spark, sf0001, scratch).collect()}
    history = tables.fact_history(spark, sf0001)
    assert first == second and sum(first.values()) == history.count()
    assert first.get(None, 0) == history.where(F.col("timestamp").isNull()).count()


def test_dedupe_rerun_is_stable(spark, sf0001, scratch):
    once = publishing.dedupe_fact(spark, sf0001, scratch).count()
    again = publishing.dedupe_fact(spark, sf0001, scratch).count()
    assert once == again == tables.fact_history(spark, sf0001).distinct().count()


def test_empty_history_reports_zero_records(spark, scratch):
    empty_tables = os.path.join(scratch, "tables")
    os.makedirs(empty_tables)
    rows = publishing.aggregation_run(spark, empty_tables, os.path.join(scratch, "out"), "r0").collect()
    assert sorted((r.result_name, r.records, r.total_cost) for r in rows) == sorted(
        (name, 0, None) for name in publishing.RUN_RESULTS
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_members_equal_the_single_jobs(spark, data_root, scale):
    sf0001 = os.path.join(data_root, scale)
    from pyspark.sql import functions as F

    from tests.compare import mismatch

    members = publishing.report_frames(tables.fact_history(spark, sf0001))
    time_rows = analytics.time_usage_enriched(spark, sf0001)
    singles = {
        "hourly": time_rows.where(F.col("interval") == "hourly").drop("interval"),
        "daily": time_rows.where(F.col("interval") == "daily").drop("interval"),
        "nodes": analytics.node_usage_enriched(spark, sf0001),
        "jobs": analytics.job_usage_enriched(spark, sf0001),
        "billing": analytics.job_billing_enriched(spark, sf0001),
        "job_persistence": analytics.job_persistence(spark, sf0001),
    }
    for name, single in singles.items():
        got = members[name].select(*single.columns).toPandas()
        problem = mismatch(got, single.toPandas())
        assert problem is None, (name, problem)
