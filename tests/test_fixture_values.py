"""Rollups, bills and KPIs on a small hand-made fact table with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gpumeter.operators import billing, facts, profiles, reports, rollups
from gpumeter.schemas import FACT_SCHEMA

# One-hour samples made up for the test, on Tuesday 2026-03-10: (hour, node, slot, job, utilization, memory GB).
SAMPLES = [
    (8, "4", "2", "71", 20.0, 10.0),
    (9, "4", "2", "71", 40.0, 20.0),
    (10, "4", "3", "71", 60.05, 18.01),
    (11, "5", "2", "72", 90.0, 22.0),
    (12, "5", "2", "72", 94.0, 16.0),
    (13, "5", "3", "73", 0.0, 1.0),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = []
    for hour, node, slot, job, u, m in SAMPLES:
        category = "low" if u < 20 else "medium" if u < 80 else "high"
        rows.append((dt.datetime(2026, 3, 10, hour), node, slot, job, u, m, 24.0, 3600.0, category, m / 24.0, u / 100))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_time_rollups(fact):
    hourly = rollups.time_usage(fact, "hourly").collect()
    assert len(hourly) == 6 and all(r.gpu_hours == 1.0 for r in hourly)
    for interval, day in (("daily", 10), ("weekly", 15), ("monthly", 31)):
        (row,) = rollups.time_usage(fact, interval).collect()
        assert row.time_period == dt.datetime(2026, 3, day)
        # The mean utilization, 50.675, is a rounding tie.
        assert (row.gpu_utilization_percent_mean, row.gpu_utilization_percent_max, row.gpu_utilization_percent_min) == (50.68, 94.0, 0.0)
        assert (row.memory_used_gb_mean, row.memory_used_gb_max, row.memory_used_gb_sum) == (14.5, 22.0, 87.01)
        assert (row.job_id_nunique, row.node_id_nunique, row.gpu_id_nunique, row.gpu_hours) == (3, 2, 2, 6.0)
        assert row.effective_gpu_hours == pytest.approx(3.0408)


def test_node_and_job_rollups(fact):
    nodes = _by(rollups.node_usage(fact), "node_id")
    assert nodes["4"].gpu_utilization_percent_mean == 40.02 and nodes["5"].gpu_utilization_percent_mean == 61.33
    assert nodes["4"].memory_used_gb_sum == 48.01 and nodes["4"].memory_hours == pytest.approx(144.03)
    jobs = _by(rollups.job_usage(fact), "job_id")
    assert jobs["72"].gpu_utilization_percent_mean == 92.0 and jobs["72"].memory_hours == pytest.approx(76.0)
    assert jobs["71"].memory_used_gb_mean == 16.0 and jobs["71"].memory_gb_hours == pytest.approx(48.01)


def test_billing(fact):
    bills = _by(billing.job_billing(fact), "job_id")
    assert (bills["71"].gpu_cost, bills["71"].cluster_overhead, bills["71"].total_cost) == (3.0, 0.15, 3.15)
    assert bills["72"].memory_overage_gb == pytest.approx(3.0)
    assert (bills["72"].memory_overage_cost, bills["72"].subtotal, bills["72"].total_cost) == (0.6, 5.2, 5.46)
    assert bills["73"].total_cost == 0.0 and {b.user_id for b in bills.values()} == {"demo_user"}


def test_user_mapping(spark, fact):
    bills = billing.job_billing(fact)
    subs = spark.createDataFrame([(71, "ann"), (73, "ann"), (72, "bo")], "job_id long, user_id string")
    by_user = _by(billing.cost_by_user(bills, subs), "user_id")
    assert by_user["ann"].total_cost == pytest.approx(3.15) and by_user["bo"].total_cost == pytest.approx(5.46)
    mapped = _by(billing.user_mapping(bills, subs.limit(1)), "job_id")
    assert mapped["72"].user_id == "unknown"
    assert {r.user_id for r in billing.user_mapping(bills, subs.limit(0)).collect()} == {"demo_user"}


def test_dominant_type_and_persistence(fact):
    persistence = _by(profiles.job_persistence(fact), "job_id")
    assert persistence["71"].duration_hours == 2.0 and persistence["73"].duration_hours == 0.0
    assert persistence["72"].job_type == "Training" and persistence["73"].job_type == "Idle"


def test_kpis(fact):
    head = reports.kpi_headline(fact).first()
    assert head.total_gpu_hours == 6.0 and head.active_jobs == 3
    assert head.avg_utilization == pytest.approx(50.675) and head.total_cost == pytest.approx(8.61)
    pat = reports.kpi_patterns(facts.enrich_fact(fact)).first()
    assert pat.work_hours_utilization == pytest.approx(56.81) and pat.training_percent == pytest.approx(100 / 3)
    assert pat.avg_memory_per_utilization == pytest.approx(34.2915, abs=1e-4)
    assert pat.avg_job_duration_hours == pytest.approx(1.0)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert rollups.time_usage(empty, "hourly").count() == 0
    assert billing.job_billing(empty).count() == 0
    head = reports.kpi_headline(empty).first()
    assert (head.total_gpu_hours, head.total_cost, head.active_jobs, head.avg_utilization) == (0.0, 0.0, 0, None)


def test_gap_fill_and_calendar_edges(spark):
    def fact_at(*stamps):
        rows = [(s, "1", "0", "7", 50.0, 1.0, 24.0, 60.0, "medium", 1 / 24, 0.5) for s in stamps]
        return spark.createDataFrame(rows, FACT_SCHEMA)

    hours = rollups.time_usage(fact_at(dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 13, 5)), "hourly")
    rows = sorted(hours.collect())
    assert [r.time_period.hour for r in rows] == [10, 11, 12, 13]
    assert rows[1].duration_seconds_sum == 0 and rows[1].gpu_utilization_percent_mean is None
    assert rows[1].effective_gpu_hours is None and rows[1].job_id_nunique == 0
    weeks = rollups.time_usage(fact_at(dt.datetime(2024, 1, 7, 23, 59, 59), dt.datetime(2024, 1, 8)), "weekly")
    assert sorted(r.time_period for r in weeks.collect()) == [dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 14)]
    months = rollups.time_usage(fact_at(dt.datetime(2024, 2, 3), dt.datetime(2024, 4, 9)), "monthly")
    got = sorted((r.time_period, r.duration_seconds_sum) for r in months.collect())
    assert got == [(dt.datetime(2024, 2, 29), 60.0), (dt.datetime(2024, 3, 31), 0.0), (dt.datetime(2024, 4, 30), 60.0)]


def test_top_jobs_tie_break(spark):
    rows = [("999", 5.0, "Idle"), ("1000", 5.0, "Idle"), ("12", 1.0, "Training")]
    df = spark.createDataFrame(rows, "job_id string, gpu_hours double, job_type string")
    got = [(r.rank, r.job_id) for r in reports.top_jobs(df, 2).collect()]
    assert got == [(1, "999"), (2, "1000")]


def test_evolve_schema_fills_missing_ratio(spark, fact):
    old = fact.drop("gpu_efficiency_ratio").limit(3)
    both = facts.evolve_schema(old, fact)
    assert both.count() == 9
    assert both.where(F.col("gpu_efficiency_ratio").isNull()).count() == 3


def test_zero_utilization_has_no_memory_per_point(spark):
    rows = [
        (dt.datetime(2024, 12, 19, 10), "1", "0", "5", 0.0, 2.0, 24.0, 60.0, "low", 2 / 24, 0.0),
        (dt.datetime(2024, 12, 19, 10), "1", "0", "5", 50.0, 2.0, 24.0, 60.0, "medium", 2 / 24, 0.5),
    ]
    enriched = facts.enrich_fact(spark.createDataFrame(rows, FACT_SCHEMA))
    assert sorted(r.memory_per_utilization or -1 for r in enriched.collect()) == [-1, 4.0]
    (node,) = rollups.node_usage(enriched, enriched=True).collect()
    assert node.memory_per_utilization_mean == 4.0


def test_dedupe_keeps_rows_differing_by_a_null(spark):
    # Made-up rows for the test: an exact copy, a copy with a null, and a copy of that.
    base = (dt.datetime(2024, 12, 19, 10), "1", "0", "5", 10.0, 2.0, 24.0, 60.0, "low", 2 / 24, 0.1)
    with_null = base[:10] + (None,)
    df = spark.createDataFrame([base, base, with_null, with_null], FACT_SCHEMA)
    assert facts.dedupe_fact(df).count() == 2


def test_nan_readings_count_as_missing(spark):
    # Made-up rows for the test: one sample carries NaN readings.
    rows = [
        (dt.datetime(2024, 12, 19, 10), "1", "0", "5", float("nan"), float("nan"), 24.0, 60.0, "high", None, None),
        (dt.datetime(2024, 12, 19, 10, 1), "1", "0", "5", 40.0, 2.0, 24.0, 60.0, "medium", 2 / 24, 0.4),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    (bill,) = billing.job_billing(fact).collect()
    assert bill.gpu_utilization_percent == 40.0 and bill.memory_used_gb == 2.0 and bill.duration_seconds == 120.0
    (hour,) = rollups.time_usage(fact, "hourly").collect()
    assert hour.gpu_utilization_percent_mean == 40.0 and hour.gpu_utilization_percent_max == 40.0
    types = {r.job_type for r in facts.enrich_fact(fact).collect()}
    assert types == {"Idle", "Inference"}
