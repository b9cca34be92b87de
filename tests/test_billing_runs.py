"""Invoices, deliveries, GPU occupancy, the job dimension's repair and the forecast, on small made-up samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gpumeter.operators import dimensions, facts, forecast, occupancy
from gpumeter.plans import billing_runs, deliveries
from gpumeter.schemas import FACT_SCHEMA, JOB_DIM_SCHEMA, JOB_SUBMISSIONS_SCHEMA, LEDGER_SCHEMA
from gpumeter.sources.store import TableStore

DAY = dt.datetime(2026, 10, 31)
MINUTE = dt.timedelta(minutes=1)


def _fact(spark, rows):
    full = [(at, node, gpu, job, use, 20.0, 24.0, 60.0, "medium", 20 / 24, 0.5) for at, node, gpu, job, use in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_runs_end_after_a_gap_and_pass_midnight(spark):
    at = [DAY, DAY, DAY + 5 * MINUTE, DAY + 10 * MINUTE + dt.timedelta(microseconds=1), DAY + 1438 * MINUTE, DAY + 1441 * MINUTE]
    rows = [(t, "1", "0", "7", 50.0) for t in at] + [(DAY + MINUTE, "1", "0", "0", 0.0), (None, "1", "0", "7", 50.0)]
    got = sorted(tuple(r) for r in occupancy.gpu_occupancy_log(_fact(spark, rows)).collect())
    assert got == [
        ("1", "0", "0", DAY + MINUTE, DAY + MINUTE, 1),
        ("1", "0", "7", DAY, DAY + 5 * MINUTE, 2),
        ("1", "0", "7", at[3], at[3], 1),
        ("1", "0", "7", at[4], at[5], 2),
    ]


def test_invoices_cover_valid_rows_of_real_jobs_once(spark, scratch):
    november = DAY + dt.timedelta(days=1)
    rows = [(DAY + i * MINUTE, "1", "0", "7", 50.0) for i in range(60)] + [(november, "1", "0", "7", 50.0)]
    rows += [(DAY, "1", "1", "8", 500.0), (DAY, "1", "1", "0", 50.0), (None, "1", "1", "7", 50.0), (DAY, "1", "1", "9", 50.0)]
    store = TableStore(spark, scratch)
    store.overwrite("usage_fact", _fact(spark, rows + rows[:30]))
    store.overwrite("job_submissions", spark.createDataFrame([(7, "ada ", "training", DAY)], JOB_SUBMISSIONS_SCHEMA))
    for _ in range(2):
        got = {(r.user_id, r.time_period): r for r in billing_runs.monthly_invoice_run(spark, scratch, f"{scratch}/out").collect()}
        assert set(got) == {("ada ", DAY), ("ada ", dt.datetime(2026, 11, 30)), ("unknown", DAY)}
        assert got["ada ", DAY].jobs == 1 and got["ada ", DAY].gpu_hours == pytest.approx(1.0)
    assert spark.read.parquet(f"{scratch}/out/invoice_lines.parquet").count() == 3


def test_repaired_jobs_keep_one_row_and_do_not_change_again(spark):
    stored = [("0", "demo_user", "training", DAY + MINUTE), ("0", "demo_user", "training", DAY), ("7", "demo_user", "training", DAY)]
    subs = spark.createDataFrame([(7, "Ada", None, DAY - MINUTE), (8, "Bo", "idle", DAY)], JOB_SUBMISSIONS_SCHEMA)
    once = dimensions.with_scheduler_records(spark.createDataFrame(stored, JOB_DIM_SCHEMA), subs)
    assert sorted(tuple(r) for r in once.collect()) == [("0", "unknown", "unknown", DAY), ("7", "Ada", "unknown", DAY - MINUTE)]
    assert sorted(dimensions.with_scheduler_records(once, subs).collect()) == sorted(once.collect())


def test_forecast_follows_the_hours_of_the_week(spark):
    start = DAY - dt.timedelta(days=35)
    busy = [start + dt.timedelta(hours=h) for h in range(35 * 24 + 3) if (start + dt.timedelta(hours=h)).hour in (9, 10)]
    rows = [(t + i * MINUTE, "1", "0", "7", 50.0) for t in busy for i in range(60)] + [(start, "1", "0", "0", 0.0), (DAY + 2 * MINUTE, "1", "0", "0", 0.0)]
    got = forecast.capacity_forecast(_fact(spark, rows)).collect()
    by_time = {r.time_period: r for r in got}
    assert len(got) == len(by_time) == 336 and min(by_time) == DAY - dt.timedelta(days=7)
    for at, r in by_time.items():
        assert r.kind == ("forecast" if at >= DAY else "backtest")
        assert r.actual_gpu_hours == (None if at >= DAY else pytest.approx(float(at.hour in (9, 10))))
        assert r.forecast_gpu_hours > 0.4 if at.hour in (9, 10) else 0 <= r.forecast_gpu_hours < 0.1
    assert forecast.capacity_forecast(_fact(spark, [(None, "1", "0", "7", 50.0)])).count() == 0


def test_delivered_files_are_stored_once_by_their_own_headers(spark, scratch):
    files = [
        ("a.csv", "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n1793404800000,1,0,50.0,1024,7\n1793404800000,1,0,50.0,1024,7\n"),
        ("b.csv", "job_id,power_w,memory_mb,usage_percent,gpu_id,node_id,timestamp\n8,300.5,13046.0,120,1,2,n/a\n"),
        ("empty.csv", "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n"),
        ("old.csv", "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n1793404800000,1,0,50.0,1024,7\n"),
    ]
    store = TableStore(spark, scratch)
    store.overwrite("landing_files", spark.createDataFrame(files, "file_name string, content string"))
    store.overwrite("ingest_ledger", spark.createDataFrame([("old.csv", DAY, 1)], LEDGER_SCHEMA))
    out = f"{scratch}/out"
    got = sorted(deliveries.ingest_delivered_files(spark, scratch, out).collect(), key=lambda r: r.file_name)
    assert [(r.file_name, r.node_id, r.power_w, r.failed_rules) for r in got] == [
        ("a.csv", "1", None, []), ("a.csv", "1", None, []), ("b.csv", "2", 300.5, ["missing_timestamp", "utilization_out_of_range"]),
    ]
    assert got[2].memory_used_gb == 13046 / 1024 and got[0].timestamp == dt.datetime(2026, 10, 31)
    assert deliveries.ingest_delivered_files(spark, scratch, out).count() == 0
    ledger = TableStore(spark, out).read("ingest_ledger", LEDGER_SCHEMA)
    assert {(r.file_name, r.records_ingested) for r in ledger.collect()} == {("a.csv", 2), ("b.csv", 1), ("empty.csv", 0)}
    assert spark.read.parquet(f"{out}/usage_fact.parquet").count() == 2
    assert facts.RULES and spark.read.parquet(f"{out}/quarantine.parquet").where(F.size("failed_rules") == 2).count() == 1
