"""Readings off the usual grid, odd landing files, odd times, and rewrites that replace."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gpumeter.functions import time as tfn
from gpumeter.operators import billing, rollups
from gpumeter.plans import publishing
from gpumeter.schemas import FACT_SCHEMA
from gpumeter.sources import exports, tables

DAY = dt.datetime(2026, 10, 5)


def _fact(spark, readings, at=DAY):
    rows = [(at, "1", "0", job, u, 2.0, 24.0, 3600.0, "low", 2 / 24, None) for job, u in readings]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_sums_keep_all_digits_and_survive_large_readings(spark):
    fact = _fact(spark, [("a", 33.333333), ("b", 0.00004), ("c", 1e16), ("c", 50.0), ("d", float("inf")), ("e", 0.015), ("e", 0.035)])
    bills = {r.job_id: r.gpu_utilization_percent for r in billing.job_billing(fact).collect()}
    assert bills["a"] == pytest.approx(33.333333, abs=1e-12) and bills["b"] == pytest.approx(0.00004, abs=1e-15)
    assert bills["c"] == pytest.approx(5e15) and bills["d"] == float("inf")
    jobs = {r.job_id: r.gpu_utilization_percent_mean for r in rollups.job_usage(fact).collect()}
    assert jobs["e"] == 0.02 and jobs["c"] == pytest.approx(5e15)


def test_landing_files_are_read_by_their_own_header(spark, scratch):
    # Made-up files: usual order, other order with extra columns and decimals, a header alone.
    files = {
        "a.csv": "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n1795526473126,1,0,50.5,13046,7\n",
        "b (1).csv": "job_id,power_w,memory_mb,usage_percent,gpu_id,node_id,timestamp\n8,300,13046.0,,1,2,1795526473126.0\n9,300,,x,1,2,\n",
        "c.csv": "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    got = {tuple(r) for r in tables.read_landing_csv(spark, scratch).collect()}
    assert got == {
        ("a.csv", "1795526473126", "1", "0", 50.5, 13046, "7"),
        ("b (1).csv", "1795526473126.0", "2", "1", None, 13046, "8"),
        ("b (1).csv", None, "2", "1", None, None, "9"),
    }


def test_times_with_blanks_and_zones(spark):
    raw = ["\t2026-10-05T02:00:00+02:00\n", "2026-10-05T00:00:00+0200", "2026-10-05T00:00:00+99:99", "2026-10-05 00:00:00"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string").select(tfn.parse_timestamp(F.col("raw")))
    assert [r[0] for r in df.collect()] == [DAY, None, None, DAY]


def test_instants_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            ts = F.lit("2026-10-05 00:20:00").cast("timestamp_ntz")
            df = spark.range(1).select(F.window(tfn.to_instant(ts), "1 hour").alias("w"))
            assert df.select(tfn.from_instant(F.col("w.start"))).first()[0] == DAY
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_republish_leaves_no_rows(spark, scratch):
    df = spark.range(5)
    exports.publish_snapshot(df, scratch, "r1")
    exports.publish_snapshot(df, scratch, "2026-10-05 10:00")
    exports.publish_snapshot(df.limit(0), scratch, "r1")
    left = exports.read_snapshot(spark, scratch, df.schema).groupBy("run_id").count().collect()
    assert [tuple(r) for r in left] == [("2026-10-05 10:00", 5)]


def test_backfill_drops_dates_that_are_gone(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for days in ((0, 1), (1,)):
        facts = [_fact(spark, [("a", 1.0)], DAY + dt.timedelta(days=d)) for d in days]
        facts[0].union(facts[-1]).write.mode("overwrite").parquet(tables.table_path(source, "usage_fact"))
        dates = {r.event_date for r in publishing.backfill_fact_history(spark, source, out).collect()}
        assert dates == {(DAY + dt.timedelta(days=d)).date() for d in days}
