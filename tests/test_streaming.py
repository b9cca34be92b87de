"""Streaming jobs: restarts from the checkpoint neither lose nor repeat lines, results equal batch."""

import os
import time

from pyspark.sql import functions as F

from gpumeter.operators import billing, facts
from gpumeter.operators.facts import build_fact
from gpumeter.plans.ingest import FACT_WITH_FILE
from gpumeter.plans.streams import BILL_SCHEMA, HOURLY_SCHEMA, QUARANTINE_SCHEMA
from gpumeter.schemas import LANDING_TABLE_SCHEMA
from gpumeter.sources import tables
from gpumeter.sources.store import TableStore
from gpumeter.streaming import jobs
from gpumeter.streaming.sources import landing_csv_stream, landing_table_stream
from tests.compare import mismatch


def _same(a, b):
    problem = mismatch(a.toPandas(), b.toPandas())
    assert problem is None, problem


def _stage(spark, tables_dir, landing_dir, part):
    """Write half of the landing lines (by file) as Parquet files into a landing folder."""
    raw = spark.read.schema(LANDING_TABLE_SCHEMA).parquet(tables.table_path(tables_dir, "gpu_telemetry"))
    half = raw.where((F.abs(F.hash("file_name")) % 2) == part)
    half.repartition(3, "file_name").write.mode("append").parquet(landing_dir)


def test_ingest_stream_restarts_exactly_once(spark, sf0001, scratch):
    landing_dir = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    checkpoint = os.path.join(scratch, "checkpoint")
    ledger = tables.read_table(spark, sf0001, "ingest_ledger")
    _stage(spark, sf0001, landing_dir, 0)
    jobs.ingest_stream(landing_table_stream(spark, landing_dir, 2), ledger, store, checkpoint)
    _stage(spark, sf0001, landing_dir, 1)
    # Restart twice: the second restart finds nothing new.
    for _ in range(2):
        jobs.ingest_stream(landing_table_stream(spark, landing_dir, 2), ledger, store, checkpoint)
    landing = tables.landing(spark, sf0001)
    expected = build_fact(landing.join(ledger.select("file_name"), "file_name", "left_anti"))
    _same(store.read("usage_fact", FACT_WITH_FILE), expected.select(*FACT_WITH_FILE.fieldNames()))


def test_running_bills_and_hours_equal_batch(spark, sf0001, scratch):
    landing_dir = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    _stage(spark, sf0001, landing_dir, 0)
    for part in (None, 1):
        if part is not None:
            _stage(spark, sf0001, landing_dir, part)
        jobs.running_bills(landing_table_stream(spark, landing_dir, 1), store, os.path.join(scratch, "ck-bills"))
        jobs.running_hourly_usage(landing_table_stream(spark, landing_dir, 1), store, os.path.join(scratch, "ck-hours"))
    fact = build_fact(tables.landing(spark, sf0001))
    _same(jobs.read_running_bills(store, BILL_SCHEMA), billing.job_billing(fact))
    hourly = jobs.read_running_hourly(store, HOURLY_SCHEMA)
    assert hourly.count() == fact.where(F.col("timestamp").isNotNull()).select(
        F.date_trunc("hour", "timestamp")).distinct().count()


def test_quarantine_stream_splits_lines(spark, sf0001, scratch):
    landing_dir = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    _stage(spark, sf0001, landing_dir, 0)
    _stage(spark, sf0001, landing_dir, 1)
    jobs.quarantine_stream(landing_table_stream(spark, landing_dir, 2), store, os.path.join(scratch, "ck"))
    fact = build_fact(tables.landing(spark, sf0001))
    checked = fact.withColumn("failed_rules", facts.validation_rules())
    bad = checked.where(F.size("failed_rules") > 0).count()
    assert store.read("quarantine", QUARANTINE_SCHEMA).count() == bad
    assert store.read("usage_fact", FACT_WITH_FILE).count() == fact.count() - bad


def test_watermarked_hours_are_written_once(spark, sf0001, scratch):
    landing_dir = os.path.join(scratch, "landing")
    _stage(spark, sf0001, landing_dir, 0)
    _stage(spark, sf0001, landing_dir, 1)
    out = os.path.join(scratch, "hourly")
    for _ in range(2):
        jobs.watermarked_hourly(landing_table_stream(spark, landing_dir, 1), out, os.path.join(scratch, "ck"))
    hours = spark.read.schema(HOURLY_SCHEMA).parquet(out)
    # Each closed hour is emitted once, even across a restart.
    assert hours.count() == hours.select("time_period").distinct().count()
    assert hours.where(F.col("gpu_hours") <= 0).count() == 0


def test_csv_landing_stream_keeps_file_names(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    header = "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n"
    names = ["gpu_usage_c00003_20261124_010000.csv", "gpu_usage_c00003_20261124_010000 (1).csv"]
    for name in names:
        with open(os.path.join(landing_dir, name), "w") as f:
            f.write(header + "2026-11-24T00:30:00+01:00,3,2,81.5,20480,77\n")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    empty_ledger = spark.createDataFrame([], "file_name string, timestamp timestamp_ntz, records_ingested long")
    jobs.ingest_stream(landing_csv_stream(spark, landing_dir), empty_ledger, store, os.path.join(scratch, "ck"))
    rows = store.read("usage_fact", FACT_WITH_FILE).collect()
    assert sorted(r.file_name for r in rows) == sorted(names)
    assert {r.timestamp.hour for r in rows} == {23} and {r.usage_category for r in rows} == {"high"}


def test_watermark_drops_lines_after_their_hour_closed(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")

    def line(name, stamp, usage):
        return (name, stamp, 1, 0, usage, 2048, 7)

    # Made-up landing files for the test, delivered one per micro-batch.
    files = [
        [line("a.csv", "2026-11-24T09:10:00Z", 10.0), line("a.csv", "2026-11-24T12:50:00Z", 20.0)],
        [line("b.csv", "2026-11-24T16:00:00Z", 30.0)],
        [line("c.csv", "2026-11-24T09:40:00Z", 90.0), line("c.csv", "2026-11-24T20:00:00Z", 40.0)],
    ]
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, LANDING_TABLE_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing_dir, f"part={i}"))
        time.sleep(1.1)  # distinct modification times keep the files in arrival order
    out = os.path.join(scratch, "hourly")
    jobs.watermarked_hourly(
        landing_table_stream(spark, os.path.join(landing_dir, "part=*"), 1), out, os.path.join(scratch, "ck"), "2 hours"
    )
    hours = {r.time_period.hour: r for r in spark.read.schema(HOURLY_SCHEMA).parquet(out).collect()}
    # Hour 9 closed once the watermark (12:50 - 2 h) passed 10:00; the 09:40 line came later and is dropped.
    assert hours[9].duration_seconds_sum == 60.0 and hours[9].gpu_utilization_percent_mean == 10.0
    assert 12 in hours and 16 in hours and 20 not in hours
