"""Exactly-once ingest: reruns add nothing, a crashed run is finished by the next one."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gpumeter.operators.facts import build_fact
from gpumeter.plans import storage
from gpumeter.plans.ingest import Ingest, run_csv_ingest, run_ingest
from gpumeter.sources import tables
from gpumeter.sources.store import TableStore
from tests.compare import mismatch

CLOCK = dt.datetime(2026, 12, 3, 12, 0, 0)


def _same_rows(a, b):
    problem = mismatch(a.toPandas(), b.toPandas())
    assert problem is None, problem


def test_ingest_once_then_nothing(spark, sf001, scratch):
    first = run_ingest(spark, sf001, scratch, CLOCK)
    landing = tables.landing(spark, sf001)
    ledger = tables.read_table(spark, sf001, "ingest_ledger")
    expected = build_fact(landing.join(ledger.select("file_name"), "file_name", "left_anti"))
    _same_rows(first.facts(), expected.select(*first.facts().columns))
    again = run_ingest(spark, sf001, scratch, CLOCK)
    assert again.batch_id is None
    store = TableStore(spark, scratch)
    assert store.read("usage_fact", tables.TABLE_SCHEMAS["usage_fact"]).count() == expected.count()
    new_files = landing.select("file_name").distinct().join(ledger, "file_name", "left_anti").count()
    ledger_rows = first.batch_rows("ingest_ledger")
    assert ledger_rows.count() == new_files
    audit = {r.table_name: r.records_appended for r in first.batch_rows("commit_audit").collect()}
    assert audit["usage_fact"] == expected.count() and audit["ingest_ledger"] == new_files


def test_crash_after_partial_write_is_finished_once(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    job = Ingest(spark, tables.landing(spark, sf001), store, base_dir=sf001)
    batch = job.plan(CLOCK)
    # Simulate a crash part-way: the fact rows were written (twice, even) but nothing after them.
    lines = tables.landing(spark, sf001).join(job.manifest(batch).select("file_name"), "file_name", "left_semi")
    fact = build_fact(lines).withColumn("event_date", F.to_date("timestamp"))
    store.write_batch("usage_fact", fact, batch, ("event_date",))
    store.write_batch("usage_fact", fact, batch, ("event_date",))
    assert job.pending_batches() == [batch]
    result = Ingest(spark, tables.landing(spark, sf001), store, base_dir=sf001).run(CLOCK)
    assert result.batch_id is None  # the restart only finished the interrupted batch
    stored = store.read("usage_fact", tables.TABLE_SCHEMAS["usage_fact"])
    assert stored.count() == lines.count()
    ledger = store.read("ingest_ledger", tables.TABLE_SCHEMAS["ingest_ledger"], with_batch=True)
    written = ledger.where(F.col("batch_id") == batch)
    assert written.count() == job.manifest(batch).count()
    assert written.groupBy("file_name").count().where("count > 1").count() == 0


def test_csv_landing_folder(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    # Made-up telemetry files for the test: a repeated line, a copy with empty values, a stray file.
    header = "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n"
    with open(os.path.join(landing_dir, "gpu_usage_c00001_20261124_010000.csv"), "w") as f:
        f.write(header + "1795379581545,1,0,63.58,13046,1328\n1795379581545,1,0,63.58,13046,1328\n")
    # A re-delivered copy: the space and suffix make it a different file.
    with open(os.path.join(landing_dir, "gpu_usage_c00001_20261124_010000 (1).csv"), "w") as f:
        f.write(header + "2026-11-24T01:05:00Z,1,1,,,0\n")
    with open(os.path.join(landing_dir, "gpu+usage_c00002_20261124_010000.csv"), "w") as f:
        f.write(header)
    with open(os.path.join(landing_dir, "notes.txt"), "w") as f:
        f.write("not telemetry\n")
    lines = tables.read_landing_csv(spark, landing_dir)
    counts = {r.file_name: r["count"] for r in lines.groupBy("file_name").count().collect()}
    assert counts == {"gpu_usage_c00001_20261124_010000.csv": 2, "gpu_usage_c00001_20261124_010000 (1).csv": 1}
    fact = build_fact(lines).where(F.col("job_id") == "0").first()
    assert fact.timestamp == dt.datetime(2026, 11, 24, 1, 5) and fact.gpu_utilization_percent is None


def test_csv_ingest_records_header_only_files(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    header = "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id\n"
    with open(os.path.join(landing_dir, "gpu_usage_c00001_20261124_010000.csv"), "w") as f:
        f.write(header + "1795379581545,1,0,63.58,13046,1328\n1795379581545,1,0,63.58,13046,1328\n")
    with open(os.path.join(landing_dir, "gpu_usage_c00001_20261124_020000 (1).csv"), "w") as f:
        f.write(header)
    store_dir = os.path.join(scratch, "store")
    first = run_csv_ingest(spark, landing_dir, store_dir, clock=CLOCK)
    ledger = {r.file_name: r.records_ingested for r in first.batch_rows("ingest_ledger").collect()}
    assert ledger == {"gpu_usage_c00001_20261124_010000.csv": 2, "gpu_usage_c00001_20261124_020000 (1).csv": 0}
    assert first.facts().count() == 2
    assert run_csv_ingest(spark, landing_dir, store_dir, clock=CLOCK).batch_id is None
    # A new file, with characters that path globbing would otherwise interpret, is picked up alone.
    with open(os.path.join(landing_dir, "gpu_usage_c00001_20261124_030000 [2].csv"), "w") as f:
        f.write(header + "1795379581545,1,2,10.0,1024,1329\n")
    third = run_csv_ingest(spark, landing_dir, store_dir, clock=CLOCK)
    assert [r.file_name for r in third.batch_rows("ingest_ledger").collect()] == [
        "gpu_usage_c00001_20261124_030000 [2].csv"
    ]
    assert third.facts().count() == 1


def test_jobs_read_a_store_as_a_tables_folder(spark, sf0001, scratch):
    from gpumeter.operators import billing
    from gpumeter.plans import analytics

    result = run_ingest(spark, sf0001, scratch, CLOCK)
    from_store = analytics.job_billing(spark, scratch)
    expected = billing.job_billing(result.facts().drop("file_name"))
    _same_rows(from_store, expected)


def test_run_without_new_files_is_audited(spark, sf0001, scratch):
    run_ingest(spark, sf0001, scratch, CLOCK)
    idle = run_ingest(spark, sf0001, scratch, CLOCK + dt.timedelta(hours=1))
    rows = {r.table_name: r.records_appended for r in idle.batch_rows("commit_audit").collect()}
    assert rows == dict.fromkeys(("usage_fact", "ingest_ledger", "node_dim", "job_dim"), 0)


def test_dimension_upsert_inserts_each_new_job_once(spark, sf0001, scratch):
    stored = tables.read_table(spark, sf0001, "job_dim").select("job_id")
    new = tables.landing(spark, sf0001).select("job_id").distinct().join(stored, "job_id", "left_anti")
    first = storage.upsert_dimension(spark, sf0001, scratch, CLOCK)
    assert sorted(r.job_id for r in first.collect()) == sorted(r.job_id for r in new.collect())
    assert storage.upsert_dimension(spark, sf0001, scratch, CLOCK + dt.timedelta(hours=1)).count() == 0


def test_validation_separates_lines(spark, sf0001, scratch):
    for _ in range(2):
        counts = {r.rule: r.rows for r in storage.validate_fact(spark, sf0001, scratch).collect()}
    store = TableStore(spark, scratch)
    good = store.read("usage_fact", tables.TABLE_SCHEMAS["usage_fact"])
    bad = spark.read.parquet(store.path("quarantine"))
    assert good.count() == counts["valid"] and good.where("timestamp IS NULL OR gpu_utilization_percent > 100").isEmpty()
    assert good.count() + bad.count() == tables.landing(spark, sf0001).count()
