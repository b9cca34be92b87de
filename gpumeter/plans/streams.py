"""Streaming jobs over the landing lines of a tables folder.

Each job reads ``gpu_telemetry`` as a file stream, runs until every file
present has been processed (``availableNow``), and returns its result read back
from the tables it maintains. Checkpoints and tables live in a fresh folder
under the shared root named by ``spark.checkpoint.dir`` unless ``work_dir`` is
given; running a job again with the same ``work_dir`` resumes from its
checkpoint and adds nothing for files already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gpumeter.operators import capacity, occupancy
from gpumeter.operators.facts import evolve_schema
from gpumeter.plans.ingest import FACT_WITH_FILE
from gpumeter.schemas import FACT_SCHEMA, FACT_V1_SCHEMA, JOB_SUBMISSIONS_SCHEMA, LEDGER_SCHEMA
from gpumeter.sources import tables
from gpumeter.sources.store import TableStore, new_location
from gpumeter.streaming import jobs
from gpumeter.streaming.sources import landing_table_stream, table_stream

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("raw_timestamp", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("gpu_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("usage_percent", T.DoubleType()),
        T.StructField("memory_mb", T.LongType()),
        T.StructField("failed_rules", T.ArrayType(T.StringType())),
    ]
)

BILL_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("gpu_utilization_percent", T.DoubleType()),
        T.StructField("memory_used_gb", T.DoubleType()),
        T.StructField("gpu_id", T.LongType()),
        T.StructField("gpu_hours", T.DoubleType()),
        T.StructField("effective_gpu_hours", T.DoubleType()),
        T.StructField("gpu_cost", T.DoubleType()),
        T.StructField("memory_overage_gb", T.DoubleType()),
        T.StructField("memory_overage_cost", T.DoubleType()),
        T.StructField("subtotal", T.DoubleType()),
        T.StructField("cluster_overhead", T.DoubleType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time_period", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in jobs.HOURLY_STREAM_COLUMNS[1:]]
)

SPELL_FIELDS = [T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType())]
GPU_SPELL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("node_id", "gpu_id")] + SPELL_FIELDS + [T.StructField("busy", T.BooleanType())])
RUN_SPELL_SCHEMA = T.StructType([*GPU_SPELL_SCHEMA.fields, T.StructField("job_id", T.StringType())])
JOB_SPAN_SCHEMA = T.StructType([T.StructField("job_id", T.StringType()), *SPELL_FIELDS])


def _work(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return (work_dir or new_location(spark, label)).rstrip("/")


def _lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None):
    return landing_table_stream(spark, tables.table_path(tables_dir, "gpu_telemetry"), max_files_per_trigger)


def ingest_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landing files the ledger lacks into the fact table; returns every fact row stored."""
    work = _work(spark, work_dir, "ingest-stream")
    store = TableStore(spark, f"{work}/tables")
    ledger = tables.read_table(spark, tables_dir, "ingest_ledger")
    jobs.ingest_stream(_lines(spark, tables_dir, max_files_per_trigger), ledger, store, f"{work}/checkpoint")
    return store.read("usage_fact", FACT_WITH_FILE)


def stream_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """Ledger rows an ingest stream has appended."""
    return TableStore(spark, f"{work_dir.rstrip('/')}/tables").read("ingest_ledger", LEDGER_SCHEMA)


def quarantine_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landing lines through validation; returns every quarantined line with its failed rules."""
    work = _work(spark, work_dir, "quarantine-stream")
    store = TableStore(spark, f"{work}/tables")
    jobs.quarantine_stream(_lines(spark, tables_dir, max_files_per_trigger), store, f"{work}/checkpoint")
    return store.read("quarantine", QUARANTINE_SCHEMA)


def streaming_job_billing(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-job bills maintained by a stream over every landing line; returns the current bills."""
    work = _work(spark, work_dir, "billing-stream")
    store = TableStore(spark, f"{work}/tables")
    jobs.running_bills(_lines(spark, tables_dir, max_files_per_trigger), store, f"{work}/checkpoint")
    return jobs.read_running_bills(store, BILL_SCHEMA)


def streaming_hourly_usage(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly usage maintained by a stream over every landing line; returns the current hours."""
    work = _work(spark, work_dir, "hourly-stream")
    store = TableStore(spark, f"{work}/tables")
    jobs.running_hourly_usage(_lines(spark, tables_dir, max_files_per_trigger), store, f"{work}/checkpoint")
    return jobs.read_running_hourly(store, HOURLY_SCHEMA)


def watermarked_hourly_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly usage with a lateness limit, each hour written once when it closes; returns the closed hours."""
    work = _work(spark, work_dir, "watermark-stream")
    jobs.watermarked_hourly(
        _lines(spark, tables_dir, max_files_per_trigger), f"{work}/hourly", f"{work}/checkpoint", lateness
    )
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{work}/hourly")


def silent_gpu_alert_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """GPUs that sent nothing for over an hour, found while landing lines stream in; returns the alerts as they stand."""
    work = _work(spark, work_dir, "silent-gpus")
    store = TableStore(spark, f"{work}/tables")
    lines = _lines(spark, tables_dir, max_files_per_trigger)
    jobs.running_spells(lines, store, "gpu_spells", f"{work}/checkpoint", ["node_id", "gpu_id"], occupancy.SILENT_MINUTES)
    return occupancy.silences(store.read("gpu_spells", GPU_SPELL_SCHEMA))


def gpu_session_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None, minutes: int = 5,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of each job on each GPU, kept current while landing lines stream in; late lines lengthen or join runs."""
    work = _work(spark, work_dir, "gpu-sessions")
    store = TableStore(spark, f"{work}/tables")
    keys = list(occupancy.SLOT)
    jobs.running_spells(_lines(spark, tables_dir, max_files_per_trigger), store, "run_spells", f"{work}/checkpoint", keys, minutes)
    runs = occupancy.merge_spells(store.read("run_spells", RUN_SPELL_SCHEMA), keys, minutes)
    return runs.select(*keys, runs["first"].alias("run_start"), runs["last"].alias("run_end"))


def unstarted_job_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Submitted jobs that got no GPU in time, found while submissions and fact rows stream in; returns those known by now."""
    work = _work(spark, work_dir, "unstarted-jobs")
    store = TableStore(spark, f"{work}/tables")
    schemas = {"usage_fact_v1": FACT_V1_SCHEMA, "usage_fact": FACT_SCHEMA, "job_submissions": JOB_SUBMISSIONS_SCHEMA}
    old, new, asked = (table_stream(spark, tables.table_path(tables_dir, name), schema, max_files_per_trigger) for name, schema in schemas.items())
    jobs.running_starts(evolve_schema(old, new), asked, store, f"{work}/checkpoint")
    return capacity.unstarted_jobs(store.read("job_submissions", JOB_SUBMISSIONS_SCHEMA), store.read("job_spans", JOB_SPAN_SCHEMA))
