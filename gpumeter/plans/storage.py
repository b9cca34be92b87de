"""Jobs that write tables: ingest, dimension upserts, appends and table profiles.

Each job writes into a fresh folder under the shared root named by
``spark.checkpoint.dir`` (unless a ``store_dir`` is given) and returns its
result read back from what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.config import DEFAULT_CONFIG
from gpumeter.operators import dimensions
from gpumeter.operators.facts import build_fact, rule_counts, validation_rules
from gpumeter.plans.ingest import Ingest, run_ingest, unprocessed_files as _unprocessed, utc_now
from gpumeter.schemas import FACT_COLUMNS, FACT_SCHEMA, JOB_DIM_SCHEMA
from gpumeter.sources import tables
from gpumeter.sources.store import TableStore, new_location


def ingest_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                 clock: dt.datetime | None = None) -> DataFrame:
    """Ingest every landing file the ledger lacks; returns the fact rows this run stored."""
    return run_ingest(spark, tables_dir, store_dir, clock).facts()


def unprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose exact base name the ledger does not record."""
    return _unprocessed(tables.landing(spark, tables_dir), tables.read_table(spark, tables_dir, "ingest_ledger"))


def ingestion_ledger(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                     clock: dt.datetime | None = None) -> DataFrame:
    """The ledger rows an ingest run appended: one per new file with its line count."""
    return run_ingest(spark, tables_dir, store_dir, clock).batch_rows("ingest_ledger")


def commit_audit(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                 clock: dt.datetime | None = None) -> DataFrame:
    """The audit rows of one ingest run: rows appended per table."""
    return run_ingest(spark, tables_dir, store_dir, clock).batch_rows("commit_audit")


def nodes_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node dimension derived from every landing line."""
    return dimensions.nodes_dim(tables.landing(spark, tables_dir))


def jobs_dim(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """The job dimension derived from every landing line, stamped with the run's time."""
    return dimensions.jobs_dim(tables.landing(spark, tables_dir), clock or utc_now())


def upsert_dimension(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                     clock: dt.datetime | None = None) -> DataFrame:
    """Insert job keys of the landing lines that the stored job dimension lacks; returns the inserted rows.

    Node keys are upserted into the node dimension the same way. A second run
    with the same input inserts nothing.
    """
    store = TableStore(spark, store_dir or new_location(spark, "dimensions"))
    landing = tables.landing(spark, tables_dir)
    job = Ingest(spark, landing, store, base_dir=tables_dir)
    batch = f"upsert-{(clock or utc_now()):%Y%m%dT%H%M%S%f}"
    new_nodes = dimensions.insert_if_absent(dimensions.nodes_dim(landing), job.stored("node_dim", batch), "node_id")
    store.write_batch("node_dim", new_nodes, batch)
    new_jobs = dimensions.insert_if_absent(
        dimensions.jobs_dim(landing, clock or utc_now()), job.stored("job_dim", batch), "job_id"
    )
    store.write_batch("job_dim", new_jobs, batch)
    inserted = store.read("job_dim", JOB_DIM_SCHEMA, with_batch=True)
    return inserted.where(F.col("batch_id") == F.lit(batch)).drop("batch_id")


def validate_fact(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Separate landing lines into a fact table and a quarantine table; lines per failed rule, and valid lines.

    Lines that break a rule go to ``quarantine`` with the rules they broke, all
    others to ``usage_fact``. Both tables are replaced, so a rerun adds nothing,
    and the counts are read back from them.
    """
    store = TableStore(spark, store_dir or new_location(spark, "validated"))
    checked = build_fact(tables.landing(spark, tables_dir), DEFAULT_CONFIG).withColumn("failed_rules", validation_rules())
    store.overwrite("quarantine", checked.where(F.size("failed_rules") > 0))
    store.overwrite("usage_fact", checked.where(F.size("failed_rules") == 0).drop("failed_rules"))
    failed = spark.read.schema(checked.schema).parquet(store.path("quarantine")).select("failed_rules")
    valid = store.read("usage_fact", FACT_SCHEMA).select(F.array().cast("array<string>").alias("failed_rules"))
    return rule_counts(failed.unionByName(valid))


def append_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Copy ``usage_fact`` to a table, append the fact form of every landing line, read it back."""
    store = TableStore(spark, store_dir or new_location(spark, "append"))
    store.append("usage_fact", tables.fact_table(spark, tables_dir).select(*FACT_COLUMNS))
    store.append("usage_fact", build_fact(tables.landing(spark, tables_dir), DEFAULT_CONFIG).select(*FACT_COLUMNS))
    return store.read("usage_fact", FACT_SCHEMA)


PROFILED = ("gpu_telemetry", "usage_fact", "usage_fact_v1", "ingest_ledger", "node_dim", "job_dim", "job_submissions")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and stored column names of each metering table."""
    rows = None
    for name in PROFILED:
        df = spark.read.parquet(tables.table_path(tables_dir, name))
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.array(*[F.lit(c) for c in df.columns]).cast(T.ArrayType(T.StringType())).alias("columns"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
