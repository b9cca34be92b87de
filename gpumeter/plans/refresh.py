"""Incremental billing: keep a stored bill table current by merging in newly landed files only.

The table keeps, next to each bill, the job's additive state (exact scaled sums,
counts and GPU slot set). A refresh summarizes only the lines of new files,
adds them to the state of the jobs they touch, reprices those jobs and keeps
every other row as it was, so its cost follows the new data, not the history.

Each refresh writes a complete new version of the table (one row per job) with
the list of files it applied, and then a commit row; readers use the latest
committed version. A refresh that crashed before its commit is simply redone,
and files already applied in a committed version are never applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.operators import billing
from gpumeter.operators.facts import build_fact
from gpumeter.plans.ingest import unprocessed_files
from gpumeter.schemas import BILLING_COLUMNS
from gpumeter.sources import tables
from gpumeter.sources.store import BATCH, TableStore, new_location
from gpumeter.session import materialize

VERSIONS_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("committed_at", T.TimestampNTZType())]
)
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _tag(version: int) -> str:
    return f"v{version:010d}"


class BillingTable:
    """A versioned per-job bill table with additive state, in a ``TableStore``."""

    def __init__(self, spark: SparkSession, store: TableStore, cfg: MeterConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.store = store
        self.cfg = cfg

    def current_version(self) -> int | None:
        versions = self.store.read("billing_versions", VERSIONS_SCHEMA)
        return versions.select(F.max("version")).first()[0]

    def rows(self, version: int) -> DataFrame:
        df = self.spark.read.parquet(self.store.path("billing"))
        return df.where(F.col(BATCH) == F.lit(_tag(version))).drop(BATCH)

    def applied_files(self, upto: int) -> DataFrame:
        df = self.store.read("billing_files", FILES_SCHEMA, with_batch=True)
        return df.where(F.col(BATCH) <= F.lit(_tag(upto))).select("file_name")

    def commit(self, version: int, rows: DataFrame, files: DataFrame) -> None:
        self.store.write_batch("billing", rows, _tag(version))
        self.store.write_batch("billing_files", files, _tag(version))
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = self.spark.createDataFrame([(version, stamp)], VERSIONS_SCHEMA)
        self.store.write_batch("billing_versions", marker, _tag(version))

    def initialize(self, history: DataFrame) -> int:
        """Version 0: bills and state over the whole fact history."""
        rows = billing.bills_from_state(billing.bill_state(history), self.cfg)
        self.commit(0, rows, self.spark.createDataFrame([], FILES_SCHEMA))
        return 0

    def refresh(self, landing: DataFrame, ledger: DataFrame) -> int:
        """Apply lines of landing files that neither the ledger nor an earlier refresh covers."""
        current = self.current_version()
        new_files = unprocessed_files(landing, ledger).join(self.applied_files(current), "file_name", "left_anti")
        new_files = materialize(new_files)
        if new_files.isEmpty():
            return current
        lines = landing.join(new_files, "file_name", "left_semi")
        delta = billing.bill_state(build_fact(lines, self.cfg))
        stored = self.rows(current)
        touched_ids = delta.select("job_id")
        touched = billing.merge_state(
            stored.join(touched_ids, "job_id", "left_semi").select("job_id", *billing.STATE_COLUMNS), delta
        )
        repriced = billing.bills_from_state(touched, self.cfg)
        kept = stored.join(touched_ids, "job_id", "left_anti")
        self.commit(current + 1, kept.unionByName(repriced.select(*stored.columns)), new_files)
        return current + 1

    def bills(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        return self.rows(v).select(*BILLING_COLUMNS)


def incremental_billing_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Start from bills over the fact history, merge in files the ledger lacks; returns the refreshed table."""
    store = TableStore(spark, store_dir or new_location(spark, "billing"))
    table = BillingTable(spark, store)
    if table.current_version() is None:
        table.initialize(tables.fact_history(spark, tables_dir))
    table.refresh(tables.landing(spark, tables_dir), tables.read_table(spark, tables_dir, "ingest_ledger"))
    return table.bills()
