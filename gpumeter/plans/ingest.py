"""Hourly ingest of landing files into the fact table, the dimensions and the ledger.

A run lists the landing files whose exact base name the ledger lacks, derives
fact rows from all their lines at once, inserts dimension keys not stored yet,
and records one ledger row per file. Reruns add nothing, and a run stopped at
any point and restarted stores every line exactly once:

1. the batch's file list and clock are written to ``_batches`` before anything else;
2. fact rows, new dimension keys, ledger rows and audit rows are each written
   into the batch's own partition with dynamic overwrite, so repeating a step
   replaces its output;
3. a row in ``_commits`` closes the batch. A later run first replays every
   batch that has a manifest but no commit, with the same files and clock.

This assumes a single writer per store, as an hourly schedule provides.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import time as tfn
from gpumeter.operators import dimensions
from gpumeter.operators.facts import build_fact
from gpumeter.schemas import (
    AUDIT_SCHEMA,
    FACT_SCHEMA,
    JOB_DIM_SCHEMA,
    LEDGER_SCHEMA,
    NODE_DIM_SCHEMA,
)
from gpumeter.sources import tables
from gpumeter.sources.store import BATCH, TableStore, new_location

FACT_WITH_FILE = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("file_name", T.StringType())])
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("clock", T.TimestampNTZType())]
)
COMMIT_SCHEMA = T.StructType([T.StructField("committed_at", T.TimestampNTZType())])

# Stored tables an ingest reads and appends to, with their schemas.
STORED = {
    "ingest_ledger": LEDGER_SCHEMA,
    "node_dim": NODE_DIM_SCHEMA,
    "job_dim": JOB_DIM_SCHEMA,
}


# Batch of the audit rows of the latest run without new files.
IDLE = "idle"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def unprocessed_files(landing: DataFrame, ledger: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Distinct landing file names the ledger does not record (exact string match).

    ``listing`` (one ``file_name`` per landing file) counts files without lines too.
    """
    source = listing if listing is not None else landing
    names = source.select("file_name").where(F.col("file_name").isNotNull()).distinct()
    return names.join(ledger.select("file_name").where(F.col("file_name").isNotNull()), "file_name", "left_anti")


def ledger_rows(lines: DataFrame, clock: dt.datetime, files: DataFrame | None = None) -> DataFrame:
    """One ledger row per file with its line count (every line counts) and the run's clock.

    With ``files`` (the batch's file list), files without lines get a row with 0.
    """
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("records_ingested"))
    if files is not None:
        counts = files.join(counts, "file_name", "left").select(
            "file_name", F.coalesce(F.col("records_ingested"), F.lit(0)).cast("long").alias("records_ingested")
        )
    return counts.select("file_name", tfn.ntz_literal(clock).alias("timestamp"), "records_ingested")


@dataclass
class IngestResult:
    batch_id: str | None
    store: TableStore
    counts: dict[str, int]

    def facts(self) -> DataFrame:
        """The fact rows this run stored, with their file name."""
        df = self.store.read("usage_fact", FACT_WITH_FILE, with_batch=True)
        return df.where(F.col(BATCH) == F.lit(self.batch_id or "")).drop(BATCH)

    def batch_rows(self, name: str) -> DataFrame:
        schema = AUDIT_SCHEMA if name == "commit_audit" else STORED[name]
        df = self.store.read(name, schema, with_batch=True)
        return df.where(F.col(BATCH) == F.lit(self.batch_id or IDLE)).drop(BATCH)


class Ingest:
    """Exactly-once ingest of landing lines into a ``TableStore``."""

    def __init__(self, spark: SparkSession, landing: DataFrame, store: TableStore, cfg: MeterConfig = DEFAULT_CONFIG,
                 base_dir: str | None = None, listing: DataFrame | None = None,
                 lines_for: Callable[[DataFrame], DataFrame] | None = None):
        """``base_dir``: a tables folder whose ledger and dimensions count as stored, read-only.

        ``listing``: the landing folder's file names, so files without lines are
        recorded in the ledger with a count of 0. ``lines_for``: reads the lines
        of just the given files (one ``file_name`` per row), so a run scans only
        its batch's files instead of the whole landing folder.
        """
        self.spark = spark
        self.landing = landing
        self.store = store
        self.cfg = cfg
        self.base_dir = base_dir
        self.listing = listing
        self.lines_for = lines_for

    # -- state -------------------------------------------------------------------------------

    def stored(self, name: str, exclude_batch: str | None = None) -> DataFrame:
        """The stored rows of a table: the base folder's rows plus every batch written here."""
        df = self.store.read(name, STORED[name], with_batch=True)
        if exclude_batch is not None:
            df = df.where(F.col(BATCH) != F.lit(exclude_batch))
        df = df.drop(BATCH)
        if self.base_dir is not None:
            df = tables.read_table(self.spark, self.base_dir, name).unionByName(df)
        return df

    def pending_batches(self) -> list[str]:
        """Batches with a manifest and no commit: the work of an interrupted run."""
        started = self.store.read("_batches", MANIFEST_SCHEMA, with_batch=True).select(BATCH).distinct()
        done = self.store.read("_commits", COMMIT_SCHEMA, with_batch=True).select(BATCH)
        # The number of interrupted batches is tiny (normally zero): only their ids are collected.
        return sorted(r[BATCH] for r in started.join(done, BATCH, "left_anti").collect())

    # -- steps -------------------------------------------------------------------------------

    def plan(self, clock: dt.datetime) -> str | None:
        """Record the batch's files and clock; None when there is nothing new.

        The clock is stored at microsecond precision, as a replay will read it.
        """
        new = unprocessed_files(self.landing, self.stored("ingest_ledger"), self.listing)
        batch_id = f"{clock:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        manifest = new.select("file_name", tfn.ntz_literal(clock).alias("clock"))
        written = self.store.write_batch("_batches", manifest, batch_id)
        return batch_id if written else None

    def manifest(self, batch_id: str) -> DataFrame:
        df = self.store.read("_batches", MANIFEST_SCHEMA, with_batch=True)
        return df.where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)

    def clock_of(self, batch_id: str) -> dt.datetime:
        return self.manifest(batch_id).select(F.max("clock")).first()[0]

    def apply(self, batch_id: str, clock: dt.datetime | None = None) -> dict[str, int]:
        """Write every output of a batch; safe to repeat after a crash at any point.

        Landing lines are parsed once, into the batch's fact partition; the new
        dimension keys and the ledger counts are read back from that partition
        (pruned to the batch), not from the landing files again.
        """
        clock = clock or self.clock_of(batch_id)
        files = self.manifest(batch_id).select("file_name")
        if self.lines_for is not None:
            lines = self.lines_for(files)
        else:
            lines = self.landing.join(files, "file_name", "left_semi")
        counts: dict[str, int] = {}
        fact = build_fact(lines, self.cfg).select(*FACT_WITH_FILE.fieldNames())
        fact = fact.withColumn("event_date", F.to_date("timestamp"))
        counts["usage_fact"] = self.store.write_batch("usage_fact", fact, batch_id, ("event_date",))
        stored = self.store.read("usage_fact", FACT_WITH_FILE, with_batch=True)
        lines = stored.where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)
        new_nodes = dimensions.insert_if_absent(
            dimensions.nodes_dim(lines, self.cfg), self.stored("node_dim", batch_id), "node_id"
        )
        counts["node_dim"] = self.store.write_batch("node_dim", new_nodes, batch_id)
        new_jobs = dimensions.insert_if_absent(
            dimensions.jobs_dim(lines, clock, self.cfg), self.stored("job_dim", batch_id), "job_id"
        )
        counts["job_dim"] = self.store.write_batch("job_dim", new_jobs, batch_id)
        listed = files if self.listing is not None else None
        counts["ingest_ledger"] = self.store.write_batch("ingest_ledger", ledger_rows(lines, clock, listed), batch_id)
        audit = self.spark.createDataFrame(
            [(name, n, clock) for name, n in counts.items()], AUDIT_SCHEMA
        )
        self.store.write_batch("commit_audit", audit, batch_id)
        commit = self.spark.createDataFrame([(utc_now(),)], COMMIT_SCHEMA)
        self.store.write_batch("_commits", commit, batch_id)
        return counts

    def record_idle_run(self, clock: dt.datetime) -> dict[str, int]:
        """Audit rows of a run that found nothing new: no rows appended to any table."""
        counts = dict.fromkeys(("usage_fact", *STORED), 0)
        audit = self.spark.createDataFrame([(name, 0, clock) for name in counts], AUDIT_SCHEMA)
        self.store.write_batch("commit_audit", audit, IDLE)
        return counts

    def run(self, clock: dt.datetime | None = None) -> IngestResult:
        """Finish interrupted batches, then ingest every file the ledger lacks."""
        for pending in self.pending_batches():
            self.apply(pending)
        clock = clock or utc_now()
        batch_id = self.plan(clock)
        if batch_id is None:
            return IngestResult(None, self.store, self.record_idle_run(clock))
        return IngestResult(batch_id, self.store, self.apply(batch_id, clock))


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    clock: dt.datetime | None = None,
    cfg: MeterConfig = DEFAULT_CONFIG,
) -> IngestResult:
    """Ingest the landing lines of a tables folder; its ledger and dimensions count as already stored."""
    store = TableStore(spark, store_dir or new_location(spark, "ingest"))
    return Ingest(spark, tables.landing(spark, tables_dir), store, cfg, base_dir=tables_dir).run(clock)


def run_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    base_dir: str | None = None,
    clock: dt.datetime | None = None,
    cfg: MeterConfig = DEFAULT_CONFIG,
) -> IngestResult:
    """Ingest a landing folder of CSV files; header-only files get a ledger row with 0 lines.

    Only the files of the batch are read: their names (one run's new files, a
    short list like the one Spark's own file listing builds) are turned into
    paths, so the cost of a run follows the new files, not the folder's history.
    """
    lines = tables.read_landing_csv(spark, landing_dir)
    listing = tables.list_landing_csv(spark, landing_dir)

    def lines_for(files: DataFrame) -> DataFrame:
        names = sorted(r.file_name for r in files.collect())
        if not names:
            return lines.limit(0)
        return tables.read_landing_csv(spark, [f"{landing_dir.rstrip('/')}/{glob_escape(n)}" for n in names])

    job = Ingest(spark, lines, TableStore(spark, store_dir), cfg, base_dir=base_dir, listing=listing,
                 lines_for=lines_for)
    return job.run(clock)


def glob_escape(name: str) -> str:
    """A file name with the characters Hadoop path globbing treats specially escaped."""
    return "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in name)
