"""The scheduled aggregation run, its exports and snapshots, and fact-table maintenance.

These jobs compute results over the whole fact history of a tables folder and
write them under an output folder (by default a fresh folder under the shared
root named by ``spark.checkpoint.dir``); each returns a small summary read back
from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.functions import numeric as num
from gpumeter.operators import billing, facts, profiles, rollups
from gpumeter.schemas import FACT_SCHEMA
from gpumeter.sources import exports, tables
from gpumeter.sources.store import TableStore, new_location
from gpumeter.session import materialize

# The five results of a scheduled aggregation run, by export name.
RUN_RESULTS = ("hourly_usage", "daily_usage", "node_usage", "job_usage", "billing")


def run_results(history: DataFrame) -> dict[str, DataFrame]:
    """The hourly, daily, node, job and billing results over one fact history.

    The fact history is scanned once: its (hour, job, node, slot) partials are
    checkpointed to the shared checkpoint folder, and all five results are
    computed from that table, which is about sixty times smaller than the
    per-minute samples.
    """
    grain = materialize(rollups.usage_grain(history))
    entity = dict(ratio=True, memory_hours=True)
    return {
        "hourly_usage": rollups.time_usage_from_grain(grain, "hourly"),
        "daily_usage": rollups.time_usage_from_grain(grain, "daily"),
        "node_usage": rollups.rollup_from_grain(grain, ["node_id"], ["job_id", "gpu_id"], **entity),
        "job_usage": rollups.rollup_from_grain(grain, ["job_id"], ["node_id", "gpu_id"], **entity),
        "billing": billing.job_billing_from_grain(grain),
    }


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return (out_dir or new_location(spark, label)).rstrip("/")


def write_exports(spark: SparkSession, results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each result as CSV with a header; returns rows written per result, read back."""
    summary = None
    for name, df in results.items():
        path = f"{out_dir}/exports/{name}"
        exports.export_csv(df, path)
        back = exports.read_csv_export(spark, path).agg(F.count(F.lit(1)).alias("rows_written"))
        one = back.select(F.lit(name).alias("result_name"), "rows_written")
        summary = one if summary is None else summary.unionByName(one)
    return summary


def write_snapshots(spark: SparkSession, results: dict[str, DataFrame], out_dir: str, run_id: str) -> None:
    for name, df in results.items():
        exports.publish_snapshot(df, f"{out_dir}/{name}_agg", run_id)


def snapshot_counts(spark: SparkSession, out_dir: str, results: dict[str, DataFrame]) -> DataFrame:
    """Rows per (snapshot table, run id) as stored."""
    out = None
    for name, result in results.items():
        stored = exports.read_snapshot(spark, f"{out_dir}/{name}_agg", result.schema)
        df = stored.groupBy(exports.RUN).agg(F.count(F.lit(1)).alias("rows"))
        one = df.select(F.lit(f"{name}_agg").alias("table_name"), exports.RUN, "rows")
        out = one if out is None else out.unionByName(one)
    return out


def aggregation_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Compute, snapshot and export the five results; report rows per result and the billed total.

    The history is scanned once, into the grain that all five results share.
    Each result is written to its ``<result>_agg`` snapshot under the run id
    (replacing an earlier publish of that run), and the CSV export is written
    from the stored snapshot.
    """
    out = _out(spark, out_dir, "aggregation")
    run = run_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    results = run_results(tables.fact_history(spark, tables_dir))
    summary = None
    for name, df in results.items():
        snapshot = f"{out}/{name}_agg"
        exports.publish_snapshot(df, snapshot, run)
        stored = exports.read_snapshot(spark, snapshot, df.schema, run).drop(exports.RUN)
        exports.export_csv(stored.select(*df.columns), f"{out}/exports/{name}")
        cost = num.exact_sum(F.col("total_cost"), 100) if name == "billing" else F.lit(None).cast("double")
        one = stored.agg(F.count(F.lit(1)).alias("records"), cost.alias("total_cost")).select(
            F.lit(name).alias("result_name"), "records", "total_cost"
        )
        summary = one if summary is None else summary.unionByName(one)
    return summary


def export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the five results as CSV with headers, replacing earlier exports; rows written per result."""
    out = _out(spark, out_dir, "exports")
    return write_exports(spark, run_results(tables.fact_history(spark, tables_dir)), out)


def publish_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_ids: tuple[str, ...] = ("r1", "r2", "r2")) -> DataFrame:
    """Publish the five results once per run id in order; a repeated run id replaces its rows."""
    out = _out(spark, out_dir, "snapshots")
    results = run_results(tables.fact_history(spark, tables_dir))
    for run in run_ids:
        write_snapshots(spark, results, out, run)
    return snapshot_counts(spark, out, results)


def backfill_fact_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite old and new fact files into one table partitioned by event date; rows per partition.

    The whole table is replaced, so running the backfill again leaves the counts
    unchanged, and a date that is gone from the source is gone from the table.
    Rows are first dealt out by date into partitions of even size: most dates
    get one file, and a busy one is still written by many tasks.
    """
    out = _out(spark, out_dir, "backfill")
    history = tables.fact_history(spark, tables_dir).withColumn("event_date", F.to_date("timestamp"))
    store = TableStore(spark, out)
    store.overwrite("usage_fact", history.hint("rebalance", "event_date"), ("event_date",))
    stored = spark.read.parquet(store.path("usage_fact"))
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def dedupe_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the fact history keeping one copy of each distinct row; returns the table read back."""
    out = _out(spark, out_dir, "dedupe")
    store = TableStore(spark, out)
    store.overwrite("usage_fact", facts.dedupe_fact(tables.fact_history(spark, tables_dir)))
    return store.read("usage_fact", FACT_SCHEMA)


def report_frames(history: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's result sets over one fact history.

    Besides the enriched rows themselves, every member is derived from one
    enriched (hour, job, node, slot) grain, computed in one scan and
    checkpointed to the shared checkpoint folder, the way a dashboard refresh
    would serve all its charts from one pass over the history.
    """
    enriched = facts.enrich_fact(history)
    grain = materialize(rollups.usage_grain(enriched, enriched=True))
    entity = dict(ratio=True, memory_hours=True, enriched=True)
    return {
        "fact": enriched,
        "hourly": rollups.time_usage_from_grain(grain, "hourly", work_share=True),
        "daily": rollups.time_usage_from_grain(grain, "daily", work_share=True),
        "nodes": rollups.rollup_from_grain(grain.drop("_nwh", "_n"), ["node_id"], ["job_id", "gpu_id"], **entity),
        "jobs": rollups.rollup_from_grain(grain, ["job_id"], ["node_id", "gpu_id"], work_share=True, **entity),
        "billing": billing.job_billing_from_grain(grain, with_job_type=True),
        "job_persistence": profiles.job_persistence_from_grain(grain),
    }


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every dashboard result set and report each member's row count."""
    members = report_frames(tables.fact_history(spark, tables_dir))
    out = None
    for name, df in members.items():
        one = df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("member"), "records")
        out = one if out is None else out.unionByName(one)
    return out
