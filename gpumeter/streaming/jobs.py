"""Streaming jobs over a landing stream, each writing through a checkpointed query.

All of them write with ``foreachBatch`` into a ``TableStore``: every micro-batch
goes into its own ``batch_id=e<epoch>`` partition with dynamic overwrite. After
a crash the stream replays the unfinished epoch with the same files (the file
source records them in the checkpoint's offset log), and the replay replaces
that epoch's partition, so nothing is lost or stored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import numeric as num
from gpumeter.functions import time as tfn
from gpumeter.operators import billing, facts, occupancy
from gpumeter.operators.reports import file_write_time
from gpumeter.operators.rollups import D_UNITS, M_UNITS, U_UNITS, dur, mem, util
from gpumeter.schemas import BILLING_COLUMNS, FACT_COLUMNS
from gpumeter.sources.store import BATCH, TableStore

RAW_OUT = ["file_name", "raw_timestamp", "node_id", "gpu_id", "job_id", "usage_percent", "memory_mb"]


def epoch_batch(epoch_id: int) -> str:
    return f"e{epoch_id:010d}"


def _run(stream_writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_stream(lines: DataFrame, ledger: DataFrame, store: TableStore, checkpoint: str,
                  cfg: MeterConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Append fact rows of landing files the ledger lacks, and one ledger row per processed file."""
    known = ledger.select("file_name").where(F.col("file_name").isNotNull())

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = batch.join(known, "file_name", "left_anti").persist()
        try:
            part = epoch_batch(epoch_id)
            fact = facts.build_fact(new, cfg).withColumn("event_date", F.to_date("timestamp"))
            store.write_batch("usage_fact", fact, part, ("event_date",))
            counts = new.groupBy("file_name").agg(F.count(F.lit(1)).alias("records_ingested"))
            rows = counts.select(
                "file_name", tfn.ntz_literal(_utc_now()).alias("timestamp"), "records_ingested"
            )
            store.write_batch("ingest_ledger", rows, part)
        finally:
            new.unpersist()

    return _run(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def quarantine_stream(lines: DataFrame, store: TableStore, checkpoint: str,
                      cfg: MeterConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Validate lines as they arrive: failing lines (with their rules) to quarantine, valid ones to the fact table."""
    raw = lines.select(
        "file_name",
        F.col("timestamp").alias("raw_timestamp"),
        "node_id",
        "gpu_id",
        "job_id",
        "usage_percent",
        "memory_mb",
        *[c.alias(f"_f_{n}") for c, n in zip(facts.fact_columns(lines, cfg), FACT_COLUMNS)],
    )
    checked = raw.withColumn("failed_rules", facts.validation_rules(cfg, prefix="_f_"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            part = epoch_batch(epoch_id)
            bad = batch.where(F.size("failed_rules") > 0).select(*RAW_OUT, "failed_rules")
            store.write_batch("quarantine", bad, part)
            good = batch.where(F.size("failed_rules") == 0).select(
                *[F.col(f"_f_{n}").alias(n) for n in FACT_COLUMNS], "file_name"
            )
            good = good.withColumn("event_date", F.to_date("timestamp"))
            store.write_batch("usage_fact", good, part, ("event_date",))
        finally:
            batch.unpersist()

    return _run(checked.writeStream.foreachBatch(write), checkpoint, available_now)


def _latest(df: DataFrame, key: str) -> DataFrame:
    """The most recent row per key across epoch partitions (each key has one row per epoch it changed in)."""
    cols = [c for c in df.columns if c not in (key, BATCH)]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def running_bills(lines: DataFrame, store: TableStore, checkpoint: str,
                  cfg: MeterConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Per-job bills kept current as lines arrive; each epoch writes the bills it changed.

    The state per job is additive (exact scaled sums, counts and the set of GPU
    slots, at most eight), so it stays small whatever the job's size.
    """
    fact = facts.build_fact(lines, cfg)
    state = fact.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        num.exact_sum(dur(), D_UNITS).alias("duration_seconds"),
        num.exact_mean(util(), U_UNITS).alias("gpu_utilization_percent"),
        num.exact_mean(mem(), M_UNITS).alias("memory_used_gb"),
        F.size(F.collect_set("gpu_id")).cast("long").alias("gpu_id"),
    )
    bills = billing.price(state, cfg).withColumn("user_id", F.lit(cfg.default_user)).select(*BILLING_COLUMNS)

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.write_batch("job_billing", batch, epoch_batch(epoch_id))

    return _run(bills.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_running_bills(store: TableStore, schema: T.StructType) -> DataFrame:
    return _latest(store.read("job_billing", schema, with_batch=True), "job_id")


HOURLY_STREAM_COLUMNS = [
    "time_period",
    "gpu_utilization_percent_mean",
    "gpu_utilization_percent_max",
    "gpu_utilization_percent_min",
    "memory_used_gb_mean",
    "memory_used_gb_max",
    "memory_used_gb_sum",
    "duration_seconds_sum",
    "gpu_hours",
    "effective_gpu_hours",
]


def _hourly_measures() -> list:
    return [
        num.mean_r2(util(), U_UNITS).alias("gpu_utilization_percent_mean"),
        num.r2(F.max(util())).alias("gpu_utilization_percent_max"),
        num.r2(F.min(util())).alias("gpu_utilization_percent_min"),
        num.mean_r2(mem(), M_UNITS).alias("memory_used_gb_mean"),
        num.r2(F.max(mem())).alias("memory_used_gb_max"),
        num.r2(num.exact_sum(mem(), M_UNITS)).alias("memory_used_gb_sum"),
        num.r2(num.exact_sum(dur(), D_UNITS)).alias("duration_seconds_sum"),
    ]


def _with_hours(df: DataFrame) -> DataFrame:
    gpu_hours = F.col("duration_seconds_sum") / F.lit(3600.0)
    effective = gpu_hours * (F.col("gpu_utilization_percent_mean") / F.lit(100.0))
    return df.withColumns({"gpu_hours": gpu_hours, "effective_gpu_hours": effective})


def running_hourly_usage(lines: DataFrame, store: TableStore, checkpoint: str,
                         cfg: MeterConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Hourly usage kept current as lines arrive; late lines update their true hour, never dropped."""
    fact = facts.build_fact(lines, cfg).where(F.col("timestamp").isNotNull())
    hourly = fact.groupBy(tfn.hour_start(F.col("timestamp")).alias("time_period")).agg(*_hourly_measures())
    out = _with_hours(hourly).select(*HOURLY_STREAM_COLUMNS)

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.write_batch("hourly_usage", batch, epoch_batch(epoch_id))

    return _run(out.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_running_hourly(store: TableStore, schema: T.StructType) -> DataFrame:
    return _latest(store.read("hourly_usage", schema, with_batch=True), "time_period")


def watermarked_hourly(lines: DataFrame, path: str, checkpoint: str, lateness: str = "2 hours",
                       cfg: MeterConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Hourly usage with a lateness limit: each hour is written once, after the watermark passes its end.

    Lines arriving after their hour closed are dropped by the watermark; the
    state holds only the hours still open, so it stays bounded on an endless
    stream. Written in append mode to a Parquet folder. A line dated more than a
    day after its file was written (or after now, where the file's name has no
    time) would close all hours up to it; such lines go to ``<path>-quarantine``.
    """
    fact = facts.build_fact(lines, cfg).where(F.col("timestamp").isNotNull())
    now = tfn.from_instant(F.current_timestamp())
    written = F.coalesce(file_write_time(F.col("file_name")), now)
    ahead = F.col("timestamp") > F.timestamp_add("DAY", F.lit(1), written)
    future = fact.where(ahead).writeStream.outputMode("append").format("parquet").option("path", f"{path}-quarantine")
    _run(future, f"{checkpoint}-quarantine", available_now)
    event = fact.where(~ahead).withColumn("event_time", tfn.to_instant(F.col("timestamp"))).withWatermark("event_time", lateness)
    hourly = event.groupBy(F.window("event_time", "1 hour").alias("w")).agg(*_hourly_measures())
    out = _with_hours(hourly.withColumn("time_period", tfn.from_instant(F.col("w.start")))).select(
        *HOURLY_STREAM_COLUMNS
    )
    return _run(out.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint, available_now)


def running_spells(lines: DataFrame, store: TableStore, table: str, checkpoint: str, keys: list[str], minutes: int,
                   cfg: MeterConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Store when samples of the same ``keys`` came at most ``minutes`` apart, batch by batch.

    Each epoch adds the spells of its own lines. Readers merge them, so that a late
    line counts at its own time: it lengthens a spell, joins two, or starts one.
    """
    fact = facts.build_fact(lines, cfg).select("timestamp", "node_id", "gpu_id", "job_id")

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.write_batch(table, occupancy.sample_spells(batch, keys, minutes, cfg), epoch_batch(epoch_id))

    return _run(fact.writeStream.foreachBatch(write), checkpoint, available_now)


def running_starts(fact: DataFrame, submissions: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Store each job's submission, and its first and last sample in every batch of fact rows.

    The two streams advance on their own, in any order; readers put them together.
    """

    def write_samples(batch: DataFrame, epoch_id: int) -> None:
        spans = batch.where("timestamp IS NOT NULL").groupBy("job_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        store.write_batch("job_spans", spans, epoch_batch(epoch_id))

    def write_submissions(batch: DataFrame, epoch_id: int) -> None:
        store.write_batch("job_submissions", batch, epoch_batch(epoch_id))

    asked = _run(submissions.writeStream.foreachBatch(write_submissions), f"{checkpoint}-submissions", available_now)
    return asked, _run(fact.writeStream.foreachBatch(write_samples), f"{checkpoint}-samples", available_now)
