"""Which job held which GPU, from when to when, and what follows from it: how full the fleet was, and who shared a node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import time as tfn
from gpumeter.session import materialize

SLOT = ("node_id", "gpu_id", "job_id")

#: A GPU is silent if nothing comes from it for longer than this.
SILENT_MINUTES = 60


def _apart(later: Column, earlier: Column, minutes: int) -> Column:
    """True where a new run begins: nothing earlier, or more than ``minutes`` ago."""
    gap = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.coalesce(gap > minutes * 60_000_000, F.lit(True))


def gpu_occupancy_log(fact: DataFrame, minutes: int = 5) -> DataFrame:
    """One row per run of a job on a GPU: its first and last sample and its number of distinct sample times.

    Samples more than ``minutes`` apart belong to different runs. The idle job is
    treated alike, so its runs are the GPU's idle spells; repeated samples count
    once, and samples without a time are left out.

    Runs are first found within each day, so that the long history of one GPU is
    spread over many tasks; runs that go on past midnight are then joined.
    """
    ts = F.col("timestamp")
    rows = fact.where(ts.isNotNull()).select(*SLOT, F.to_date(ts).alias("day"), ts.alias("at"))
    in_day = Window.partitionBy(*SLOT, "day").orderBy("at")
    rows = rows.withColumn("before", F.lag("at").over(in_day))
    rows = rows.withColumn("run", F.count_if(_apart(F.col("at"), F.col("before"), minutes)).over(in_day))
    fresh = F.coalesce(F.col("at") != F.col("before"), F.lit(True))
    parts = rows.groupBy(*SLOT, "day", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count_if(fresh).alias("samples"))

    over_days = Window.partitionBy(*SLOT).orderBy("first")
    parts = parts.withColumn("before", F.lag("last").over(over_days))
    parts = parts.withColumn("run", F.count_if(_apart(F.col("first"), F.col("before"), minutes)).over(over_days))
    runs = parts.groupBy(*SLOT, "run").agg(F.min("first").alias("run_start"), F.max("last").alias("run_end"), F.sum("samples").alias("samples"))
    return runs.drop("run")


def merge_spells(spells: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Join spells of the same ``keys`` that overlap or lie at most ``minutes`` apart.

    A spell has ``first``, ``last`` and ``busy`` (whether a job was running at its
    last moment); a single sample is a spell of no length. Merging in parts, in
    any order and with repeats gives the same spells as merging all at once.
    """
    earlier = Window.partitionBy(*keys).orderBy("first", "last", "busy")
    until = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = spells.withColumn("_begins", _apart(F.col("first"), until, minutes))
    numbered = begins.withColumn("_spell", F.count_if("_begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "_spell").agg(F.min("first").alias("first"), F.max(F.struct("last", "busy")).alias("end"))
    return merged.select(*keys, "first", "end.last", "end.busy")


def sample_spells(fact: DataFrame, keys: list[str], minutes: int, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """The spells in which samples of the same ``keys`` came at most ``minutes`` apart; samples without a time are left out.

    Each day is merged first, which spreads the long history of one GPU over many tasks.
    """
    at = F.col("timestamp")
    rows = fact.where(at.isNotNull()).select(*keys, F.to_date(at).alias("day"), at.alias("first"), at.alias("last"), F.coalesce(F.col("job_id") != cfg.idle_job_id, F.lit(False)).alias("busy"))
    return merge_spells(merge_spells(rows, [*keys, "day"], minutes), keys, minutes)


def silences(spells: DataFrame) -> DataFrame:
    """The time after each spell of a GPU until its next one.

    ``resumed_at`` is null after a GPU's last spell; that silence is left out
    where the spell lasts until the latest sample of all, or ends at most an hour before it.
    """
    spells = merge_spells(spells, ["node_id", "gpu_id"], SILENT_MINUTES)
    following = F.lead("first").over(Window.partitionBy("node_id", "gpu_id").orderBy("first"))
    latest = spells.agg(F.max("last").alias("latest"))
    found = spells.withColumn("resumed_at", following).join(F.broadcast(latest))
    found = found.where(F.col("resumed_at").isNotNull() | _apart(F.col("latest"), F.col("last"), SILENT_MINUTES))
    return found.select(
        F.col("node_id").cast("long").alias("node_id"), F.col("gpu_id").cast("long").alias("gpu_id"), F.col("last").alias("silent_since"), "resumed_at", F.col("busy").alias("was_busy")
    )


def _busy_spells(runs: DataFrame) -> DataFrame:
    """``first`` and ``last`` moment of each time that a GPU was held without a break, by whatever jobs."""
    earlier = Window.partitionBy("node_id", "gpu_id").orderBy("run_start", "run_end")
    until = F.max("run_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("begins", F.coalesce(F.col("run_start") > until, F.lit(True)))
    numbered = begins.withColumn("spell", F.count_if("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("node_id", "gpu_id", "spell").agg(F.min("run_start").alias("first"), F.max("run_end").alias("last"))


def gpu_demand_at_submission(fact: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each submitted job, how many GPUs were held and how many other jobs were waiting at that moment.

    Both are null outside the time that ``fact`` covers. Beginnings and ends are
    added up in time order: within each hour, and over the totals of all hours,
    so that no task sees more than one hour's changes.
    """
    runs = materialize(gpu_occupancy_log(fact))
    known = [F.lit(None) if at is None else tfn.ntz_literal(at) for at in runs.agg(F.min("run_start"), F.max("run_end")).first()]
    starts = fact.where("timestamp IS NOT NULL").groupBy("job_id").agg(F.min("timestamp").alias("started_at"))
    jobs = submissions.select("job_id", "submitted_at", F.col("job_id").cast("string").alias("_job")).join(starts.withColumnRenamed("job_id", "_job"), "_job", "left")
    jobs = materialize(jobs.select("job_id", "submitted_at", "started_at", F.coalesce(F.col("started_at") > F.col("submitted_at"), F.lit(False)).alias("waited")))

    def changes(rows: DataFrame, at: str, place: int, gpus: int, queued: int) -> DataFrame:
        """What ``rows`` change at ``at``; equal times are taken in the order of ``place``, and submissions look at place 1."""
        none = [F.lit(None).cast(jobs.schema[c].dataType).alias(c) for c in ("job_id", "submitted_at", "waited")]
        return rows.select(F.col(at).alias("at"), F.lit(place).alias("place"), F.lit(gpus).alias("gpus"), F.lit(queued).alias("queued"), *none)

    spells = _busy_spells(runs.where(F.col("job_id") != cfg.idle_job_id))
    waited = jobs.where("waited")
    asked = jobs.select(F.col("submitted_at").alias("at"), F.lit(1).alias("place"), F.lit(0).alias("gpus"), F.lit(0).alias("queued"), "job_id", "submitted_at", "waited")
    events = asked.unionByName(changes(spells, "first", 0, 1, 0)).unionByName(changes(spells, "last", 2, -1, 0))
    events = events.unionByName(changes(waited, "submitted_at", 0, 0, 1)).unionByName(changes(waited, "started_at", 0, 0, -1))
    events = events.withColumn("hour", tfn.hour_start(F.col("at")))

    hours = events.groupBy("hour").agg(F.sum("gpus").alias("gpus"), F.sum("queued").alias("queued"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("gpus", "queued")])
    so_far = Window.partitionBy("hour").orderBy("at", "place")
    found = events.withColumns({c: F.sum(c).over(so_far) for c in ("gpus", "queued")}).where("waited IS NOT NULL").join(carried, "hour", "left")
    covered = F.col("submitted_at").between(*known)
    return found.select(
        "job_id",
        "submitted_at",
        F.when(covered, F.col("gpus_before") + F.col("gpus")).alias("busy_gpus"),
        F.when(covered, F.col("queued_before") + F.col("queued") - F.col("waited").cast("int")).alias("queued_jobs"),
    )


def shared_node_report(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of runs of different jobs that were on one node at the same time, and whether they held the same GPU.

    Runs meet in the hours that both touch, so that a node's long history is spread over
    many tasks; a pair is reported in the hour in which the overlap begins.
    """
    runs = gpu_occupancy_log(fact).where(F.col("job_id") != cfg.idle_job_id)
    hours = F.sequence(tfn.hour_start(F.col("run_start")), tfn.hour_start(F.col("run_end")), F.expr("INTERVAL 1 HOUR"))
    runs = materialize(runs.select(*SLOT, "run_start", "run_end", F.explode(hours).alias("hour")))
    others = runs.select("node_id", "hour", *[F.col(c).alias(f"other_{c}") for c in ("gpu_id", "job_id", "run_start", "run_end")])
    start, end = F.greatest("run_start", "other_run_start"), F.least("run_end", "other_run_end")
    met = runs.join(others, ["node_id", "hour"]).where((F.col("job_id") < F.col("other_job_id")) & (start <= end) & (tfn.hour_start(start) == F.col("hour")))
    return met.select("node_id", "job_id", "gpu_id", "other_job_id", "other_gpu_id", start.alias("overlap_start"), end.alias("overlap_end"), (F.col("gpu_id") == F.col("other_gpu_id")).alias("same_gpu"))


def sample_completeness_report(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per node and UTC day: the minutes in which running jobs should have reported, and those in which they did.

    A job is expected to report from each of its GPUs once in every minute between
    its first and its last sample there.
    """
    minute = F.date_trunc("minute", "timestamp").cast("timestamp_ntz")
    rows = fact.where(F.col("timestamp").isNotNull() & (F.col("job_id") != cfg.idle_job_id)).select(*SLOT, minute.alias("minute")).distinct()
    days = materialize(rows.groupBy(*SLOT, F.to_date("minute").alias("day")).agg(F.count(F.lit(1)).alias("received"), F.min("minute").alias("first"), F.max("minute").alias("last")))
    spans = days.groupBy(*SLOT).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    spans = spans.select("*", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    begins, ends = F.greatest("first", midnight), F.least("last", F.timestamp_add("MINUTE", F.lit(24 * 60 - 1), midnight))
    expected = spans.groupBy("node_id", "day").agg(F.sum(F.timestamp_diff("MINUTE", begins, ends) + 1).alias("expected_samples"))
    received = days.groupBy("node_id", "day").agg(F.sum("received").alias("received"))
    counted = F.coalesce("received", F.lit(0)).alias("received_samples")
    return expected.join(received, ["node_id", "day"], "left").select("node_id", "day", "expected_samples", counted, (F.lit(100.0) * counted / F.col("expected_samples")).alias("completeness_percent"))
