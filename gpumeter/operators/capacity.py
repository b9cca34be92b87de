"""Fleet capacity: GPUs busy at the same time, and how long jobs wait for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import time as tfn
from gpumeter.operators.quantiles import exact_quantiles
from gpumeter.session import materialize


def peak_gpu_demand(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day: the most GPUs busy in one minute, that minute, and the day's busy GPUs.

    Each GPU's busy minutes of an hour are kept as the bits of one number, so that
    the samples are read once and repeated ones change nothing.
    """
    ts = F.col("timestamp")
    rows = fact.where(ts.isNotNull() & (F.col("job_id") != cfg.idle_job_id))
    minute = F.expr("shiftleft(1L, minute(timestamp))")
    hours = materialize(rows.groupBy("node_id", "gpu_id", tfn.hour_start(ts).alias("hour")).agg(F.bit_or(minute).alias("minutes")))
    each = hours.select("hour", "minutes", F.explode(F.sequence(F.lit(0), F.lit(59))).alias("minute"))
    each = each.where(F.getbit("minutes", F.col("minute")) == 1).groupBy("hour", "minute").agg(F.count(F.lit(1)).alias("busy"))
    day = F.to_date("hour").alias("day")
    earliest = F.struct("busy", (-F.hour("hour") * 60 - F.col("minute")).alias("before"))
    peaks = each.groupBy(day).agg(F.max(earliest).alias("peak"), (F.sum("busy") / F.lit(1440.0)).alias("mean_busy_gpus"))
    gpus = hours.select(day, "node_id", "gpu_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("busy_gpus"))
    peak_minute = F.timestamp_add("MINUTE", -F.col("peak.before"), F.col("day").cast("timestamp_ntz"))
    return peaks.join(gpus, "day").select("day", F.col("peak.busy").alias("peak_busy_gpus"), peak_minute.alias("peak_minute"), "busy_gpus", "mean_busy_gpus")


def queue_wait_report(fact: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minutes from submission to the first GPU sample, per declared workload; jobs without a sample have not started."""
    started = fact.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.min("timestamp").alias("first"))
    jobs = submissions.select(F.col("job_id").cast("string").alias("job_id"), F.coalesce("workload", F.lit(cfg.unknown_user)).alias("workload"), "submitted_at")
    wait = F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("first")).cast("double") / F.lit(6e7)
    jobs = materialize(jobs.join(started, "job_id", "left").select("workload", wait.alias("wait")))
    means = jobs.groupBy("workload").agg(F.count(F.lit(1)).alias("jobs"), F.count("wait").alias("started_jobs"), F.avg("wait").alias("wait_minutes_mean"))
    quantiles = exact_quantiles(jobs, "workload", "wait", (0.5, 0.9))
    return means.join(quantiles, "workload", "left").select(
        "workload", "jobs", "started_jobs", "wait_minutes_mean", F.col("q0").alias("wait_minutes_median"), F.col("q1").alias("wait_minutes_p90"), F.col("max").alias("wait_minutes_max")
    )


def unstarted_jobs(submissions: DataFrame, spans: DataFrame, hours: int = 4) -> DataFrame:
    """Submitted jobs without a GPU sample up to ``hours`` after their submission, once samples reach that far.

    ``spans`` holds the ``first`` and ``last`` sample of each job, in any number of
    parts. A job that started later is still reported.
    """
    started = spans.groupBy("job_id").agg(F.min("first").alias("first"))
    latest = spans.agg(F.max("last").alias("latest"))
    jobs = submissions.select("job_id", "user_id", "submitted_at", F.timestamp_add("HOUR", F.lit(hours), "submitted_at").alias("deadline")).distinct()
    due = jobs.join(F.broadcast(latest)).where("latest >= deadline")
    in_time = (F.col("_job") == F.col("job_id").cast("string")) & (F.col("first") <= F.col("deadline"))
    return due.join(started.withColumnRenamed("job_id", "_job"), in_time, "left_anti").select("job_id", "user_id", "submitted_at", "deadline")
