"""Approximate aggregates for cheap dashboards at scale: sketches that merge across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.functions import time as tfn
from gpumeter.operators.rollups import util


def approx_hourly_active_jobs(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct jobs per clock hour (HyperLogLog++), with the exact sample count.

    At ``rsd=0.01`` the estimate's standard error is 1%; small counts are
    counted almost exactly by the sketch's sparse mode.
    """
    ts = F.col("timestamp")
    return (
        fact.where(ts.isNotNull())
        .groupBy(tfn.hour_start(ts).alias("time_period"))
        .agg(
            F.approx_count_distinct("job_id", rsd).alias("active_jobs"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def approx_utilization_quantiles(fact: DataFrame, key: str = "node_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of utilization per ``key``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot group costs no more than any other; the rank error is at most
    ``1 / accuracy`` of the group's size, and every returned value is an
    actual sample.
    """
    q = F.percentile_approx(util(), [0.5, 0.9, 0.99], accuracy)
    agg = fact.where(util().isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.count(util()).alias("samples"), q.alias("_q")
    )
    q = F.col("_q")
    return agg.select(key, "samples", q[0].alias("p50"), q[1].alias("p90"), q[2].alias("p99"))


#: Registers (as a power of two) of a day's summary of jobs: 0.8% standard error in 16 KB.
SUMMARY_BITS = 14


def daily_job_summaries(fact: DataFrame) -> DataFrame:
    """One small mergeable summary (``jobs``) of the distinct jobs of each UTC ``day``."""
    rows = fact.where("timestamp IS NOT NULL AND job_id IS NOT NULL")
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(F.hll_sketch_agg("job_id", F.lit(SUMMARY_BITS)).alias("jobs"))


def active_jobs(summaries: DataFrame) -> DataFrame:
    """Estimated distinct jobs of every period of whole days, from ``daily_job_summaries`` alone.

    A day may have several summaries, of rows that came at different times.
    Periods with the same first day grow day by day, each adding one summary to the one before.
    """
    summaries = summaries.groupBy("day").agg(F.hll_union_agg("jobs").alias("jobs"))
    days = summaries.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    days = days.select(F.explode(F.sequence("low", "high")).alias("last_day"), "low")
    periods = days.join(summaries.withColumnRenamed("day", "last_day"), "last_day", "left")
    periods = periods.select("last_day", "jobs", F.explode(F.sequence("low", "last_day")).alias("first_day"))
    grown = F.hll_union_agg("jobs").over(Window.partitionBy("first_day").orderBy("last_day"))
    return periods.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate(grown), F.lit(0)).alias("active_jobs"))
