"""Usage rollups by time bucket, node, device and job, with gap-filled calendars.

One builder serves every grouping: the measures are the same, only the keys and
the distinct counts differ. Means are exact (see ``functions.numeric``) and every
measure is rounded to two places before the hour metrics use it.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import classify
from gpumeter.functions import numeric as num
from gpumeter.functions import time as tfn
from gpumeter.session import materialize



def util() -> Column:
    """The utilization column; a NaN reading counts as missing."""
    return classify.nan_to_null(F.col("gpu_utilization_percent"))


def mem() -> Column:
    """The memory-in-use column (GB); a NaN reading counts as missing."""
    return classify.nan_to_null(F.col("memory_used_gb"))


def dur() -> Column:
    """The sample duration column (seconds); a NaN reading counts as missing."""
    return classify.nan_to_null(F.col("duration_seconds"))


# Units at which sums are exact: percent to 1e-4, GB to 1/25600 (covers both
# MB/1024 values and two-decimal GB values), ratios to 1e-6, seconds to 1e-3.
U_UNITS = 10_000
M_UNITS = 25_600
RATIO_UNITS = 1_000_000
D_UNITS = 1_000

INTERVALS = ("hourly", "daily", "weekly", "monthly")

BASE_MEASURES = [
    "gpu_utilization_percent_mean",
    "gpu_utilization_percent_max",
    "gpu_utilization_percent_min",
    "memory_used_gb_mean",
    "memory_used_gb_max",
    "memory_used_gb_sum",
    "duration_seconds_sum",
]


def time_bucket(interval: str, ts: Column) -> Column:
    """The label of the bucket holding ``ts``; an unknown interval means hourly, with a warning."""
    if interval not in INTERVALS:
        warnings.warn(f"unknown interval {interval!r}: using hourly", stacklevel=2)
    if interval == "daily":
        return tfn.day_start(ts)
    if interval == "weekly":
        return tfn.week_label(ts)
    if interval == "monthly":
        return tfn.month_label(ts)
    return tfn.hour_start(ts)


def _grain_parts(ratio: bool, memory_hours: bool, enriched: bool, work_share: bool) -> list[Column]:
    """Additive partial measures computed at the finest grain (keys plus distinct-counted columns)."""
    parts = [
        num.scaled_sum(util(), U_UNITS).alias("_su"),
        F.count(util()).alias("_nu"),
        F.max(util()).alias("_xu"),
        F.min(util()).alias("_iu"),
        num.scaled_sum(mem(), M_UNITS).alias("_sm"),
        F.count(mem()).alias("_nm"),
        F.max(mem()).alias("_xm"),
        num.scaled_sum(dur(), D_UNITS).alias("_sd"),
    ]
    if ratio:
        ratio_col = classify.nan_to_null(F.col("gpu_efficiency_ratio"))
        parts += [num.scaled_sum(ratio_col, RATIO_UNITS).alias("_sr"), F.count(ratio_col).alias("_nr")]
    if enriched:
        mpu = F.col("memory_per_utilization")
        parts += [F.sum(mpu).alias("_smpu"), F.count(mpu).alias("_nmpu")]
        parts += [F.count_if(F.col("job_type") == t).alias(f"_t{i}") for i, t in enumerate(classify.JOB_TYPES)]
    if work_share:
        parts += [F.count_if(F.col("is_work_hours")).alias("_nwh"), F.count(F.lit(1)).alias("_n")]
    if memory_hours:
        parts.append(F.sum(mem() * dur()).alias("_smd"))
    return parts


def _totals(partials: Sequence[str], distinct: Sequence[str]) -> list[Column]:
    """Second-level aggregates: every partial added up (or its extreme taken) once, plus distinct counts."""
    how = {"_xu": F.max, "_iu": F.min, "_xm": F.max} | dict.fromkeys(("_su", "_sm", "_sd", "_sr"), num.add_up)
    aggs = [how.get(c, F.sum)(F.col(c)).alias(c) for c in partials]
    return aggs + [F.count_distinct(F.col(c)).alias(f"{c}_nunique") for c in distinct]


# Partial columns in the order they may appear; absent ones are skipped.
_PARTIAL_ORDER = ["_su", "_nu", "_xu", "_iu", "_sm", "_nm", "_xm", "_sd", "_sr", "_nr", "_smpu", "_nmpu",
                  "_t0", "_t1", "_t2", "_t3", "_nwh", "_n", "_smd"]


def _measures(ratio: bool, memory_hours: bool, enriched: bool, work_share: bool) -> dict[str, Column]:
    """Final measures as a projection over the added-up partials (each aggregate computed once)."""
    c = F.col
    out = {
        "gpu_utilization_percent_mean": num.rounded_mean(c("_su"), c("_nu"), U_UNITS),
        "gpu_utilization_percent_max": num.r2(c("_xu")),
        "gpu_utilization_percent_min": num.r2(c("_iu")),
        "memory_used_gb_mean": num.rounded_mean(c("_sm"), c("_nm"), M_UNITS),
        "memory_used_gb_max": num.r2(c("_xm")),
        "memory_used_gb_sum": num.r2(num.value(c("_sm"), M_UNITS)),
        "duration_seconds_sum": num.r2(num.value(c("_sd"), D_UNITS)),
    }
    if ratio:
        out["gpu_efficiency_ratio_mean"] = num.rounded_mean(c("_sr"), c("_nr"), RATIO_UNITS)
    if enriched:
        out["memory_per_utilization_mean"] = num.r2(F.try_divide(c("_smpu"), c("_nmpu").cast("double")))
        out["job_type"] = classify.dominant_from_counts([c(f"_t{i}") for i in range(len(classify.JOB_TYPES))])
    if work_share:
        out["is_work_hours_mean"] = num.round_half_even_ratio(c("_nwh"), c("_n"))
    if memory_hours:
        out["_memory_gb_seconds"] = c("_smd")
    return out


def _hour_metrics(df: DataFrame, memory_hours: bool) -> DataFrame:
    gpu_hours = F.col("duration_seconds_sum") / F.lit(3600.0)
    cols = {
        "gpu_hours": gpu_hours,
        "effective_gpu_hours": gpu_hours * (F.col("gpu_utilization_percent_mean") / F.lit(100.0)),
    }
    if memory_hours:
        cols["memory_hours"] = F.col("memory_used_gb_sum") * gpu_hours
        cols["memory_gb_hours"] = F.col("_memory_gb_seconds") / F.lit(3600.0)
    return df.withColumns(cols)


def usage_rollup(
    fact: DataFrame,
    keys: Sequence[str],
    distinct: Sequence[str],
    *,
    ratio: bool = True,
    memory_hours: bool = True,
    enriched: bool = False,
    work_share: bool = False,
) -> DataFrame:
    """Group by ``keys`` and compute the usage measures, in two aggregation levels.

    Rows with a null key are dropped. The first level groups by the keys plus
    every distinct-counted column (for hourly usage: hour, job, node and slot)
    and keeps only additive partials: exact scaled sums, counts, extremes and
    per-type counts. Per-minute samples collapse about sixty to one there, with
    partial aggregation before the shuffle, so a hot key (the idle job, say)
    never reaches one task whole. The second level adds the partials up per key
    and counts distinct values over the much smaller grain rows.
    """
    key_cond = F.lit(True)
    for k in keys:
        key_cond = key_cond & F.col(k).isNotNull()
    grain = list(keys) + [c for c in distinct if c not in keys]
    partial = fact.where(key_cond).groupBy(*grain).agg(*_grain_parts(ratio, memory_hours, enriched, work_share))
    return rollup_from_grain(partial, keys, distinct, ratio=ratio, memory_hours=memory_hours, enriched=enriched,
                             work_share=work_share)


def rollup_from_grain(
    partial: DataFrame,
    keys: Sequence[str],
    distinct: Sequence[str],
    *,
    ratio: bool = True,
    memory_hours: bool = True,
    enriched: bool = False,
    work_share: bool = False,
) -> DataFrame:
    """The second rollup level: add up grain partials per key and count distinct values.

    ``partial`` holds the columns of ``_grain_parts`` at any grain that is at
    least as fine as ``keys`` plus ``distinct`` (see ``usage_grain``).
    """
    key_cond = F.lit(True)
    for k in keys:
        key_cond = key_cond & F.col(k).isNotNull()
    partial = partial.where(key_cond)
    present = [col for col in _PARTIAL_ORDER if col in partial.columns]
    totals = partial.groupBy(*keys).agg(*_totals(present, distinct))
    agg = totals.withColumns(_measures(ratio, memory_hours, enriched, work_share))
    out = _hour_metrics(agg, memory_hours)
    order = list(keys) + BASE_MEASURES + [f"{c}_nunique" for c in distinct]
    if ratio:
        order.append("gpu_efficiency_ratio_mean")
    if enriched:
        order += ["memory_per_utilization_mean", "job_type"]
    if work_share:
        order.append("is_work_hours_mean")
    order += ["gpu_hours", "effective_gpu_hours"]
    if memory_hours:
        order += ["memory_hours", "memory_gb_hours"]
    return out.select(*order)


def calendar(bounds: DataFrame, interval: str) -> DataFrame:
    """Every bucket label from ``lo`` to ``hi`` (columns of the one-row ``bounds``), inclusive.

    Hours are generated day by day, so that one corrupt date far away does not
    build an array of every hour up to it.
    """
    lo, hi = F.col("lo"), F.col("hi")
    if interval == "monthly":
        start, stop, step = F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")
        labels = bounds.select(F.explode(F.sequence(start, stop, step)).alias("m"))
        return labels.select(F.last_day("m").cast("timestamp_ntz").alias("time_period"))
    step = F.expr("interval 7 days" if interval == "weekly" else "interval 1 day")
    days = bounds.select("lo", "hi", F.explode(F.sequence(tfn.day_start(lo), tfn.day_start(hi), step)).alias("time_period"))
    if interval in ("daily", "weekly"):
        return days.select("time_period")
    hours = F.sequence(F.col("time_period"), F.timestamp_add("HOUR", F.lit(23), F.col("time_period")), F.expr("interval 1 hour"))
    return days.select("lo", "hi", F.explode(hours).alias("time_period")).where(F.col("time_period").between(lo, hi)).select("time_period")


def gap_fill(agg: DataFrame, interval: str, zero_columns: Sequence[str]) -> DataFrame:
    """Left-join the bucket calendar to ``agg`` (keyed by ``time_period``) so empty buckets appear.

    Empty buckets get 0 in ``zero_columns`` and null elsewhere. The aggregate, one
    row per non-empty bucket, is stored first: both the bounds and the join read
    it, and the rows it summarizes are read once.
    """
    agg = materialize(agg)
    bounds = agg.agg(F.min("time_period").alias("lo"), F.max("time_period").alias("hi"))
    cal = calendar(bounds, interval)
    filled = cal.join(agg, "time_period", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0).cast(agg.schema[c].dataType)) for c in zero_columns}
    return filled.withColumns(zeros).select(*agg.columns)


TIME_ZERO_COLUMNS = [
    "memory_used_gb_sum",
    "duration_seconds_sum",
    "job_id_nunique",
    "node_id_nunique",
    "gpu_id_nunique",
    "gpu_hours",
]


def time_usage(fact: DataFrame, interval: str = "hourly", *, work_share: bool = False) -> DataFrame:
    """Usage per time bucket over rows with a timestamp, every bucket from first to last."""
    bucketed = fact.where(F.col("timestamp").isNotNull()).withColumn(
        "time_period", time_bucket(interval, F.col("timestamp"))
    )
    agg = usage_rollup(
        bucketed,
        ["time_period"],
        ["job_id", "node_id", "gpu_id"],
        ratio=False,
        memory_hours=False,
        work_share=work_share,
    )
    return gap_fill(agg, interval, TIME_ZERO_COLUMNS)


GRAIN_KEYS = ["time_period", "job_id", "node_id", "gpu_id"]


def usage_grain(fact: DataFrame, *, enriched: bool = False) -> DataFrame:
    """Additive usage partials per (clock hour, job, node, slot), the shared grain of every rollup.

    Rows without a timestamp land in a null hour, so entity rollups still see
    them while time rollups skip them. One scan of the fact table feeds the
    hourly, daily, node, job and billing results from this much smaller table.
    With ``enriched`` (input from ``facts.enrich_fact``) the grain also keeps
    per-type counts, work-hour counts, memory-per-utilization sums and the
    first and last sample time, which the dashboard's results need.
    """
    ts = F.col("timestamp")
    parts = _grain_parts(ratio=True, memory_hours=True, enriched=enriched, work_share=enriched)
    if enriched:
        parts += [F.min(ts).alias("_first"), F.max(ts).alias("_last")]
    return fact.groupBy(tfn.hour_start(ts).alias("time_period"), "job_id", "node_id", "gpu_id").agg(*parts)


def time_usage_from_grain(grain: DataFrame, interval: str = "hourly", *, work_share: bool = False) -> DataFrame:
    """``time_usage`` computed from ``usage_grain`` partials."""
    hours = grain.where(F.col("time_period").isNotNull())
    bucketed = hours.withColumn("time_period", time_bucket(interval, F.col("time_period")))
    keep = ["_sr", "_nr", "_smd", "_smpu", "_nmpu", "_t0", "_t1", "_t2", "_t3", "_first", "_last"]
    if not work_share:
        keep += ["_nwh", "_n"]
    agg = rollup_from_grain(
        bucketed.drop(*[c for c in keep if c in bucketed.columns]), ["time_period"], ["job_id", "node_id", "gpu_id"],
        ratio=False, memory_hours=False, work_share=work_share,
    )
    return gap_fill(agg, interval, TIME_ZERO_COLUMNS)


def hourly_samples(fact: DataFrame) -> DataFrame:
    """Samples per clock hour, every hour from the first to the last one with data."""
    ts = F.col("timestamp")
    agg = fact.where(ts.isNotNull()).groupBy(tfn.hour_start(ts).alias("time_period")).agg(
        F.count(F.lit(1)).alias("samples")
    )
    return gap_fill(agg, "hourly", ["samples"])


def node_usage(fact: DataFrame, *, enriched: bool = False) -> DataFrame:
    """Usage per node over all rows."""
    return usage_rollup(fact, ["node_id"], ["job_id", "gpu_id"], enriched=enriched)


def job_usage(fact: DataFrame, *, enriched: bool = False) -> DataFrame:
    """Usage per job over all rows; the idle job '0' is a row like any other."""
    return usage_rollup(fact, ["job_id"], ["node_id", "gpu_id"], enriched=enriched, work_share=enriched)


def gpu_device_usage(fact: DataFrame) -> DataFrame:
    """Usage per physical GPU: a slot number names a device only together with its node."""
    return usage_rollup(fact, ["node_id", "gpu_id"], ["job_id"])


def node_hourly_usage(fact: DataFrame) -> DataFrame:
    """Usage per node per clock hour (no gap filling), the grid behind capacity heat maps.

    Two levels like the other rollups: partials per (node, hour, job, slot),
    then per (node, hour) with the distinct jobs and slots counted over them.
    """
    ts = F.col("timestamp")
    grain = (
        fact.where(ts.isNotNull() & F.col("node_id").isNotNull())
        .groupBy("node_id", tfn.hour_start(ts).alias("time_period"), "job_id", "gpu_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            num.scaled_sum(util(), U_UNITS).alias("_su"),
            F.count(util()).alias("_nu"),
            F.max(mem()).alias("_xm"),
            num.scaled_sum(dur(), D_UNITS).alias("_sd"),
        )
    )
    agg = grain.groupBy("node_id", "time_period").agg(
        F.sum("_n").alias("samples"),
        num.add_up("_su").alias("_su"),
        F.sum("_nu").alias("_nu"),
        F.max("_xm").alias("memory_used_gb_max"),
        F.count_distinct("job_id").alias("job_id_nunique"),
        F.count_distinct("gpu_id").alias("gpu_id_nunique"),
        num.value(num.add_up("_sd"), D_UNITS * 3600.0).alias("gpu_hours"),
    )
    mean = num.rounded_mean(F.col("_su"), F.col("_nu"), U_UNITS)
    return agg.select(
        "node_id", "time_period", "samples", mean.alias("gpu_utilization_percent_mean"), "memory_used_gb_max",
        "job_id_nunique", "gpu_id_nunique", "gpu_hours",
        (F.col("gpu_hours") * mean / F.lit(100.0)).alias("effective_gpu_hours"),
    )


def idle_gpu_hours(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """GPU hours with no job against all GPU hours, per node and UTC day."""
    ts = F.col("timestamp")
    idle = F.col("job_id") == F.lit(cfg.idle_job_id)
    agg = (
        fact.where(ts.isNotNull() & F.col("node_id").isNotNull())
        .groupBy("node_id", F.to_date(ts).alias("day"))
        .agg(
            (F.sum(dur()) / F.lit(3600.0)).alias("gpu_hours"),
            (F.coalesce(F.sum(F.when(idle, dur())), F.lit(0.0)) / F.lit(3600.0)).alias("idle_gpu_hours"),
        )
    )
    return agg.withColumn("idle_percent", F.try_divide(F.col("idle_gpu_hours") * F.lit(100.0), F.col("gpu_hours")))
