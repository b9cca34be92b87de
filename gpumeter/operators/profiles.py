"""Per-job profiles: dominant workload type and persistence (first and last sample, span)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import classify
from gpumeter.functions import numeric as num
from gpumeter.functions import time as tfn
from gpumeter.operators.rollups import M_UNITS, U_UNITS, mem, util


def dominant_job_type(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each job's most frequent per-sample workload type; ties go to the alphabetically first.

    One count per type and job is merged across partitions, so even a job holding
    a third of all rows is a cheap partial aggregate.
    """
    return (
        fact.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(classify.dominant(classify.job_type(util(), cfg)).alias("job_type"))
    )


def job_persistence(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per job: first and last sample, rounded means, dominant type, spread and span in hours.

    Aggregated in two levels like the rollups: first per (job, node, slot) with
    additive partials, then per job, where the distinct nodes and slots are
    counted over the small grain rows.
    """
    ts = F.col("timestamp")
    kind = classify.job_type(util(), cfg)
    grain = (
        fact.where(F.col("job_id").isNotNull())
        .groupBy("job_id", "node_id", "gpu_id")
        .agg(
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            num.scaled_sum(util(), U_UNITS).alias("_su"),
            F.count(util()).alias("_nu"),
            num.scaled_sum(mem(), M_UNITS).alias("_sm"),
            F.count(mem()).alias("_nm"),
            *[F.count_if(kind == t).alias(f"_t{i}") for i, t in enumerate(classify.JOB_TYPES)],
        )
    )
    agg = grain.groupBy("job_id").agg(
        F.min("_first").alias("timestamp_min"),
        F.max("_last").alias("timestamp_max"),
        num.rounded_mean(num.add_up("_su"), F.sum("_nu"), U_UNITS).alias("gpu_utilization_percent_mean"),
        num.rounded_mean(num.add_up("_sm"), F.sum("_nm"), M_UNITS).alias("memory_used_gb_mean"),
        classify.dominant_from_counts([F.sum(f"_t{i}") for i in range(len(classify.JOB_TYPES))]).alias("job_type"),
        F.count_distinct("node_id").alias("node_id_nunique"),
        F.count_distinct("gpu_id").alias("gpu_id_nunique"),
    )
    return agg.withColumn("duration_hours", tfn.hours_between(F.col("timestamp_min"), F.col("timestamp_max")))


def job_persistence_from_grain(grain: DataFrame) -> DataFrame:
    """``job_persistence`` computed from an enriched ``rollups.usage_grain``."""
    agg = grain.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("_first").alias("timestamp_min"),
        F.max("_last").alias("timestamp_max"),
        num.rounded_mean(num.add_up("_su"), F.sum("_nu"), U_UNITS).alias("gpu_utilization_percent_mean"),
        num.rounded_mean(num.add_up("_sm"), F.sum("_nm"), M_UNITS).alias("memory_used_gb_mean"),
        classify.dominant_from_counts([F.sum(f"_t{i}") for i in range(len(classify.JOB_TYPES))]).alias("job_type"),
        F.count_distinct("node_id").alias("node_id_nunique"),
        F.count_distinct("gpu_id").alias("gpu_id_nunique"),
    )
    return agg.withColumn("duration_hours", tfn.hours_between(F.col("timestamp_min"), F.col("timestamp_max")))
