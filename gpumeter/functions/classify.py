"""Sample labels derived from utilization: usage category and workload type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig

# The four per-sample workload types, in the alphabetical order used to break ties.
JOB_TYPES = ("Data Processing", "Idle", "Inference", "Training")
UNKNOWN_JOB_TYPE = "Unknown"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that comparisons and means skip it."""
    return F.when(~F.isnan(c), c)


def usage_category(u: Column, cfg: MeterConfig = DEFAULT_CONFIG) -> Column:
    """'low' below 20, 'medium' below 80, otherwise 'high' (a null utilization is 'high')."""
    return (
        F.when(u < cfg.usage_low_threshold, F.lit("low"))
        .when(u < cfg.usage_high_threshold, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def job_type(u: Column, cfg: MeterConfig = DEFAULT_CONFIG) -> Column:
    """Per-sample workload type from utilization; a null utilization is 'Idle'."""
    return (
        F.when(u >= cfg.training_threshold, F.lit("Training"))
        .when(u >= cfg.inference_threshold, F.lit("Inference"))
        .when(u >= cfg.data_processing_threshold, F.lit("Data Processing"))
        .otherwise(F.lit("Idle"))
    )


def job_type_predicate(u: Column, types: Iterable[str], cfg: MeterConfig = DEFAULT_CONFIG) -> Column:
    """A filter equivalent to ``job_type(u).isin(types)`` written as utilization ranges.

    Range predicates on the stored column reach the Parquet reader as pushed
    filters, where a predicate on the derived label would not.
    """
    ranges = {
        "Training": (u >= cfg.training_threshold) & ~F.isnan(u),
        "Inference": (u >= cfg.inference_threshold) & (u < cfg.training_threshold),
        "Data Processing": (u >= cfg.data_processing_threshold) & (u < cfg.inference_threshold),
        "Idle": u.isNull() | (u < cfg.data_processing_threshold) | F.isnan(u),
    }
    preds = [ranges[t] for t in types if t in ranges]
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))


def dominant_from_counts(counts: Sequence[Column]) -> Column:
    """Given one count per type of ``JOB_TYPES``, the type with the largest count.

    Ties go to the alphabetically first type; 'Unknown' when every count is zero.
    """
    ranked = [
        F.struct(c.cast("long").alias("n"), F.lit(-i).alias("r"), F.lit(t).alias("t"))
        for i, (c, t) in enumerate(zip(counts, JOB_TYPES))
    ]
    best = F.greatest(*ranked)
    return F.when(best.getField("n") > 0, best.getField("t")).otherwise(F.lit(UNKNOWN_JOB_TYPE))


def dominant(c: Column) -> Column:
    """Aggregate: the most frequent type of ``JOB_TYPES``, ties to the smallest; 'Unknown' for an empty group."""
    return dominant_from_counts([F.count_if(c == t) for t in JOB_TYPES])
