"""From raw landing lines to fact rows, and the row-level views over the fact table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import classify
from gpumeter.functions import time as tfn
from gpumeter.schemas import FACT_COLUMNS, FACT_SCHEMA

RAW_COLUMNS = ("timestamp", "node_id", "gpu_id", "usage_percent", "memory_mb", "job_id")

# Validation rules, in the order they are reported.
RULES = (
    "missing_timestamp",
    "missing_utilization",
    "missing_memory",
    "utilization_out_of_range",
    "memory_out_of_range",
)


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Each raw line's file, its sample time as given, and that time parsed to UTC."""
    return raw.select(
        F.col("file_name"),
        F.col("timestamp").alias("raw_timestamp"),
        tfn.parse_timestamp(F.col("timestamp")).alias("timestamp"),
    )


def fact_columns(raw: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> list[Column]:
    """The eleven fact columns derived from one raw line."""
    u = classify.nan_to_null(F.col("usage_percent").cast("double"))
    m = F.col("memory_mb").cast("double") / F.lit(1024.0)
    return [
        tfn.parse_timestamp(F.col("timestamp").cast("string")).alias("timestamp"),
        F.col("node_id").cast("string").alias("node_id"),
        F.col("gpu_id").cast("string").alias("gpu_id"),
        F.col("job_id").cast("string").alias("job_id"),
        u.alias("gpu_utilization_percent"),
        m.alias("memory_used_gb"),
        F.lit(cfg.gpu_memory_total_gb).alias("memory_total_gb"),
        F.lit(cfg.sample_duration_seconds).alias("duration_seconds"),
        classify.usage_category(u, cfg).alias("usage_category"),
        (m / F.lit(cfg.gpu_memory_total_gb)).alias("memory_efficiency"),
        (u / F.lit(100.0)).alias("gpu_efficiency_ratio"),
    ]


def build_fact(raw: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines to fact rows, one for one; columns other than the raw ones pass through.

    Works on batch and streaming frames alike: it is a single projection.
    """
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    return raw.select(*fact_columns(raw, cfg), *[F.col(c) for c in extra])


def validation_rules(cfg: MeterConfig = DEFAULT_CONFIG, prefix: str = "") -> Column:
    """Sorted array of the rules a fact row breaks; empty when it breaks none.

    The fact columns are read as ``<prefix><name>``.
    """
    u = F.col(f"{prefix}gpu_utilization_percent")
    m = F.col(f"{prefix}memory_used_gb")
    checks = {
        "missing_timestamp": F.col(f"{prefix}timestamp").isNull(),
        "missing_utilization": u.isNull(),
        "missing_memory": m.isNull(),
        "utilization_out_of_range": (u < 0) | (u > 100),
        "memory_out_of_range": (m < 0) | (m > cfg.gpu_memory_total_gb),
    }
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def rule_counts(checked: DataFrame, rules_col: str = "failed_rules") -> DataFrame:
    """One row per rule (all five, zero included) plus 'valid': the number of rows.

    A single pass of conditional counts, so every rule is counted by partial
    aggregation before anything is shuffled.
    """
    rules = F.col(rules_col)
    counts = [F.count_if(F.array_contains(rules, r)).alias(r) for r in RULES]
    counts.append(F.count_if(F.size(rules) == 0).alias("valid"))
    wide = checked.agg(*counts)
    stacked = ", ".join(f"'{r}', `{r}`" for r in (*RULES, "valid"))
    return wide.selectExpr(f"stack({len(RULES) + 1}, {stacked}) as (rule, rows)")


def enrich_fact(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact rows plus workload type, work-hours flag, hour, weekday name and memory per utilization point.

    Work hours, hour of day and weekday are judged on the UTC clock, or on the
    wall clock of ``cfg.report_time_zone`` when one is set (for a site whose
    working day is not UTC); the stored timestamp is never changed.
    """
    ts = tfn.local_clock(F.col("timestamp"), cfg.report_time_zone)
    u = classify.nan_to_null(F.col("gpu_utilization_percent"))
    return fact.withColumns(
        {
            "job_type": classify.job_type(u, cfg),
            "is_work_hours": tfn.is_work_hours(ts, cfg.work_hour_first, cfg.work_hour_last),
            "hour_of_day": F.hour(ts),
            "day_of_week": F.date_format(ts, "EEEE"),
            "memory_per_utilization": F.when(u != 0, F.col("memory_used_gb") / u * F.lit(100.0)),
        }
    )


def filter_fact(
    enriched: DataFrame,
    first_date: dt.date | str | None = None,
    last_date: dt.date | str | None = None,
    job_types: Sequence[str] = (),
    node_ids: Sequence[str] = (),
    job_ids: Sequence[str] = (),
    cfg: MeterConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Restrict fact rows to an inclusive UTC date range, job types, nodes and jobs.

    An empty list means no restriction. The date range is written as a range on
    the stored timestamp and the job types as utilization ranges, so both reach
    the Parquet scan as pushed filters (and prune ``event_date`` partitions of a
    partitioned fact table).
    """
    ts = F.col("timestamp")
    partitioned = "event_date" in enriched.columns
    cond = F.lit(True)
    if first_date is not None:
        lo = dt.date.fromisoformat(str(first_date))
        cond = cond & (ts >= tfn.ntz_literal(lo))
        if partitioned:
            cond = cond & (F.col("event_date") >= F.lit(lo))
    if last_date is not None:
        last = dt.date.fromisoformat(str(last_date))
        hi = last + dt.timedelta(days=1)
        cond = cond & (ts < tfn.ntz_literal(hi))
        if partitioned:
            cond = cond & (F.col("event_date") <= F.lit(last))
    if job_types:
        cond = cond & classify.job_type_predicate(F.col("gpu_utilization_percent"), job_types, cfg)
    if node_ids:
        cond = cond & F.col("node_id").isin(list(node_ids))
    if job_ids:
        cond = cond & F.col("job_id").isin(list(job_ids))
    return enriched.where(cond)


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """One copy of each distinct fact row (nulls compare equal), over the eleven columns."""
    return fact.select(*FACT_COLUMNS).dropDuplicates()


def evolve_schema(*frames: DataFrame) -> DataFrame:
    """Union fact frames by column name; columns a frame lacks are null. Duplicates stay."""
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if out is None:
        raise ValueError("evolve_schema needs at least one frame")
    return out.select(*[F.col(c).cast(FACT_SCHEMA[c].dataType) for c in FACT_COLUMNS])
