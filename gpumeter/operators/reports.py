"""The dashboard's numbers: KPIs, distributions, rankings and per-file batch summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import classify
from gpumeter.functions import numeric as num
from gpumeter.functions import time as tfn
from gpumeter.operators import billing
from gpumeter.operators.billing import MONEY_UNITS
from gpumeter.operators.quantiles import box_stats
from gpumeter.operators.rollups import D_UNITS, M_UNITS, U_UNITS, dur, mem, util
from gpumeter.session import materialize


def kpi_headline(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total GPU hours, mean utilization and its gap to 50, total billed cost, distinct jobs.

    One scan: the per-job bill state (exact sums and counts) is priced per job,
    and the headline is the sum over jobs, so the hours, the mean and the bills
    come from the same aggregation.
    """
    jobs = billing.bills_from_state(billing.bill_state(fact, keep_null_job=True), cfg)
    billed = F.col("job_id").isNotNull()
    row = jobs.agg(
        F.coalesce(num.value(num.add_up("d_units"), D_UNITS * 3600.0), F.lit(0.0)).alias("total_gpu_hours"),
        num.mean_from_sums(num.add_up("u_units"), F.sum("u_n"), U_UNITS).alias("avg_utilization"),
        F.coalesce(num.exact_sum(F.when(billed, F.col("total_cost")), MONEY_UNITS), F.lit(0.0)).alias("total_cost"),
        F.count("job_id").alias("active_jobs"),
    )
    return row.select(
        "total_gpu_hours",
        "avg_utilization",
        (F.col("avg_utilization") - F.lit(50.0)).alias("utilization_delta"),
        "total_cost",
        "active_jobs",
    )


def kpi_patterns(enriched: DataFrame) -> DataFrame:
    """Work-hours utilization, Training share of samples, mean memory per utilization point, mean job span.

    One scan: each job's sums and first and last sample are stored, and both the
    means and the spans come from them.
    """
    ts, at_work = F.col("timestamp"), F.when(F.col("is_work_hours"), util())
    jobs = enriched.groupBy("job_id").agg(
        num.scaled_sum(at_work, U_UNITS).alias("work_units"),
        F.count(at_work).alias("work_n"),
        F.count_if(F.col("job_type") == "Training").alias("training"),
        F.count(F.lit(1)).alias("n"),
        F.sum("memory_per_utilization").alias("mpu"),
        F.count("memory_per_utilization").alias("mpu_n"),
        tfn.hours_between(F.min(ts), F.max(ts)).alias("hours"),
    )
    jobs = materialize(jobs)
    span = jobs.where(F.col("job_id").isNotNull()).select(F.avg("hours")).scalar()
    row = jobs.agg(
        num.mean_from_sums(num.add_up("work_units"), F.sum("work_n"), U_UNITS).alias("work_hours_utilization"),
        F.try_divide(F.lit(100.0) * F.sum("training"), F.sum("n").cast("double")).alias("training_percent"),
        F.try_divide(F.sum("mpu"), F.sum("mpu_n").cast("double")).alias("avg_memory_per_utilization"),
    )
    return row.select(
        "work_hours_utilization", "training_percent", "avg_memory_per_utilization", span.alias("avg_job_duration_hours")
    )


def _share_of_total(counts: DataFrame, column: str) -> DataFrame:
    # The frame has one row per workload type (at most five), so an unpartitioned window is cheap.
    total = F.sum(column).over(Window.partitionBy())
    return counts.withColumn("share_percent", F.lit(100.0) * F.col(column) / total)


def job_type_distribution(enriched: DataFrame) -> DataFrame:
    """Samples and their share per per-sample workload type."""
    counts = enriched.groupBy("job_type").agg(F.count(F.lit(1)).alias("samples"))
    return _share_of_total(counts, "samples")


def job_type_performance(enriched: DataFrame) -> DataFrame:
    """Rounded means of utilization, memory and memory per utilization point per workload type."""
    return enriched.groupBy("job_type").agg(
        num.mean_r2(util(), U_UNITS).alias("gpu_utilization_percent"),
        num.mean_r2(mem(), M_UNITS).alias("memory_used_gb"),
        num.r2(F.avg("memory_per_utilization")).alias("memory_per_utilization"),
    )


def work_vs_off_hours(enriched: DataFrame) -> DataFrame:
    """Rounded mean utilization and distinct jobs inside and outside work hours."""
    return enriched.groupBy("is_work_hours").agg(
        num.mean_r2(util(), U_UNITS).alias("gpu_utilization_percent"),
        F.count_distinct("job_id").alias("job_id"),
    )


def hour_of_day_profile(enriched: DataFrame) -> DataFrame:
    """Rounded mean utilization and distinct jobs per hour of the day; hours without rows are absent."""
    return (
        enriched.where(F.col("timestamp").isNotNull())
        .groupBy("hour_of_day")
        .agg(num.mean_r2(util(), U_UNITS).alias("gpu_utilization_percent"), F.count_distinct("job_id").alias("job_id"))
    )


def memory_vs_utilization(enriched: DataFrame) -> DataFrame:
    """The memory-against-utilization scatter as counts on a 5-point by 1 GB grid per workload type."""
    return (
        enriched.where(util().isNotNull() & mem().isNotNull())
        .groupBy(
            "job_type",
            (F.floor(util() / F.lit(5.0)) * 5).cast("int").alias("utilization_bin"),
            F.floor(mem()).cast("int").alias("memory_bin"),
        )
        .agg(F.count(F.lit(1)).alias("samples"))
    )


def filter_options(enriched: DataFrame) -> DataFrame:
    """(dimension, value) rows offered by the report filters, all from one row per node and job type."""
    ts = F.col("timestamp")
    groups = materialize(enriched.groupBy("job_type", "node_id").agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")))

    def option(name: str, column: str) -> Column:
        day = F.date_format(F.to_date(column), "yyyy-MM-dd")
        return F.struct(F.lit(name).alias("dimension"), day.alias("value"))

    bounds = groups.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    dates = bounds.select(F.explode(F.array(option("first_date", "lo"), option("last_date", "hi"))).alias("o"))
    dates = dates.select("o.dimension", "o.value")
    types = groups.select(F.lit("job_type").alias("dimension"), F.col("job_type").alias("value")).distinct()
    nodes = (
        groups.where(F.col("node_id").isNotNull())
        .select(F.lit("node_id").alias("dimension"), F.col("node_id").alias("value"))
        .distinct()
    )
    return dates.where(F.col("value").isNotNull()).unionByName(types).unionByName(nodes)


def work_hour_buckets(hourly_enriched: DataFrame) -> DataFrame:
    """Hours whose rounded share of work-hour samples is above one half."""
    return hourly_enriched.where(F.col("is_work_hours_mean") > 0.5).select(
        "time_period", "gpu_utilization_percent_mean", "is_work_hours_mean"
    )


def top_jobs(job_rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most GPU hours, ties to the numerically smaller id, with their type.

    ``job_rollup`` has ``job_id``, ``gpu_hours`` and ``job_type`` per job.
    ``orderBy(...).limit(k)`` plans as a top-k (``TakeOrderedAndProject``): each
    partition keeps its best k and only those are merged, with no global sort.
    """
    ranked = job_rollup.select("job_id", "gpu_hours", "job_type").orderBy(
        F.col("gpu_hours").desc(), F.col("job_id").try_cast("long").asc_nulls_last(), F.col("job_id")
    ).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded.
    order = Window.orderBy(
        F.col("gpu_hours").desc(), F.col("job_id").try_cast("long").asc_nulls_last(), F.col("job_id")
    )
    return ranked.select(F.row_number().over(order).alias("rank"), "job_id", "gpu_hours", "job_type")


def job_duration_histogram(persistence: DataFrame, bins: int = 20) -> DataFrame:
    """Jobs per span bin and dominant type; equal-width bins from the shortest to the longest span."""
    x = F.col("duration_hours")
    # One row per job: checkpoint the spans so the bounds and the bins read them once.
    spans = materialize(persistence.where(x.isNotNull()).select("duration_hours", "job_type"))
    bounds = spans.select(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    lo = bounds.getField("lo")
    hi = bounds.getField("hi")
    w = (hi - lo) / F.lit(float(bins))
    raw_bin = F.lit(1) + F.floor((x - lo) / w).cast("int")
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    binned = spans.select(b.alias("bin"), "job_type")
    counted = binned.groupBy("bin", "job_type").agg(F.count(F.lit(1)).alias("jobs"))
    start = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * w)
    end = F.when(hi == lo, lo).otherwise(lo + F.col("bin") * w)
    return counted.select("bin", start.alias("bin_start"), end.alias("bin_end"), "job_type", "jobs")


def job_duration_box(persistence: DataFrame) -> DataFrame:
    """Box-plot statistics of job span per dominant type."""
    # One value per job: checkpoint the spans once rather than re-aggregating the fact per pass.
    return box_stats(persistence, "job_type", "duration_hours", "jobs", checkpoint_input=True)


def memory_per_utilization_box(enriched: DataFrame) -> DataFrame:
    """Box-plot statistics of memory per utilization point per per-sample type, over all samples."""
    return box_stats(enriched, "job_type", "memory_per_utilization", "samples")


def cost_vs_utilization(enriched_bills: DataFrame) -> DataFrame:
    """Per-job points for the cost-against-utilization chart."""
    return enriched_bills.select(
        "job_id", "gpu_utilization_percent", "total_cost", "gpu_hours", "memory_used_gb", "job_type"
    )


def declared_vs_observed(dominant: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Jobs per (declared workload, observed dominant type) pair; the idle job is left out."""
    declared = submissions.select(F.col("job_id").cast("string").alias("job_id"), F.col("workload"))
    jobs = dominant.where(F.col("job_id") != F.lit(cfg.idle_job_id))
    paired = jobs.join(declared, "job_id", "left").select(
        F.coalesce(F.col("workload"), F.lit(cfg.unknown_user)).alias("declared_workload"),
        F.col("job_type").alias("observed_job_type"),
    )
    return paired.groupBy("declared_workload", "observed_job_type").agg(F.count(F.lit(1)).alias("jobs"))


def raw_batch_summary(landing: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landing file: lines, mean utilization, distinct real jobs and time span."""
    ts = tfn.parse_timestamp(F.col("timestamp"))
    u = classify.nan_to_null(F.col("usage_percent"))
    return landing.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        num.exact_mean(u, U_UNITS).alias("avg_utilization"),
        F.count_distinct(F.when(F.col("job_id") != F.lit(cfg.idle_job_id), F.col("job_id"))).alias("active_jobs"),
        F.min(ts).alias("first_timestamp"),
        F.max(ts).alias("last_timestamp"),
    )


# A landing file name ends in '<yyyymmdd>_<hhmmss>' before '.csv' or ' (n).csv'.
FILE_TIME_PATTERN = r"_([0-9]{8})_([0-9]{6})(?: \([0-9]+\))?\.csv$"


def file_write_time(name: Column) -> Column:
    """The write time (UTC) encoded in a landing file name, or null."""
    stamp = F.concat(F.regexp_extract(name, FILE_TIME_PATTERN, 1), F.regexp_extract(name, FILE_TIME_PATTERN, 2))
    digits = F.when(stamp != "", stamp)
    parts = [F.substring(digits, at, n).cast("int") for at, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))]
    return F.try_make_timestamp_ntz(*parts, F.substring(digits, 13, 2).cast("decimal(8,6)"))


def late_sample_report(landing: DataFrame) -> DataFrame:
    """Per landing file: lines, unparsed lines and lines sampled before the hour the file covers."""
    ts = tfn.parse_timestamp(F.col("timestamp"))
    written = file_write_time(F.col("file_name"))
    covered = F.timestamp_add("HOUR", F.lit(-1), tfn.hour_start(written))
    staged = landing.select("file_name", ts.alias("ts"), covered.alias("covered_hour"))
    return staged.groupBy("file_name").agg(
        F.first("covered_hour").alias("covered_hour"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ts").isNull()).alias("unparsed_lines"),
        F.count_if(F.col("ts") < F.col("covered_hour")).alias("late_lines"),
        F.min("ts").alias("earliest_timestamp"),
        F.max("ts").alias("latest_timestamp"),
    )


def rollup_reconciliation(fact: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """Sum of each result's ``gpu_hours`` against the fact rows it covers; agreement within 1e-6."""
    expected = fact.agg(
        (F.coalesce(F.sum(dur()), F.lit(0.0)) / F.lit(3600.0)).alias("all_rows"),
        (F.coalesce(F.sum(F.when(F.col("timestamp").isNotNull(), dur())), F.lit(0.0)) / F.lit(3600.0)).alias(
            "timed_rows"
        ),
    )
    rows = None
    for name, df in results.items():
        timed = name in ("hourly_usage", "daily_usage", "weekly_usage", "monthly_usage")
        want = expected.select("timed_rows" if timed else "all_rows").scalar()
        got = df.select(F.coalesce(F.sum("gpu_hours"), F.lit(0.0)).alias("gpu_hours")).select(
            F.lit(name).alias("result_name"), "gpu_hours", want.alias("expected_gpu_hours")
        )
        rows = got if rows is None else rows.unionByName(got)
    diff = F.abs(F.col("gpu_hours") - F.col("expected_gpu_hours"))
    scale = F.greatest(F.abs(F.col("expected_gpu_hours")), F.lit(1e-300))
    return rows.withColumn("matches", (diff <= F.lit(1e-6) * scale) | (diff == 0))
