"""Rollups, bills and dashboard reports over the whole fact history of a tables folder.

Every function reads the tables it needs from ``tables_dir`` and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG
from gpumeter.operators import approx, billing, capacity, facts, forecast, occupancy, profiles, reports, rollups, shifts, workloads
from gpumeter.operators.rollups import time_usage
from gpumeter.session import materialize
from gpumeter.sources import tables


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.fact_history(spark, tables_dir)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.enrich_fact(_history(spark, tables_dir))


# -- scans ------------------------------------------------------------------------------------


def scan_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table, typed; empty with the fact schema when absent."""
    return tables.fact_table(spark, tables_dir)


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new fact files as one table, by column name."""
    return _history(spark, tables_dir)


def enrich_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact history rows with workload type, work-hours flag and calendar parts."""
    return _enriched(spark, tables_dir)


# The report filters' default selection: two weeks of Training and Inference samples.
DEFAULT_FILTER = {
    "first_date": "2026-10-05",
    "last_date": "2026-10-18",
    "job_types": ("Training", "Inference"),
    "node_ids": (),
    "job_ids": (),
}


def filter_fact(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Enriched rows within the report filters' date range, job types, nodes and jobs."""
    chosen = {**DEFAULT_FILTER, **selection}
    return facts.filter_fact(_enriched(spark, tables_dir), **chosen)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the report filters offer."""
    return reports.filter_options(_enriched(spark, tables_dir))


# -- time, node, device and job rollups ------------------------------------------------------


def hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_usage(_history(spark, tables_dir), "hourly")


def daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_usage(_history(spark, tables_dir), "daily")


def weekly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_usage(_history(spark, tables_dir), "weekly")


def monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_usage(_history(spark, tables_dir), "monthly")


def time_usage_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily usage with the share of work-hour samples, tagged by interval.

    Both intervals come from one scan: the (hour, job, node, slot) grain is
    checkpointed once and rolled up to hours and to days.
    """
    grain = materialize(rollups.usage_grain(_enriched(spark, tables_dir), enriched=True))
    parts = [
        rollups.time_usage_from_grain(grain, interval, work_share=True).select(
            F.lit(interval).alias("interval"), "*"
        )
        for interval in ("hourly", "daily")
    ]
    out = parts[0].unionByName(parts[1])
    cols = [c for c in out.columns if c not in ("is_work_hours_mean", "gpu_hours", "effective_gpu_hours")]
    return out.select(*cols, "is_work_hours_mean", "gpu_hours", "effective_gpu_hours")


def work_hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    hourly = time_usage(_enriched(spark, tables_dir), "hourly", work_share=True)
    return reports.work_hour_buckets(hourly)


def node_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.node_usage(_history(spark, tables_dir))


def node_usage_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.node_usage(_enriched(spark, tables_dir), enriched=True)


def job_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.job_usage(_history(spark, tables_dir))


def job_usage_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.job_usage(_enriched(spark, tables_dir), enriched=True)


def gpu_device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.gpu_device_usage(_history(spark, tables_dir))


def node_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.node_hourly_usage(_history(spark, tables_dir))


def idle_gpu_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.idle_gpu_hours(_history(spark, tables_dir))


# -- jobs ---------------------------------------------------------------------------------------


def dominant_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.dominant_job_type(_history(spark, tables_dir))


def job_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.job_persistence(_history(spark, tables_dir))


def top_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_jobs(rollups.job_usage(_enriched(spark, tables_dir), enriched=True))


def job_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_duration_histogram(profiles.job_persistence(_history(spark, tables_dir)))


def job_duration_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_duration_box(profiles.job_persistence(_history(spark, tables_dir)))


def declared_vs_observed_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    dominant = profiles.dominant_job_type(_history(spark, tables_dir))
    return reports.declared_vs_observed(dominant, tables.read_table(spark, tables_dir, "job_submissions"))


# -- billing --------------------------------------------------------------------------------------


def job_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.job_billing(_history(spark, tables_dir))


def job_billing_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.job_billing(_history(spark, tables_dir), with_job_type=True)


def billing_user_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = billing.job_billing(_history(spark, tables_dir))
    return billing.user_mapping(bills, tables.read_table(spark, tables_dir, "job_submissions"))


def cost_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = billing.job_billing(_history(spark, tables_dir))
    return billing.cost_by_user(bills, tables.read_table(spark, tables_dir, "job_submissions"))


def cost_by_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.cost_by_job_type(billing.job_billing(_history(spark, tables_dir), with_job_type=True))


def cost_vs_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cost_vs_utilization(billing.job_billing(_history(spark, tables_dir), with_job_type=True))


# -- KPIs and distributions ----------------------------------------------------------------------


def kpi_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_headline(_history(spark, tables_dir))


def kpi_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_patterns(_enriched(spark, tables_dir))


def job_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_type_distribution(_enriched(spark, tables_dir))


def job_type_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_type_performance(_enriched(spark, tables_dir))


def work_vs_off_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.work_vs_off_hours(_enriched(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(_enriched(spark, tables_dir))


def memory_vs_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.memory_vs_utilization(_enriched(spark, tables_dir))


def memory_per_utilization_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.memory_per_utilization_box(_enriched(spark, tables_dir))


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU hours of the five results of one aggregation run against the fact rows they cover."""
    from gpumeter.plans.publishing import run_results

    history = _history(spark, tables_dir)
    return reports.rollup_reconciliation(history, run_results(history))


# -- landing-file reports ------------------------------------------------------------------------


def scan_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line with the raw columns as text would be read, and its file name."""
    return tables.landing(spark, tables_dir)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.parse_timestamps(tables.landing(spark, tables_dir))


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.build_fact(tables.landing(spark, tables_dir), DEFAULT_CONFIG)


def normalize_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines with utilization and memory in fact units (GB) and the capacity and duration constants."""
    return facts.build_fact(tables.landing(spark, tables_dir)).select(
        "file_name", "gpu_utilization_percent", "memory_used_gb", "memory_total_gb", "duration_seconds"
    )


def cast_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines' node, slot and job ids as decimal strings."""
    return facts.build_fact(tables.landing(spark, tables_dir)).select("file_name", "node_id", "gpu_id", "job_id")


def usage_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing line's utilization and its usage category (low, medium, high)."""
    return facts.build_fact(tables.landing(spark, tables_dir)).select(
        "file_name", "gpu_utilization_percent", "usage_category"
    )


def efficiency_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing line's memory share of device capacity and utilization as a ratio."""
    return facts.build_fact(tables.landing(spark, tables_dir)).select(
        "file_name", "memory_used_gb", "memory_efficiency", "gpu_utilization_percent", "gpu_efficiency_ratio"
    )


def classify_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact history row's per-sample workload type from its utilization."""
    return _enriched(spark, tables_dir).select("job_id", "timestamp", "gpu_utilization_percent", "job_type")


def work_hours_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact history row's work-hours flag (Monday to Friday, 09:00 to 18:59:59)."""
    return _enriched(spark, tables_dir).select("job_id", "timestamp", "is_work_hours")


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact history row's hour of day and English weekday name."""
    return _enriched(spark, tables_dir).select("job_id", "timestamp", "hour_of_day", "day_of_week")


def memory_per_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact history row's memory per utilization point (null at zero utilization)."""
    return _enriched(spark, tables_dir).select(
        "job_id", "timestamp", "memory_used_gb", "gpu_utilization_percent", "memory_per_utilization"
    )


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clock hour from the first to the last sample, with its sample count (0 when empty)."""
    return rollups.hourly_samples(_history(spark, tables_dir))


def raw_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_batch_summary(tables.landing(spark, tables_dir))


def late_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_sample_report(tables.landing(spark, tables_dir))


# -- approximate aggregates -------------------------------------------------------------------


def approx_hourly_active_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_hourly_active_jobs(_history(spark, tables_dir))


def approx_node_utilization_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_utilization_quantiles(_history(spark, tables_dir), "node_id")


# -- workload models ---------------------------------------------------------------------------


def workload_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted workload for every job, from a model trained on the scheduler's declared workloads."""
    predictions, _ = workloads.workload_classifier(
        _history(spark, tables_dir), tables.read_table(spark, tables_dir, "job_submissions")
    )
    return predictions


def workload_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs grouped into usage clusters by k-means over their profiles."""
    return workloads.workload_clusters(_history(spark, tables_dir))


def cost_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed cost per node, each job's bill split by its GPU hours on the node."""
    grain = materialize(rollups.usage_grain(_history(spark, tables_dir)))
    return billing.cost_by_node(grain, billing.job_billing_from_grain(grain))


def cost_by_node_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed cost per node and UTC day, each job's bill split by its GPU hours there."""
    grain = materialize(rollups.usage_grain(_history(spark, tables_dir)))
    return billing.cost_by_node(grain, billing.job_billing_from_grain(grain), by_day=True)


def low_utilization_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU hours each job spent below 5% utilization, against all its GPU hours."""
    return billing.low_utilization_jobs(_history(spark, tables_dir))


def cost_by_cluster_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed cost per cluster and month, by the cluster names of the node inventory."""
    grain = materialize(rollups.usage_grain(_history(spark, tables_dir)))
    inventory = tables.read_table(spark, tables_dir, "node_inventory")
    return billing.cost_by_cluster_month(grain, billing.job_billing_from_grain(grain), inventory)


def peak_gpu_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most GPUs busy at the same time on each day, and when."""
    return capacity.peak_gpu_demand(_history(spark, tables_dir))


def gpu_occupancy_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which job held which GPU from when to when, idle spells included."""
    return occupancy.gpu_occupancy_log(_history(spark, tables_dir))


def capacity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy GPU hours per hour of the coming week, with a backtest on the last one; logs the backtest's error."""
    return forecast.capacity_forecast(_history(spark, tables_dir))


def queue_wait_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long jobs wait between submission and their first GPU sample, per declared workload."""
    return capacity.queue_wait_report(_history(spark, tables_dir), tables.read_table(spark, tables_dir, "job_submissions"))


def gpu_demand_at_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full the fleet and the queue were when each job was submitted."""
    return occupancy.gpu_demand_at_submission(_history(spark, tables_dir), tables.read_table(spark, tables_dir, "job_submissions"))


def shared_node_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that ran at the same time on one node, or even on one GPU, where both are billed."""
    return occupancy.shared_node_report(_history(spark, tables_dir))


def sample_completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the expected per-minute samples that was stored, per node and day."""
    return occupancy.sample_completeness_report(_history(spark, tables_dir))


def usage_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed cost by cluster, owner and month, with every subtotal."""
    grain = materialize(rollups.usage_grain(_history(spark, tables_dir)))
    inventory, submissions = (tables.read_table(spark, tables_dir, name) for name in ("node_inventory", "job_submissions"))
    return billing.usage_cube(grain, billing.job_billing_from_grain(grain), inventory, submissions)


def utilization_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each GPU's usual utilization changed level, and by how much."""
    return shifts.utilization_shift_report(_history(spark, tables_dir))
