"""Month-end invoices, and the repair of the job dimension that names who is billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG
from gpumeter.functions import numeric as num
from gpumeter.operators import billing, dimensions, facts
from gpumeter.schemas import JOB_DIM_SCHEMA
from gpumeter.sources import tables
from gpumeter.sources.store import TableStore, new_location


def monthly_invoice_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write each real job's bill per month as an invoice line, and return the invoices per user and month.

    Rows stored twice count once; rows that break a validation rule and the idle
    job are not billed. Both tables, ``invoice_lines`` and ``invoices``, are
    replaced by each run.
    """
    store = TableStore(spark, store_dir or new_location(spark, "invoices"))
    history = tables.fact_history(spark, tables_dir)
    valid = history.where((F.col("job_id") != DEFAULT_CONFIG.idle_job_id) & (F.size(facts.validation_rules()) == 0))
    lines = billing.monthly_bills(facts.dedupe_fact(valid))
    owned = billing.bills_with_owner(lines, tables.read_table(spark, tables_dir, "job_submissions"))
    store.overwrite("invoice_lines", owned)
    stored = spark.read.schema(owned.schema).parquet(store.path("invoice_lines"))
    money = ("gpu_cost", "memory_overage_cost", "cluster_overhead", "total_cost")
    invoices = stored.groupBy("user_id", "time_period").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("gpu_hours").alias("gpu_hours"), *[num.exact_sum(F.col(c), billing.MONEY_UNITS).alias(c) for c in money]
    )
    store.overwrite("invoices", invoices)
    return spark.read.schema(invoices.schema).parquet(store.path("invoices"))


def repair_job_dimension(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the job dimension anew, one row per job with the scheduler's owner, workload and submission time."""
    store = TableStore(spark, store_dir or new_location(spark, "job-dimension"))
    repaired = dimensions.with_scheduler_records(tables.read_table(spark, tables_dir, "job_dim"), tables.read_table(spark, tables_dir, "job_submissions"))
    store.overwrite("job_dim", repaired)
    return store.read("job_dim", JOB_DIM_SCHEMA)
