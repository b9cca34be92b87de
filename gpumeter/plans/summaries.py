"""Stored daily summaries that answer questions about any period without reading samples again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gpumeter.operators import approx
from gpumeter.sources import tables
from gpumeter.sources.store import TableStore, new_location

TABLE = "active_job_days"
SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("jobs", T.BinaryType())])


def add_active_jobs(store: TableStore, fact: DataFrame, batch_id: str) -> int:
    """Add the jobs of newly stored fact rows to the daily summaries; a batch added twice counts once.

    Returns the number of days that the rows touch.
    """
    return store.write_batch(TABLE, approx.daily_job_summaries(fact), batch_id)


def active_jobs(store: TableStore) -> DataFrame:
    """Estimated active jobs of every period of whole days, from the stored summaries."""
    return approx.active_jobs(store.read(TABLE, SCHEMA))


def active_jobs_any_period(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Summarize the fact history day by day, then estimate the active jobs of every period from the summaries."""
    store = TableStore(spark, store_dir or new_location(spark, "job-summaries"))
    add_active_jobs(store, tables.fact_history(spark, tables_dir), "history")
    return active_jobs(store)
