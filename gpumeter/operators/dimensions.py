"""Node and job dimensions derived from landing lines, and insert-if-absent maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import time as tfn


def nodes_dim(landing: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per node id: ``Node-<id>`` in the default cluster."""
    ids = landing.select(F.col("node_id").cast("string").alias("node_id"))
    ids = ids.where(F.col("node_id").isNotNull()).distinct()
    return ids.select(
        "node_id",
        F.concat(F.lit("Node-"), F.col("node_id")).alias("node_name"),
        F.lit(cfg.default_cluster).alias("cluster"),
    )


def jobs_dim(landing: DataFrame, clock: dt.datetime, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per job id (the idle job included) with placeholder owner and type and the run's time."""
    ids = landing.select(F.col("job_id").cast("string").alias("job_id")).where(F.col("job_id").isNotNull()).distinct()
    return ids.select(
        "job_id",
        F.lit(cfg.default_user).alias("user"),
        F.lit(cfg.default_job_type).alias("job_type"),
        tfn.ntz_literal(clock).alias("submission_time"),
    )


def first_per_key(candidates: DataFrame, key: str) -> DataFrame:
    """Exactly one candidate row per key: the smallest by the other columns, in order.

    A ``groupBy`` with ``min(struct(...))`` is a partial aggregate, so a key with
    many candidates is reduced before the shuffle rather than gathered in one task.
    """
    others = [c for c in candidates.columns if c != key]
    picked = candidates.groupBy(key).agg(F.min(F.struct(*others)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def with_scheduler_records(job_dim: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per job of ``job_dim``, with owner, workload and submission time from the scheduler's export.

    What the export lacks is 'unknown'; a job without a record keeps its earliest
    stored submission time. Submitted jobs that ``job_dim`` lacks add no rows.
    """
    jobs = job_dim.groupBy("job_id").agg(F.min("submission_time").alias("stored_time"))
    records = submissions.select(F.col("job_id").cast("string").alias("job_id"), "user_id", "workload", "submitted_at")
    unknown = F.lit(cfg.unknown_user)
    return jobs.join(records, "job_id", "left").select(
        "job_id",
        F.coalesce("user_id", unknown).alias("user"),
        F.coalesce("workload", unknown).alias("job_type"),
        F.coalesce("submitted_at", "stored_time").alias("submission_time"),
    )


def insert_if_absent(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key the stored table lacks, one per key. Stored rows are never changed."""
    return first_per_key(candidates.where(F.col(key).isNotNull()), key).join(
        stored.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )


def changed_nodes(history: DataFrame, load: DataFrame, at: dt.datetime) -> DataFrame:
    """The rows that ``load``, taken at ``at``, opens: nodes without a row, or with another name or cluster than before.

    Null equals null and differs from any name. Rows without a ``node_id`` are left out.
    """
    before = history.where(F.col("valid_from") < tfn.ntz_literal(at))
    held = before.groupBy("node_id").agg(F.max_by(F.struct("node_name", "cluster"), "valid_from").alias("held"))
    load = first_per_key(load.select(F.col("node_id").cast("string").alias("node_id"), "node_name", "cluster").where("node_id IS NOT NULL"), "node_id")
    same = F.col("held").isNotNull() & F.col("held.node_name").eqNullSafe(F.col("node_name")) & F.col("held.cluster").eqNullSafe(F.col("cluster"))
    return load.join(held, "node_id", "left").where(~same).select("node_id", "node_name", "cluster", tfn.ntz_literal(at).alias("valid_from"))


def node_periods(history: DataFrame) -> DataFrame:
    """Each row of the history with ``valid_to``, the time at which the node's next row begins; null while it is open."""
    following = F.lead("valid_from").over(Window.partitionBy("node_id").orderBy("valid_from"))
    return history.select("node_id", "node_name", "cluster", "valid_from", following.alias("valid_to"))
