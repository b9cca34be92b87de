"""Per-job bills, owners and chargeback.

A bill prices utilization-weighted GPU hours, charges mean memory above an
allowance per GPU hour, and adds a cluster overhead. Everything is computed
unrounded; only the money columns are rounded, each on its own, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import classify
from gpumeter.functions import numeric as num
from gpumeter.functions import time as tfn
from gpumeter.operators.rollups import D_UNITS, M_UNITS, U_UNITS, dur, mem, util
from gpumeter.schemas import BILLING_COLUMNS

MONEY_UNITS = 100


def job_bill_aggs() -> list[Column]:
    """The per-job aggregates a bill needs, for use inside a ``groupBy('job_id')``."""
    return [
        num.exact_sum(dur(), D_UNITS).alias("duration_seconds"),
        num.exact_mean(util(), U_UNITS).alias("gpu_utilization_percent"),
        num.exact_mean(mem(), M_UNITS).alias("memory_used_gb"),
        F.count_distinct("gpu_id").alias("gpu_id"),
    ]


def price(agg: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Turn per-job aggregates into bill columns (a projection; no shuffle)."""
    gpu_hours = F.col("duration_seconds") / F.lit(3600.0)
    eff = F.col("gpu_hours") * (F.col("gpu_utilization_percent") / F.lit(100.0))
    m = F.col("memory_used_gb")
    overage = F.when(m.isNotNull(), F.greatest(m - F.lit(cfg.memory_allowance_gb), F.lit(0.0)))
    staged = agg.withColumn("gpu_hours", gpu_hours).withColumn("effective_gpu_hours", eff)
    staged = staged.withColumns(
        {
            "_gpu_cost": F.col("effective_gpu_hours") * F.lit(cfg.gpu_rate_per_hour),
            "memory_overage_gb": overage,
        }
    )
    staged = staged.withColumn(
        "_memory_cost",
        F.col("memory_overage_gb") * F.lit(cfg.memory_overage_rate_per_gb_hour) * F.col("gpu_hours"),
    )
    staged = staged.withColumn("_subtotal", F.col("_gpu_cost") + F.col("_memory_cost"))
    staged = staged.withColumn("_overhead", F.col("_subtotal") * F.lit(cfg.cluster_overhead_rate))
    staged = staged.withColumn("_total", F.col("_subtotal") + F.col("_overhead"))
    return staged.withColumns(
        {
            "gpu_cost": num.r2(F.col("_gpu_cost")),
            "memory_overage_cost": num.r2(F.col("_memory_cost")),
            "subtotal": num.r2(F.col("_subtotal")),
            "cluster_overhead": num.r2(F.col("_overhead")),
            "total_cost": num.r2(F.col("_total")),
        }
    ).drop("_gpu_cost", "_memory_cost", "_subtotal", "_overhead", "_total")


def job_billing(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG, *, with_job_type: bool = False) -> DataFrame:
    """One bill per job over all fact rows; the owner is the default user.

    With ``with_job_type`` the job's dominant per-sample workload type is added,
    computed in the same aggregation.
    """
    aggs = job_bill_aggs()
    if with_job_type:
        aggs.append(classify.dominant(classify.job_type(util(), cfg)).alias("job_type"))
    agg = fact.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(*aggs)
    billed = price(agg, cfg).withColumn("user_id", F.lit(cfg.default_user))
    return billed.select(*BILLING_COLUMNS, *(["job_type"] if with_job_type else []))


def monthly_bills(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One bill per job and calendar month (``time_period``: midnight of its last day), from that month's rows alone."""
    month = tfn.month_label(F.col("timestamp")).alias("time_period")
    agg = fact.where(F.col("job_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy("job_id", month).agg(*job_bill_aggs())
    billed = price(agg, cfg).withColumn("user_id", F.lit(cfg.default_user))
    return billed.select("time_period", *BILLING_COLUMNS)


def job_billing_from_grain(grain: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG, *,
                           with_job_type: bool = False) -> DataFrame:
    """``job_billing`` computed from ``rollups.usage_grain`` partials (exact sums add up).

    ``with_job_type`` needs an enriched grain (per-type counts).
    """
    aggs = [
        num.value(num.add_up("_sd"), D_UNITS).alias("duration_seconds"),
        num.mean_from_sums(num.add_up("_su"), F.sum("_nu"), U_UNITS).alias("gpu_utilization_percent"),
        num.mean_from_sums(num.add_up("_sm"), F.sum("_nm"), M_UNITS).alias("memory_used_gb"),
        F.count_distinct("gpu_id").alias("gpu_id"),
    ]
    if with_job_type:
        counts = [F.sum(f"_t{i}") for i in range(len(classify.JOB_TYPES))]
        aggs.append(classify.dominant_from_counts(counts).alias("job_type"))
    agg = grain.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(*aggs)
    billed = price(agg, cfg).withColumn("user_id", F.lit(cfg.default_user))
    return billed.select(*BILLING_COLUMNS, *(["job_type"] if with_job_type else []))


def user_mapping(bills: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each billed job's owner from the scheduler export; 'unknown' when unmatched or null.

    When the export has no rows at all, every job is owned by the default user.
    The export is joined on the job id written as a decimal string; the join
    strategy (broadcast or shuffle) is left to the optimizer and adaptive
    execution, which measure the export's size.
    """
    return _with_owner(bills.select("job_id"), submissions, cfg)


def _with_owner(jobs: DataFrame, submissions: DataFrame, cfg: MeterConfig) -> DataFrame:
    subs = submissions.select(
        F.col("job_id").cast("string").alias("job_id"), F.col("user_id").alias("_owner")
    )
    has_rows = subs.select(F.count(F.lit(1)) > 0).scalar()
    joined = jobs.join(subs, "job_id", "left")
    owner = F.when(has_rows, F.coalesce(F.col("_owner"), F.lit(cfg.unknown_user))).otherwise(F.lit(cfg.default_user))
    return joined.select(*jobs.columns, owner.alias("user_id"))


def bills_with_owner(bills: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """The bills with ``user_id`` replaced by the mapped owner."""
    return _with_owner(bills.drop("user_id"), submissions, cfg)


def cost_by_user(bills: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Chargeback per owner: jobs, GPU hours, effective GPU hours and billed cost."""
    owned = bills_with_owner(bills, submissions, cfg)
    return owned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("gpu_hours").alias("gpu_hours"),
        F.sum("effective_gpu_hours").alias("effective_gpu_hours"),
        num.exact_sum(F.col("total_cost"), MONEY_UNITS).alias("total_cost"),
    )


def cost_by_job_type(enriched_bills: DataFrame) -> DataFrame:
    """Billed cost, job count and cost share per dominant job type.

    Costs are added as whole cents; the grand total is the sum over the at
    most five type rows, taken with an unpartitioned window over them.
    """
    per_type = enriched_bills.groupBy("job_type").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(num.value(num.scaled_sum(F.col("total_cost"), MONEY_UNITS), 1), F.lit(0.0)).alias("_cents"),
    )
    grand = F.sum("_cents").over(Window.partitionBy())
    share = F.when(grand != 0, F.lit(100.0) * F.col("_cents").cast("double") / grand.cast("double"))
    return per_type.select(
        "job_type",
        "jobs",
        (F.col("_cents").cast("double") / F.lit(float(MONEY_UNITS))).alias("total_cost"),
        share.alias("share_percent"),
    )


# -- additive per-job state for incremental refresh ------------------------------------------------

STATE_COLUMNS = ["d_units", "u_units", "u_n", "m_units", "m_n", "gpu_ids"]


def bill_state(fact: DataFrame, keep_null_job: bool = False) -> DataFrame:
    """Additive per-job state from which a bill is priced: exact scaled sums, counts, GPU slot set.

    Two states of the same job merge by adding sums and counts and uniting
    the slot sets (a slot set has at most one entry per slot of a node).
    """
    rows = fact if keep_null_job else fact.where(F.col("job_id").isNotNull())
    return rows.groupBy("job_id").agg(
        num.scaled_sum(dur(), D_UNITS).alias("d_units"),
        num.scaled_sum(util(), U_UNITS).alias("u_units"),
        F.count(util()).alias("u_n"),
        num.scaled_sum(mem(), M_UNITS).alias("m_units"),
        F.count(mem()).alias("m_n"),
        F.array_sort(F.collect_set("gpu_id")).alias("gpu_ids"),
    )


def merge_state(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per-job sum of two states (a job may be in either or both)."""
    x, y = a.alias("x"), b.alias("y")
    joined = x.join(y, "job_id", "full_outer")

    def add(c: str) -> Column:
        return (F.coalesce(F.col(f"x.{c}"), F.lit(0)) + F.coalesce(F.col(f"y.{c}"), F.lit(0))).alias(c)

    def add_sums(c: str) -> Column:
        def field(name: str) -> Column:
            x, y = F.col(f"x.{c}.{name}"), F.col(f"y.{c}.{name}")
            return F.coalesce(x + y, x, y).alias(name)

        return F.struct(field("units"), field("rest")).alias(c)

    slots = F.array_sort(
        F.array_union(F.coalesce(F.col("x.gpu_ids"), F.array()), F.coalesce(F.col("y.gpu_ids"), F.array()))
    )
    return joined.select(
        "job_id", add_sums("d_units"), add_sums("u_units"), add("u_n"), add_sums("m_units"), add("m_n"),
        slots.alias("gpu_ids"),
    )


def bills_from_state(state: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price per-job states; the result equals ``job_billing`` over the rows the states summarize."""
    agg = state.select(
        "job_id",
        *STATE_COLUMNS,
        num.value(F.col("d_units"), D_UNITS).alias("duration_seconds"),
        num.mean_from_sums(F.col("u_units"), F.col("u_n"), U_UNITS).alias("gpu_utilization_percent"),
        num.mean_from_sums(F.col("m_units"), F.col("m_n"), M_UNITS).alias("memory_used_gb"),
        F.size("gpu_ids").cast("long").alias("gpu_id"),
    )
    return price(agg, cfg).withColumn("user_id", F.lit(cfg.default_user))


def cost_by_node(grain: DataFrame, bills: DataFrame, *, by_day: bool = False) -> DataFrame:
    """Billed cost allocated to nodes (or node-days) by each job's share of its GPU hours there.

    A job's rounded total is split over the nodes it ran on in proportion to its
    sample duration there, so the allocations add up to the billed total. With
    ``by_day`` the split is per node and UTC day; samples without a timestamp
    form a day of their own (null), so nothing is lost. The per-(job, node, day)
    partial sums are small; joining them to the bills (one row per job) is left
    to the optimizer. ``grain`` is a stored ``rollups.usage_grain``, from which the
    bills can be computed too.
    """
    place = ["node_id"] + ([F.to_date("time_period").alias("day")] if by_day else [])
    keys = ["node_id"] + (["day"] if by_day else [])
    rows = grain.where(F.col("job_id").isNotNull() & F.col("node_id").isNotNull())
    per_place = rows.groupBy("job_id", *place).agg(num.value(num.add_up("_sd"), D_UNITS).alias("_d"))
    job_total = per_place.groupBy("job_id").agg(F.sum("_d").alias("_dj"))
    shares = per_place.join(job_total, "job_id").join(bills.select("job_id", "total_cost"), "job_id")
    allocated = F.when(F.col("_dj") > 0, F.col("total_cost") * (F.col("_d") / F.col("_dj")))
    return shares.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("jobs"),
        (F.sum("_d") / F.lit(3600.0)).alias("gpu_hours"),
        F.sum(allocated).alias("allocated_cost"),
    )


def low_utilization_jobs(fact: DataFrame, threshold: float = 5.0, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per job (the idle job excluded): GPU hours spent below ``threshold`` percent utilization.

    Samples with no utilization reading count as low. Flags reservations that
    hold GPUs without using them.
    """
    u = util()
    low = u.isNull() | (u < threshold)
    agg = fact.where(F.col("job_id").isNotNull() & (F.col("job_id") != F.lit(cfg.idle_job_id))).groupBy("job_id").agg(
        (num.exact_sum(dur(), D_UNITS) / F.lit(3600.0)).alias("gpu_hours"),
        (F.coalesce(num.exact_sum(F.when(low, dur()), D_UNITS), F.lit(0.0)) / F.lit(3600.0)).alias(
            "low_utilization_gpu_hours"
        ),
    )
    return agg.withColumn(
        "low_utilization_percent", F.try_divide(F.lit(100.0) * F.col("low_utilization_gpu_hours"), F.col("gpu_hours"))
    )


def _cluster_shares(grain: DataFrame, bills: DataFrame, inventory: DataFrame, cfg: MeterConfig) -> DataFrame:
    """Each job's ``seconds`` and ``share`` of its bill per cluster and month (``time_period``).

    Nodes that the inventory lacks, or that have no cluster, form the cluster 'unknown';
    samples without a time form a month of their own (null).
    """
    month = tfn.month_label(F.col("time_period")).alias("time_period")
    places = grain.groupBy("job_id", "node_id", month).agg(num.value(num.add_up("_sd"), D_UNITS).alias("seconds"))
    totals = places.groupBy("job_id").agg(F.sum("seconds").alias("job_seconds")).join(bills.select("job_id", "total_cost"), "job_id")
    clusters = inventory.select(F.col("node_id").cast("string").alias("node_id"), "cluster")
    rows = places.join(totals, "job_id", "left").join(clusters, "node_id", "left")
    share = F.try_divide(F.col("total_cost") * F.col("seconds"), F.col("job_seconds"))
    return rows.select("job_id", F.coalesce("cluster", F.lit(cfg.unknown_user)).alias("cluster"), "time_period", "seconds", share.alias("share"))


def cost_by_cluster_month(grain: DataFrame, bills: DataFrame, inventory: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billed cost per cluster and calendar month, each job's bill split by its GPU hours there.

    ``grain`` is a stored ``rollups.usage_grain``. The costs add up to the sum of all bills.
    """
    return _cluster_shares(grain, bills, inventory, cfg).groupBy("cluster", "time_period").agg(
        (F.sum("seconds") / F.lit(3600.0)).alias("gpu_hours"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("total_cost")
    )


def usage_cube(grain: DataFrame, bills: DataFrame, inventory: DataFrame, submissions: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billed cost by cluster, owner and month, with every subtotal up to the grand total.

    ``all_clusters``, ``all_users`` and ``all_months`` tell a total from a value that is null itself.
    """
    shares = _with_owner(_cluster_shares(grain, bills, inventory, cfg), submissions, cfg)
    keys = {"cluster": "all_clusters", "user_id": "all_users", "time_period": "all_months"}
    jobs = shares.groupBy("job_id", *keys).agg(F.sum("seconds").alias("seconds"), F.sum("share").alias("share"))
    totals = jobs.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(name) for key, name in keys.items()],
        F.count_distinct("job_id").alias("jobs"),
        (F.sum("seconds") / F.lit(3600.0)).alias("gpu_hours"),
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("total_cost"),
    )
    return totals.where("jobs > 0")
