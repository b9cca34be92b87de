"""Exact per-group quantiles and box-plot statistics by distributed selection.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
and a window ordered within a group puts the whole group in one task; neither
survives a group holding a third of all rows, and a full sort of every value
is the most expensive thing a cluster can do with them. Exact quantiles only
need the values at a few ranks, so they are found by refinement instead:

1. one aggregation gives each group's count, minimum and maximum, and so the
   ranks each quantile needs (``floor`` and ``ceil`` of ``p * (n - 1)``);
2. each wanted rank lies in a closed value range ``[lo, hi]``; a pass splits every
   distinct range into ``buckets`` equal-width buckets, counts the values per
   bucket with a partial-aggregating ``groupBy`` (so a large group is counted by
   all tasks at once), and narrows the range to the bucket holding the rank, with
   that bucket's actual smallest and largest value as its new ends;
3. a rank is found when its range is a single value.

Bucketing is monotone in the value, so a bucket's values are exactly those
between its smallest and largest value: membership is a plain range test.
The ranges, at most one per group and wanted rank, are broadcast; the search is
meant for grouping by a label with few values, such as the workload type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.session import materialize


def _bucket(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """Equal-width bucket of ``v`` in ``[lo, hi]``, monotone in ``v`` and clamped to the bucket range.

    A range with an infinite end has three buckets: its two ends, and everything between.
    """
    # Halves, so that the width of a range of very large values is finite.
    raw = F.floor(F.try_divide((v / 2 - lo / 2) * F.lit(float(buckets)), hi / 2 - lo / 2))
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")
    endless = (F.abs(lo) == float("inf")) | (F.abs(hi) == float("inf"))
    by_end = F.when(v == lo, 0).when(v == hi, buckets - 1).otherwise(buckets // 2)
    return F.when(hi <= lo, F.lit(0)).when(endless, by_end).otherwise(clamped)


def _refine(vals: DataFrame, wanted: DataFrame, buckets: int) -> DataFrame:
    """One pass: narrow the range of every wanted rank to the bucket holding it."""
    ranges = wanted.select(F.col("g").alias("_g"), "lo", "hi").distinct()
    inside = (F.col("g") == F.col("_g")) & F.col("v").between(F.col("lo"), F.col("hi"))
    members = vals.select("g", "v").join(F.broadcast(ranges), inside)
    bucket = _bucket(F.col("v"), F.col("lo"), F.col("hi"), buckets)
    counts = members.groupBy("g", "lo", "hi", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax")
    )
    # At most (ranges x buckets) rows, one range's buckets per window partition.
    before = Window.partitionBy("g", "lo", "hi").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("c").over(before), F.lit(0)))
    holding = (F.col("need") >= F.col("before")) & (F.col("need") < F.col("before") + F.col("c"))
    return counts.join(wanted, ["g", "lo", "hi"]).where(holding).select(
        "g", "tid", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"), (F.col("need") - F.col("before")).alias("need")
    )


def select_ranks(vals: DataFrame, targets: DataFrame, *, buckets: int = 4096) -> DataFrame:
    """The value at each wanted 0-based rank.

    ``vals``: columns ``g`` and non-null double ``v``. ``targets``: ``g``, ``tid``,
    ``need`` (the rank) and ``lo``/``hi`` (the group's minimum and maximum).
    Returns ``g``, ``tid`` and ``value``. A range's smallest and largest value
    never share a bucket, so every pass narrows it and the search ends.
    """
    wanted = materialize(targets.select("g", "tid", "lo", "hi", "need"))
    while not (left := wanted.where(F.col("lo") < F.col("hi"))).isEmpty():
        found = wanted.where(F.col("lo") == F.col("hi"))
        wanted = materialize(found.unionByName(_refine(vals, left, buckets)))
    return wanted.select("g", "tid", F.col("lo").alias("value"))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], *,
                    checkpoint_input: bool = False, **tuning) -> DataFrame:
    """Per group: ``n``, ``min``, ``max`` and ``q<i>`` for each p, linear interpolation at p*(n-1).

    Infinite values are ranked like others; between minus infinity and another value, the quantile is minus infinity.

    Every refinement pass reads ``df`` again. When ``df`` is itself an
    aggregate (one value per job, say), ``checkpoint_input`` checkpoints the
    values once so the aggregation is not recomputed on every pass.
    """
    v = F.col(value).cast("double")
    vals = df.select(F.col(group).alias("g"), F.when(~F.isnan(v), v).alias("v")).where(F.col("v").isNotNull())
    if checkpoint_input:
        vals = materialize(vals)
    stats = vals.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    n1 = F.col("n") - 1
    wanted = []
    for i, p in enumerate(probs):
        pos = n1 * F.lit(float(p))
        wanted.append(F.struct(F.lit(2 * i).alias("tid"), F.floor(pos).cast("long").alias("need")))
        wanted.append(F.struct(F.lit(2 * i + 1).alias("tid"), F.ceil(pos).cast("long").alias("need")))
    targets = stats.select("g", "n", "lo", "hi", F.explode(F.array(*wanted)).alias("t")).select(
        "g", "n", "lo", "hi", "t.tid", "t.need"
    )
    found = select_ranks(vals, targets, **tuning)
    spread = found.groupBy("g").pivot("tid", list(range(2 * len(probs)))).agg(F.first("value"))
    out = stats.join(spread, "g")
    cols = [F.col("g").alias(group), "n", F.col("lo").alias("min"), F.col("hi").alias("max")]
    for i, p in enumerate(probs):
        lo_v, hi_v = F.col(str(2 * i)), F.col(str(2 * i + 1))
        pos = n1 * F.lit(float(p))
        t = pos - F.floor(pos)
        cols.append(F.when((t == 0) | (lo_v == hi_v) | (lo_v == -float("inf")), lo_v).otherwise(lo_v + (hi_v - lo_v) * t).alias(f"q{i}"))
    return out.select(*cols)


def box_stats(df: DataFrame, group: str, value: str, count_name: str, *, checkpoint_input: bool = False,
              **tuning) -> DataFrame:
    """Box-plot statistics per group: extremes, quartiles, 1.5 x IQR whiskers and outlier count."""
    if checkpoint_input:
        df = materialize(df.select(group, value))
    q = exact_quantiles(df, group, value, (0.25, 0.5, 0.75), **tuning).select(
        group,
        F.col("n").alias(count_name),
        "min",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        "max",
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        F.col(group).alias("_g"),
        (F.col("q1") - F.lit(1.5) * iqr).alias("_lf"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_uf"),
    )
    v = F.col(value)
    # One row per group: the fence table is as small as the group list.
    flagged = df.where(v.isNotNull()).join(F.broadcast(fences), F.col(group) == F.col("_g"))
    whiskers = flagged.groupBy(F.col("_g")).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outliers"),
    )
    return q.join(whiskers, q[group] == whiskers["_g"]).select(
        group, count_name, "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outliers"
    )
