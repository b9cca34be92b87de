"""When a GPU's usual utilization changed level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Daily means closer than this are equal.
EQUAL = 1e-9


def utilization_shift_report(fact: DataFrame, least_days: int = 7) -> DataFrame:
    """Per GPU, the day that best divides its daily mean utilization into an earlier and a later level.

    Each part has at least ``least_days`` days with samples. Sums up to each day give the squared error of
    every division in one pass. GPUs with too few days, or the same mean every day, have no such day.
    """
    gpu = ["node_id", "gpu_id"]
    utilization = F.col("gpu_utilization_percent")
    rows = fact.where(F.col("timestamp").isNotNull() & utilization.isNotNull())
    days = rows.groupBy(*gpu, F.to_date("timestamp").alias("day")).agg(F.avg(utilization).alias("mean"))
    whole, earlier = Window.partitionBy(*gpu), Window.partitionBy(*gpu).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Differences from the whole mean add up to 0, so that one part's sum gives the other's.
    days = days.withColumns({"days": F.count(F.lit(1)).over(whole), "level": F.avg("mean").over(whole), "spread": F.max("mean").over(whole) - F.min("mean").over(whole)})
    days = days.withColumn("apart", F.col("mean") - F.col("level"))
    days = days.withColumns({"n": F.count(F.lit(1)).over(earlier), "sum": F.sum("apart").over(earlier), "squares": F.sum(F.col("apart") * F.col("apart")).over(whole)})
    after = F.col("days") - F.col("n")
    explained = F.col("sum") * F.col("sum") * (1 / F.greatest("n", F.lit(1)) + 1 / after)
    fits = (F.col("n") >= least_days) & (after >= least_days) & (F.col("spread") > EQUAL)
    split = F.struct(
        explained.alias("explained"),
        (-F.unix_date("day")).alias("earliest"),
        F.col("day").alias("shift_day"),
        (F.col("level") + F.col("sum") / F.greatest("n", F.lit(1))).alias("mean_before"),
        (F.col("level") - F.col("sum") / after).alias("mean_after"),
        F.try_divide(explained, F.col("squares")).alias("explained_share"),
    )
    best = days.groupBy(*gpu).agg(F.max("days").alias("days"), F.max(F.when(fits, split)).alias("best"))
    return best.select(*gpu, "days", *[f"best.{c}" for c in ("shift_day", "mean_before", "mean_after", "explained_share")])
