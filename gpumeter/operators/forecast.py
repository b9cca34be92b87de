"""Hourly demand for GPUs in the coming week, from the usual course of a week."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gpumeter.config import DEFAULT_CONFIG, MeterConfig
from gpumeter.functions import numeric as num
from gpumeter.functions import time as tfn
from gpumeter.operators.rollups import D_UNITS, dur
from gpumeter.session import materialize

log = logging.getLogger(__name__)

#: A mean over few past hours leans towards the broader mean behind it, as if that many more hours had been seen.
PRIOR_HOURS = 12.0


def busy_hours(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Busy GPU hours (``busy``) of every hour with a sample (``time_period``); the idle job counts as none."""
    busy = num.exact_sum(F.when(F.col("job_id") != cfg.idle_job_id, dur()), D_UNITS)
    rows = fact.where(F.col("timestamp").isNotNull()).groupBy(tfn.hour_start(F.col("timestamp")).alias("time_period"))
    return rows.agg((F.coalesce(busy, F.lit(0.0)) / 3600.0).alias("busy"))


def hourly_series(hours: DataFrame) -> DataFrame:
    """``hours`` without gaps from the first one, or from a week before the latest day, to the end of the coming week.

    Adds ``known`` (false before the first hour), ``week_ago`` and ``today``, the
    starts of the backtest and the forecast.
    """
    bounds = hours.agg(F.min("time_period").alias("first"), tfn.day_start(F.max("time_period")).alias("today"))
    bounds = bounds.where("today IS NOT NULL").withColumn("week_ago", F.timestamp_add("DAY", F.lit(-7), F.col("today")))
    days = F.sequence(F.to_date(F.least("first", "week_ago")), F.date_add(F.to_date("today"), 6))
    calendar = bounds.withColumn("day", F.explode(days)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    calendar = calendar.withColumn("time_period", F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")))
    series = calendar.join(hours, "time_period", "left")
    return series.select("time_period", F.coalesce("busy", F.lit(0.0)).alias("busy"), (F.col("time_period") >= F.col("first")).alias("known"), "week_ago", "today")


def predict(past: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` hours with ``forecast_gpu_hours``, and the ``mean`` of all hours in ``past``.

    The forecast is the mean of the same hour of the same weekday. With few weeks
    behind it, it leans towards that hour's mean over all working days (or
    weekends), and that one towards the mean of all hours.
    """
    at = F.col("time_period")
    parts = {"weekend": F.weekday(at) >= 5, "weekday": F.weekday(at), "hour": F.hour(at)}
    past, wanted = past.withColumns(parts), wanted.withColumns(parts)
    kind = past.groupBy("weekend", "hour").agg(F.sum("busy").alias("kind_sum"), F.count(F.lit(1)).alias("kind_n"))
    same = past.groupBy("weekend", "weekday", "hour").agg(F.sum("busy").alias("same_sum"), F.count(F.lit(1)).alias("same_n"))

    def lean(name: str, behind: Column) -> Column:
        total, n = F.coalesce(f"{name}_sum", F.lit(0.0)), F.coalesce(f"{name}_n", F.lit(0))
        return (total + behind * PRIOR_HOURS) / (n + PRIOR_HOURS)

    rows = wanted.join(kind, ["weekend", "hour"], "left").join(same, ["weekend", "weekday", "hour"], "left")
    rows = rows.withColumn("mean", past.select(F.coalesce(F.avg("busy"), F.lit(0.0))).scalar())
    return rows.select(*wanted.drop(*parts).columns, "mean", lean("same", lean("kind", F.col("mean"))).alias("forecast_gpu_hours"))


def capacity_forecast(fact: DataFrame, cfg: MeterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Busy GPU hours of 336 hours: the seven days before the latest one as a backtest, and the seven from it on.

    Both are predicted only from hours before their first. ``actual_gpu_hours`` is
    null on forecast rows. A history without sample times gives no rows. The
    backtest's squared error is logged beside that of the constant mean.
    """
    series = materialize(hourly_series(materialize(busy_hours(fact, cfg))))
    tested = materialize(predict(series.where("known AND time_period < week_ago"), series.where("time_period >= week_ago AND time_period < today")))
    coming = predict(series.where("known AND time_period < today"), series.where("time_period >= today"))
    errors = tested.agg(*[F.sum((F.col("busy") - F.col(c)) ** 2) for c in ("forecast_gpu_hours", "mean")]).first()
    log.info("squared error of the backtest: %s; of the constant mean: %s", *errors)

    def report(rows: DataFrame, kind: str, actual: Column) -> DataFrame:
        return rows.select("time_period", F.lit(kind).alias("kind"), "forecast_gpu_hours", actual.alias("actual_gpu_hours"))

    return report(tested, "backtest", F.col("busy")).unionByName(report(coming, "forecast", F.lit(None).cast("double")))
