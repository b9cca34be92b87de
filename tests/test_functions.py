import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.functions import classify, numeric, time as tfn


def _col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_parse_timestamp_accepted_forms(spark):
    # Made-up sample times for the test, including deliberately malformed ones.
    raw = [
        "1734567890000",
        "1734567890000.0",
        " 1734567890123.9 ",
        "2024-12-19T12:31:30.000Z",
        "2024-12-19T14:31:30+02:00",
        "2024-12-19T09:31:30.5-03:00",
        "2024-12-19T18:01:30.000+05:30",
        "2024-12-19 12:31:30",
        "2024-12-19T12:31:30",
        "junk",
        "NaT",
        "n/a",
        "",
        None,
        "0000-00-00 00:00:00",
        "1764a",
        "2024-02-30T00:00:00Z",
        "1734567890000.",
        "2024-12-19 12:31:60",
    ]
    df = _col(spark, raw, T.StringType()).select("x", tfn.parse_timestamp(F.col("x")).alias("t"))
    got = {r.x: r.t for r in df.collect()}
    assert got["1734567890000"] == dt.datetime(2024, 12, 19, 0, 24, 50)
    assert got["1734567890000.0"] == dt.datetime(2024, 12, 19, 0, 24, 50)
    assert got[" 1734567890123.9 "] == dt.datetime(2024, 12, 19, 0, 24, 50, 123000)
    assert got["2024-12-19T12:31:30.000Z"] == dt.datetime(2024, 12, 19, 12, 31, 30)
    assert got["2024-12-19T14:31:30+02:00"] == dt.datetime(2024, 12, 19, 12, 31, 30)
    assert got["2024-12-19T09:31:30.5-03:00"] == dt.datetime(2024, 12, 19, 12, 31, 30, 500000)
    assert got["2024-12-19T18:01:30.000+05:30"] == dt.datetime(2024, 12, 19, 12, 31, 30)
    assert got["2024-12-19 12:31:30"] == dt.datetime(2024, 12, 19, 12, 31, 30)
    assert got["2024-12-19T12:31:30"] == dt.datetime(2024, 12, 19, 12, 31, 30)
    for junk in ("junk", "NaT", "n/a", "", None, "0000-00-00 00:00:00", "1764a", "2024-02-30T00:00:00Z", "1734567890000.", "2024-12-19 12:31:60"):
        assert got[junk] is None, junk


def test_parse_is_independent_of_session_time_zone(spark):
    raw = ["1734567890000", "2024-12-19T14:31:30+02:00", "2024-03-10 02:30:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = _col(spark, raw, T.StringType()).select(tfn.parse_timestamp(F.col("x")).alias("t"))
            hours = df.select(F.hour("t"), tfn.hour_start(F.col("t")).cast("string")).collect()
            results.append([tuple(r) for r in hours])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_usage_category_and_job_type_edges(spark):
    values = [0.0, 4.99, 5.0, 10.0, 19.99, 20.0, 25.5, 30.0, 79.99, 80.0, 95.0, 100.0, None]
    df = _col(spark, values, T.DoubleType()).select(
        "x", classify.usage_category(F.col("x")).alias("c"), classify.job_type(F.col("x")).alias("t")
    )
    got = {r.x: (r.c, r.t) for r in df.collect()}
    assert got[0.0] == ("low", "Idle")
    assert got[4.99] == ("low", "Idle")
    assert got[5.0] == ("low", "Data Processing")
    assert got[19.99] == ("low", "Data Processing")
    assert got[20.0] == ("medium", "Inference")
    assert got[25.5] == ("medium", "Inference")
    assert got[30.0] == ("medium", "Inference")
    assert got[79.99] == ("medium", "Inference")
    assert got[80.0] == ("high", "Training")
    assert got[100.0] == ("high", "Training")
    assert got[None] == ("high", "Idle")


def test_job_type_predicate_matches_labels(spark):
    values = [None, 0.0, 4.99, 5.0, 19.99, 20.0, 79.99, 80.0, 120.0, -3.0]
    df = _col(spark, values, T.DoubleType())
    for chosen in (["Training"], ["Inference", "Idle"], ["Data Processing"], ["Training", "Inference"]):
        a = df.where(classify.job_type(F.col("x")).isin(chosen)).count()
        b = df.where(classify.job_type_predicate(F.col("x"), chosen)).count()
        assert a == b, chosen


def test_work_hours(spark):
    stamps = [
        dt.datetime(2024, 12, 20, 8, 59, 59),  # Friday
        dt.datetime(2024, 12, 20, 9, 0, 0),
        dt.datetime(2024, 12, 20, 18, 59, 59),
        dt.datetime(2024, 12, 20, 19, 0, 0),
        dt.datetime(2024, 12, 21, 12, 0, 0),  # Saturday
        None,
    ]
    df = spark.createDataFrame([(s,) for s in stamps], "x timestamp_ntz")
    got = [r[0] for r in df.select(tfn.is_work_hours(F.col("x"))).collect()]
    assert got == [False, True, True, False, False, False]


def test_week_and_month_labels(spark):
    stamps = [dt.datetime(2024, 1, 7, 23, 59, 59), dt.datetime(2024, 1, 8, 0, 0, 0), dt.datetime(2024, 2, 10, 5, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "x timestamp_ntz")
    rows = df.select(tfn.week_label(F.col("x")), tfn.month_label(F.col("x"))).collect()
    assert [r[0] for r in rows] == [dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 14), dt.datetime(2024, 2, 11)]
    assert rows[2][1] == dt.datetime(2024, 2, 29)


def test_rounding_matches_numpy(spark):
    import numpy as np

    values = [0.125, 1.015, 0.545, 2.675, 4.5, -0.125, 123.455]
    df = _col(spark, values, T.DoubleType()).select(numeric.r2(F.col("x")).alias("r"))
    assert [r.r for r in df.collect()] == [float(np.round(v, 2)) for v in values]


def test_mean_r2_is_exact_on_ties(spark):
    # 46.98 + 46.99 -> 46.985 exactly: a tie that rounds to the even 46.98.
    df = _col(spark, [46.98, 46.99], T.DoubleType())
    assert df.agg(numeric.mean_r2(F.col("x"), 10_000)).first()[0] == 46.98
    df = _col(spark, [46.97, 47.0], T.DoubleType())
    assert df.agg(numeric.mean_r2(F.col("x"), 10_000)).first()[0] == 46.98
    df = _col(spark, [-1.005, -1.015], T.DoubleType())
    assert df.agg(numeric.mean_r2(F.col("x"), 10_000)).first()[0] == -1.01
    empty = _col(spark, [None], T.DoubleType())
    assert empty.agg(numeric.mean_r2(F.col("x"), 10_000)).first()[0] is None


def test_mean_r2_does_not_depend_on_partitioning(spark):
    import random

    rng = random.Random(3)
    vals = [round(rng.uniform(0, 100), 2) for _ in range(5000)]
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(vals)], "g int, x double")
    a = sorted(df.repartition(1).groupBy("g").agg(numeric.mean_r2(F.col("x"), 10_000).alias("m")).collect())
    b = sorted(df.repartition(13).groupBy("g").agg(numeric.mean_r2(F.col("x"), 10_000).alias("m")).collect())
    assert a == b


def test_jobs_do_not_depend_on_session_time_zone(spark, sf0001):
    from gpumeter.plans import analytics, storage

    clock = dt.datetime(2026, 12, 3, 12, 30, 15, 123456)
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            filtered = analytics.filter_fact(spark, sf0001).count()
            hours = sorted(r.time_period for r in analytics.hourly_usage(spark, sf0001).select("time_period").collect())
            stamps = {r.submission_time for r in storage.jobs_dim(spark, sf0001, clock).collect()}
            days = sorted(tuple(r) for r in analytics.idle_gpu_hours(spark, sf0001).select("node_id", "day").collect())
            seen.append((filtered, hours[0], hours[-1], len(hours), days))
            assert stamps == {clock}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]


def test_work_hours_in_a_site_time_zone(spark):
    from gpumeter.config import MeterConfig
    from gpumeter.operators.facts import enrich_fact
    from gpumeter.schemas import FACT_SCHEMA

    # 2024-12-20 07:30 UTC is 08:30 in Berlin (before work) and 13:00 in Kolkata (work hours).
    row = (dt.datetime(2024, 12, 20, 7, 30), "1", "0", "7", 50.0, 1.0, 24.0, 60.0, "medium", 1 / 24, 0.5)
    fact = spark.createDataFrame([row], FACT_SCHEMA)
    utc = enrich_fact(fact).first()
    berlin = enrich_fact(fact, MeterConfig(report_time_zone="Europe/Berlin")).first()
    kolkata = enrich_fact(fact, MeterConfig(report_time_zone="Asia/Kolkata")).first()
    assert (utc.is_work_hours, utc.hour_of_day) == (False, 7)
    assert (berlin.is_work_hours, berlin.hour_of_day) == (False, 8)
    assert (kolkata.is_work_hours, kolkata.hour_of_day, kolkata.day_of_week) == (True, 13, "Friday")
    assert kolkata.timestamp == dt.datetime(2024, 12, 20, 7, 30)
