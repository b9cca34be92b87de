"""Exact distributed quantiles against NumPy, with one group holding most rows."""

import numpy as np
import pytest

from gpumeter.operators.quantiles import box_stats, exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.gamma(2.0, 3.0, 6000)]
    rows += [("small", float(v)) for v in rng.normal(10, 2, 37)]
    rows += [("one", 4.25), ("tied", 1.0), ("tied", 1.0), ("tied", 2.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    return df.repartition(11), rows


def test_quantiles_match_numpy(values):
    df, rows = values
    got = {r.g: r for r in exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75)).collect()}
    for g in ("hot", "small", "one", "tied"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        q = np.quantile(xs, [0.25, 0.5, 0.75])
        assert got[g].n == len(xs)
        assert got[g]["min"] == xs.min() and got[g]["max"] == xs.max()
        assert [round(got[g][f"q{i}"], 6) for i in range(3)] == [round(float(x), 6) for x in q]


def test_refinement_passes_match_numpy(values):
    # Few buckets force several refinement passes.
    df, rows = values
    got = {r.g: r for r in exact_quantiles(df, "g", "v", (0.1, 0.5, 0.99), buckets=4).collect()}
    for g in ("hot", "small", "one", "tied"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        q = np.quantile(xs, [0.1, 0.5, 0.99])
        assert [round(got[g][f"q{i}"], 6) for i in range(3)] == [round(float(x), 6) for x in q]


def test_box_stats_whiskers(values):
    df, rows = values
    got = {r.g: r for r in box_stats(df, "g", "v", "n").collect()}
    xs = np.array([v for k, v in rows if k == "hot" and v is not None])
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert got["hot"].lower_whisker == xs[xs >= lo].min()
    assert got["hot"].upper_whisker == xs[xs <= hi].max()
    assert got["hot"].outliers == int(((xs < lo) | (xs > hi)).sum())


def test_infinite_and_very_large_values(spark):
    ends = [-np.inf, *range(9), np.inf, np.inf]
    rows = [("ends", float(v)) for v in ends] + [("one", np.inf), ("huge", -1.7e308), ("huge", 0.0), ("huge", 1.7e308)]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", (0.0, 0.5, 0.95, 1.0), buckets=4).collect()}
    assert [got["ends"][f"q{i}"] for i in range(4)] == [-np.inf, 4.5, np.inf, np.inf]
    assert [got["one"][f"q{i}"] for i in range(4)] == [np.inf] * 4
    assert got["huge"].q1 == 0.0
    box = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, v double"), "g", "v", "n").collect()}
    assert box["ends"].median == 4.5 and box["ends"]["max"] == np.inf
