"""Hard negatives against a search that scores every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gpumeter.llm import negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows: list[tuple[int | None, int | None, list[float | None] | None]], every: int) -> set[tuple[int, ...]]:
    usable = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(x * 256) for x in v])
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i) for i, (_, w) in usable.items())
        for p_score, p in [(-s, i) for s, i in ranked if i != a and usable[i][0] == label][:5]:
            fits = [(-s, i) for s, i in ranked if usable[i][0] != label and 50 * p_score <= -100 * s <= 95 * p_score][:3]
            out |= {(a, p, k, i, p_score, s) for k, (s, i) in enumerate(fits, 1)}
    return out


def made_up(n: int, clusters: int, scale: float) -> list[tuple[int | None, int | None, list[float | None] | None]]:
    """Made up for the test: clustered vectors, copies, and rows that can't take part."""
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(clusters, 6))
    rows = [(i, int(rng.integers(3)), (scale * (centres[i % clusters] + 0.2 * rng.normal(size=6))).tolist()) for i in range(n)]
    rows += [(n + i, 1, rows[5][2]) for i in range(40)]
    odd = [(None, 1, [1.0] * 6), (2001, None, [1.0] * 6), (2002, 1, None), (2003, 1, [None, 1.0]), (2004, 1, [math.nan] * 6), (2005, 1, [math.inf] * 6)]
    return [*rows, *odd, (2006, 1, [0.5]), (2007, 2, []), rows[10], (20, 2, [0.1] * 6)]


@pytest.mark.parametrize(("n", "clusters", "scale", "task_rows"), [(300, 12, 1.0, 50_000), (250, 3, 2e5, 60)])
def test_equals_full_search(spark, monkeypatch, n, clusters, scale, task_rows):
    monkeypatch.setattr(negatives, "TASK_ROWS", task_rows)
    monkeypatch.setattr(negatives, "TASK_ANCHORS", 20)
    rows = made_up(n, clusters, scale)
    found = negatives.mine(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert {tuple(r[c] for c in COLUMNS) for r in found.collect()} == plain(rows, 10)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.mine(rows, F.col("vec_id") % 50 == 0).count() == 0


def test_far_cells_are_left_out():
    """In clustered data most cells are never visited."""
    rng = np.random.default_rng(0)
    vectors = np.floor(np.repeat(rng.normal(size=(50, 16)) * 300, 40, axis=0) + rng.normal(size=(2000, 16)))
    index = negatives.MultiIndex(np.arange(2000), np.zeros(2000, int), vectors, negatives.fit_codebooks(vectors))
    visited = []
    index.best(vectors[0], lambda rows: visited.append(rows) or np.ones(rows.stop - rows.start, bool), 5, [(-(1 << 62), 1 << 62)])
    assert len(visited) < 0.3 * sum(a < b for a, b in zip(index.starts, index.starts[1:]))
