"""Hard negatives for training embeddings: the closest rows of other labels, not too close.

Rows are found by their inner product with an anchor, in an inverted multi-index. Two
codebooks, one for each half of the vectors, divide the rows into cells. A heap visits
cells by the highest score that a row there can have: the sum, over both halves, of the
codeword's score and of the anchor's length times the codeword's radius. The search stops once no cell left can
hold a row that would still be returned, so results are exact. The codebooks only decide
how early that is.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpumeter.llm.frames import bounded_sample
from gpumeter.session import materialize

#: Whole steps in a component of 1.
STEPS = 256

#: Positives of each anchor, and negatives of each of them.
POSITIVES, NEGATIVES = 5, 3

#: Least and highest score of a negative, in percent of the positive's.
LEAST, MOST = 50, 95

#: Codewords of each half, and rows that they are fitted to at most.
CODEWORDS, SAMPLE_ROWS = 16, 20_000

#: Rows, and anchors, that one task holds at a time, about.
TASK_ROWS, TASK_ANCHORS = 50_000, 20_000

Codebooks = list[np.ndarray]


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: ``embedding`` in whole steps.

    Rows with a null id, label, vector or component, or one that isn't finite, are left
    out. Rows with the same ``vec_id`` count as one, the smallest by label and vector.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~unusable)
    vector = F.transform(values, lambda x: F.floor(x * STEPS))
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", vector.alias("vector"))).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros; doubles if they hold all scores exactly."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    # Products of the largest components over all places must stay below 2 ** 53.
    return out.astype(np.float64) if float(np.abs(out).max(initial=0)) ** 2 * max(width, 1) < 1 << 50 else out


def _nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * rows @ words.T, axis=1)


def fit_codebooks(sample: np.ndarray) -> Codebooks:
    """Codewords for the left and the right half of vectors, by k-means."""
    books, rng = [], np.random.default_rng(11)
    for half in np.array_split(sample.astype(np.float64), 2, axis=1):
        words = half[rng.choice(len(half), min(CODEWORDS, len(half)), replace=False)]
        for _ in range(10):
            own = _nearest(half, words)
            words = np.array([half[own == i].mean(axis=0) if (own == i).any() else w for i, w in enumerate(words)])
        books.append(words)
    return books


class MultiIndex:
    """Rows by cell, and how far from each codeword its rows reach."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: Codebooks):
        halves = np.array_split(vectors.astype(np.float64), 2, axis=1)
        own = [_nearest(half, words) for half, words in zip(halves, books, strict=True)]
        self.radii = []
        for half, words, at in zip(halves, books, own, strict=True):
            radius = np.zeros(len(words))
            np.maximum.at(radius, at, np.sqrt(((half - words[at]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = own[0] * len(books[1]) + own[1]
        order = np.argsort(cell, kind="stable")
        self.books, self.ids, self.labels, self.vectors = books, ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows, from the highest possible score to the lowest."""
        bounds, orders = [], []
        for half, words, radius in zip(np.array_split(anchor.astype(np.float64), 2), self.books, self.radii, strict=True):
            length = np.sqrt(half @ half)
            # A little more than the bound itself, which is rounded.
            bound = words @ half + length * radius + 1e-9 * length * (radius + np.sqrt((words**2).sum(axis=1))) + 1e-6
            orders.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (left, right), (rows, columns), width = bounds, orders, len(self.books[1])
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = rows[i] * width + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])

    def best(self, anchor: np.ndarray, wanted: Callable[[slice], np.ndarray], n: int, windows: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """For each window of scores (least and highest), the first ``n`` rows in it: pairs of minus the score, and id."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        least = [low for low, _ in windows]
        highest = max(high for _, high in windows)
        for bound, rows in self.cells(anchor):
            if bound < min(least):
                break
            scores = self.vectors[rows] @ anchor
            at = np.flatnonzero((scores >= min(least)) & (scores <= highest) & wanted(rows))
            if not len(at):
                continue
            scores, ids = scores[at].astype(np.int64), self.ids[rows][at]
            for k, (_, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= least[k]) & (scores <= high))
                if len(inside):
                    first = inside[np.lexsort((ids[inside], -scores[inside]))[:n]]
                    found[k] = sorted([*found[k], *zip((-scores[first]).tolist(), ids[first].tolist(), strict=True)])[:n]
                    if len(found[k]) == n:
                        least[k] = -found[k][-1][0]
        return found


def _search(rows: pa.Table, anchors: pa.Table, books: Codebooks, width: int) -> pa.Table:
    """Positives of anchors without windows, negatives of those with some."""
    out: list[tuple[int, int, int, int, int]] = []
    if rows.num_rows and anchors.num_rows:
        index = MultiIndex(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), width), books)
        ids, labels, positives_of = (anchors.column(c).to_pylist() for c in ("anchor_vec_id", "anchor_label", "positives"))
        for anchor, label, vector, positives in zip(ids, labels, _matrix(anchors.column("anchor_vector"), width), positives_of, strict=True):
            if positives is None:
                everything = [(-(1 << 62), 1 << 62)]
                found = index.best(vector, lambda rows, label=label, anchor=anchor: (index.labels[rows] == label) & (index.ids[rows] != anchor), POSITIVES, everything)
                out += [(anchor, other, -score, None, None) for score, other in found[0]]
            else:
                # A score is low enough at 95 percent and high enough at 50, both counted.
                windows = [(-(-LEAST * p["score"] // 100), MOST * p["score"] // 100) for p in positives]
                found = index.best(vector, lambda rows, label=label: index.labels[rows] != label, NEGATIVES, windows)
                out += [(anchor, other, -score, p["id"], p["score"]) for p, own in zip(positives, found, strict=True) for score, other in own]
    columns = list(zip(*out, strict=True)) or [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "vec_id", "score", "positive_id", "positive_score"])


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the ``vectors`` (``vec_id``, ``label``, ``embedding``) for which ``is_anchor`` holds.

    An anchor's positives are the ``POSITIVES`` other rows of its label with the highest
    scores; each brings the ``NEGATIVES`` highest rows of other labels within its window of scores. Ties
    go to smaller ids. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. ``whole_vectors`` says
    which rows count; of vectors of different lengths, only the places in common do. An empty table gives no rows.
    """
    rows = materialize(whole_vectors(vectors).withColumn("label", F.col("label").cast("long")).withColumn("vec_id", F.col("vec_id").cast("long")))
    anchors = rows.where(is_anchor)
    n_rows, n_anchors, width = rows.select(F.count(F.lit(1)), F.count_if(is_anchor), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = bounded_sample(rows, "vec_id", SAMPLE_ROWS).select("vector").toArrow().column("vector")
    if not len(sample):
        sample = rows.select("vector").limit(1).toArrow().column("vector")
    books = fit_codebooks(_matrix(sample, width)) if len(sample) else [np.empty((0, 0))] * 2

    shards, blocks = n_rows // TASK_ROWS + 1, n_anchors // TASK_ANCHORS + 1
    dealt = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(asked: DataFrame) -> DataFrame:
        """The search in all shards; each gives as many rows as the result may take from it."""
        own = [F.col(c).alias(f"anchor_{c}") for c in ("vec_id", "label", "vector")]
        asked = asked.select(*own, "positives", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
        groups = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        return groups.applyInArrow(partial(_search, books=books, width=width), "anchor_id long, vec_id long, score long, positive_id long, positive_score long")

    order = [F.desc("score"), F.asc("vec_id")]
    no_positives = F.lit(None).cast("array<struct<id:long,score:long>>")
    nearest = search(anchors.withColumn("positives", no_positives)).withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
    positives = nearest.where(F.col("rank") <= POSITIVES).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    found = search(anchors.join(materialize(positives), "vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))).where(F.col("rank") <= NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
