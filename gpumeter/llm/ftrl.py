"""Sparse logistic regression trained by follow-the-regularised-leader (FTRL-proximal).

Every feature is a hashed bucket with its own learning rate, and an L1 penalty
keeps buckets without consistent evidence at exactly zero, so that a trained
model is a short list of weights. One task learns from a bounded sample of
labelled rows; the weights then go to every executor, which their fixed number
of buckets allows, and all rows are scored there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One labelled row as the learner sees it: its distinct buckets and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Settings:
    bits: int = 20
    """The model has two to this power buckets."""
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3
    calibration: float = 0.2
    """Share of the sample that fits the temperature and not the weights."""


@dataclass
class Model:
    """Weights of the buckets that are not zero, for each class after the first."""

    classes: list[str]
    buckets: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    temperature: float = 1.0
    bits: int = 20

    def table(self) -> np.ndarray:
        """Row of ``weights`` for each bucket, plus one; 0 where all weights are zero."""
        out = np.zeros(1 << self.bits, np.int32)
        out[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return out

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        return softmax((sums + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Class probabilities; ``scores`` are relative to the first class, whose own score is 0."""
    full = np.concatenate([np.zeros((*scores.shape[:-1], 1)), scores], axis=-1)
    full = np.exp(full - full.max(axis=-1, keepdims=True))
    return full / full.sum(axis=-1, keepdims=True)


def learn(examples: list[Example], labels: np.ndarray, classes: list[str], settings: Settings) -> Model:
    """Fit the weights on most examples, then the temperature on the rest."""
    k = len(classes) - 1
    z, n = np.zeros((1 << settings.bits, k)), np.zeros((1 << settings.bits, k))
    bz, bn = np.zeros(k), np.zeros(k)
    order = np.random.default_rng(7).permutation(len(examples))
    kept = int(len(order) * settings.calibration)

    def weights(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for i in order[kept:]:
            at, value = examples[i]
            zi, ni = z[at], n[at]
            w, b = weights(zi, ni, settings.l1), weights(bz, bn, 0.0)
            error = softmax(value @ w + b)[1:]
            if labels[i]:
                error[labels[i] - 1] -= 1
            step = value[:, None] * error
            more = ni + step * step
            z[at] = zi + step - (np.sqrt(more) - np.sqrt(ni)) / settings.alpha * w
            n[at] = more
            bz += error - (np.sqrt(bn + error * error) - np.sqrt(bn)) / settings.alpha * b
            bn += error * error
    w = weights(z, n, settings.l1)
    used = np.flatnonzero(w.any(axis=1))
    model = Model(classes, used, w[used], weights(bz, bn, 0.0), 1.0, settings.bits)
    if kept:
        held = order[:kept]
        sums = np.array([examples[i][1] @ w[examples[i][0]] for i in held]) + model.bias
        tries = np.geomspace(0.25, 8, 41)
        loss = [-np.log(softmax(sums / t)[np.arange(kept), labels[held]] + 1e-12).sum() for t in tries]
        model.temperature = float(tries[int(np.argmin(loss))])
    return model


def train(sample: DataFrame, classes: list[str], examples: Callable[[pa.Array], Iterator[Example]], settings: Settings) -> Model:
    """Learn from a bounded sample with columns ``text`` and ``label`` (position in ``classes``).

    The rows are put in a fixed order, so that reruns learn the same model.
    With fewer than two classes, or no rows, the model has no weights.
    """
    if len(classes) < 2:
        return Model(classes, weights=np.empty((0, max(0, len(classes) - 1))), bias=np.zeros(max(0, len(classes) - 1)), bits=settings.bits)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[Example] = []
        labels: list[int] = []
        for batch in batches:
            rows += examples(batch.column("text"))
            labels += batch.column("label").to_pylist()
        m = learn(rows, np.array(labels, int), classes, settings)
        at = np.concatenate([m.buckets, [-1, -2]])
        value = np.vstack([m.weights, m.bias, np.full(len(classes) - 1, m.temperature)])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(value))], names=["bucket", "weights"])

    ordered = sample.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text", "label"), "text", "label")
    found = ordered.mapInArrow(task, "bucket long, weights array<double>").toPandas()
    by = dict(zip(found["bucket"], found["weights"], strict=True))
    buckets = found.loc[found["bucket"] >= 0, "bucket"].to_numpy(np.int64)
    weights = np.array([by[b] for b in buckets]).reshape(len(buckets), len(classes) - 1)
    none = np.zeros(len(classes) - 1)
    return Model(classes, buckets, weights, np.array(by.get(-1, none)), float(by.get(-2, [1.0])[0]), settings.bits)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def distinct(row: np.ndarray, bucket: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (row, bucket) once, by row, with its number of occurrences."""
    key, count = np.unique((row.astype(np.int64) << bits) | bucket, return_counts=True)
    return key >> bits, key & ((1 << bits) - 1), count
