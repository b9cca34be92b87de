"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

A text's features are its words, the beginnings of its words (insults are
inflected), its word pairs, and pairs with one word between. A feature counts
once, however often it occurs, so that one insult weighs as much in a long text
as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm import ftrl
from gpumeter.llm.frames import bounded_sample, held_out, read_table
from gpumeter.llm.wordhash import Words, words

#: Labelled rows that the model learns from at most.
TRAINING_ROWS = 20_000

SETTINGS = ftrl.Settings(bits=20, alpha=1.0, l1=10.0, l2=0.1, epochs=4)

#: Scores from here on count as toxic.
THRESHOLD = 0.3


def features(w: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of all features of a group of texts, by kind of feature."""
    return [(w.row, w.hash), (w.row, w.stem ^ np.uint64(0x5D588B656C078965)), w.grams(1), w.grams(2)]


def _examples(column: pa.Array) -> Iterator[ftrl.Example]:
    for w in words(column):
        row, hashes = (np.concatenate(x) for x in zip(*features(w), strict=True))
        row, bucket, _ = ftrl.distinct(row, ftrl.buckets(hashes, SETTINGS.bits), SETTINGS.bits)
        for own in np.split(bucket, np.searchsorted(row, np.arange(1, w.n_rows))):
            yield own, np.ones(len(own))


def fit(labelled: DataFrame) -> ftrl.Model:
    """Learn from columns ``text`` and ``label`` (0 or 1), at most about ``TRAINING_ROWS`` of them.

    ``labelled`` also needs ``doc_id``, which only chooses the sample.
    """
    return ftrl.train(bounded_sample(labelled, "doc_id", TRAINING_ROWS), ["clean", "toxic"], _examples, SETTINGS)


def score(docs: DataFrame, model: ftrl.Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; texts that are null or without words get the score of no evidence."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weight = model.table(), model.weights[:, 0]
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for w in words(batch.column("text")):
                hits = []
                for row, hashes in features(w):
                    at = table[ftrl.buckets(hashes, model.bits)]
                    used = np.flatnonzero(at)
                    hits.append((row[used] << 32) | (at[used] - 1))
                hits = np.unique(np.concatenate(hits))
                sums[w.first : w.last] += np.bincount(hits >> 32, weight[hits & 0xFFFFFFFF], w.n_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.probabilities(sums[:, None])[:, 1])], names=["doc_id", "score"])

    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(task, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out quarter of the documents.

    Columns: ``doc_id``, ``held_out``, ``score``, and ``predicted`` (1 from a score of ``THRESHOLD`` on).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    scored = score(docs, fit(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
