"""Language identification from character n-grams.

A multinomial logistic regression over the TF-IDF weights of a text's one- to
three-character runs, with L1 and L2 penalties and a calibrated temperature.
Document frequencies are counted over all documents that the model may learn from.
Scoring needs only each run's weights summed over the text: a run's inverse
document frequency is folded into them, and the sum is divided by the number of
runs, so that texts of any length are comparable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm import ftrl
from gpumeter.llm.frames import bounded_sample, held_out, read_table
from gpumeter.llm.wordhash import char_grams, chunks

#: Labelled rows that the model learns from at most.
TRAINING_ROWS = 8_000

SETTINGS = ftrl.Settings(bits=18, alpha=0.5, l1=0.05, l2=0.01, epochs=3)

SIZES = (1, 2, 3)

#: Makes the values of a text's features about as large as those of a one-hot encoding.
SCALE = 15.0

#: Prediction for texts without a letter.
UNKNOWN = "und"


def _counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: how many they are, then row, bucket and number of each run that a text holds."""
    for first, last, data, offsets in chunks(column):
        row, hashes = (np.concatenate(x) for x in zip(*char_grams(data, offsets, SIZES), strict=True))
        yield last - first, *ftrl.distinct(row, ftrl.buckets(hashes, SETTINGS.bits), SETTINGS.bits)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each bucket; the count of all texts is under -1."""
    held, texts = np.zeros(1 << SETTINGS.bits, np.int64), 0
    for batch in batches:
        for n, _, bucket, _ in _counts(batch.column("text")):
            texts += n
            held += np.bincount(bucket, minlength=len(held))
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array([-1, *used], pa.int64()), pa.array([texts, *held[used]], pa.int64())], names=["bucket", "texts"])


def rarities(docs: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each bucket over all texts of ``docs``; the number of buckets bounds what is collected."""
    counts = docs.where("text IS NOT NULL").select(F.col("text").cast("string").alias("text")).mapInArrow(_held, "bucket long, texts long")
    found = counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    held, n = np.zeros(1 << SETTINGS.bits), int(found.loc[found["bucket"] < 0, "texts"].sum())
    found = found[found["bucket"] >= 0]
    held[found["bucket"]] = found["texts"]
    return 1 + np.log((1 + n) / (1 + held))


def fit(labelled: DataFrame) -> ftrl.Model:
    """Learn from columns ``text`` and ``lang``, at most about ``TRAINING_ROWS`` rows; rows with a null are left out.

    ``labelled`` also needs ``doc_id``, which only chooses the sample. Document
    frequencies come from all its texts. The model's weights include them.
    """
    sample = bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang"), "doc_id", TRAINING_ROWS)
    classes = sorted(r[0] for r in sample.select("lang").distinct().collect())
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("lang")) - 1 if classes else F.lit(0)
    rarity = rarities(labelled)

    def examples(column: pa.Array) -> Iterator[ftrl.Example]:
        for n_texts, row, bucket, count in _counts(column):
            cuts = np.searchsorted(row, np.arange(1, n_texts))
            for at, n in zip(np.split(bucket, cuts), np.split(count, cuts), strict=True):
                yield at, SCALE * n / max(1, n.sum()) * rarity[at]

    model = ftrl.train(sample.select("text", label.cast("int").alias("label")), classes, examples, SETTINGS)
    model.weights = model.weights * rarity[model.buckets][:, None]
    return model


def predict(docs: DataFrame, model: ftrl.Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row.

    Texts that are null or have no letter get ``UNKNOWN`` with score 0.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        weights = np.vstack([np.zeros((1, len(model.classes) - 1)), model.weights]).T.copy()
        names = np.array([*model.classes, UNKNOWN], object)
        for batch in batches:
            sums = np.zeros((batch.num_rows, len(weights)))
            for first, last, data, offsets in chunks(batch.column("text")):
                runs = np.ones(last - first)
                for row, hashes in char_grams(data, offsets, SIZES):
                    at = table[ftrl.buckets(hashes, model.bits)]
                    runs += np.bincount(row, minlength=last - first)
                    for k, weight in enumerate(weights):
                        sums[first:last, k] += np.bincount(row, weight[at], last - first)
                sums[first:last] *= SCALE / np.maximum(1, runs - 1)[:, None]
            p = model.probabilities(sums)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered, p.argmax(axis=1), len(model.classes))
            score = np.where(lettered, p.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    schema = docs.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    if not model.classes:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")).mapInArrow(task, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, from a model that never saw the held-out quarter of the documents.

    Columns: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = predict(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
