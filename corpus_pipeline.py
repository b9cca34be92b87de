"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before kept, and returns documents
with the same columns; the last adds how often the mix takes each. Stages can be
run one at a time, with their results stored in between, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm import decontaminate, langid, linededup, mixing, neardup
from gpumeter.llm.frames import few, read_table, store
from gpumeter.session import materialize
from gpumeter.sources.store import new_location

#: Documents whose language is less certain than this are no running text.
LEAST_CERTAINTY = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number ``_row`` for each row, and the same with that number as ``doc_id``: some documents have no id of their own."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    return rows, rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered ``rows`` without those whose number is a ``doc_id`` of ``rejected``."""
    rejected = store(rejected.select(F.col("doc_id").alias("_row")).distinct())
    return rows.join(few(rejected), "_row", "left_anti").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters, and those that fit no language well."""
    rows, by_row = _numbered(docs)
    found = langid.predict(by_row, langid.fit(docs))
    return _without(rows, found.where((F.col("lang_pred") == langid.UNKNOWN) | (F.col("score") < LEAST_CERTAINTY)))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier line repeats; documents keep their place, also if nothing is left of them."""
    rows = materialize(docs.withColumns({"_own": F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}))
    return linededup.remove_repeated(rows).withColumn("doc_id", F.col("_own")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies, the one with the smallest ``doc_id``."""
    rows, by_row = _numbered(docs)
    classes = materialize(neardup.classify(by_row).select(F.col("doc_id").alias("_row"), "class_id").join(rows.select("_row", "doc_id"), "_row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = classes.groupBy("class_id").agg(F.min(order)["_row"].alias("_row"))
    return _without(rows, classes.join(kept, "_row", "left_anti").select(F.col("_row").alias("doc_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold an item of the benchmark."""
    rows, by_row = _numbered(docs)
    return _without(rows, decontaminate.find_leaks(by_row, read_table(spark, sf_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix of sources takes, with their number of ``copies``."""
    return mixing.mix(docs).where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
