"""Mixing sources to target numbers of words.

Each source gets a target number of words. Among all ways to repeat or drop its
documents that reach the target, the closest to taking every document once (in
relative entropy) gives each document the rate ``exp(dual * size)``, up to a
limit. The dual of each source solves a convex problem of one variable; all are
found together by Newton steps over the distribution of document sizes. Rates
are then rounded to whole copies so that the rounding errors cancel out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpumeter.llm.frames import count_words, read_table
from gpumeter.session import materialize

#: Relative weights of the sources in order of their names, repeated.
WEIGHTS = (5, 2, 1)

#: No document, and so no source, is taken more often than this.
LIMIT = 3

#: The mix of a source is this close to its target before rounding.
TOLERANCE = 1e-6

#: About so many documents of a source are rounded by one task.
SHARD_ROWS = 2_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets from ``source``, ``docs`` and ``source_size``: adds ``source_no`` and ``target``.

    Targets share the total size by weight; none exceeds ``LIMIT`` times its
    source, and what is over goes to the others by weight. Works on one row per
    source.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    df = sizes.withColumn("source_no", F.row_number().over(by_name))
    df = df.withColumns({"weight": F.element_at(weights, (F.col("source_no") - 1) % len(WEIGHTS) + 1), "most": F.col("source_size") * float(LIMIT)})
    # Sources reach their limit in order of limit to weight; the first that does not sets the share per weight of all others.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    after, before, everything = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    df = df.withColumn("share", left / F.sum("weight").over(after))
    open_share = F.min(F.when(F.col("share") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_no", "share"))).over(everything)["share"]
    return df.withColumn("target", F.least("most", F.coalesce(open_share * F.col("weight"), F.col("most")))).select("source", "source_no", "docs", "source_size", "target")


def solve_duals(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source_no`` and ``dual`` of every source, so that its documents' rates reach its target.

    ``sizes`` has ``source_no``, ``size`` and ``docs`` (documents of that size).
    Every step is one aggregation over it; a step that leaves the known bounds
    of a dual halves them instead.
    """
    duals = targets.where("target > 0").select("source_no", "target", F.lit(0.0).alias("dual"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(False).alias("done"))
    unit = F.col("source_size") / F.col("docs")
    scales = targets.select("source_no", unit.alias("unit"), (F.col("target") >= LIMIT * F.col("source_size")).alias("full"))
    duals = materialize(duals.join(scales, "source_no").withColumn("done", F.col("full")))
    sizes = sizes.where("size > 0")
    while not duals.where("NOT done").isEmpty():
        tilt = F.exp(F.least(F.col("dual") * F.col("size") / F.col("unit"), F.lit(50.0)))
        taken = F.col("docs") * F.col("size") * F.least(tilt, F.lit(float(LIMIT)))
        slope = F.when(tilt < LIMIT, taken * F.col("size") / F.col("unit")).otherwise(0.0)
        sums = sizes.join(duals.where("NOT done"), "source_no").groupBy("source_no").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        df = duals.join(sums, "source_no", "left")
        over = F.col("taken") > F.col("target")
        df = df.withColumns({"low": F.when(over, F.col("low")).otherwise(F.greatest("low", "dual")), "high": F.when(over, F.least("high", "dual")).otherwise(F.col("high"))})
        newton = F.col("dual") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = newton.isNotNull() & (newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.coalesce("high", F.lit(float("inf"))))
        halved = F.when(F.col("low").isNull(), F.col("high") * 2 - 1).when(F.col("high").isNull(), F.col("low") * 2 + 1).otherwise((F.col("low") + F.col("high")) / 2)
        met = F.abs(F.col("taken") / F.col("target") - 1) <= TOLERANCE
        stuck = F.coalesce(F.col("high") - F.col("low") <= 1e-12 * F.abs(F.col("high")), F.lit(False))
        df = df.withColumns({"dual": F.when(F.col("done") | met, F.col("dual")).when(inside, newton).otherwise(halved), "done": F.col("done") | met | stuck})
        duals = materialize(df.select(duals.columns))
    return duals.select("source_no", "dual", "unit", "full")


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round rates to copies, the largest documents first; each document makes up for the error so far."""
    group, owed = None, 0.0
    for batch in batches:
        copies = []
        for key, size, rate in zip(zip(*(batch.column(c).to_pylist() for c in ("source_no", "shard")), strict=True), batch.column("size").to_pylist(), batch.column("rate").to_pylist(), strict=True):
            if key != group:
                group, owed = key, 0.0
            owed += rate * size
            n = min(LIMIT, max(0, round(owed / size))) if size else round(rate)
            owed -= n * size
            copies.append(n)
        yield batch.append_column("copies", pa.array(copies, pa.int32()))


def mix(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` (with ``doc_id``, ``text`` and ``source``), with how often the mix takes each.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``. Documents
    without words count for nothing and are taken once. Columns of ``docs`` by
    these names are replaced.
    """
    added = ["size", "source_size", "target", "copies", "source_no", "shard", "rate"]
    docs = docs.drop(*added).withColumn("size", count_words(F.col("text")))
    counts = materialize(docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    sources = counts.groupBy("source").agg(F.sum("docs").alias("docs"), F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = materialize(source_targets(sources))
    numbered = counts.withColumnRenamed("source", "name").join(targets.select("source", "source_no"), F.col("name").eqNullSafe(F.col("source"))).select("source_no", "size", counts["docs"])
    plan = targets.join(solve_duals(materialize(numbered), targets), "source_no", "left").withColumnRenamed("source", "name").withColumnRenamed("docs", "n")
    df = docs.join(plan, F.col("source").eqNullSafe(F.col("name")))
    tilt = F.exp(F.least(F.col("dual") * F.col("size") / F.col("unit"), F.lit(50.0)))
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("target") == 0, 0.0).when(F.col("full"), float(LIMIT)).otherwise(F.least(tilt, F.lit(float(LIMIT))))
    shard = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / SHARD_ROWS))
    df = df.select(*docs.columns, "source_size", "target", "source_no", shard.alias("shard"), rate.alias("rate"))
    df = df.repartition("source_no", "shard").sortWithinPartitions("source_no", "shard", F.desc("size"), "doc_id")
    return df.mapInArrow(_copies, df.withColumn("copies", F.lit(None).cast("int")).schema).drop("source_no", "shard", "rate")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
