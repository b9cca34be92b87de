"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpumeter.llm.frames import count_stored, few, store


def _each(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Edges ``a``, ``b`` between the nodes in each of those pairs of columns."""
    edges = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends]
    return rows.select(F.explode(F.array(*edges)).alias("edge")).select("edge.*")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every node of edges ``a``, ``b`` (longs).

    Each round every node points to the smallest node among its neighbours, and
    its neighbours are handed to that node, so that distances to the root shrink
    by half or more. Minima are pre-aggregated: a node with millions of
    neighbours is never gathered in one task.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        nodes = 2 * count_stored(edges)
        both = _each(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Larger neighbours, and the node itself if it has a smaller one, move to the smallest neighbour.
        star = both.join(few(least, nodes), "a").select(F.greatest("a", "b").alias("a"), F.col("least").alias("b"))
        # Then each node keeps its smallest parent, and its other parents move there too.
        lowest = star.groupBy("a").agg(F.min("b").alias("least"))
        after = store(_each(star.join(few(lowest, nodes), "a"), ("a", "least"), ("b", "least")).where("a <> b").distinct())
        # Done once every node has one parent and no parent has a parent.
        ends = after.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("child")), F.struct(F.col("b").alias("node"), F.lit(0).alias("child")))).alias("end"))
        if ends.groupBy("end.node").agg(F.sum("end.child").alias("parents"), F.min("end.child").alias("low")).where("parents > 1 OR parents > low").isEmpty():
            return _each(after, ("a", "b"), ("b", "b")).distinct().toDF("node", "root")
        edges = after
