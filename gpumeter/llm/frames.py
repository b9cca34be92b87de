"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gpumeter.session import materialize

#: White space that separates words: space, and tab to carriage return.
BLANKS = " \t\n\x0b\f\r"

#: Largest number of narrow rows (ids and hashes) that a join sends to every executor.
BROADCAST_ROWS = 500_000

#: Narrow rows that one task reads from a stored table.
TASK_ROWS = 50_000

#: Number of rows of the tables that ``store`` wrote.
_stored_rows: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()

#: Rows of 64 bits in the filter that stands for more keys than that.
FILTER_ROWS = 1 << 19


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def count_words(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    spaced = F.concat(F.lit(" "), F.translate(text, BLANKS, " " * len(BLANKS)))
    return F.coalesce(F.regexp_count(spaced, F.lit(" [^ ]")), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def store(df: DataFrame) -> DataFrame:
    """``materialize`` a table of narrow rows, and read it in as many tasks as its rows need.

    A shuffle leaves small tables in as many parts as large ones, and every later step would
    start a task for each. The rows are counted while they are written, see ``count_stored``.
    """
    seen = Observation()
    stored = materialize(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    rows = seen.get["rows"]
    # One task would do for the smallest, but then Spark also runs what follows in one.
    stored = stored.coalesce(max(2, -(-rows // TASK_ROWS)))
    _stored_rows[stored] = rows
    return stored


def count_stored(df: DataFrame) -> int:
    """Number of rows of ``df``; those that ``store`` returned need not be counted again."""
    rows = _stored_rows.get(df)
    return df.count() if rows is None else rows


def few(df: DataFrame, most: int | None = None) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it has at most ``BROADCAST_ROWS`` of them.

    A larger table is left to a shuffled join. Stored tables are counted; for others, ``most``
    is a number of rows that they can't exceed.
    """
    return F.broadcast(df) if (count_stored(df) if most is None else most) <= BROADCAST_ROWS else df


def likely_with(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be among ``keys``: all that are, and few others.

    Keys are 64-bit hashes. Each sets one of ``64 * FILTER_ROWS`` bits, which fit in a
    broadcast whatever the number of keys, so that wide rows are dropped before a shuffle.
    """
    place, bit = F.expr(f"pmod({key}, {FILTER_ROWS})"), F.expr(f"shiftleft(1L, CAST(shiftrightunsigned({key}, 58) AS INT))")
    bits = keys.groupBy(place.alias("_place")).agg(F.bit_or(bit).alias("_bits"))
    return df.withColumn("_place", place).join(F.broadcast(bits), "_place").where(bit.bitwiseAND(F.col("_bits")) != 0).drop("_place", "_bits")


def with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key``, a 64-bit hash, is among the stored, distinct ``keys``."""
    if count_stored(keys) <= BROADCAST_ROWS:
        return df.join(F.broadcast(keys), key)
    return likely_with(df, keys, key).join(keys, key)


def bounded_sample(df: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows, or all if there are fewer, chosen by the hash of ``key``; reruns choose the same."""
    rows = df.select(key).count()
    share = min(1.0, bound / max(rows, 1))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
