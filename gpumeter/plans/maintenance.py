"""Upkeep of the stored tables: merging small files, and the history of the node dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.operators import dimensions
from gpumeter.schemas import FACT_SCHEMA, NODE_DIM_SCHEMA
from gpumeter.session import materialize
from gpumeter.sources import compaction, tables
from gpumeter.sources.store import BATCH, TableStore, new_location

HISTORY = "node_history"
HISTORY_SCHEMA = T.StructType([*NODE_DIM_SCHEMA.fields, T.StructField("valid_from", T.TimestampNTZType())])

#: Batches of one hour's rows are named by this and the hour.
HOUR = "hour-"

#: When the stored dimension and the later inventory were taken.
DIMENSION_TAKEN, INVENTORY_TAKEN = dt.datetime(2026, 9, 28), dt.datetime(2026, 11, 24)


def merge_nodes(store: TableStore, load: DataFrame, at: dt.datetime) -> int:
    """Merge a load of the node dimension into its stored history; returns how many rows it opened.

    Only opened rows are written. A row closes where the node's next one begins, so
    no stored row changes. Loads are merged in order of time; merging the last one
    again writes the same rows again in their own place.
    """
    opened = dimensions.changed_nodes(store.read(HISTORY, HISTORY_SCHEMA), load, at)
    return store.write_batch(HISTORY, opened, f"{at:%Y%m%dT%H%M%S%f}")


def node_dimension_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Which cluster each node belonged to, and from when to when."""
    store = TableStore(spark, store_dir or new_location(spark, "node-history"))
    merge_nodes(store, tables.read_table(spark, tables_dir, "node_dim"), DIMENSION_TAKEN)
    merge_nodes(store, tables.read_table(spark, tables_dir, "node_inventory"), INVENTORY_TAKEN)
    return dimensions.node_periods(store.read(HISTORY, HISTORY_SCHEMA))


def store_by_hour(store: TableStore, fact: DataFrame) -> None:
    """Store fact rows as hourly ingests do: divided by date, with the rows of each hour in files of their own."""
    hour = F.coalesce(F.date_format("timestamp", "yyyyMMddHH"), F.lit("none"))
    rows = fact.withColumns({BATCH: F.concat(F.lit(HOUR), hour), compaction.DATE: F.to_date("timestamp")})
    store.overwrite("usage_fact", rows, (BATCH, compaction.DATE))


def _remove_own(store: TableStore, replaced: DataFrame) -> None:
    """Remove the folders of replaced batches that this run itself wrote, in a store that no other run knows."""
    hadoop = store.spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(store.path("usage_fact"))
    fs = root.getFileSystem(store.spark._jsc.hadoopConfiguration())
    for row in replaced.where(F.col("replaced").startswith(HOUR)).toLocalIterator():
        date = row["event_date"] or "__HIVE_DEFAULT_PARTITION__"
        fs.delete(hadoop.Path(root, f"{BATCH}={row['replaced']}/{compaction.DATE}={date}"), True)


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact history hour by hour, merge the small files of each date, and count files before and after.

    The store is this run's own, so nobody reads the replaced files and they are
    removed at the end. In a store that others read, ``compaction.compact`` leaves
    them in place and names them, for removal once the longest report has ended.
    """
    store = TableStore(spark, new_location(spark, "compacted"))
    store_by_hour(store, tables.fact_history(spark, tables_dir))
    before = compaction.date_files(compaction.live_rows(store, "usage_fact", FACT_SCHEMA)).select(F.col("event_date").alias("_date"), F.col("files").alias("files_before"))
    before = materialize(before)
    replaced = compaction.compact(store, "usage_fact", FACT_SCHEMA)
    after = materialize(compaction.date_files(compaction.live_rows(store, "usage_fact", FACT_SCHEMA)))
    _remove_own(store, replaced)
    joined = after.join(before, F.col("event_date").eqNullSafe(F.col("_date")))
    return joined.select("event_date", "rows", "files_before", F.col("files").alias("files_after"))
