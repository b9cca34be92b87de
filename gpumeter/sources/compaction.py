"""Merging the many small files that hourly ingests leave in a stored table.

An ingest adds its rows as a batch, divided by date. Compaction writes the rows
of one date's batches again as a new batch with few files, and then records, in
one file that appears as a whole, which batches it replaces on which dates.
``live_rows`` reads by that record: until it is there the merged batch doesn't
count, and from then on the replaced ones don't. A run that breaks off at any
point therefore neither loses nor repeats a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.session import materialize
from gpumeter.sources.store import BATCH, TableStore

DATE = "event_date"
MERGED = "merged-"
FILE_BYTES = 128 << 20
RECORD_SCHEMA = T.StructType([T.StructField(DATE, T.DateType()), T.StructField("replaced", T.StringType()), T.StructField("merged", T.StringType())])


def _record(store: TableStore, name: str) -> DataFrame:
    return store.read(f"{name}_compactions", RECORD_SCHEMA)


def live_rows(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """All rows of a compacted table, each once, with ``event_date``, ``batch_id`` and the file they come from."""
    full = T.StructType([*schema.fields, T.StructField(DATE, T.DateType()), T.StructField(BATCH, T.StringType())])
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    rows = store.spark.read.schema(full).parquet(store.path(name)).select("*", file.alias("file"))
    record = _record(store, name)
    done = record.select(F.col("merged").alias(BATCH)).distinct()
    ingested = rows.where(~F.col(BATCH).startswith(MERGED))
    merged = rows.where(F.col(BATCH).startswith(MERGED)).join(done, BATCH, "left_semi").select(ingested.columns)
    gone = record.select("replaced", F.col(DATE).alias("_date"))
    return ingested.unionByName(merged).join(gone, (F.col(BATCH) == F.col("replaced")) & F.col(DATE).eqNullSafe(F.col("_date")), "left_anti")


def date_files(live: DataFrame) -> DataFrame:
    """Rows, files and bytes of each date, as readers see them."""
    files = live.groupBy(DATE, "file").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(DATE).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file.size").alias("bytes"))


def compact(store: TableStore, name: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each date into at most one per started ``file_bytes``; returns what was replaced.

    Dates that have no more files than that are left as they are, so that a second
    run writes nothing. One compaction may run at a time, beside any ingests: what
    they add meanwhile is not among the batches read here, and stays.
    """
    live = live_rows(store, name, schema)
    wanted = F.ceil(F.col("bytes") / F.lit(file_bytes)).cast("int").alias("wanted")
    dates = materialize(date_files(live).select(F.col(DATE).alias("_date"), "files", wanted).where("files > wanted"))
    merged = MERGED + uuid.uuid4().hex[:12]
    if dates.isEmpty():
        return _record(store, name).where(F.col("merged") == merged)
    # The batches are fixed before their rows are read, so the record names exactly what was merged.
    batches = materialize(live.select(DATE, BATCH).distinct().join(dates, F.col(DATE).eqNullSafe(F.col("_date"))).select(DATE, BATCH, "wanted"))
    chosen = batches.select(F.col(DATE).alias("_date"), F.col(BATCH).alias("_batch"), "wanted")
    rows = live.join(chosen, (F.col(BATCH) == F.col("_batch")) & F.col(DATE).eqNullSafe(F.col("_date")))
    columns = [f.name for f in schema.fields]
    part = F.pmod(F.xxhash64(*columns), F.col("wanted"))
    store.write_batch(name, rows.withColumn("_part", part).repartition(DATE, "_part").select(*columns, DATE), merged, (DATE,))
    record = batches.select(DATE, F.col(BATCH).alias("replaced"), F.lit(merged).alias("merged"))
    store.write_batch(f"{name}_compactions", record.coalesce(1), merged)
    return _record(store, name).where(F.col("merged") == merged)
