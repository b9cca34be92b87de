"""A folder of Parquet tables written by the jobs, with idempotent batch writes.

Spark writes Parquet without a transaction log, so exactly-once appends are
built from two things every file system offers: a write either replaces a
whole partition directory or does not, and a job that records what it is about
to do before doing it can finish the same work after a crash. Each append is
written into its own ``batch_id=<id>`` partition with dynamic partition
overwrite; writing the same batch again replaces it instead of adding copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.session import shared_root
from gpumeter.sources.tables import read_parquet

BATCH = "batch_id"


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job's tables."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named Parquet tables under one root folder.

    The layout matches a tables folder, so every job in ``gpumeter.plans`` can
    read a store directly (for example, rollups over the facts an ingest stored).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Tables are stored as ``<root>/<name>.parquet``, so a store folder is also a tables folder."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType, *, with_batch: bool = False) -> DataFrame:
        """The table's rows with the declared columns (and ``batch_id`` if asked); empty if absent."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.StringType())])
        df = read_parquet(self.spark, self.path(name), full)
        cols = [f.name for f in schema.fields] + ([BATCH] if with_batch else [])
        return df.select(*cols)

    def write_batch(self, name: str, df: DataFrame, batch_id: str, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as batch ``batch_id`` of the table, replacing an earlier write of the same batch.

        Returns the number of rows written, counted while writing.
        """
        obs = Observation(f"{name}_{batch_id}_{uuid.uuid4().hex[:6]}")
        counted = df.withColumn(BATCH, F.lit(batch_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *partition_by)
            .parquet(self.path(name))
        )
        return int(obs.get["rows"])

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to an unpartitioned table, creating it on first use; returns rows written."""
        obs = Observation(f"{name}_append_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path(name))
        return int(obs.get["rows"])

    def overwrite(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Replace the whole table; partitions that ``df`` lacks are gone afterwards."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
