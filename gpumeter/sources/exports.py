"""Result exports: CSV files for people, run-tagged snapshot tables for history."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run_id"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as one CSV file with one header line, replacing whatever the location held.

    The result is computed in parallel, and one task writes its rows as they come;
    larger results belong in snapshots. An empty result leaves the header line only.
    """
    df.repartition(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def publish_snapshot(df: DataFrame, path: str, run_id: str) -> None:
    """Store a result under ``run_id`` in its snapshot table, replacing an earlier publish of that run.

    The run's partition folder is overwritten as a whole, so that an empty result
    replaces earlier rows too.
    """
    df.write.mode("overwrite").parquet(f"{path}/{RUN}={quote(run_id, safe='')}")


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, run_id: str | None = None) -> DataFrame:
    """A snapshot table read with the result's schema plus ``run_id``; empty when nothing was published.

    Reading with a declared schema also works when every publish so far was
    empty and the folder holds no data file.
    """
    full = T.StructType([f for f in schema.fields if f.name != RUN] + [T.StructField(RUN, T.StringType())])
    df = spark.read.schema(full).parquet(path)
    return df if run_id is None else df.where(F.col(RUN) == F.lit(run_id))
