"""Landing folders read as file streams."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.schemas import LANDING_TABLE_SCHEMA
from gpumeter.sources.tables import delivered_lines, file_base_name, landing_lines


def stream_location(path: str) -> str:
    """A location the file stream source accepts for ``path``.

    The source lists a folder or a glob pattern; a single local Parquet file is
    turned into a glob that matches exactly that file.
    """
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else None
    if local and os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_location(path))


def landing_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines stored as Parquet files with a ``file_name`` column, as a stream."""
    return landing_lines(table_stream(spark, path, LANDING_TABLE_SCHEMA, max_files_per_trigger))


def landing_csv_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of CSV files as a stream, each line with its file's base name."""
    reader = spark.readStream.option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(landing_dir, wholetext=True)
    return delivered_lines(files.select(file_base_name().alias("file_name"), F.col("value").alias("content")))
