"""Reading the metering tables from a folder of Parquet tables.

A tables folder holds one Parquet table per name (``<dir>/<name>.parquet``):
the landing lines ``gpu_telemetry``, the fact files ``usage_fact`` and
``usage_fact_v1``, the ``ingest_ledger``, the dimensions ``node_dim`` and
``job_dim``, and the scheduler export ``job_submissions``. Every read declares
its schema, so columns bind by name and nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.operators.facts import evolve_schema
from gpumeter.schemas import (
    FACT_SCHEMA,
    FACT_V1_SCHEMA,
    JOB_DIM_SCHEMA,
    JOB_SUBMISSIONS_SCHEMA,
    LANDING_TABLE_SCHEMA,
    LEDGER_SCHEMA,
    NODE_DIM_SCHEMA,
    NODE_INVENTORY_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gpu_telemetry": LANDING_TABLE_SCHEMA,
    "usage_fact": FACT_SCHEMA,
    "usage_fact_v1": FACT_V1_SCHEMA,
    "ingest_ledger": LEDGER_SCHEMA,
    "node_dim": NODE_DIM_SCHEMA,
    "job_dim": JOB_DIM_SCHEMA,
    "job_submissions": JOB_SUBMISSIONS_SCHEMA,
    "node_inventory": NODE_INVENTORY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, *, missing_ok: bool = True) -> DataFrame:
    """Read Parquet with a declared schema; an absent path gives an empty frame of that schema."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str, *, missing_ok: bool = True) -> DataFrame:
    """One named table of a tables folder, with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], missing_ok=missing_ok)


def landing_lines(df: DataFrame) -> DataFrame:
    """Landing lines in the uniform raw form: ids as decimal strings, values as typed."""
    return df.select(
        F.col("file_name").cast("string"),
        F.col("timestamp").cast("string"),
        F.col("node_id").cast("string"),
        F.col("gpu_id").cast("string"),
        F.col("usage_percent").cast("double"),
        F.col("memory_mb").cast("long"),
        F.col("job_id").cast("string"),
    )


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Landing lines stored as a Parquet table with a ``file_name`` column."""
    return landing_lines(read_parquet(spark, path, LANDING_TABLE_SCHEMA, missing_ok=False))


def delivered_lines(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Landing lines of whole CSV files (``file_name``, ``content``), each read by its own header.

    Columns may stand in any order, and columns without a place in the raw schema
    are ignored, except for the measurements named in ``extra``; a column that a
    file lacks is null. Empty fields are null, and so is text where a number
    belongs; whole numbers may be written as decimals (``13046.0``). Fields are plain
    values, quoted or not, without commas inside. Blank lines are no lines.
    """
    names = ["timestamp", "node_id", "gpu_id", "usage_percent", "memory_mb", "job_id", *extra]
    # Fields are put in this order while a file is still one row: its header is then read once, not for each line.
    rows = F.split(F.regexp_replace("content", "[\\r\"\ufeff]", ""), "\n")
    whole_files = files.select("file_name", rows.alias("rows"))
    header = F.transform(F.split(F.element_at("rows", 1), ","), lambda name: F.trim(name))
    places = F.transform(F.array(*map(F.lit, names)), lambda name: F.array_position(F.col("header"), name).cast("int"))
    filled = F.filter(F.slice("rows", 2, F.size("rows")), lambda line: F.trim(line) != "")
    whole_files = whole_files.select("file_name", header.alias("header"), F.transform(filled, lambda line: F.split(line, ",")).alias("lines"))
    whole_files = whole_files.select("file_name", places.alias("places"), "lines")
    ordered = F.transform("lines", lambda fields: F.transform("places", lambda place: F.when(place > 0, F.try_element_at(fields, place))))
    lines = whole_files.select("file_name", F.explode(ordered).alias("fields"))

    def field(name: str) -> Column:
        text = F.col("fields")[names.index(name)]
        return F.when(F.trim(text) != "", text)

    def whole(name: str) -> Column:
        digits = F.regexp_extract(F.trim(field(name)), r"^(-?[0-9]+)(\.0*)?$", 1)
        return F.when(digits != "", digits)

    def number(name: str) -> Column:
        # Casts would also take words such as 'NaN' and 'Infinity', and suffixes as in '1f'.
        text = F.trim(field(name))
        return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))

    return lines.select(
        F.col("file_name").cast("string"),
        field("timestamp").alias("timestamp"),
        whole("node_id").alias("node_id"),
        whole("gpu_id").alias("gpu_id"),
        number("usage_percent").alias("usage_percent"),
        number("memory_mb").try_cast("long").alias("memory_mb"),
        whole("job_id").alias("job_id"),
        *[number(name).alias(name) for name in extra],
    )


def read_landing_csv(spark: SparkSession, landing_dir: str | list[str]) -> DataFrame:
    """Lines of all ``*.csv`` files of one landing folder (not recursive), or of the listed files.

    A file holds one node's samples of an hour, so whole files are read and each
    is parsed by its own header.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").text(landing_dir, wholetext=True)
    return delivered_lines(files.select(file_base_name().alias("file_name"), F.col("value").alias("content")))


def _decoded(name: Column) -> Column:
    # Paths come percent-encoded (a space reads %20); protect a literal '+' so it stays a '+'.
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def file_base_name() -> Column:
    """The base name of the file a row was read from, as written on disk."""
    return _decoded(F.col("_metadata.file_name"))


def list_landing_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Base names of the ``*.csv`` files in a landing folder, header-only files included.

    The binary file source lists files without reading their content when
    only the path is selected.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(landing_dir).select("path")
    return files.select(_decoded(F.regexp_extract("path", r"([^/]+)$", 1)).alias("file_name"))


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``gpu_telemetry`` landing lines of a tables folder."""
    return read_landing_table(spark, table_path(tables_dir, "gpu_telemetry"))


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table with the fact schema; empty if it does not exist."""
    return read_table(spark, tables_dir, "usage_fact")


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old (``usage_fact_v1``) and current (``usage_fact``) fact files as one table, by column name."""
    return evolve_schema(read_table(spark, tables_dir, "usage_fact_v1"), read_table(spark, tables_dir, "usage_fact"))
