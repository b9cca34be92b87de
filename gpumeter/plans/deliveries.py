"""Ingest of landing files exactly as delivered, with failing lines set apart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpumeter.operators.facts import build_fact, validation_rules
from gpumeter.plans.ingest import FACT_WITH_FILE, ledger_rows, unprocessed_files, utc_now
from gpumeter.schemas import LANDING_FILES_SCHEMA, LEDGER_SCHEMA
from gpumeter.session import materialize
from gpumeter.sources import tables
from gpumeter.sources.store import BATCH, TableStore, new_location

#: Measurements that only some files have.
EXTRA = ("temperature_c", "power_w")

DELIVERED_SCHEMA = T.StructType(FACT_WITH_FILE.fields + [T.StructField(c, T.DoubleType()) for c in EXTRA])
QUARANTINE_SCHEMA = T.StructType(DELIVERED_SCHEMA.fields + [T.StructField("failed_rules", T.ArrayType(T.StringType()))])


def ingest_delivered_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Store the lines of every new landing file, and return them with the rules they fail.

    Each file is read by its own header. Lines that fail no rule go to
    ``usage_fact``, all others to ``quarantine``; then one ledger row per file
    (0 lines for a file with only a header) closes the run. A run that stopped
    before its ledger rows is repeated under the same batch name, which replaces
    what it left; a rerun without new files stores and returns nothing.
    """
    store = TableStore(spark, store_dir or new_location(spark, "deliveries"))
    files = tables.read_parquet(spark, tables.table_path(tables_dir, "landing_files"), LANDING_FILES_SCHEMA, missing_ok=False)
    own_ledger = store.read("ingest_ledger", LEDGER_SCHEMA, with_batch=True)
    batch = f"delivery-{own_ledger.select(BATCH).distinct().count():08d}"
    ledger = tables.read_table(spark, tables_dir, "ingest_ledger").unionByName(own_ledger.drop(BATCH))
    new = materialize(unprocessed_files(files, ledger))

    # One stored table may hold very many files in a single split; dealt out, they are parsed by all tasks.
    lines = tables.delivered_lines(files.join(new, "file_name", "left_semi").repartition("file_name"), EXTRA)
    # Stored between parsing and checking: each line is parsed once, not for every rule and both tables.
    checked = materialize(build_fact(lines)).withColumn("failed_rules", validation_rules()).select(*QUARANTINE_SCHEMA.fieldNames())
    store.write_batch("usage_fact", checked.where(F.size("failed_rules") == 0).drop("failed_rules"), batch)
    store.write_batch("quarantine", checked.where(F.size("failed_rules") > 0), batch)

    facts = store.read("usage_fact", DELIVERED_SCHEMA, with_batch=True).withColumn("failed_rules", F.array().cast("array<string>"))
    stored = facts.unionByName(store.read("quarantine", QUARANTINE_SCHEMA, with_batch=True)).where(F.col(BATCH) == batch).drop(BATCH)
    store.write_batch("ingest_ledger", ledger_rows(stored, clock or utc_now(), new), batch)
    return stored
