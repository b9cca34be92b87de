"""GPU cluster metering and billing on Spark.

The package turns per-minute GPU telemetry into a fact table, rolls usage up by
time, node, device and job, prices every job, and serves the dashboard's KPIs,
distributions and rankings as ordinary DataFrames.

Layout:

* ``functions``  -- column expressions: timestamp parsing, classification, exact rounding.
* ``sources``    -- readers and writers for landing files and stored tables.
* ``operators``  -- DataFrame -> DataFrame building blocks (facts, rollups, billing, reports).
* ``plans``      -- named end-to-end jobs over a folder of tables, ``f(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the ingest and the running rollups.
* ``session``    -- recommended session settings and the shared checkpoint folder.

``python -m gpumeter <job> <tables_dir> <output>`` runs any job from the command line.
"""

from gpumeter.config import MeterConfig, DEFAULT_CONFIG

__all__ = ["MeterConfig", "DEFAULT_CONFIG"]
