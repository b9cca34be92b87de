"""Session settings the jobs are designed for, and the shared folder they write to.

The jobs never depend on the settings for correctness (every time expression
is independent of the session time zone, and joins are left to the optimizer),
but at cluster scale they are the settings the plans assume. Tables the jobs
write and checkpoints they take live under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED = {
    # Re-plan at runtime from measured sizes: coalesce small shuffle partitions,
    # switch joins to broadcast when a side turns out small, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Read splits of about 128 MB of Parquet per task.
    "spark.sql.files.maxPartitionBytes": "128m",
    # Dynamic partition overwrite is set per write; keep the default static mode globally.
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Dates and hours are reported in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "gpumeter", shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle stays around 128 MB (adaptive execution then coalesces small ones).
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no checkpoint folder set, a fresh temporary folder
    is created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = sc.getConf().get("spark.checkpoint.dir")
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="gpumeter-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the job's tables")
        root = sc.getCheckpointDir()
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Cuts the lineage (later plans read the stored copy instead of recomputing
    it) and survives lost executors, unlike a local checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
