"""Explicit schemas of the landing files and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One line of a landing CSV file. Ids are kept as text, as read.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("gpu_id", T.StringType()),
        T.StructField("usage_percent", T.DoubleType()),
        T.StructField("memory_mb", T.LongType()),
        T.StructField("job_id", T.StringType()),
    ]
)

# The same line with the base name of the file it came from.
LANDING_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + RAW_SCHEMA.fields)

# The landing table as stored in Parquet: ids as integers.
LANDING_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("gpu_id", T.LongType()),
        T.StructField("usage_percent", T.DoubleType()),
        T.StructField("memory_mb", T.LongType()),
        T.StructField("job_id", T.LongType()),
    ]
)

FACT_COLUMNS = [
    "timestamp",
    "node_id",
    "gpu_id",
    "job_id",
    "gpu_utilization_percent",
    "memory_used_gb",
    "memory_total_gb",
    "duration_seconds",
    "usage_category",
    "memory_efficiency",
    "gpu_efficiency_ratio",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("gpu_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("gpu_utilization_percent", T.DoubleType()),
        T.StructField("memory_used_gb", T.DoubleType()),
        T.StructField("memory_total_gb", T.DoubleType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("usage_category", T.StringType()),
        T.StructField("memory_efficiency", T.DoubleType()),
        T.StructField("gpu_efficiency_ratio", T.DoubleType()),
    ]
)

# Fact files written before gpu_efficiency_ratio existed.
FACT_V1_SCHEMA = T.StructType([f for f in FACT_SCHEMA.fields if f.name != "gpu_efficiency_ratio"])

ENRICHED_EXTRA_SCHEMA = T.StructType(
    [
        T.StructField("job_type", T.StringType()),
        T.StructField("is_work_hours", T.BooleanType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("memory_per_utilization", T.DoubleType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("records_ingested", T.LongType()),
    ]
)

NODE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("node_name", T.StringType()),
        T.StructField("cluster", T.StringType()),
    ]
)

JOB_DIM_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("submission_time", T.TimestampNTZType()),
    ]
)

JOB_SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("workload", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("records_appended", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

BILLING_COLUMNS = [
    "job_id",
    "duration_seconds",
    "gpu_utilization_percent",
    "memory_used_gb",
    "gpu_id",
    "gpu_hours",
    "effective_gpu_hours",
    "gpu_cost",
    "memory_overage_gb",
    "memory_overage_cost",
    "subtotal",
    "cluster_overhead",
    "total_cost",
    "user_id",
]

# Landing files as delivered: the whole text of each.
LANDING_FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())])

NODE_INVENTORY_SCHEMA =T.StructType(
    [T.StructField("node_id", T.LongType()), T.StructField("node_name", T.StringType()), T.StructField("cluster", T.StringType())]
)
