"""Table readers: declared schemas, absent tables, evolution by column name."""

import time

from gpumeter.schemas import FACT_SCHEMA
from gpumeter.sources import tables


def test_absent_fact_table_is_empty_with_the_fact_schema(spark, scratch):
    df = tables.fact_table(spark, scratch)
    assert df.count() == 0
    assert df.schema == FACT_SCHEMA


def test_fact_history_binds_columns_by_name(spark, scratch):
    # Old files store their columns in another order and lack the ratio column.
    old = spark.createDataFrame(
        [("7", 50.0, "1", "0", 1.0, 24.0, 60.0, "medium", 1 / 24, None)],
        "job_id string, gpu_utilization_percent double, node_id string, gpu_id string, memory_used_gb double, "
        "memory_total_gb double, duration_seconds double, usage_category string, memory_efficiency double, "
        "timestamp timestamp_ntz",
    )
    old.write.parquet(f"{scratch}/usage_fact_v1.parquet")
    history = tables.fact_history(spark, scratch)
    (row,) = history.collect()
    assert row.job_id == "7" and row.gpu_utilization_percent == 50.0 and row.gpu_efficiency_ratio is None
    assert history.schema == FACT_SCHEMA


def test_text_where_a_number_belongs_is_null(spark):
    # Made-up file with words in number columns.
    content = "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id,power_w\n1,abc,0,NaN,1f,n/a,NaN\n2,7.0,1,5.5,13046.0,8,-1.5e2\n3,7,1.5,Infinity,x,-,.5\n"
    files = spark.createDataFrame([("a.csv", content)], "file_name string, content string")
    got = [tuple(r)[2:] for r in tables.delivered_lines(files, ("power_w",)).orderBy("timestamp").collect()]
    assert got == [(None, "0", None, None, None, None), ("7", "1", 5.5, 13046, "8", -150.0), ("7", None, None, None, None, 0.5)]


def test_long_file_is_split_once(spark):
    # Made-up file; with its whole text read again for every line it would take minutes.
    content = "node_id,timestamp,usage_percent\n" + "".join(f"{i},1793404800000,50.0\n" for i in range(30_000))
    files = spark.createDataFrame([("a.csv", content)], "file_name string, content string")
    start = time.monotonic()
    rows = tables.delivered_lines(files).collect()
    assert [r.node_id for r in rows] == [str(i) for i in range(30_000)] and time.monotonic() - start < 60
