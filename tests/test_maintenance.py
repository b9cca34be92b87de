"""Compaction, the node history and the streams that watch GPUs and jobs, against plain Python versions."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gpumeter.operators import capacity, dimensions, occupancy
from gpumeter.operators.facts import build_fact
from gpumeter.plans import maintenance, streams
from gpumeter.schemas import FACT_SCHEMA, JOB_SUBMISSIONS_SCHEMA, LANDING_TABLE_SCHEMA, NODE_DIM_SCHEMA
from gpumeter.sources import compaction, tables
from gpumeter.sources.store import TableStore

START = dt.datetime(2026, 10, 5, 20)
MINUTE = dt.timedelta(minutes=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _fact(spark, rows):
    full = [(at, node, gpu, job, 50.0, 2.0, 24.0, 60.0, "medium", 2 / 24, 0.5) for at, node, gpu, job in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


@pytest.fixture()
def store(spark, scratch):
    """Made-up samples of three days, some twice and some without a time, stored hour by hour."""
    rng = random.Random(4)
    rows = [(START + rng.randrange(3000) * MINUTE, str(rng.randrange(3)), "0", "7") for _ in range(300)]
    store = TableStore(spark, scratch)
    maintenance.store_by_hour(store, _fact(spark, rows + rows[:20] + [(None, "1", "0", "7")] * 2))
    return store


def _live(store):
    return compaction.live_rows(store, "usage_fact", FACT_SCHEMA)


def test_compaction_keeps_every_row(store):
    before, files = _rows(_live(store).select(*FACT_SCHEMA.names)), compaction.date_files(_live(store)).agg(F.sum("files")).first()[0]
    assert len(before) == 322 and files > 20
    assert compaction.compact(store, "usage_fact", FACT_SCHEMA).count() > 0
    assert _rows(_live(store).select(*FACT_SCHEMA.names)) == before
    assert {r["files"] for r in compaction.date_files(_live(store)).collect()} == {1}
    assert compaction.compact(store, "usage_fact", FACT_SCHEMA).count() == 0


def test_broken_compaction_changes_nothing(spark, store, monkeypatch):
    before = _rows(_live(store).select(*FACT_SCHEMA.names))
    write = TableStore.write_batch

    def broken(self, name, *args):
        if name.endswith("_compactions"):
            raise RuntimeError("stopped before the record was written")
        return write(self, name, *args)

    monkeypatch.setattr(TableStore, "write_batch", broken)
    with pytest.raises(RuntimeError):
        compaction.compact(store, "usage_fact", FACT_SCHEMA)
    monkeypatch.undo()
    assert _rows(_live(store).select(*FACT_SCHEMA.names)) == before
    compaction.compact(store, "usage_fact", FACT_SCHEMA)
    # Rows that arrive for a merged date count too, and are merged by the next run.
    late = _fact(spark, [(START, "9", "0", "7")]).withColumn("event_date", F.to_date("timestamp"))
    store.write_batch("usage_fact", late, "late", ("event_date",))
    after = _rows(_live(store).select(*FACT_SCHEMA.names))
    assert len(after) == len(before) + 1
    assert {r["event_date"] for r in compaction.compact(store, "usage_fact", FACT_SCHEMA).collect()} == {START.date()}
    assert _rows(_live(store).select(*FACT_SCHEMA.names)) == after


def test_compact_store(spark, sf0001):
    found = maintenance.compact_store(spark, sf0001)
    days = tables.fact_history(spark, sf0001).groupBy(F.to_date("timestamp").alias("d")).count()
    assert _rows(found.select("event_date", "rows")) == _rows(days)
    assert found.where("files_after <> 1 OR files_before < files_after").isEmpty()


def test_node_history(spark, scratch):
    store = TableStore(spark, scratch)
    first, second, third = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    loads = [
        (first, [("1", "a", "x"), ("1", "a", "x"), ("2", None, "x"), ("3", "c", "x"), (None, "d", "x")]),
        (second, [("1", "a", "y"), ("2", None, "x"), ("4", "d", None)]),
        (third, [("1", "a", "x"), ("3", None, "x"), ("4", "d", None)]),
    ]
    opened = [maintenance.merge_nodes(store, spark.createDataFrame(rows, NODE_DIM_SCHEMA), at) for at, rows in loads]
    assert opened == [3, 2, 2]
    wanted = [
        ("1", "a", "x", first, second), ("1", "a", "y", second, third), ("1", "a", "x", third, None), ("2", None, "x", first, None),
        ("3", "c", "x", first, third), ("3", None, "x", third, None), ("4", "d", None, second, None),
    ]
    for _ in range(2):
        periods = dimensions.node_periods(store.read(maintenance.HISTORY, maintenance.HISTORY_SCHEMA))
        assert _rows(periods) == sorted(wanted, key=str)
        maintenance.merge_nodes(store, spark.createDataFrame(loads[-1][1], NODE_DIM_SCHEMA), third)


def _silences(rows):
    times, busy = defaultdict(set), set()
    for at, node, gpu, job in rows:
        times[node, gpu].add(at)
        if job:
            busy.add((node, gpu, at))
    latest, found = max(r[0] for r in rows), []
    for key, seen in times.items():
        seen = sorted(seen)
        for at, after in zip(seen, [*seen[1:], None]):
            if (after or latest) - at > 60 * MINUTE:
                found.append((*key, at, after, (*key, at) in busy))
    return sorted(found, key=str)


def test_silent_gpus_and_sessions_while_files_arrive(spark, scratch):
    """Made-up samples in random order: files bring late lines, repeats and gaps of exactly an hour."""
    rng = random.Random(6)
    rows = [(START + rng.randrange(0, 3000, 20) * MINUTE, rng.randrange(2), rng.randrange(2), rng.choice([0, 5])) for _ in range(160)]
    rows += rows[:30]
    landing = os.path.join(scratch, "gpu_telemetry.parquet")
    for part in (rows[:70], rows[70:130], rows[130:], []):
        if part:
            lines = [("f.csv", f"{at:%Y-%m-%d %H:%M:%S}", node, gpu, 50.0, 100, job) for at, node, gpu, job in part]
            lines.append(("f.csv", "no time", 1, 1, 50.0, 100, 5))
            spark.createDataFrame(lines, LANDING_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        alerts = streams.silent_gpu_alert_stream(spark, scratch, os.path.join(scratch, "alerts"))
        runs = streams.gpu_session_stream(spark, scratch, os.path.join(scratch, "runs"), minutes=25)
        stored = [(r[0], int(r[1]), int(r[2]), int(r[3])) for r in build_fact(tables.landing(spark, scratch)).where("timestamp IS NOT NULL").select("timestamp", "node_id", "gpu_id", "job_id").collect()]
        assert _rows(alerts) == _silences(stored)
        log = occupancy.gpu_occupancy_log(build_fact(tables.landing(spark, scratch)), 25)
        assert _rows(runs) == _rows(log.drop("samples"))
    assert len(stored) == len(rows)


def test_unstarted_jobs(spark):
    hour = 60 * MINUTE
    jobs = [(1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e")]
    asked = [(j, user, "Training", START + (12 * hour if j == 5 else 0 * hour)) for j, user in jobs] + [(6, "f", "Training", None)]
    spans = [("1", START + 4 * hour, START + 5 * hour), ("2", START + 5 * hour, START + 12 * hour), ("4", START - hour, START), ("2", START + 6 * hour, START + 7 * hour)]
    found = capacity.unstarted_jobs(spark.createDataFrame(asked, JOB_SUBMISSIONS_SCHEMA), spark.createDataFrame(spans, streams.JOB_SPAN_SCHEMA))
    assert _rows(found) == [(2, None, START, START + 4 * hour), (3, "c", START, START + 4 * hour)]
    assert capacity.unstarted_jobs(spark.createDataFrame(asked, JOB_SUBMISSIONS_SCHEMA), spark.createDataFrame([], streams.JOB_SPAN_SCHEMA)).isEmpty()


def test_unstarted_job_stream_equals_batch(spark, sf0001, scratch):
    history, asked = tables.fact_history(spark, sf0001), tables.read_table(spark, sf0001, "job_submissions")
    times = history.where("timestamp IS NOT NULL").select("job_id", F.col("timestamp").alias("first"), F.col("timestamp").alias("last"))
    wanted = _rows(capacity.unstarted_jobs(asked, times))
    for _ in range(2):
        assert _rows(streams.unstarted_job_stream(spark, sf0001, os.path.join(scratch, "work"))) == wanted
