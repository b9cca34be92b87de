"""Capacity reports and cluster chargeback on small made-up samples."""

import datetime as dt

import pytest

from gpumeter.operators import billing, capacity, rollups
from gpumeter.schemas import FACT_SCHEMA

DAY = dt.datetime(2026, 10, 5)


def _fact(spark, rows):
    full = [(at, node, gpu, job, 50.0, 2.0, 24.0, 60.0, "medium", 2 / 24, 0.5) for at, node, gpu, job in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_peak_demand_counts_each_gpu_once(spark):
    minute = dt.timedelta(minutes=1)
    rows = [(DAY, "1", "0", "7"), (DAY, "1", "0", "8"), (DAY, "1", "0", "7"), (DAY, "2", "0", "7"), (DAY + 59 * minute, "1", "1", "7")]
    rows += [(DAY + 59 * minute, "2", "0", "7"), (DAY, "3", "0", "0"), (None, "3", "0", "7"), (DAY + 24 * 60 * minute, "1", "0", "7")]
    got = [tuple(r) for r in capacity.peak_gpu_demand(_fact(spark, rows)).orderBy("day").collect()]
    assert got == [
        (DAY.date(), 2, DAY, 3, pytest.approx(4 / 1440)),
        (DAY.date() + dt.timedelta(days=1), 1, DAY + dt.timedelta(days=1), 1, pytest.approx(1 / 1440)),
    ]


def test_waits_interpolate_and_count_jobs_that_never_ran(spark):
    fact = _fact(spark, [(DAY, "1", "0", "1"), (DAY, "1", "0", "1"), (DAY, "1", "0", "2"), (None, "1", "0", "3")])
    early = [(1, "training", DAY - dt.timedelta(minutes=10)), (2, "training", DAY + dt.timedelta(minutes=2)), (3, None, DAY), (4, "training", DAY)]
    subs = spark.createDataFrame(early, "job_id long, workload string, submitted_at timestamp_ntz")
    got = {r.workload: tuple(r)[1:] for r in capacity.queue_wait_report(fact, subs).collect()}
    assert got["training"] == (3, 2, 4.0, 4.0, pytest.approx(8.8), 10.0)
    assert got["unknown"] == (1, 0, None, None, None, None)


def test_cluster_costs_add_up_to_the_bills(spark):
    fact = _fact(spark, [(DAY, "1", "0", "1"), (DAY, "2", "0", "1"), (None, "9", "0", "1"), (DAY, "2", "0", "0")] * 500)
    grain = rollups.usage_grain(fact)
    bills = billing.job_billing_from_grain(grain)
    inventory = spark.createDataFrame([(1, "Node-1", "north"), (2, "Node-2", None), (5, "Node-5", "south")], "node_id long, node_name string, cluster string")
    got = {(r.cluster, r.time_period): r for r in billing.cost_by_cluster_month(grain, bills, inventory).collect()}
    end = dt.datetime(2026, 10, 31)
    assert set(got) == {("north", end), ("unknown", end), ("unknown", None)}
    assert sum(r.total_cost for r in got.values()) == pytest.approx(sum(b.total_cost for b in bills.collect()))
    assert got["north", end].gpu_hours == pytest.approx(500 / 60)
