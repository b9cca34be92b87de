"""Fleet load, shared nodes, missing samples, subtotals and shifts against plain Python versions."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from gpumeter.operators import billing, occupancy, rollups, shifts
from gpumeter.plans import summaries
from gpumeter.schemas import FACT_SCHEMA
from gpumeter.sources.store import TableStore

DAY = dt.datetime(2026, 10, 5, 22)
MINUTE = dt.timedelta(minutes=1)


def _fact(spark, rows):
    full = [(at, node, gpu, job, use, 2.0, 24.0, 60.0, "medium", 2 / 24, 0.5) for at, node, gpu, job, use in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


@pytest.fixture(scope="module")
def samples():
    """Made-up runs with gaps, shared GPUs, idle spells, repeats and samples without a time."""
    rng = random.Random(8)
    rows = [(None, "1", "0", "7", 50.0)]
    for _ in range(70):
        start = DAY + rng.randrange(400) * MINUTE + rng.choice([0, 30]) * dt.timedelta(seconds=1)
        place = str(rng.randrange(2)), str(rng.randrange(3)), str(rng.choice([0, 7, 8, 9, 10, 11]))
        rows += [(start + k * MINUTE, *place, 50.0) for k in range(rng.randrange(1, 80)) if rng.random() > 0.1]
    return rows + rows[:100]


def _runs(rows):
    times = defaultdict(set)
    for at, node, gpu, job, _ in rows:
        if at and job != "0":
            times[node, gpu, job].add(at)
    runs = []
    for key, found in times.items():
        found = sorted(found)
        cuts = [0, *(i for i in range(1, len(found)) if found[i] - found[i - 1] > 5 * MINUTE), len(found)]
        runs += [(*key, found[a], found[b - 1]) for a, b in itertools.pairwise(cuts)]
    return runs


def test_demand_at_submission(spark, samples):
    runs, rng = _runs(samples), random.Random(2)
    known = [r[0] for r in samples if r[0]]
    jobs = [(j, DAY + rng.randrange(-60, 500) * MINUTE) for j in (7, 8, 9, 10, 11, 12, 13)] + [(20 + i, r[3 + i % 2]) for i, r in enumerate(runs[:12])]
    started = {int(j): min(r[0] for r in samples if r[0] and r[3] == j) for j in {r[3] for r in samples}}
    wanted = {}
    for job, at in jobs:
        busy = len({r[:2] for r in runs if r[3] <= at <= r[4]})
        queued = sum(1 for other, sub in jobs if other != job and sub <= at < started.get(other, at))
        wanted[job] = (at, busy, queued) if min(known) <= at <= max(known) else (at, None, None)
    subs = spark.createDataFrame(jobs, "job_id long, submitted_at timestamp_ntz")
    got = occupancy.gpu_demand_at_submission(_fact(spark, samples), subs).collect()
    assert {r.job_id: tuple(r)[1:] for r in got} == wanted


def test_shared_nodes(spark, samples):
    wanted = set()
    for a, b in itertools.permutations(_runs(samples), 2):
        if a[0] == b[0] and a[2] < b[2] and a[3] <= b[4] and b[3] <= a[4]:
            wanted.add((a[0], a[2], a[1], b[2], b[1], max(a[3], b[3]), min(a[4], b[4]), a[1] == b[1]))
    got = [tuple(r) for r in occupancy.shared_node_report(_fact(spark, samples)).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_sample_completeness(spark, samples):
    seen = defaultdict(set)
    for at, *place, _ in samples:
        if at and place[2] != "0":
            seen[tuple(place)].add(at.replace(second=0))
    wanted = defaultdict(lambda: [0, 0])
    for (node, *_), minutes in seen.items():
        at = min(minutes)
        while at <= max(minutes):
            wanted[node, at.date()][0] += 1
            wanted[node, at.date()][1] += at in minutes
            at += MINUTE
    got = {(r.node_id, r.day): [r.expected_samples, r.received_samples] for r in occupancy.sample_completeness_report(_fact(spark, samples)).collect()}
    assert got == wanted


def test_cube_totals_equal_their_parts(spark, samples):
    late = [(at and at + dt.timedelta(days=40), *rest) for at, *rest in samples[:200]]
    grain = rollups.usage_grain(_fact(spark, samples + late)).cache()
    bills = billing.job_billing_from_grain(grain)
    inventory = spark.createDataFrame([(0, "Node-0", "north"), (1, "Node-1", None)], "node_id long, node_name string, cluster string")
    subs = spark.createDataFrame([(7, "ann"), (8, "ann"), (9, None)], "job_id long, user_id string")
    rows = billing.usage_cube(grain, bills, inventory, subs).collect()
    parts = [r for r in rows if not (r.all_clusters or r.all_users or r.all_months)]
    keys = ("cluster", "user_id", "time_period")
    for r in rows:
        flags = (r.all_clusters, r.all_users, r.all_months)
        own = [p for p in parts if all(flag or p[k] == r[k] for k, flag in zip(keys, flags, strict=True))]
        assert r.total_cost == pytest.approx(sum(p.total_cost for p in own))
        assert r.gpu_hours == pytest.approx(sum(p.gpu_hours for p in own))
        assert max(p.jobs for p in own) <= r.jobs <= sum(p.jobs for p in own)
    assert len({(*(r[k] for k in keys), r.all_clusters, r.all_users, r.all_months) for r in rows}) == len(rows)
    grand = next(r for r in rows if r.all_clusters and r.all_users and r.all_months)
    assert grand.jobs == 6 and grand.total_cost == pytest.approx(sum(b.total_cost for b in bills.collect()))
    assert any(p.time_period is None for p in parts)


def test_active_jobs_from_stored_summaries(spark, scratch):
    rng = random.Random(1)
    days = [DAY + dt.timedelta(days=d) for d in (0, 1, 4, 5)]
    rows = [(rng.choice(days), "1", "0", str(rng.randrange(3000)), 50.0) for _ in range(6000)]
    store = TableStore(spark, scratch)
    for batch in ("a", "b", "b"):
        # The second half arrives later, once more after a restart.
        summaries.add_active_jobs(store, _fact(spark, rows[:3000] if batch == "a" else rows[3000:]), batch)
    got = {(r.first_day, r.last_day): r.active_jobs for r in summaries.active_jobs(store).collect()}
    span = [(DAY + dt.timedelta(days=d)).date() for d in range(6)]
    assert set(got) == {(a, b) for a in span for b in span if a <= b}
    for (a, b), estimate in got.items():
        exact = len({r[3] for r in rows if a <= r[0].date() <= b})
        assert abs(estimate - exact) <= max(1 if exact else 0, 0.05 * exact)


def test_utilization_shifts(spark):
    rng = np.random.default_rng(4)
    series = {
        "shift": np.r_[rng.normal(70, 3, 11), rng.normal(30, 3, 15)],
        "even": np.full(20, 40.0),
        "short": rng.normal(50, 9, 13),
        "noise": rng.normal(50, 5, 30),
    }
    rows = [(DAY + dt.timedelta(days=i), "1", gpu, "7", float(v)) for gpu, values in series.items() for i, v in enumerate(values)]
    got = {r.gpu_id: r for r in shifts.utilization_shift_report(_fact(spark, [*rows, (DAY, "1", "even", "7", None)])).collect()}
    for gpu, values in series.items():
        r = got[gpu]
        assert r.days == len(values)
        if gpu in ("even", "short"):
            assert tuple(r)[3:] == (None,) * 4
            continue
        error = {i: sum(((part - part.mean()) ** 2).sum() for part in (values[:i], values[i:])) for i in range(7, len(values) - 6)}
        best = min(error, key=error.get)
        assert r.shift_day == (DAY + dt.timedelta(days=best)).date()
        whole = ((values - values.mean()) ** 2).sum()
        assert tuple(r)[4:] == pytest.approx((values[:best].mean(), values[best:].mean(), 1 - error[best] / whole))
    assert got["shift"].shift_day == (DAY + dt.timedelta(days=11)).date() and got["shift"].explained_share > 0.9 > got["noise"].explained_share
