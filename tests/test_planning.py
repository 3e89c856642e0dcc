"""Fleet sizes, idle machines and cached answers equal reference SQL, also on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gridfleet.operators import planning
from gridfleet.plans import fleet, requests
from gridfleet.sources.tables import SCHEMAS
from oracle import assert_matches

JOBS = [(fleet.worker_idle_time, fleet.WORKER_IDLE_TIME_SQL), (fleet.capacity_plan, fleet.CAPACITY_PLAN_SQL),
        (requests.answer_cache_savings, requests.ANSWER_CACHE_SAVINGS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_equals_sql(spark, request, data, job, sql):
    root = request.getfixturevalue(data)
    assert assert_matches(job(spark, root), root, sql) > 0


def _at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def _requests(spark, *rows):
    return spark.createDataFrame([(i, 1, _at(m), "s=BFS&un=0&i=x", None) for i, m in rows], SCHEMAS["requests"])


def _assignments(spark, *rows):
    return spark.createDataFrame([(i, 1, 5, _at(a), None if b is None else _at(b), 1) for i, a, b in rows],
                                 SCHEMAS["assignments"])


def test_long_solve_fills_hours_and_relays_do_not_add(spark):
    """Made-up requests: one runs for over two hours, a second starts when a third ends."""
    workers = spark.createDataFrame([], SCHEMAS["workers"])
    got = planning.capacity_plan(_requests(spark, (1, 30), (1, 30), (2, 40), (3, 50)),
                                 _assignments(spark, (1, 35, 165), (2, 41, 51), (3, 50, 60)), workers)
    rows = sorted((r.hour.minute, r.peak_slots, r.peak_ts, r.workers_needed) for r in got.collect())
    assert [(slots, need) for _, slots, _, need in rows] == [(1, None), (1, None), (2, None)]
    assert got.where("peak_slots = 2").first().peak_ts.minute == 40


def test_overlapping_work_counts_once(spark):
    """Made-up records: two requests overlap across a full hour, one never ended."""
    samples = spark.createDataFrame([(1, 5, _at(0), None), (1, 5, _at(100), 1.0)], SCHEMAS["cpu_samples"])
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("pings", "cost_log")}
    got = planning.worker_idle_time(samples, empty["pings"], _assignments(
        spark, (1, -5, 10), (2, 50, 70), (3, 55, 65), (4, 90, None)), empty["cost_log"]).first()
    assert (got.alive_s, got.busy_s, got.n_solved, got.cost) == (6000, 2400, 0, 0)
    assert got.idle_share == pytest.approx(0.6)
