"""Telemetry jobs against their reference SQL, plus literal cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridfleet.operators import fleet as fl
from gridfleet.operators import telemetry as tm
from gridfleet.plans import telemetry as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.period_peaks, jobs.PERIOD_PEAKS_SQL),
    (jobs.window_utilisation, jobs.WINDOW_UTILISATION_SQL),
    (jobs.metric_average, jobs.METRIC_AVERAGE_SQL),
    (jobs.classify_load, jobs.CLASSIFY_LOAD_SQL),
    (jobs.metric_percentile, jobs.METRIC_PERCENTILE_SQL),
    (jobs.metric_median, jobs.METRIC_MEDIAN_SQL),
    (jobs.scan_metrics, jobs.SCAN_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sf001, sql) > 0


def test_fleet_scaling_advice(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches(jobs.fleet_scaling_advice(spark, root), root, jobs.FLEET_SCALING_ADVICE_SQL)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "fleet_id BIGINT, instance_id BIGINT, ts TIMESTAMP, cpu DOUBLE")


def test_lower_median_and_mean(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
    # Peaks 10, 20, 70, 80, 90 in five one-minute periods before 00:06.
    rows = [(1, 1, base + dt.timedelta(minutes=i + 1, seconds=5), v)
            for i, v in enumerate([10.0, 20.0, 70.0, 80.0, 90.0])]
    rows.append((1, 1, base + dt.timedelta(minutes=1, seconds=6), None))
    peaks = tm.period_peaks(_samples(spark, rows))
    util = {r["eval_ts"].replace(tzinfo=None): r for r in tm.window_utilisation(peaks).collect()}
    six = dt.datetime(2026, 3, 2, 0, 6)
    assert util[six]["n_peaks"] == 5 and util[six]["utilisation"] == 70.0
    avg = {r["eval_ts"].replace(tzinfo=None): r["value"] for r in tm.metric_average(peaks).collect()}
    assert avg[six] == 54.0


def test_peaks_are_sent_once_and_windows_span_midnight(spark):
    base = dt.datetime(2026, 3, 2, 23, 50, tzinfo=dt.timezone.utc)
    rows = [(1, 1, base + dt.timedelta(minutes=i), float(i)) for i in range(20)] + [(None, 1, base, 1.0)]
    util = tm.window_utilisation(tm.period_peaks(_samples(spark, rows)))
    got = {int((r["eval_ts"].replace(tzinfo=dt.timezone.utc) - base).total_seconds()) // 60: (r["n_peaks"], r["utilisation"])
           for r in util.collect()}
    assert got == {t: (6, t - 4.0) for t in range(6, 21, 2)}
    # Only after the last exchange is each peak copied into the windows it counts in.
    above = util._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert "Exchange" not in above


def test_four_peaks_are_too_few(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(1, 1, base + dt.timedelta(minutes=i + 2), 50.0) for i in range(4)]
    assert tm.window_utilisation(tm.period_peaks(_samples(spark, rows))).count() == 0


def test_classify_thresholds(spark):
    util = spark.createDataFrame(
        [(1, i, dt.datetime(2026, 3, 2), float(v)) for i, v in enumerate([40, 50, 60])],
        "fleet_id BIGINT, instance_id BIGINT, eval_ts TIMESTAMP, utilisation DOUBLE",
    )
    got = [r["state"] for r in tm.classify_load(util).orderBy("instance_id").collect()]
    assert got == ["underloaded", "normal", "overloaded"]


@pytest.mark.parametrize(
    "over,under,size,action",
    [(2, 1, 3, "out"), (2, 1, 5, "hold"), (1, 1, 2, "hold"), (0, 1, 1, "hold"), (0, 2, 2, "in")],
)
def test_vote_limits(spark, over, under, size, action):
    states = ["overloaded"] * over + ["underloaded"] * under + ["normal"] * (size - over - under)
    df = spark.createDataFrame(
        [(1, i, dt.datetime(2026, 3, 2), 50.0, s) for i, s in enumerate(states)],
        "fleet_id BIGINT, instance_id BIGINT, eval_ts TIMESTAMP, utilisation DOUBLE, state STRING",
    )
    assert tm.scaling_advice(df).first()["action"] == action


def test_nearest_rank_matches_formula(spark):
    df = spark.range(100).select((F.col("id") + 1).cast("double").alias("x"))
    got = df.agg(tm.nearest_rank("x", 0.07).alias("v")).first()["v"]
    assert got == 8.0


def test_scale_in_candidate_matches_a_plain_loop(spark, sf001):
    states = jobs.classify_load(spark, sf001).where("state = 'underloaded'").collect()
    votes = {(r.fleet_id, r.eval_ts) for r in jobs.fleet_scaling_advice(spark, sf001, write=False).where("action = 'in'").collect()}
    running = fl.running_workers(spark.read.parquet(f"{sf001}/workers.parquet"))
    workers = {(r.fleet_id, r.instance_id): r.slots for r in running.collect()}
    sent = {}
    for a in spark.read.parquet(f"{sf001}/assignments.parquet").collect():
        sent.setdefault((a.fleet_id, a.instance_id), []).append(a)

    def order(s):
        key = s.fleet_id, s.instance_id
        busy = [a.cost for a in sent.get(key, ()) if a.start_ts <= s.eval_ts and (a.end_ts is None or a.end_ts > s.eval_ts)]
        free, cost = (workers[key] - len(busy), sum(busy)) if key in workers else (0, 0)
        return s.utilisation, -free, cost, s.instance_id

    want = {}
    for s in states:
        at = s.fleet_id, s.eval_ts
        if at in votes:
            want[at] = min(want.get(at, order(s)), order(s))
    got = {(r.fleet_id, r.eval_ts): (r.instance_id, r.utilisation) for r in jobs.scale_in_candidate(spark, sf001).collect()}
    assert want and got == {k: (v[3], v[0]) for k, v in want.items()}


def test_approximate_percentiles_are_near_their_rank(spark, sf001):
    values = {}
    for r in spark.read.parquet(f"{sf001}/cpu_samples.parquet").where("cpu is not null").collect():
        values.setdefault((r.fleet_id, r.ts.date()), []).append(r.cpu)
    got = jobs.fleet_cpu_percentiles_approx(spark, sf001).collect()
    assert {(r.fleet_id, r.day) for r in got} == set(values)
    for r in got:
        v = sorted(values[r.fleet_id, r.day])
        assert r.n == len(v)
        for p, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = (v[min(len(v) - 1, max(0, int((p + d) * len(v))))] for d in (-0.01, 0.01))
            assert low <= value <= high
