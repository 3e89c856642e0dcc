"""Fleet, health and log jobs against their reference SQL, plus literal cases."""

from __future__ import annotations

import datetime as dt

import pytest

from gridfleet.operators import fleet as fl
from gridfleet.operators import health as hl
from gridfleet.operators import queue as qu
from gridfleet.operators import sequences
from gridfleet.operators.fleet_size import replay_fleet_size
from gridfleet.operators.sequences import debounce
from gridfleet.plans import fleet as fjobs
from gridfleet.plans import logs as ljobs
from gridfleet.plans.telemetry import fleet_scaling_advice
from gridfleet.session import cut_lineage
from tests.oracle import assert_matches

CASES = [
    (fjobs.select_workers, fjobs.SELECT_WORKERS_SQL),
    (fjobs.fleet_startup_reconciliation, fjobs.FLEET_STARTUP_RECONCILIATION_SQL),
    (fjobs.worker_load, fjobs.WORKER_LOAD_SQL),
    (fjobs.rank_workers, fjobs.RANK_WORKERS_SQL),
    (fjobs.dispatch_snapshot, fjobs.DISPATCH_SNAPSHOT_SQL),
    (fjobs.load_timeline, fjobs.LOAD_TIMELINE_SQL),
    (fjobs.unreachable_workers, fjobs.UNREACHABLE_WORKERS_SQL),
    (fjobs.orphaned_requests, fjobs.ORPHANED_REQUESTS_SQL),
    (fjobs.worker_failure_retries, fjobs.WORKER_FAILURE_RETRIES_SQL),
    (ljobs.ingest_service_log, ljobs.INGEST_SERVICE_LOG_SQL),
    (ljobs.queue_depth, ljobs.QUEUE_DEPTH_SQL),
    (ljobs.queue_wait, ljobs.QUEUE_WAIT_SQL),
    (ljobs.backlog_flags, ljobs.BACKLOG_FLAGS_SQL),
    (ljobs.backlog_alerts, ljobs.BACKLOG_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches(job(spark, root), root, sql)


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_debounce_cooldown_from_last_passed(spark):
    # Alerts at 0, 50, 80, 120 and 160 s: 0, 80 and 160 pass (50 and 120 are refused).
    rows = [(1, T0 + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 50, 80, 120, 160])]
    rows += [(2, T0 + dt.timedelta(seconds=s), 10 + i) for i, s in enumerate([0, 75, 75, 149, 150])]
    df = spark.createDataFrame(rows, "fleet_id BIGINT, ts TIMESTAMP, line_no BIGINT")
    got = sorted((r["fleet_id"], r["line_no"]) for r in debounce(df, ["fleet_id"], "ts", "line_no", 75).collect())
    assert got == [(1, 0), (1, 2), (1, 4), (2, 10), (2, 11), (2, 14)]


def test_debounce_long_chain_matches_loop(spark):
    # A dense stream of alerts every 20 s for two hours: one long burst.
    secs = [20 * i + (i % 3) for i in range(360)]
    df = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s), i) for i, s in enumerate(secs)],
                               "fleet_id BIGINT, ts TIMESTAMP, line_no BIGINT")
    want, last = [], None
    for i, s in enumerate(secs):
        if last is None or s - last >= 75:
            want.append(i)
            last = s
    got = sorted(r["line_no"] for r in debounce(df, ["fleet_id"], "ts", "line_no", 75).collect())
    assert got == want


def test_debounce_rounds_follow_the_longest_burst(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(sequences, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))

    def passed(bursts: int) -> int:
        # Alerts at 0, 50, 80 and 160 s of each burst, every one logged twice; 50 is refused.
        rows = [(1, T0 + dt.timedelta(minutes=10 * b, seconds=s), 4 * b + i)
                for b in range(bursts) for i, s in enumerate([0, 50, 80, 160])]
        df = spark.createDataFrame(rows + rows, "fleet_id BIGINT, ts TIMESTAMP, line_no BIGINT")
        rounds.clear()
        got = sorted(r["line_no"] for r in debounce(df, ["fleet_id"], "ts", "line_no", 75).collect())
        assert got == sorted(2 * [4 * b + i for b in range(bursts) for i in (0, 2, 3)])
        return len(rounds)

    assert passed(2) == passed(40)


def test_backlog_threshold(spark):
    workers = spark.createDataFrame(
        [(i, 1, "running", [{"key": "type", "value": "worker"}], 2, 1, False, T0) for i in range(3)],
        "instance_id BIGINT, fleet_id BIGINT, state STRING, tags ARRAY<STRUCT<key: STRING, value: STRING>>, "
        "cores INT, threads_per_core INT, draining BOOLEAN, launch_ts TIMESTAMP",
    )
    lines = spark.createDataFrame(
        [(1, 1, "[2026-03-02 00:00:00.125] [info] [RequestQueue] Enqueued request [value=7], pending 59"),
         (1, 2, "[2026-03-02 00:00:01.125] [info] [RequestQueue] Enqueued request [value=8], pending 60")],
        "fleet_id BIGINT, line_no BIGINT, value STRING",
    )
    flags = qu.backlog_flags(qu.parse_service_log(lines), workers).orderBy("line_no").collect()
    assert [r["alert"] for r in flags] == [False, True]


def test_log_line_shapes(spark):
    lines = spark.createDataFrame(
        [(1, 1, "[2024-01-01 00:00:00.125] [info] [RequestQueue] Enqueued request [value=7], pending 3"),
         (1, 2, "[2024-01-01 00:00:00.250] [info] > Health Check"),
         (1, 3, "[2024-01-01 00:00:01.000] [erro] [AutoScaler] Status not OK"),
         (1, 4, "\tat fleet.Proxy.forward(Proxy.java:40)"),
         (1, 5, ""),
         (1, 6, "[2024-01-01 00:00:0")],
        "fleet_id BIGINT, line_no BIGINT, value STRING",
    )
    got = {r["line_no"]: r for r in qu.parse_service_log(lines).collect()}
    assert got[1]["event"] == "enqueue" and got[1]["request_id"] == 7 and got[1]["pending"] == 3
    assert got[1]["tag"] == "RequestQueue"
    assert got[2]["tag"] is None and got[2]["message"] == "> Health Check"
    assert got[3]["level"] == "erro"
    assert not got[4]["parsed"] and not got[5]["parsed"] and not got[6]["parsed"]


def test_probe_reasons(spark):
    pings = spark.createDataFrame(
        [(1, 1, T0, 4000, True), (1, 2, T0, 10, False), (1, 3, T0, None, None)],
        "fleet_id BIGINT, instance_id BIGINT, ts TIMESTAMP, latency_ms BIGINT, ok BOOLEAN",
    )
    assert {r["instance_id"] for r in hl.unreachable_workers(pings).collect()} == {1, 3}
    assert hl.unreachable_workers(pings, include_errors=True).count() == 3


def test_rank_order(spark):
    load = spark.createDataFrame(
        [(1, 1, 1, 5), (1, 2, 2, 90), (1, 3, 2, 10)],
        "fleet_id BIGINT, instance_id BIGINT, free_slots BIGINT, total_cost BIGINT",
    )
    got = [r["instance_id"] for r in fl.rank_workers(load).orderBy("rank").collect()]
    assert got == [3, 2, 1]


def test_fleet_health_summary(spark, sf001):
    assert assert_matches(fjobs.fleet_health_summary(spark, sf001), sf001, fjobs.FLEET_HEALTH_SUMMARY_SQL) > 0


def test_fleet_size_replay_matches_a_plain_loop(spark, sf001, odd):
    for root, (low, high) in ((sf001, (1, 5)), (odd, (2, 3))):
        votes = [(r.fleet_id, r.eval_ts, 0, "cpu", 1 if r.n_over > r.n_under else -1)
                 for r in fleet_scaling_advice(spark, root, write=False).where("n_over <> n_under").collect()]
        alerts = [(r.fleet_id, r.ts, 1, "backlog", 1) for r in ljobs.backlog_alerts(spark, root).collect()]
        want, sizes = [], {}
        for fleet, ts, _, source, change in sorted(votes + alerts):
            size = sizes.get(fleet, low)
            applied = low <= size + change <= high
            sizes[fleet] = size + change * applied
            want.append((fleet, ts, source, change, applied, sizes[fleet]))
        got = fjobs.fleet_size_replay(spark, root, low, high).collect()
        assert votes and sorted(map(tuple, got)) == sorted(want)


def test_fleet_size_replay_works_out_decisions_once(spark, tmp_path):
    rows = [(1, T0, "cpu", 1), (1, T0, "backlog", 1), (1, T0 + dt.timedelta(days=2), "cpu", -1), (None, T0, "cpu", 1)]
    spark.createDataFrame(rows, "fleet_id BIGINT, ts TIMESTAMP, source STRING, change INT").write.parquet(str(tmp_path / "d"))
    replay = replay_fleet_size(spark.read.parquet(str(tmp_path / "d")), 1, 2)
    assert "Scan parquet" not in replay._jdf.queryExecution().executedPlan().toString()
    got = sorted((r["ts"].day - T0.day, r["source"] != "cpu", r["applied"], r["size"]) for r in replay.collect())
    assert got == [(0, False, True, 2), (0, True, False, 2), (2, False, True, 1)]
