"""Fleet jobs over ``workers``, ``assignments`` and ``pings``: inventory, load, ranking, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfleet.operators import fleet as fl
from gridfleet.operators import health as hl
from gridfleet.operators import planning
from gridfleet.operators.fleet_size import replay_fleet_size, scaling_decisions
from gridfleet.plans.common import instant, midpoint, table, write_result
from gridfleet.plans.logs import backlog_alerts
from gridfleet.plans.telemetry import fleet_scaling_advice


def _at(spark: SparkSession, root: str, at):
    """The snapshot instant: given, or halfway through the recorded dispatches."""
    col = instant(at)
    return col if col is not None else midpoint(table(spark, root, "assignments"), "start_ts")


def select_workers(spark: SparkSession, root: str) -> DataFrame:
    return fl.select_workers(table(spark, root, "workers"))


def fleet_startup_reconciliation(spark: SparkSession, root: str, min_n: int = 1) -> DataFrame:
    return fl.fleet_reconciliation(table(spark, root, "workers"), min_n)


def worker_load(spark: SparkSession, root: str, at=None) -> DataFrame:
    return fl.worker_load(table(spark, root, "workers"), table(spark, root, "assignments"),
                          _at(spark, root, at)).drop("draining")


def rank_workers(spark: SparkSession, root: str, at=None) -> DataFrame:
    return fl.rank_workers(worker_load(spark, root, at)).select("fleet_id", "instance_id", "rank")


def dispatch_snapshot(spark: SparkSession, root: str, at=None) -> DataFrame:
    return fl.rank_workers(worker_load(spark, root, at)).select(
        "fleet_id", "instance_id", "in_flight", "total_cost", "free_slots", "available", "removable", "rank"
    )


def fleet_size_replay(spark: SparkSession, root: str, min_n: int = 1, max_n: int = 5) -> DataFrame:
    """The size each fleet would have had, had every scaling decision been followed."""
    decisions = scaling_decisions(fleet_scaling_advice(spark, root, write=False), backlog_alerts(spark, root))
    return replay_fleet_size(decisions, min_n, max_n)


def load_timeline(spark: SparkSession, root: str) -> DataFrame:
    return fl.load_timeline(table(spark, root, "assignments"))


def unreachable_workers(spark: SparkSession, root: str, include_errors: bool = False) -> DataFrame:
    return hl.unreachable_workers(table(spark, root, "pings"), include_errors=include_errors)


def orphaned_requests(spark: SparkSession, root: str) -> DataFrame:
    fails = hl.first_failures(table(spark, root, "pings"))
    return hl.orphaned_requests(table(spark, root, "assignments"), fails).drop("start_ts")


def fleet_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily probe outcomes and failure episodes per fleet, to track worker reliability."""
    return hl.fleet_health_summary(table(spark, root, "pings"))


def worker_failure_retries(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Requests in flight on a worker when it stopped answering; written as the retry list."""
    fails = hl.failures(table(spark, root, "pings"))
    retries = hl.orphaned_requests(table(spark, root, "assignments"), fails)
    return write_result(retries, "worker_failure_retries") if write else retries


def worker_idle_time(spark: SparkSession, root: str) -> DataFrame:
    """Life, busy time and work of each instance, to find machine time paid for nothing."""
    tables = [table(spark, root, name) for name in ("cpu_samples", "pings", "assignments", "cost_log")]
    return planning.worker_idle_time(*tables)


def capacity_plan(spark: SparkSession, root: str) -> DataFrame:
    """Workers per fleet and hour that would have served every request without a queue."""
    return planning.capacity_plan(*[table(spark, root, name) for name in ("requests", "assignments", "workers")])


_AT_SQL = "at_ AS (SELECT (min(epoch_us(start_ts)) + max(epoch_us(start_ts))) // 2 AS t FROM assignments)"
_TAGGED = "len(list_filter(tags, lambda t: t.key = 'type' AND t.value = 'worker')) > 0"

SELECT_WORKERS_SQL = f"""
SELECT instance_id, fleet_id, state, cores, threads_per_core, draining FROM workers
WHERE {_TAGGED} AND state IN ('running', 'stopped')
"""

FLEET_STARTUP_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM workers WHERE {_TAGGED} AND state IN ('running', 'stopped')),
r AS (SELECT *, row_number() OVER (PARTITION BY fleet_id ORDER BY instance_id) AS rk FROM c),
n AS (SELECT f.fleet_id, count(c.instance_id) AS k
      FROM (SELECT DISTINCT fleet_id FROM workers) f LEFT JOIN c USING (fleet_id) GROUP BY 1)
SELECT fleet_id, instance_id,
       CASE WHEN rk > 1 THEN 'terminate' WHEN state = 'running' THEN 'keep' ELSE 'start' END AS action,
       CAST(0 AS INTEGER) AS n_create
FROM r
UNION ALL
SELECT fleet_id, CAST(NULL AS BIGINT), 'create', CAST(1 - k AS INTEGER) FROM n WHERE k < 1
"""

_LOAD_SQL = f"""
WITH {_AT_SQL},
w AS (SELECT instance_id, fleet_id, CAST(cores * coalesce(threads_per_core, 1) AS INTEGER) AS slots, draining
      FROM workers WHERE state = 'running'),
l AS (SELECT fleet_id, instance_id, count(*) AS in_flight, sum(cost) AS total_cost FROM assignments, at_
      WHERE epoch_us(start_ts) <= at_.t AND (end_ts IS NULL OR at_.t < epoch_us(end_ts)) GROUP BY 1, 2),
load AS (
  SELECT w.fleet_id, w.instance_id, w.slots, CAST(coalesce(l.in_flight, 0) AS BIGINT) AS in_flight,
         CAST(coalesce(l.total_cost, 0) AS BIGINT) AS total_cost,
         CAST(w.slots - coalesce(l.in_flight, 0) AS BIGINT) AS free_slots,
         (NOT w.draining AND w.slots - coalesce(l.in_flight, 0) >= 1) AS available,
         (w.draining AND coalesce(l.total_cost, 0) = 0) AS removable
  FROM w LEFT JOIN l ON w.fleet_id = l.fleet_id AND w.instance_id = l.instance_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY fleet_id
             ORDER BY free_slots DESC, total_cost, instance_id) AS INTEGER) AS rank FROM load)
"""

WORKER_LOAD_SQL = _LOAD_SQL + "SELECT fleet_id, instance_id, slots, in_flight, total_cost, free_slots, available, removable FROM load"
RANK_WORKERS_SQL = _LOAD_SQL + "SELECT fleet_id, instance_id, rank FROM ranked"
DISPATCH_SNAPSHOT_SQL = _LOAD_SQL + (
    "SELECT fleet_id, instance_id, in_flight, total_cost, free_slots, available, removable, rank FROM ranked"
)

LOAD_TIMELINE_SQL = """
WITH ev AS (
  SELECT fleet_id, instance_id, start_ts AS ts, 1 AS dn, cost AS dc FROM assignments
  UNION ALL
  SELECT fleet_id, instance_id, end_ts, -1, -cost FROM assignments WHERE end_ts IS NOT NULL),
g AS (SELECT fleet_id, instance_id, ts, sum(dn) AS dn, sum(dc) AS dc FROM ev GROUP BY 1, 2, 3)
SELECT fleet_id, instance_id, ts,
       CAST(sum(dn) OVER w AS BIGINT) AS in_flight, CAST(sum(dc) OVER w AS BIGINT) AS total_cost
FROM g WINDOW w AS (PARTITION BY fleet_id, instance_id ORDER BY ts ROWS UNBOUNDED PRECEDING)
"""

UNREACHABLE_WORKERS_SQL = """
SELECT fleet_id, instance_id, ts, latency_ms,
       CASE WHEN latency_ms IS NULL THEN 'no_reply' ELSE 'timeout' END AS reason
FROM pings WHERE latency_ms IS NULL OR latency_ms > 3000
"""

ORPHANED_REQUESTS_SQL = """
WITH f AS (SELECT fleet_id, instance_id, min(ts) AS failed_ts FROM pings
           WHERE latency_ms IS NULL OR latency_ms > 3000 GROUP BY 1, 2)
SELECT f.fleet_id, f.instance_id, f.failed_ts, a.request_id
FROM f JOIN assignments a ON a.fleet_id = f.fleet_id AND a.instance_id = f.instance_id
 AND a.start_ts <= f.failed_ts AND (a.end_ts IS NULL OR f.failed_ts < a.end_ts)
"""

WORKER_FAILURE_RETRIES_SQL = """
WITH p AS (
  SELECT fleet_id, instance_id, ts, (latency_ms IS NULL OR latency_ms > 3000) AS down,
         lag(latency_ms IS NULL OR latency_ms > 3000) OVER (PARTITION BY fleet_id, instance_id ORDER BY ts) AS prev
  FROM pings),
f AS (SELECT fleet_id, instance_id, ts AS failed_ts FROM p WHERE down AND (prev IS NULL OR NOT prev))
SELECT f.fleet_id, f.instance_id, f.failed_ts, a.request_id, a.start_ts
FROM f JOIN assignments a ON a.fleet_id = f.fleet_id AND a.instance_id = f.instance_id
 AND a.start_ts <= f.failed_ts AND (a.end_ts IS NULL OR f.failed_ts < a.end_ts)
"""

FLEET_HEALTH_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM pings),
q AS (SELECT *, (latency_ms IS NULL OR latency_ms > 3000) AS down,
             lag(latency_ms IS NULL OR latency_ms > 3000) OVER (PARTITION BY fleet_id, instance_id ORDER BY ts) AS prev
      FROM p),
f AS (SELECT fleet_id, CAST(ts AS DATE) AS day, count(*) AS n_failures FROM q
      WHERE down AND (prev IS NULL OR NOT prev) GROUP BY 1, 2),
c AS (SELECT fleet_id, CAST(ts AS DATE) AS day, count(*) AS n_probes, count_if(latency_ms IS NULL) AS n_no_reply,
             count_if(latency_ms > 3000) AS n_slow, count_if(ok = false AND latency_ms <= 3000) AS n_refused
      FROM p GROUP BY 1, 2)
SELECT c.fleet_id, c.day, c.n_probes, c.n_no_reply, c.n_slow, c.n_refused,
       CAST(coalesce(f.n_failures, 0) AS BIGINT) AS n_failures
FROM c LEFT JOIN f USING (fleet_id, day)
"""

WORKER_IDLE_TIME_SQL = """
WITH s AS (SELECT instance_id, ts FROM cpu_samples UNION ALL SELECT instance_id, ts FROM pings WHERE ok),
l AS (SELECT instance_id, min(ts) AS first_ts, max(ts) AS last_ts FROM s GROUP BY 1),
i AS (SELECT instance_id, greatest(epoch_us(start_ts), epoch_us(first_ts)) AS b,
             least(epoch_us(coalesce(end_ts, last_ts)), epoch_us(last_ts)) AS e FROM assignments JOIN l USING (instance_id)),
r AS (SELECT *, max(e) OVER (PARTITION BY instance_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM i WHERE b < e),
u AS (SELECT instance_id, sum(greatest(e - greatest(b, coalesce(p, b)), 0)) / 1e6 AS busy FROM r GROUP BY 1),
c AS (SELECT instance_id, count(*) AS n, sum(cost) AS cost
      FROM (SELECT DISTINCT ON (seq) * FROM cost_log) GROUP BY 1),
a AS (SELECT *, (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS alive FROM l)
SELECT instance_id, first_ts, last_ts, alive AS alive_s, coalesce(busy, 0) AS busy_s,
       CASE WHEN alive > 0 THEN 1 - coalesce(busy, 0) / alive END AS idle_share,
       coalesce(n, 0) AS n_solved, CAST(coalesce(cost, 0) AS BIGINT) AS cost
FROM a LEFT JOIN u USING (instance_id) LEFT JOIN c USING (instance_id)
"""

CAPACITY_PLAN_SQL = f"""
WITH a AS (SELECT fleet_id, request_id, epoch_us(end_ts) - epoch_us(start_ts) AS took FROM assignments
           WHERE end_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY fleet_id, request_id ORDER BY end_ts, start_ts DESC, instance_id) = 1),
d AS (SELECT r.fleet_id, epoch_us(r.ts) AS b, epoch_us(r.ts) + took AS e
      FROM (SELECT DISTINCT ON (request_id) * FROM requests) r JOIN a USING (fleet_id, request_id) WHERE took > 0),
t AS (SELECT fleet_id, b AS t FROM d
      UNION SELECT fleet_id, unnest(generate_series((b // 3600000000 + 1) * 3600000000, e - 1, 3600000000)) FROM d),
n AS (SELECT t.fleet_id, t.t, count(*) AS held FROM t JOIN d ON d.fleet_id = t.fleet_id AND d.b <= t.t AND t.t < d.e
      GROUP BY 1, 2),
p AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY fleet_id, t // 3600000000 ORDER BY held DESC, t) = 1),
w AS (SELECT fleet_id, max(cores * coalesce(threads_per_core, 1)) AS top FROM workers
      WHERE state = 'running' AND {_TAGGED} GROUP BY 1)
SELECT fleet_id, make_timestamptz(t // 3600000000 * 3600000000) AS hour, held AS peak_slots, make_timestamptz(t) AS peak_ts,
       CASE WHEN top > 0 THEN CAST(ceil(held / top) AS BIGINT) END AS workers_needed
FROM p LEFT JOIN w USING (fleet_id)
"""
