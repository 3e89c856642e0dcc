"""Balancer log jobs over ``service_log`` (and ``workers``): records, queue, waits, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfleet.operators import queue as qu
from gridfleet.operators.incidents import incidents
from gridfleet.plans.common import table, write_result
from gridfleet.session import job_dir
from gridfleet.sources.log_files import read_log_files


def records(spark: SparkSession, root: str) -> DataFrame:
    return qu.parse_service_log(table(spark, root, "service_log"))


def ingest_service_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed records as a table; lines that do not parse also go to a quarantine folder.

    The raw lines are read as text rows of the log table; every line becomes
    one record, and unparsed ones keep their text in the quarantine.
    """
    base = out or job_dir(spark, "ingest_service_log")
    parsed = qu.parse_service_log(table(spark, root, "service_log"), keep_unparsed=True)
    result = write_result(parsed, "ingest_service_log", path=f"{base}/records")
    qu.unparsed_lines(result).write.mode("errorifexists").parquet(f"{base}/quarantine")
    return result.drop("value")


def queue_depth(spark: SparkSession, root: str) -> DataFrame:
    return qu.queue_depth(records(spark, root))


def queue_wait(spark: SparkSession, root: str) -> DataFrame:
    return qu.queue_wait(records(spark, root))


def backlog_flags(spark: SparkSession, root: str) -> DataFrame:
    return qu.backlog_flags(records(spark, root), table(spark, root, "workers"))


def backlog_alerts(spark: SparkSession, root: str) -> DataFrame:
    return qu.backlog_alerts(records(spark, root), table(spark, root, "workers"))


def log_incidents(spark: SparkSession, files: str) -> DataFrame:
    """Every failure in a folder of log files, with its whole stack trace; written as the incidents table."""
    return write_result(incidents(read_log_files(spark, files)), "log_incidents")


_LINE = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})\] \[(info|erro)\] (?:\[([^\]]*)\] )?(.*)$"
_TAG = r"^\[[^\]]*\] \[[a-z]{4}\] \[[^\]]*\] "
_QUEUE = r"^(Enqueued|Dequeued) request \[value=([+-]?\d+)\], pending ([+-]?\d+)$"

INGEST_SERVICE_LOG_SQL = f"""
WITH m AS (
  SELECT fleet_id, line_no, value,
         coalesce(regexp_matches(value, '{_LINE}'), false) AS matched,
         try_strptime(regexp_extract(value, '{_LINE}', 1), '%Y-%m-%d %H:%M:%S.%g') AS t,
         regexp_extract(value, '{_LINE}', 4) AS msg
  FROM service_log),
p AS (
  SELECT *, matched AND t IS NOT NULL AS parsed FROM m),
q AS (
  SELECT *, parsed AND regexp_matches(msg, '{_QUEUE}')
            AND try_cast(regexp_extract(msg, '{_QUEUE}', 2) AS BIGINT) IS NOT NULL
            AND try_cast(regexp_extract(msg, '{_QUEUE}', 3) AS BIGINT) IS NOT NULL AS is_event
  FROM p)
SELECT fleet_id, line_no, parsed,
       CASE WHEN parsed THEN t END AS ts,
       CASE WHEN parsed THEN regexp_extract(value, '{_LINE}', 2) END AS level,
       CASE WHEN parsed AND regexp_matches(value, '{_TAG}') THEN regexp_extract(value, '{_LINE}', 3) END AS tag,
       CASE WHEN parsed THEN msg END AS message,
       CASE WHEN is_event THEN CASE WHEN regexp_extract(msg, '{_QUEUE}', 1) = 'Enqueued' THEN 'enqueue' ELSE 'dequeue' END END AS event,
       CASE WHEN is_event THEN try_cast(regexp_extract(msg, '{_QUEUE}', 2) AS BIGINT) END AS request_id,
       CASE WHEN is_event THEN try_cast(regexp_extract(msg, '{_QUEUE}', 3) AS BIGINT) END AS pending
FROM q
"""

_EVENTS = f"WITH rec AS ({INGEST_SERVICE_LOG_SQL}), ev AS (SELECT * FROM rec WHERE event IS NOT NULL)"

QUEUE_DEPTH_SQL = _EVENTS + """
SELECT fleet_id, line_no, ts, request_id,
       CAST(sum(CASE WHEN event = 'enqueue' THEN 1 ELSE -1 END) OVER (PARTITION BY fleet_id ORDER BY line_no
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS depth,
       pending AS logged_pending
FROM ev
"""

QUEUE_WAIT_SQL = _EVENTS + """
, e AS (SELECT fleet_id, request_id, min(ts) AS enqueue_ts FROM ev WHERE event = 'enqueue' GROUP BY 1, 2),
d AS (SELECT e.fleet_id, e.request_id, e.enqueue_ts, min(ev.ts) AS dequeue_ts
      FROM e JOIN ev ON ev.fleet_id = e.fleet_id AND ev.request_id = e.request_id
       AND ev.event = 'dequeue' AND ev.ts >= e.enqueue_ts GROUP BY 1, 2, 3)
SELECT fleet_id, request_id, enqueue_ts, dequeue_ts,
       (epoch_us(dequeue_ts) - epoch_us(enqueue_ts)) / 1000.0 AS wait_ms FROM d
"""

_FLAGS = _EVENTS + """
, cap AS (
  SELECT fleet_id, count(*) AS workers, max(cores * coalesce(threads_per_core, 1)) AS top_slots
  FROM workers WHERE state = 'running'
   AND len(list_filter(tags, lambda t: t.key = 'type' AND t.value = 'worker')) > 0 GROUP BY 1),
flags AS (
  SELECT ev.fleet_id, ev.line_no, ev.ts, ev.pending,
         coalesce(CASE WHEN cap.top_slots * cap.workers > 0
                       THEN ev.pending // (cap.top_slots * cap.workers) >= 5 * cap.top_slots END, false) AS alert
  FROM ev LEFT JOIN cap USING (fleet_id))
"""

BACKLOG_FLAGS_SQL = _FLAGS + "SELECT fleet_id, line_no, ts, pending, alert FROM flags"

BACKLOG_ALERTS_SQL = _FLAGS.replace("WITH rec AS", "WITH RECURSIVE rec AS", 1) + """
, a AS (SELECT fleet_id, ts, line_no, pending,
               row_number() OVER (PARTITION BY fleet_id ORDER BY ts, line_no) AS rn
        FROM flags WHERE alert),
nx AS (SELECT a.fleet_id, a.rn,
              (SELECT min(b.rn) FROM a b WHERE b.fleet_id = a.fleet_id
                AND epoch_us(b.ts) >= epoch_us(a.ts) + 75000000) AS nrn
       FROM a),
chain AS (
  SELECT fleet_id, rn FROM a WHERE rn = 1
  UNION ALL
  SELECT nx.fleet_id, nx.nrn FROM chain JOIN nx ON nx.fleet_id = chain.fleet_id AND nx.rn = chain.rn
  WHERE nx.nrn IS NOT NULL)
SELECT a.fleet_id, a.ts, a.line_no, a.pending FROM a JOIN chain USING (fleet_id, rn)
"""
