"""Request jobs over ``requests`` (and ``assignments``): parsing, admission, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.functions.timeutil import utc_day
from gridfleet.operators import planning
from gridfleet.operators import requests as rq
from gridfleet.operators.queue import parse_service_log, queue_wait
from gridfleet.plans.common import table, write_result
from gridfleet.plans.logs import QUEUE_WAIT_SQL
from gridfleet.session import job_dir


def requests(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "requests")


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.parse_requests(requests(spark, root))


def parse_boards(spark: SparkSession, root: str) -> DataFrame:
    return rq.parse_boards(requests(spark, root))


def validate_puzzles(spark: SparkSession, root: str) -> DataFrame:
    return rq.validate_puzzles(requests(spark, root))


def boards_to_json(spark: SparkSession, root: str) -> DataFrame:
    return rq.boards_to_json(requests(spark, root))


def admission_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return rq.admission_error_summary(requests(spark, root))


def distinct_queries_approx(spark: SparkSession, root: str) -> DataFrame:
    return rq.distinct_queries_approx(requests(spark, root))


def solve_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return rq.solve_time_percentiles(table(spark, root, "assignments"), requests(spark, root))


def request_trace(spark: SparkSession, root: str) -> DataFrame:
    """What became of each request, from the queue to the answer; written as a table."""
    waits = queue_wait(parse_service_log(table(spark, root, "service_log")))
    return write_result(rq.request_trace(requests(spark, root), waits, table(spark, root, "assignments")),
                        "request_trace")


def answer_cache_savings(spark: SparkSession, root: str) -> DataFrame:
    """Solving time per fleet and day that a cache of answered puzzles would have saved."""
    return planning.answer_cache_savings(requests(spark, root), table(spark, root, "assignments"))


def ingest_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct requests with their verdict; admitted ones stored by UTC date, rejected ones quarantined.

    Both tables are written from the same checkpointed verdicts, so a rerun over
    the same input writes the same rows.
    """
    base = out or job_dir(spark, "ingest_requests")
    verdicts = rq.ingest_requests(requests(spark, root))
    result = write_result(verdicts, "ingest_requests", path=f"{base}/all")
    (result.where("admitted").withColumn("day", utc_day("ts"))
     .write.mode("errorifexists").partitionBy("day").parquet(f"{base}/admitted"))
    result.where(~F.col("admitted")).write.mode("errorifexists").parquet(f"{base}/rejected")
    return result


_DISTINCT = "r AS (SELECT DISTINCT ON (request_id) * FROM requests)"
_PIECES = """
s AS (SELECT request_id, fleet_id, ts, query, board_json,
        CASE WHEN query = '' THEN [''] WHEN regexp_replace(query, '&+$', '') = '' THEN CAST([] AS VARCHAR[])
             ELSE string_split(regexp_replace(query, '&+$', ''), '&') END AS pieces FROM r),
p AS (SELECT *, list_transform(pieces, lambda x: string_split(regexp_replace(x, '=+$', ''), '=')) AS parts FROM s),
kv AS (SELECT *,
        list_filter(parts, lambda x: len(x) < 2)[1] AS bad_piece,
        list_filter(parts, lambda x: len(x) >= 2 AND NOT list_contains(['s', 'un', 'n1', 'n2', 'i'], x[1]))[1] AS bad_key,
        list_filter(parts, lambda x: len(x) >= 2 AND x[1] = 's')[-1][2] AS s_v,
        list_filter(parts, lambda x: len(x) >= 2 AND x[1] = 'un')[-1][2] AS un_v,
        list_filter(parts, lambda x: len(x) >= 2 AND x[1] = 'n1')[-1][2] AS n1_v,
        list_filter(parts, lambda x: len(x) >= 2 AND x[1] = 'n2')[-1][2] AS n2_v,
        list_filter(parts, lambda x: len(x) >= 2 AND x[1] = 'i')[-1][2] AS i_v
      FROM p),
e AS (SELECT *, CASE
        WHEN query = '' THEN 'empty query'
        WHEN bad_piece IS NOT NULL THEN 'malformed parameter: ' || array_to_string(bad_piece, '=')
        WHEN bad_key IS NOT NULL THEN 'unknown parameter: ' || bad_key[1]
        WHEN un_v IS NOT NULL AND NOT (regexp_full_match(un_v, '[+-]?[0-9]+') AND try_cast(un_v AS INTEGER) IS NOT NULL) THEN 'not an integer: un=' || un_v
        WHEN n1_v IS NOT NULL AND NOT (regexp_full_match(n1_v, '[+-]?[0-9]+') AND try_cast(n1_v AS INTEGER) IS NOT NULL) THEN 'not an integer: n1=' || n1_v
        WHEN n2_v IS NOT NULL AND NOT (regexp_full_match(n2_v, '[+-]?[0-9]+') AND try_cast(n2_v AS INTEGER) IS NOT NULL) THEN 'not an integer: n2=' || n2_v
      END AS error FROM kv),
q AS (SELECT request_id, fleet_id, ts, query, board_json, error IS NULL AS ok,
        CASE WHEN error IS NULL THEN s_v END AS strategy,
        CASE WHEN error IS NULL THEN coalesce(try_cast(un_v AS INTEGER), 0) END AS un,
        CASE WHEN error IS NULL THEN un_v IS NOT NULL END AS has_un,
        CASE WHEN error IS NULL THEN coalesce(try_cast(n1_v AS INTEGER), 0) END AS n1,
        CASE WHEN error IS NULL THEN coalesce(try_cast(n2_v AS INTEGER), 0) END AS n2,
        CASE WHEN error IS NULL THEN i_v END AS puzzle_name, error
      FROM e)
"""

PARSE_REQUESTS_SQL = f"WITH {_DISTINCT}, {_PIECES}" + """
SELECT request_id, ok, strategy, un, n1, n2, puzzle_name, error FROM q
"""

_BOARDS = """
, jb AS (SELECT *, CASE WHEN json_valid(board_json) AND json_type(board_json) = 'ARRAY'
          AND len(list_filter(CAST(json_extract(board_json, '$[*]') AS JSON[]), lambda x: json_type(x) <> 'ARRAY')) = 0
          AND len(list_filter(flatten(list_transform(CAST(json_extract(board_json, '$[*]') AS JSON[]),
                 lambda x: CAST(json_extract(x, '$[*]') AS JSON[]))), lambda y: json_type(y) NOT IN ('UBIGINT', 'BIGINT'))) = 0
        THEN try_cast(CAST(board_json AS JSON) AS INTEGER[][]) END AS board FROM q),
v AS (SELECT *, len(board) AS n, len(board[1]) AS first FROM jb),
verdict AS (SELECT *, CASE
    WHEN NOT ok THEN 'query'
    WHEN puzzle_name IS NULL OR regexp_replace(puzzle_name, '^\\s+|\\s+$', '', 'g') = '' THEN 'name'
    WHEN board IS NULL THEN 'board'
    WHEN n < 9 OR first < 9 THEN 'size'
    WHEN n <> first THEN 'square'
    WHEN n1 <> 0 AND n1 <> n THEN 'n1'
    WHEN n2 <> 0 AND n2 <> first THEN 'n2'
    WHEN NOT has_un OR un < 0 OR un > n * n THEN 'un'
    WHEN strategy IS NULL OR strategy NOT IN ('BFS', 'DLX', 'CP') THEN 'strategy'
    WHEN len(list_filter(board, lambda row: len(row) <> n)) > 0 THEN 'ragged'
    WHEN CAST(floor(sqrt(n)) AS INTEGER) * CAST(floor(sqrt(n)) AS INTEGER) <> n THEN 'box'
    WHEN len(list_filter(flatten(board), lambda x: x < 0 OR x > n)) > 0 THEN 'digit'
  END AS verdict FROM v)
"""

VALIDATE_PUZZLES_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + """
SELECT request_id, verdict IS NULL AS ok, verdict AS error, CAST(n AS INTEGER) AS n FROM verdict
"""

PARSE_BOARDS_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + """
SELECT request_id, board, CAST(n AS INTEGER) AS n FROM verdict
"""

ADMISSION_ERROR_SUMMARY_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + """
SELECT CAST(to_timestamp(epoch_us(ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, verdict AS error, count(*) AS n
FROM verdict GROUP BY 1, 2
"""

SOLVE_TIME_PERCENTILES_SQL = f"WITH {_DISTINCT}, {_PIECES}" + """
, d AS (SELECT a.request_id, (epoch_us(a.end_ts) - epoch_us(a.start_ts)) / 1000.0 AS duration_ms, q.strategy, q.n1
        FROM assignments a JOIN q ON q.request_id = a.request_id WHERE a.end_ts IS NOT NULL AND q.ok)
SELECT strategy, n1, count(*) AS n,
       list_sort(list(duration_ms))[CAST(ceil(CAST(0.5 AS DOUBLE) * count(*)) AS INTEGER)] AS p50_ms,
       list_sort(list(duration_ms))[CAST(ceil(CAST(0.9 AS DOUBLE) * count(*)) AS INTEGER)] AS p90_ms,
       list_sort(list(duration_ms))[CAST(ceil(CAST(0.99 AS DOUBLE) * count(*)) AS INTEGER)] AS p99_ms
FROM d GROUP BY 1, 2
"""

INGEST_REQUESTS_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + """
SELECT request_id, fleet_id, ts, query, board_json, verdict IS NULL AS admitted, verdict AS error FROM verdict
"""

ADMITTED_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + """
, adm AS (SELECT request_id AS puzzle_id, CAST(n AS INTEGER) AS n, board, strategy FROM verdict WHERE verdict IS NULL)
"""

BOARDS_TO_JSON_SQL = ADMITTED_SQL + "SELECT puzzle_id AS request_id, CAST(to_json(board) AS VARCHAR) AS board_text FROM adm"

REQUEST_TRACE_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + f"""
, w AS ({QUEUE_WAIT_SQL}),
a AS (SELECT *, row_number() OVER (PARTITION BY fleet_id, request_id
                                   ORDER BY end_ts NULLS LAST, start_ts DESC, instance_id) AS place,
             count(*) OVER (PARTITION BY fleet_id, request_id) AS attempts FROM assignments)
SELECT v.request_id, v.fleet_id, v.ts, v.verdict AS error, w.wait_ms, coalesce(a.attempts, 0) AS attempts,
       CASE WHEN end_ts IS NOT NULL THEN a.instance_id END AS instance_id,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS solve_ms,
       (epoch_us(end_ts) - epoch_us(v.ts)) / 1000.0 AS total_ms,
       CASE WHEN end_ts IS NOT NULL THEN 'answered' WHEN attempts > 0 THEN 'unfinished'
            ELSE 'not_dispatched' END AS outcome
FROM verdict v LEFT JOIN w ON w.fleet_id = v.fleet_id AND w.request_id = v.request_id
LEFT JOIN a ON a.fleet_id = v.fleet_id AND a.request_id = v.request_id AND a.place = 1
"""

ANSWER_CACHE_SAVINGS_SQL = f"WITH {_DISTINCT}, {_PIECES}" + _BOARDS + """
, a AS (SELECT fleet_id, request_id, start_ts, end_ts FROM assignments WHERE end_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fleet_id, request_id ORDER BY end_ts, start_ts DESC, instance_id) = 1),
x AS (SELECT v.fleet_id, v.request_id, v.ts, v.strategy, v.board, a.end_ts,
             (epoch_us(a.end_ts) - epoch_us(a.start_ts)) / 1000.0 AS ms
      FROM verdict v JOIN a USING (fleet_id, request_id) WHERE v.verdict IS NULL),
h AS (SELECT x.*, EXISTS (SELECT 1 FROM x y WHERE y.fleet_id = x.fleet_id AND y.strategy = x.strategy
                          AND y.board = x.board AND y.request_id <> x.request_id AND y.end_ts <= x.ts) AS hit FROM x)
SELECT fleet_id, CAST(to_timestamp(epoch_us(ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_requests, count_if(hit)::BIGINT AS n_hits, sum(ms) AS solve_ms,
       coalesce(sum(ms) FILTER (hit), 0) AS saved_ms
FROM h GROUP BY 1, 2
"""
