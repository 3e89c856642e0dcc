"""Cost jobs over ``block_hits``, ``instructions``, ``requests`` and ``cost_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.functions.timeutil import MICROS_PER_SECOND, utc_floor
from gridfleet.operators import cost_fit
from gridfleet.operators import cost_model as cm
from gridfleet.operators import costs as co
from gridfleet.plans.common import instant, micros_literal, table, write_result
from gridfleet.plans.requests import _DISTINCT, _PIECES
from gridfleet.session import job_dir
from gridfleet.sources import cost_log_text, versioned
from gridfleet.sources.batches import BatchTable

DAY_SECONDS = 86_400


def instruction_mix(spark: SparkSession, root: str) -> DataFrame:
    return co.instruction_mix(table(spark, root, "instructions"))


def request_counters(spark: SparkSession, root: str) -> DataFrame:
    return co.request_counters(table(spark, root, "block_hits"), instruction_mix(spark, root))


def weighted_cost(spark: SparkSession, root: str) -> DataFrame:
    return co.weighted_cost(request_counters(spark, root))


def _log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "cost_log")


def lookup_costs(spark: SparkSession, root: str) -> DataFrame:
    return co.lookup_costs(table(spark, root, "requests"), co.cost_table(_log(spark, root)))


def costs_as_of(spark: SparkSession, root: str) -> DataFrame:
    return co.costs_as_of(table(spark, root, "requests"), _log(spark, root)).select(
        "request_id", "stored_cost", "stored_seq")


def _training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed requests with a strategy, and the cost stored before each arrived (y)."""
    feats = co.request_features(table(spark, root, "requests"))
    asof = co.costs_as_of(table(spark, root, "requests"), _log(spark, root)).select("request_id", "stored_cost")
    return feats.join(asof, "request_id").withColumnRenamed("stored_cost", "y")


def fit_cost_model(spark: SparkSession, root: str) -> DataFrame:
    return cm.fit_models(_training_rows(spark, root))


def predict_cost(spark: SparkSession, root: str) -> DataFrame:
    feats = co.request_features(table(spark, root, "requests"))
    return cm.predict(feats, fit_cost_model(spark, root)).select("request_id", "strategy", "prediction")


def estimate_costs(spark: SparkSession, root: str) -> DataFrame:
    pred = predict_cost(spark, root)
    hits = lookup_costs(spark, root)
    out = pred.join(hits, "request_id", "left")
    return out.select(
        "request_id",
        F.when(F.col("hit"), F.col("stored_cost")).otherwise(cm.truncate_cost(F.col("prediction"))).alias("cost"),
        F.when(F.col("hit"), "stored").otherwise("model").alias("source"),
    )


def request_cost_estimates(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The balancer's estimate per request, online per strategy; written as a table."""
    est = cm.online_estimates(_training_rows(spark, root))
    return write_result(est, "request_cost_estimates") if write else est


def estimate_error_report(spark: SparkSession, root: str) -> DataFrame:
    """How far model estimates were from the cost later recorded, by strategy and board rows."""
    est = request_cost_estimates(spark, root, write=False).where(
        (F.col("source") == "model") & ~F.isnan("estimate") & (F.abs("estimate") < F.lit(float("inf")))
    )
    reqs = co.request_features(table(spark, root, "requests")).select("request_id", "query", "ts", "n1")
    actual = co.next_cost_after(reqs.join(est.select("request_id", "strategy", "estimate"), "request_id"),
                                _log(spark, root))
    err = F.abs(F.col("estimate") - F.col("actual"))
    return (
        actual.where(F.col("actual").isNotNull())
        .groupBy("strategy", "n1")
        .agg(F.count("*").alias("n"), F.avg(err).alias("mean_abs_error"),
             F.avg(F.when(F.col("actual") > 0, err / F.col("actual"))).alias("mean_rel_error"))
    )


def cost_by_puzzle_size(spark: SparkSession, root: str) -> DataFrame:
    return co.cost_by_puzzle_size(_log(spark, root))


def strategy_savings(spark: SparkSession, root: str) -> DataFrame:
    """What each puzzle cost under each strategy, and what always using the cheapest had saved."""
    return co.strategy_savings(table(spark, root, "cost_log"))


def method_cost_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which methods of the solver cause the cost under each strategy."""
    return co.method_cost_profile(
        table(spark, root, "block_hits"), table(spark, root, "instructions"), table(spark, root, "requests"))


def predictor_settings(spark: SparkSession, root: str) -> DataFrame:
    """Start settings for the online cost models, from all recorded costs."""
    return cost_fit.predictor_settings(_log(spark, root))


def upsert_costs(spark: SparkSession, root: str, split="2026-03-09 00:00:00",
                 table_root: str | None = None) -> DataFrame:
    """Merge the log's later records into the table built from its earlier ones, as a new version."""
    at = instant(split)
    log = _log(spark, root)
    base = table_root or job_dir(spark, "cost_table")
    if versioned.read_latest(spark, base) is None:
        versioned.update(spark, base, lambda table: co.upsert_costs(table, log.where(F.col("ts") < at)))
    later = log.where(~(F.col("ts") < at))
    return spark.read.parquet(versioned.update(spark, base, lambda table: co.upsert_costs(table, later)))


def compact_cost_table(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Append the log day by day, then compact: the current cost per query, and how many older ones went."""
    log = _log(spark, root)
    costs = BatchTable(spark, table_root or job_dir(spark, "cost_batches"))
    days = log.select(F.unix_micros(utc_floor("ts", DAY_SECONDS)).alias("start")).distinct().collect()
    for (start,) in days:
        end = start + DAY_SECONDS * MICROS_PER_SECOND
        costs.append(log.where((F.col("ts") >= micros_literal(start)) & (F.col("ts") < micros_literal(end)))
                     .select("query", "cost", "ts", "seq"))
    compacted = costs.compact(co.compact_costs)
    if compacted is None:
        return co.compact_costs(log)
    costs.remove_replaced()
    return compacted


def record_request_costs(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Weighted costs of profiled requests upserted into the query-keyed table (a new version)."""
    sources = [table(spark, root, name) for name in ("block_hits", "instructions", "requests")]
    path = versioned.update(spark, table_root or job_dir(spark, "request_cost_table"),
                            lambda existing: co.record_request_costs(*sources, existing))
    return spark.read.parquet(path).select("query", "cost", "request_id")


def write_cost_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cost record appended as two text lines; returns the written lines."""
    path = out or job_dir(spark, "cost_log_text")
    cost_log_text.write_cost_log(_log(spark, root), path)
    return spark.read.text(path)


def read_cost_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the cost log as text, then load it back into (query, cost) records."""
    path = job_dir(spark, "cost_log_text")
    cost_log_text.write_cost_log(_log(spark, root), path)
    return cost_log_text.read_cost_log(spark, path)


_MIX = """
i AS (SELECT DISTINCT block_id, pos, opcode FROM instructions),
l AS (SELECT block_id, max(pos) AS last_pos, arg_max(opcode, pos) AS last_op, count(*) AS size FROM i GROUP BY 1),
c AS (SELECT i.block_id, count_if(opcode IN (187, 188, 189, 197)) AS alloc,
             count_if(opcode BETWEEN 21 AND 86 OR opcode IN (180, 181)) AS ls
      FROM i JOIN l USING (block_id) WHERE pos <> last_pos GROUP BY 1),
mix AS (
  SELECT l.block_id, CAST(coalesce(alloc, 0) AS BIGINT) AS alloc, CAST(coalesce(ls, 0) AS BIGINT) AS load_store,
         CAST(CASE WHEN last_op BETWEEN 153 AND 166 OR last_op IN (198, 199) THEN 1 ELSE 0 END AS BIGINT) AS branch,
         size FROM l LEFT JOIN c USING (block_id)),
mix4 AS (SELECT block_id, alloc, load_store, branch,
                CAST(size - alloc - load_store - branch AS BIGINT) AS other FROM mix),
h AS (SELECT DISTINCT * FROM block_hits),
counters AS (
  SELECT request_id, CAST(coalesce(sum(hits * alloc), 0) AS BIGINT) AS alloc,
         CAST(coalesce(sum(hits * load_store), 0) AS BIGINT) AS load_store,
         CAST(coalesce(sum(hits * branch), 0) AS BIGINT) AS branch,
         CAST(coalesce(sum(hits * other), 0) AS BIGINT) AS other
  FROM h LEFT JOIN mix4 USING (block_id) GROUP BY 1),
weighted AS (SELECT request_id, CAST(1000 * alloc + 5 * load_store + 4 * branch + 3 * other AS BIGINT) AS cost
             FROM counters)
"""

INSTRUCTION_MIX_SQL = f"WITH {_MIX} SELECT * FROM mix4"
REQUEST_COUNTERS_SQL = f"WITH {_MIX} SELECT * FROM counters"
WEIGHTED_COST_SQL = f"WITH {_MIX} SELECT * FROM weighted"

_TABLE = """
latest AS (SELECT query, cost, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY ts DESC, seq DESC) AS rn FROM cost_log) WHERE rn = 1),
dr AS (SELECT DISTINCT ON (request_id) request_id, query, ts FROM requests)
"""

LOOKUP_COSTS_SQL = f"WITH {_TABLE}" + """
SELECT dr.request_id, latest.cost AS stored_cost, latest.cost IS NOT NULL AS hit
FROM dr LEFT JOIN latest USING (query)
"""

COSTS_AS_OF_SQL = f"WITH {_TABLE}" + """
, m AS (SELECT dr.request_id, c.cost, c.seq,
               row_number() OVER (PARTITION BY dr.request_id ORDER BY c.ts DESC, c.seq DESC) AS rn
        FROM dr JOIN cost_log c ON c.query = dr.query AND c.ts < dr.ts)
SELECT dr.request_id, m.cost AS stored_cost, m.seq AS stored_seq
FROM dr LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (request_id)
"""

UPSERT_COSTS_SQL = f"WITH {_TABLE} SELECT query, cost, ts, seq FROM latest"

COMPACT_COST_TABLE_SQL = f"WITH {_TABLE}" + """
, n AS (SELECT query, count(DISTINCT seq) - 1 AS superseded FROM cost_log GROUP BY 1)
SELECT query, cost, ts, seq, superseded FROM latest JOIN n USING (query)
"""

READ_COST_LOG_SQL = "SELECT query, cost FROM cost_log"

WRITE_COST_LOG_SQL = """
SELECT 'Query: ' || query AS value FROM cost_log
UNION ALL
SELECT 'Cost: ' || CAST(cost AS VARCHAR) FROM cost_log
"""

METHOD_COST_PROFILE_SQL = f"WITH {_MIX}, {_DISTINCT}, {_PIECES}" + """
, m AS (SELECT block_id, arg_min(method, pos) AS method FROM instructions GROUP BY 1),
x AS (SELECT strategy, method, request_id, hits * (1000 * alloc + 5 * load_store + 4 * branch + 3 * other) AS cost
      FROM h JOIN mix4 USING (block_id) JOIN m USING (block_id) LEFT JOIN q USING (request_id)),
g AS (SELECT strategy, method, count(DISTINCT request_id) AS n_requests, CAST(sum(cost) AS BIGINT) AS cost
      FROM x GROUP BY 1, 2)
SELECT *, cost / nullif(sum(cost) OVER (PARTITION BY strategy), 0) AS share FROM g
"""

RECORD_REQUEST_COSTS_SQL = f"WITH {_MIX}, {_TABLE}" + """
, j AS (SELECT dr.query, w.cost, w.request_id,
               row_number() OVER (PARTITION BY dr.query ORDER BY dr.ts DESC, w.request_id DESC) AS rn
        FROM weighted w JOIN dr USING (request_id))
SELECT query, cost, request_id FROM j WHERE rn = 1
"""

COST_BY_PUZZLE_SIZE_SQL = f"WITH {_TABLE}" + """
, r AS (SELECT row_number() OVER () AS request_id, CAST(NULL AS BIGINT) AS fleet_id,
               CAST(NULL AS TIMESTAMPTZ) AS ts, query,
               CAST(NULL AS VARCHAR) AS board_json, cost FROM latest),
""" + _PIECES.strip() + """
SELECT q.strategy, q.n1, q.n2, count(*) AS n_queries, min(r.cost) AS min_cost, max(r.cost) AS max_cost,
       avg(CAST(r.cost AS DOUBLE)) AS avg_cost
FROM q JOIN r USING (request_id) WHERE q.ok GROUP BY 1, 2, 3
"""
