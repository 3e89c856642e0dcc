"""Telemetry jobs over ``cpu_samples``: peaks, windowed utilisation, the scaling vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.operators import fleet as fl
from gridfleet.operators import telemetry as tm
from gridfleet.plans.common import instant, micros_literal, table, write_result
from gridfleet.session import cut_lineage


def samples(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "cpu_samples")


def fleet_scaling_advice(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Every two minutes per fleet: scale out, scale in or hold; written as the advice table."""
    advice = tm.fleet_scaling_advice(samples(spark, root))
    return write_result(advice, "fleet_scaling_advice") if write else advice


def period_peaks(spark: SparkSession, root: str, period: int = 60) -> DataFrame:
    return tm.period_peaks(samples(spark, root), period)


def window_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return tm.window_utilisation(tm.period_peaks(samples(spark, root)))


def metric_average(spark: SparkSession, root: str) -> DataFrame:
    return tm.metric_average(tm.period_peaks(samples(spark, root)))


def metric_percentile(spark: SparkSession, root: str, p: float = 0.9) -> DataFrame:
    return tm.hourly_metric(samples(spark, root), p)


def metric_median(spark: SparkSession, root: str) -> DataFrame:
    return tm.hourly_metric(samples(spark, root), 0.5)


def classify_load(spark: SparkSession, root: str, low: float = 40.0, high: float = 60.0) -> DataFrame:
    return tm.classify_load(tm.window_utilisation(tm.period_peaks(samples(spark, root))), low, high)


def scan_metrics(spark: SparkSession, root: str, at=None, lookback: int = 360) -> DataFrame:
    """Samples in the look-back range before ``at`` (default: the evaluation after the last sample)."""
    df = samples(spark, root)
    at_col = instant(at)
    if at_col is None:
        last = df.agg(F.max(F.unix_micros("ts")).alias("t")).first()["t"]
        step = 120 * 1_000_000
        at_col = micros_literal(((last // step) + 1) * step if last is not None else 0)
    return tm.scan_metrics(df, at_col, lookback)


def scale_in_candidate(spark: SparkSession, root: str) -> DataFrame:
    """For each 'in' vote, the underloaded worker to drain."""
    states = cut_lineage(tm.classify_load(tm.window_utilisation(tm.period_peaks(samples(spark, root)))))
    advice = tm.scaling_advice(states)
    under = states.where(F.col("state") == "underloaded").join(
        advice.where(F.col("action") == "in").select("fleet_id", "eval_ts"), ["fleet_id", "eval_ts"], "left_semi"
    ).select("fleet_id", "instance_id", "eval_ts")
    workers = fl.running_workers(table(spark, root, "workers"))
    timeline = fl.load_timeline(table(spark, root, "assignments"))
    load = fl.load_at_times(timeline, under, "eval_ts").join(workers, ["fleet_id", "instance_id"]).select(
        "fleet_id", "instance_id", "eval_ts",
        (F.col("slots").cast("bigint") - F.col("in_flight")).alias("free_slots"), "total_cost",
    )
    return tm.scale_in_candidate(states, advice, load)


def scaling_rule_comparison(spark: SparkSession, root: str, reducers=None) -> DataFrame:
    """How the scaling votes would have gone under other ways of reducing CPU peaks, your own included."""
    return tm.compare_reducers(samples(spark, root), reducers)


def fleet_cpu_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return tm.fleet_cpu_percentiles_approx(samples(spark, root))


# Reference SQL (DuckDB, tables as views under their own names) stating what
# each job returns; tests compare the Spark plans with it. Times are cut on
# epoch microseconds so they are UTC; nearest ranks are written out, since
# DuckDB's quantile_disc picks a different rank for some p * n.

PERIOD_PEAKS_SQL = """
SELECT fleet_id, instance_id,
       to_timestamp((epoch_us(ts) // 60000000) * 60) AS period_start,
       max(cpu) AS peak
FROM cpu_samples WHERE cpu IS NOT NULL
GROUP BY 1, 2, 3
"""

_WINDOWS_SQL = """
WITH peaks AS (
  SELECT fleet_id, instance_id, (epoch_us(ts) // 60000000) * 60 AS p, max(cpu) AS peak
  FROM cpu_samples WHERE cpu IS NOT NULL GROUP BY 1, 2, 3
), win AS (
  SELECT fleet_id, instance_id, peak, unnest(generate_series(((p + 60 + 119) // 120) * 120, p + 360, 120)) AS t
  FROM peaks
), util AS (
  SELECT fleet_id, instance_id, t, count(*) AS n_peaks,
         list_sort(list(peak))[CAST(ceil(count(*) / 2.0) AS INTEGER)] AS utilisation,
         avg(peak) AS mean_peak
  FROM win GROUP BY 1, 2, 3 HAVING count(*) >= 5
), states AS (
  SELECT *, CASE WHEN utilisation >= 60 THEN 'overloaded'
                 WHEN utilisation <= 40 THEN 'underloaded' ELSE 'normal' END AS state
  FROM util
)
"""

WINDOW_UTILISATION_SQL = _WINDOWS_SQL + """
SELECT fleet_id, instance_id, to_timestamp(t) AS eval_ts, CAST(n_peaks AS INTEGER) AS n_peaks, utilisation
FROM util
"""

METRIC_AVERAGE_SQL = _WINDOWS_SQL + """
SELECT fleet_id, instance_id, to_timestamp(t) AS eval_ts, mean_peak AS value FROM util
"""

CLASSIFY_LOAD_SQL = _WINDOWS_SQL + """
SELECT fleet_id, instance_id, to_timestamp(t) AS eval_ts, utilisation, state FROM states
"""

FLEET_SCALING_ADVICE_SQL = _WINDOWS_SQL + """
, votes AS (
  SELECT fleet_id, t, CAST(count(*) AS INTEGER) AS n_workers,
         CAST(count_if(state = 'overloaded') AS INTEGER) AS n_over,
         CAST(count_if(state = 'underloaded') AS INTEGER) AS n_under
  FROM states GROUP BY 1, 2
)
SELECT fleet_id, to_timestamp(t) AS eval_ts, n_workers, n_over, n_under,
       CASE WHEN n_over > 0 AND n_under > 0 THEN 'imbalanced' WHEN n_over > 0 THEN 'overloaded'
            WHEN n_under > 0 THEN 'underloaded' ELSE 'balanced' END AS balance,
       CASE WHEN n_over > n_under AND n_workers < 5 THEN 'out'
            WHEN n_under > n_over AND n_workers > 1 THEN 'in' ELSE 'hold' END AS action
FROM votes
"""

SCALING_RULE_COMPARISON_SQL = _WINDOWS_SQL + """
, sorted AS (
  SELECT fleet_id, instance_id, t, count(*) AS m, list_sort(list(peak)) AS p
  FROM win GROUP BY 1, 2, 3 HAVING count(*) >= 5
), used AS (
  SELECT fleet_id, t, 'median' AS reducer, p[(m + 1) // 2] AS u FROM sorted
  UNION ALL SELECT fleet_id, t, 'average', list_sum(p) / m FROM sorted
  UNION ALL SELECT fleet_id, t, 'percentile', p[(3 * m + 3) // 4] FROM sorted
  UNION ALL SELECT fleet_id, t, 'trimmed', list_sum(p[2:m - 1]) / (m - 2) FROM sorted
), sums AS (
  SELECT reducer, fleet_id, t, count(*) AS n, count_if(u >= 60) AS o, count_if(u <= 40) AS d FROM used GROUP BY 1, 2, 3
), acts AS (
  SELECT reducer, fleet_id, t,
         CASE WHEN o > d AND n < 5 THEN 'out' WHEN d > o AND n > 1 THEN 'in' ELSE 'hold' END AS action FROM sums
)
SELECT a.reducer, a.fleet_id, count(*) AS n_votes, CAST(count_if(a.action = 'out') AS BIGINT) AS n_out,
       CAST(count_if(a.action = 'in') AS BIGINT) AS n_in, CAST(count_if(a.action = 'hold') AS BIGINT) AS n_hold,
       CAST(count_if(a.action <> b.action) AS BIGINT) AS n_differ
FROM acts a JOIN acts b ON b.fleet_id = a.fleet_id AND b.t = a.t AND b.reducer = 'median'
GROUP BY 1, 2
"""


def _hourly_sql(p: float) -> str:
    return f"""
WITH d AS (SELECT DISTINCT fleet_id, instance_id, ts, cpu FROM cpu_samples WHERE cpu IS NOT NULL)
SELECT fleet_id, instance_id, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour,
       list_sort(list(cpu))[CAST(ceil(CAST({p!r} AS DOUBLE) * count(*)) AS INTEGER)] AS value
FROM d GROUP BY 1, 2, 3
"""


METRIC_PERCENTILE_SQL = _hourly_sql(0.9)
METRIC_MEDIAN_SQL = _hourly_sql(0.5)

SCAN_METRICS_SQL = """
WITH eval AS (SELECT ((max(epoch_us(ts)) // 120000000) + 1) * 120000000 AS t FROM cpu_samples)
SELECT fleet_id, instance_id, ts, cpu FROM cpu_samples, eval
WHERE epoch_us(ts) >= eval.t - 360000000 AND epoch_us(ts) < eval.t
"""
