"""Balancer logs: typed records, queue depth, waiting times and backlog alerts.

The balancer logs every enqueue and dequeue with the backlog it saw. From those
lines we recount the queue, time each request's wait, and raise scale-out alerts
when the backlog is too deep for the fleet's capacity. Alerts are debounced: one
passes only once the cooldown since the last passed alert is over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfleet.functions.logs import parse_line
from gridfleet.functions.timeutil import millis_between
from gridfleet.operators.fleet import has_tag, slots
from gridfleet.operators.sequences import debounce, running_sum

RECORD_COLUMNS = ["fleet_id", "line_no", "parsed", "ts", "level", "tag", "message",
                  "event", "request_id", "pending"]


def parse_service_log(lines: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """One typed record per log line; lines that do not parse keep parsed = false.

    ``keep_unparsed`` adds column ``value`` with the text of those lines.
    """
    records = lines.select("fleet_id", "line_no", parse_line("value").alias("r"), "value")
    text = [F.when(~F.col("r.parsed"), F.col("value")).alias("value")] if keep_unparsed else []
    return records.select("fleet_id", "line_no", "r.*", *text)


def unparsed_lines(records: DataFrame) -> DataFrame:
    """The log lines that did not parse, as they were, from records that keep them."""
    return records.where(~F.col("parsed")).select("fleet_id", "line_no", "value")


def queue_events(records: DataFrame) -> DataFrame:
    return records.where(F.col("event").isin("enqueue", "dequeue"))


def queue_depth(records: DataFrame, lines_per_bucket: int = 1 << 20) -> DataFrame:
    """Recounted queue depth after each queue event, per fleet in line order.

    A two-level running sum over blocks of line numbers, so one fleet's long
    log spreads across tasks.
    """
    ev = queue_events(records).withColumn(
        "delta", F.when(F.col("event") == "enqueue", 1).otherwise(-1).cast("bigint"))
    out = running_sum(ev, ["fleet_id"], ["line_no"], {"delta": "depth"},
                      F.floor(F.col("line_no") / lines_per_bucket))
    return out.select("fleet_id", "line_no", "ts", "request_id",
                      F.col("depth").cast("bigint"), F.col("pending").alias("logged_pending"))


def queue_wait(records: DataFrame) -> DataFrame:
    """Time in queue per request: earliest enqueue to the earliest dequeue at or after it."""
    ev = queue_events(records)
    key = ["fleet_id", "request_id"]
    enq = ev.where(F.col("event") == "enqueue").groupBy(*key).agg(F.min("ts").alias("enqueue_ts"))
    deq = ev.where(F.col("event") == "dequeue").select(*key, F.col("ts").alias("d_ts"))
    return (
        enq.join(deq, key)
        .where(F.col("d_ts") >= F.col("enqueue_ts"))
        .groupBy(*key, "enqueue_ts")
        .agg(F.min("d_ts").alias("dequeue_ts"))
        .select(*key, "enqueue_ts", "dequeue_ts",
                millis_between("dequeue_ts", "enqueue_ts").alias("wait_ms"))
    )


def fleet_capacity(workers: DataFrame) -> DataFrame:
    """Running tagged workers per fleet and the largest slot count among them."""
    return (
        workers.where((F.col("state") == "running") & has_tag("type", "worker"))
        .groupBy("fleet_id")
        .agg(F.count("*").alias("workers"), F.max(slots()).alias("top_slots"))
    )


def backlog_flags(records: DataFrame, workers: DataFrame, factor: int = 5) -> DataFrame:
    """Flag queue events with ``pending div (top_slots * workers) >= factor * top_slots``."""
    cap = fleet_capacity(workers)
    ev = queue_events(records).join(cap, "fleet_id", "left")
    top = F.col("top_slots").cast("bigint")
    # Integer division, as the balancer computes it.
    per_worker = F.expr("CASE WHEN top_slots * workers > 0 THEN pending div (top_slots * workers) END")
    alert = F.coalesce(per_worker >= factor * top, F.lit(False))
    return ev.select("fleet_id", "line_no", "ts", "pending", alert.alias("alert"))


def backlog_alerts(records: DataFrame, workers: DataFrame, cooldown_s: int = 75) -> DataFrame:
    """Debounced alerts per fleet in (ts, line_no) order; refused alerts do not extend the wait."""
    flags = backlog_flags(records, workers).where("alert").drop("alert")
    return debounce(flags, ["fleet_id"], "ts", "line_no", cooldown_s).select(
        "fleet_id", "ts", "line_no", "pending"
    )
