"""Health probes: unreachable workers, failures and the requests to retry.

A probe that gets no reply within the timeout marks its worker unreachable; a
quick refusal (``ok`` false, short latency) is only an error and, by default,
not reported. A failure starts at a timed-out probe whose previous probe of the
same instance did not time out. Requests in flight on a worker at a failure
must be dispatched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfleet.operators.sequences import asof_join, interval_point_join

INSTANCE = ["fleet_id", "instance_id"]


def timed_out(timeout_ms: int = 3000):
    lat = F.col("latency_ms")
    return lat.isNull() | (lat > timeout_ms)


def unreachable_workers(pings: DataFrame, timeout_ms: int = 3000, include_errors: bool = False) -> DataFrame:
    """One row per probe without a reply in time (and quick errors, if asked)."""
    lat = F.col("latency_ms")
    reason = F.when(lat.isNull(), "no_reply").when(lat > timeout_ms, "timeout")
    if include_errors:
        reason = reason.when(F.col("ok") == F.lit(False), "error")
    return pings.select(*INSTANCE, "ts", "latency_ms", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def failures(pings: DataFrame, timeout_ms: int = 3000) -> DataFrame:
    """Each timed-out probe whose previous probe of the instance did not time out (or none).

    The previous probe comes from a bucketed as-of join, so a long-lived
    instance's probes spread over many tasks.
    """
    probes = pings.select(*INSTANCE, "ts", timed_out(timeout_ms).alias("down")).dropDuplicates()
    prev = asof_join(
        probes.where("down"), probes, INSTANCE, "ts", "ts",
        F.struct(F.unix_micros("ts").alias("t"), F.col("down")), "prev",
        direction="backward", inclusive=False,
    )
    return prev.where(F.col("prev").isNull() | ~F.col("prev.down")).select(
        *INSTANCE, F.col("ts").alias("failed_ts")
    ).distinct()


def first_failures(pings: DataFrame, timeout_ms: int = 3000) -> DataFrame:
    """The first timed-out probe of each instance."""
    return (
        pings.where(timed_out(timeout_ms))
        .groupBy(*INSTANCE)
        .agg(F.min("ts").alias("failed_ts"))
    )


def orphaned_requests(assignments: DataFrame, fails: DataFrame) -> DataFrame:
    """Assignments in flight on a worker at its failure time.

    A bucketed interval join: each assignment meets only the failures of its
    instance in the hours it spans.
    """
    pairs = interval_point_join(
        assignments.select(*INSTANCE, "request_id", "start_ts", "end_ts"),
        fails.select(*INSTANCE, "failed_ts"),
        INSTANCE, "start_ts", "end_ts", "failed_ts",
    )
    return pairs.select("i.fleet_id", "i.instance_id", "p.failed_ts", "i.request_id", "i.start_ts")


def fleet_health_summary(pings: DataFrame, timeout_ms: int = 3000) -> DataFrame:
    """Per fleet and UTC day: probes, no replies, slow replies, refusals and new failure episodes.

    Exact repeated probes count once. A failure episode starts at a timed-out
    probe whose previous probe of the instance did not time out.
    """
    from gridfleet.functions.timeutil import utc_day

    probes = pings.dropDuplicates()
    lat = F.col("latency_ms")
    counts = probes.groupBy("fleet_id", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_probes"),
        F.count_if(lat.isNull()).alias("n_no_reply"),
        F.count_if(lat > timeout_ms).alias("n_slow"),
        F.count_if((F.col("ok") == F.lit(False)) & (lat <= timeout_ms)).alias("n_refused"),
    )
    fails = failures(probes, timeout_ms).groupBy("fleet_id", utc_day("failed_ts").alias("day")).agg(
        F.count("*").alias("n_failures"))
    return counts.join(fails, ["fleet_id", "day"], "left").select(
        "fleet_id", "day", "n_probes", "n_no_reply", "n_slow", "n_refused",
        F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"),
    )
