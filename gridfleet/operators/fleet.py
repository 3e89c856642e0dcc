"""Worker inventory, load snapshots and dispatch ranking.

A worker's capacity is ``cores * threads_per_core`` request slots (a missing
thread count counts as one). The balancer sends each request to the worker with
the most free slots, then the lowest total in-flight cost; a draining worker
with no cost left can be removed; start-up brings a fleet to exactly its
minimum size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.timeutil import utc_floor
from gridfleet.operators.sequences import asof_join, running_sum

INSTANCE = ["fleet_id", "instance_id"]


def has_tag(key: str = "type", value: str = "worker") -> Column:
    """True when the tag list holds exactly this key and value (case and spaces matter)."""
    return F.exists(F.col("tags"), lambda t: (t["key"] == key) & (t["value"] == value))


def slots() -> Column:
    return (F.col("cores") * F.coalesce(F.col("threads_per_core"), F.lit(1))).cast("int")


def select_workers(workers: DataFrame, key: str = "type", value: str = "worker") -> DataFrame:
    """Tagged worker instances that are running or stopped."""
    return workers.where(
        has_tag(key, value) & F.col("state").isin("running", "stopped")
    ).select("instance_id", "fleet_id", "state", "cores", "threads_per_core", "draining")


def fleet_reconciliation(workers: DataFrame, min_n: int = 1) -> DataFrame:
    """Keep, start, terminate or create instances so each fleet starts at min_n.

    Candidates are ranked by instance id; the first min_n are kept (stopped ones
    are started) and the rest terminated. A fleet short of candidates gets one
    'create' row carrying how many to create.
    """
    cands = select_workers(workers)
    w = Window.partitionBy("fleet_id").orderBy("instance_id")
    ranked = cands.withColumn("rk", F.row_number().over(w))
    action = (
        F.when(F.col("rk") > min_n, "terminate")
        .when(F.col("state") == "running", "keep")
        .otherwise("start")
    )
    rows = ranked.select("fleet_id", "instance_id", action.alias("action"), F.lit(0).alias("n_create"))
    counts = (
        workers.select("fleet_id").distinct()
        .join(cands.groupBy("fleet_id").agg(F.count("*").alias("n")), "fleet_id", "left")
        .select("fleet_id", (F.lit(min_n) - F.coalesce("n", F.lit(0))).cast("int").alias("short"))
        .where(F.col("short") > 0)
        .select("fleet_id", F.lit(None).cast("bigint").alias("instance_id"),
                F.lit("create").alias("action"), F.col("short").alias("n_create"))
    )
    return rows.unionByName(counts)


def running_workers(workers: DataFrame) -> DataFrame:
    return workers.where(F.col("state") == "running").select(
        *INSTANCE, slots().alias("slots"), "draining"
    )


def in_flight_at(assignments: DataFrame, at: Column) -> DataFrame:
    """Assignments running at ``at``: started by then and not yet ended."""
    return assignments.where(
        (F.col("start_ts") <= at) & (F.col("end_ts").isNull() | (at < F.col("end_ts")))
    )


def worker_load(workers: DataFrame, assignments: DataFrame, at: Column) -> DataFrame:
    """Load per running worker at one instant.

    The filter on start_ts reaches the Parquet scan; the per-instance aggregate
    runs map-side before the shuffle and joins a table of one row per worker.
    """
    load = (
        in_flight_at(assignments, at)
        .groupBy(*INSTANCE)
        .agg(F.count("*").alias("in_flight"), F.sum("cost").alias("total_cost"))
    )
    out = running_workers(workers).join(load, INSTANCE, "left").select(
        *INSTANCE, "slots",
        F.coalesce("in_flight", F.lit(0)).cast("bigint").alias("in_flight"),
        F.coalesce("total_cost", F.lit(0)).cast("bigint").alias("total_cost"),
        "draining",
    )
    free = F.col("slots").cast("bigint") - F.col("in_flight")
    return out.select(
        *INSTANCE, "slots", "in_flight", "total_cost", free.alias("free_slots"),
        ((~F.col("draining")) & (free >= 1)).alias("available"),
        (F.col("draining") & (F.col("total_cost") == 0)).alias("removable"),
    )


def rank_workers(load: DataFrame) -> DataFrame:
    """Dispatch rank per fleet: most free slots, then lowest total cost, then lowest id."""
    w = Window.partitionBy("fleet_id").orderBy(
        F.col("free_slots").desc(), F.col("total_cost").asc(), F.col("instance_id").asc()
    )
    return load.withColumn("rank", F.row_number().over(w).cast("int"))


def load_timeline(assignments: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Requests in flight and their total cost per worker after every start or end.

    Each assignment is +1/+cost at its start and -1/-cost at its end. Events are
    first summed per (instance, instant) - map-side - and the running totals then
    run in two levels (per day, plus a carry of earlier days), so one busy worker
    does not put its whole history in one task.
    """
    starts = assignments.select(*INSTANCE, F.col("start_ts").alias("ts"),
                                F.lit(1).alias("d_n"), F.col("cost").alias("d_cost"))
    ends = assignments.where(F.col("end_ts").isNotNull()).select(
        *INSTANCE, F.col("end_ts").alias("ts"), F.lit(-1).alias("d_n"), (-F.col("cost")).alias("d_cost"))
    per_instant = starts.unionByName(ends).groupBy(*INSTANCE, "ts").agg(
        F.sum("d_n").alias("d_n"), F.sum("d_cost").alias("d_cost"))
    out = running_sum(
        per_instant, INSTANCE, ["ts"], {"d_n": "in_flight", "d_cost": "total_cost"},
        utc_floor("ts", bucket_seconds),
    )
    return out.select(*INSTANCE, "ts", F.col("in_flight").cast("bigint"),
                      F.col("total_cost").cast("bigint"))


def load_at_times(timeline: DataFrame, probes: DataFrame, time_col: str) -> DataFrame:
    """Worker load at each probe (fleet_id, instance_id, time): the latest timeline row at or before it."""
    got = asof_join(
        probes, timeline, INSTANCE, time_col, "ts",
        F.struct("ts", "in_flight", "total_cost"), "__load", direction="backward", inclusive=True,
    )
    return got.select(
        *probes.columns,
        F.coalesce(F.col("__load.in_flight"), F.lit(0)).alias("in_flight"),
        F.coalesce(F.col("__load.total_cost"), F.lit(0)).alias("total_cost"),
    )
