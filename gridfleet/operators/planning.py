"""Long-term planning: fleet sizes, idle machines, and what an answer cache would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.boards import board_json
from gridfleet.functions.timeutil import utc_day, utc_floor
from gridfleet.operators.queue import fleet_capacity
from gridfleet.operators.requests import admitted, answers, distinct_requests
from gridfleet.operators.sequences import running_sum
from gridfleet.session import cut_lineage

REQUEST = ["fleet_id", "request_id"]
HOUR = 3_600_000_000


def capacity_plan(requests: DataFrame, assignments: DataFrame, workers: DataFrame) -> DataFrame:
    """Per fleet and UTC hour, the most requests that would have run at once had none waited.

    An answered request holds a slot from its arrival for as long as it took to
    solve. ``peak_ts`` is the first instant with the most slots held, and
    ``workers_needed`` the number of the fleet's largest workers that offer them.
    """
    took = F.unix_micros("a.end_ts") - F.unix_micros("a.start_ts")
    held = (distinct_requests(requests.select(*REQUEST, "ts")).join(answers(assignments).where("a is not null"), REQUEST)
            .select("fleet_id", F.unix_micros("ts").alias("start"), (F.unix_micros("ts") + took).alias("stop"))
            .where("start < stop"))
    # Hours that begin while a slot is held get an instant of their own, without a change.
    first, last = F.floor(F.col("start") / HOUR) + 1, F.floor((F.col("stop") - 1) / HOUR)
    hours = F.when(first <= last, F.transform(F.sequence(first, F.greatest(first, last)), lambda h: F.struct(
        (h * HOUR).alias("us"), F.lit(0).alias("change")))).otherwise(F.array())
    changes = F.array(F.struct(F.col("start").alias("us"), F.lit(1).alias("change")),
                      F.struct(F.col("stop").alias("us"), F.lit(-1).alias("change")))
    instants = (held.select("fleet_id", F.inline(F.concat(changes, hours))).groupBy("fleet_id", "us")
                .agg(F.sum("change").alias("change")).withColumn("ts", F.timestamp_micros("us")))
    levels = running_sum(instants, ["fleet_id"], ["us"], {"change": "slots"}, utc_floor("ts", 3600))
    peaks = (levels.groupBy("fleet_id", utc_floor("ts", 3600).alias("hour"))
             .agg(F.max(F.struct("slots", (-F.col("us")).alias("early"))).alias("peak")).where("peak.slots > 0"))
    top = fleet_capacity(workers).where("top_slots > 0").select("fleet_id", "top_slots")
    return peaks.join(top, "fleet_id", "left").select(
        "fleet_id", "hour", F.col("peak.slots").alias("peak_slots"),
        F.timestamp_micros(-F.col("peak.early")).alias("peak_ts"),
        F.ceil(F.col("peak.slots") / F.col("top_slots")).alias("workers_needed"))


def worker_idle_time(samples: DataFrame, pings: DataFrame, assignments: DataFrame, cost_log: DataFrame) -> DataFrame:
    """How long each instance lived, how long it had requests in flight, and what it solved.

    An instance lives from its first to its last sign of life: a CPU sample or an
    answered probe. Overlapping requests count once. They are cut at full hours, so
    that the time of one busy instance is added up by many tasks.
    """
    signs = samples.select("instance_id", "ts").unionByName(pings.where("ok").select("instance_id", "ts"))
    life = signs.groupBy("instance_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    start = F.unix_micros(F.greatest("start_ts", "first_ts"))
    stop = F.unix_micros(F.least(F.coalesce("end_ts", "last_ts"), "last_ts"))
    spans = (assignments.select("instance_id", "start_ts", "end_ts").join(life, "instance_id")
             .select("instance_id", start.alias("start"), stop.alias("stop")).where("start < stop")
             .withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("stop") - 1) / HOUR))))
             .groupBy("instance_id", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"))
             .agg(F.max(F.least("stop", (F.col("hour") + 1) * HOUR)).alias("stop")))
    earlier = Window.partitionBy("instance_id", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("stop") - F.greatest("start", F.max("stop").over(earlier))
    busy = (spans.select("instance_id", F.greatest(new, F.lit(0)).alias("us"))
            .groupBy("instance_id").agg(F.sum("us").alias("busy")))
    solved = (cost_log.groupBy("instance_id", "seq").agg(F.min("cost").alias("cost"))
              .groupBy("instance_id").agg(F.count("*").alias("n_solved"), F.sum("cost").alias("cost")))
    alive, used = F.unix_micros("last_ts") - F.unix_micros("first_ts"), F.coalesce("busy", F.lit(0))
    return life.join(busy, "instance_id", "left").join(solved, "instance_id", "left").select(
        "instance_id", "first_ts", "last_ts", (alive / 1e6).alias("alive_s"), (used / 1e6).alias("busy_s"),
        F.when(alive > 0, 1 - used / alive).alias("idle_share"),
        F.coalesce("n_solved", F.lit(0)).alias("n_solved"), F.coalesce("cost", F.lit(0)).alias("cost"))


def answer_cache_savings(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per fleet and UTC day, the solving time that a cache of answered puzzles would have saved.

    A request is a hit if another one of the fleet with the same strategy and
    board had been answered when it arrived. The cache never forgets.
    """
    puzzle = F.sha2(F.to_json(F.struct("fleet_id", "p.strategy", board_json(F.col("board")).alias("board"))), 256)
    asked = (admitted(requests).where("ok").select(*REQUEST, "ts", puzzle.alias("puzzle"))
             .join(answers(assignments).where("a is not null"), REQUEST)
             .select(*REQUEST, "ts", "puzzle", F.col("a.end_ts").alias("end_ts"),
                     (F.unix_micros("a.end_ts") - F.unix_micros("a.start_ts")).alias("us")))
    asked = cut_lineage(asked)  # short rows, read three times
    first = asked.groupBy("puzzle").agg(F.min(F.struct("end_ts", "request_id", "ts")).alias("first"))
    # The first answer is no other's only for its own request, which matters if clocks differ and it ends before it arrives.
    own = F.col("request_id") == F.col("first.request_id")
    second = (asked.join(first.where("first.end_ts <= first.ts"), "puzzle").where(~own)
              .groupBy("puzzle").agg(F.min("end_ts").alias("second_ts")))
    known = F.when(own, F.col("second_ts")).otherwise(F.col("first.end_ts"))
    hits = asked.join(first, "puzzle").join(second, "puzzle", "left").withColumn(
        "hit", F.coalesce(known <= F.col("ts"), F.lit(False)))
    return hits.groupBy("fleet_id", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_requests"), F.count_if("hit").alias("n_hits"),
        (F.sum("us") / 1000).alias("solve_ms"),
        (F.sum(F.when(F.col("hit"), F.col("us")).otherwise(0)) / 1000).alias("saved_ms"))
