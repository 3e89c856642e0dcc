"""The fleet size that recorded scaling decisions aim for, replayed in order.

A decision changes the size by one, unless that leaves the allowed range. The
size therefore depends on all earlier decisions of the fleet. Each day of a fleet
is first summed up on its own, as the size it ends with for each size it may
start with. Chaining these few numbers gives the true start of each day, from
which all days are replayed side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfleet.functions.timeutil import utc_day
from gridfleet.session import cut_lineage


def scaling_decisions(advice: DataFrame, alerts: DataFrame) -> DataFrame:
    """(fleet_id, ts, source, change) from CPU votes and backlog alerts; even votes decide nothing."""
    vote = F.signum(F.col("n_over") - F.col("n_under")).cast("int")
    cpu = advice.select("fleet_id", F.col("eval_ts").alias("ts"), F.lit("cpu").alias("source"), vote.alias("change"))
    return cpu.where("change <> 0").unionByName(
        alerts.select("fleet_id", "ts", F.lit("backlog").alias("source"), F.lit(1).alias("change")))


def replay_fleet_size(decisions: DataFrame, min_n: int = 1, max_n: int = 5) -> DataFrame:
    """Each decision with ``applied`` and the ``size`` after it; fleets start at ``min_n``.

    Decisions count by time, 'cpu' before 'backlog' at the same instant.
    """
    def after(size: Column, step: Column) -> Column:
        wanted = size + step["change"]
        return F.when(wanted.between(min_n, max_n), wanted).otherwise(size)

    step = F.struct("ts", (F.col("source") != "cpu").alias("late"), "source", "change")
    sizes = F.array(*[F.lit(n) for n in range(min_n, max_n + 1)])
    # A day holds at most one vote per evaluation and one alert per cooldown. Days are read twice
    # below, and the decisions behind them are costly to work out.
    days = cut_lineage(decisions.groupBy("fleet_id", utc_day("ts").alias("day"))
                       .agg(F.array_sort(F.collect_list(step)).alias("steps"))
                       .withColumn("ends", F.transform(sizes, lambda n: F.aggregate("steps", n, after))))

    start = F.struct(F.lit(None).cast("date").alias("day"), F.lit(min_n).alias("size"))
    chained = F.aggregate(
        F.array_sort(F.collect_list(F.struct("day", "ends"))), F.array(start),
        lambda done, d: F.concat(done, F.array(F.struct(
            d["day"].alias("day"), F.get(d["ends"], F.element_at(done, -1)["size"] - min_n).alias("size")))))
    # Each entry holds the size at the end of its day, which is where the next day starts.
    ends = days.groupBy("fleet_id").agg(chained.alias("c"))
    starts = ends.select("fleet_id", F.posexplode("c").alias("at", "end"), "c").select(
        "fleet_id", F.get("c", F.col("at") + 1)["day"].alias("day"), F.col("end.size").alias("start"))

    none = F.array().cast("array<struct<ts:timestamp,source:string,change:int,applied:boolean,size:int>>")
    replayed = F.aggregate(
        "steps", F.struct(F.col("start").alias("size"), none.alias("rows")),
        lambda s, x: F.struct(after(s["size"], x).alias("size"), F.concat(s["rows"], F.array(F.struct(
            x["ts"].alias("ts"), x["source"].alias("source"), x["change"].alias("change"),
            (after(s["size"], x) != s["size"]).alias("applied"), after(s["size"], x).alias("size")))).alias("rows")))
    return days.join(starts, ["fleet_id", "day"]).select("fleet_id", F.inline(replayed["rows"]))
