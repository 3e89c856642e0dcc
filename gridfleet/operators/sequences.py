"""Ordered computations over keyed event sequences, built so hot keys split.

A window partitioned by one key sends all of that key's rows to one task, which
is the skew trap when one key (a popular query, a busy instance, a large fleet)
holds a large share of the rows. The helpers here work in two levels instead:

1. rows are cut into buckets of their time (or order) column, and each
   (key, bucket) is processed as its own window partition, in parallel;
2. one summary row per (key, bucket) - a tiny table - carries what earlier (or
   later) buckets contribute, and joins back on (key, bucket).

A key holding a third of all rows thus spreads over as many tasks as it has
buckets, and every frame used is ``unboundedPreceding .. current`` (linear).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.session import cut_lineage


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, str],
    bucket: Column,
) -> DataFrame:
    """Add inclusive running sums of ``values`` (source -> output name) per key.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    the day of a timestamp, or ``line_no div 1e6``).
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    local_w = (
        Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    local = with_bucket
    for src, out in values.items():
        local = local.withColumn(f"__local_{out}", F.sum(src).over(local_w))
    totals = with_bucket.groupBy(*keys, b).agg(
        *[F.sum(src).alias(f"__total_{out}") for src, out in values.items()]
    )
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, b,
        *[F.coalesce(F.sum(f"__total_{out}").over(carry_w), F.lit(0)).alias(f"__carry_{out}")
          for out in values.values()],
    )
    joined = local.join(carry, [*keys, b], "left")
    for out in values.values():
        joined = joined.withColumn(out, F.col(f"__local_{out}") + F.col(f"__carry_{out}"))
    drop = [b] + [f"__{k}_{out}" for out in values.values() for k in ("local", "carry")]
    return joined.drop(*drop)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    right_value: Column,
    out: str,
    direction: str = "backward",
    inclusive: bool = False,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Attach to each left row the best right row of the same key in time.

    ``right_value`` is a struct whose first field is the right time (or any
    value ordered like it) and whose remaining fields break ties; "best" is the
    largest such struct with ``right_time < left_time`` (``<=`` if inclusive)
    for ``backward``, or the smallest with ``right_time > left_time`` (``>=``)
    for ``forward``. Returns ``left`` plus column ``out`` (null when none).

    Left rows travel through the union with their own columns, so no row ids
    are needed and a recomputed stage gives the same answer.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction is 'backward' or 'forward'")
    back = direction == "backward"
    step = bucket_seconds * 1_000_000
    vtype = right.select(right_value.alias("v")).schema["v"].dataType
    lcols = [f for f in left.schema.fields if f.name not in keys]
    lside = left.select(
        *keys, *[F.col(f.name) for f in lcols],
        F.unix_micros(left_time).alias("__t"), F.lit(None).cast(vtype).alias("__v"),
        F.lit(1).alias("__is_left"),
    )
    rside = right.select(
        *keys, *[F.lit(None).cast(f.dataType).alias(f.name) for f in lcols],
        F.unix_micros(right_time).alias("__t"), right_value.alias("__v"),
        F.lit(0).alias("__is_left"),
    )
    both = lside.unionByName(rside).withColumn("__b", F.floor(F.col("__t") / step))
    # At equal times, right rows sorted first are included (inclusive), last excluded.
    side = F.col("__is_left") if inclusive else (1 - F.col("__is_left"))
    time_order = F.col("__t") if back else F.col("__t").desc()
    frame = Window.partitionBy(*keys, "__b").orderBy(time_order, side).rowsBetween(
        Window.unboundedPreceding, 0)
    agg = F.max if back else F.min
    local = both.withColumn("__local", agg("__v").over(frame)).where(F.col("__is_left") == 1)
    # One summary row per (key, bucket): the best right row inside it; buckets
    # holding only left rows get a null summary so they still receive a carry.
    summary = both.groupBy(*keys, "__b").agg(agg("__v").alias("__s"))
    carry_frame = Window.partitionBy(*keys).orderBy(
        F.col("__b") if back else F.col("__b").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "__b", agg("__s").over(carry_frame).alias("__carry"))
    pick = F.greatest("__local", "__carry") if back else F.least("__local", "__carry")
    return (
        local.join(carry, [*keys, "__b"], "left")
        .select(*[F.col(c) for c in left.columns], pick.alias(out))
    )


def debounce(events: DataFrame, keys: list[str], ts: str, tiebreak: str, cooldown_s: int,
             bucket_seconds: int = 3600) -> DataFrame:
    """Keep an event if it is its key's first, or at least ``cooldown_s`` after the last kept one.

    Refused events do not extend the wait, so the kept events form a chain: the
    successor of a kept event is the first event (by ts, then ``tiebreak``) at
    least ``cooldown_s`` later. Successors come from a forward as-of join, and
    the chain is walked by pointer doubling: with jumps J_k of 2^k links, the
    kept set S grows as S <- S + J_k(S), J_{k+1} = J_k o J_k, until no jump is
    left. Each round is a join over all keys at once, log2(chain length) rounds
    in total, and no key's events are gathered in one task.

    Every burst head (an event with no other event in the cooldown before it)
    always passes. So each burst has a chain of its own: links that lead to the
    next head are left out, and the rounds follow the longest burst, not the
    whole history of a key.
    """
    us = cooldown_s * 1_000_000
    events = cut_lineage(events)  # few rows, read by every branch below
    node = F.struct(F.unix_micros(ts).alias("t"), F.col(tiebreak).cast("bigint").alias("tb"))
    nodes = events.select(*keys, ts, tiebreak, node.alias("node"))
    before = asof_join(
        nodes, nodes, keys, ts, ts, F.col("node"), "before",
        direction="backward", inclusive=False, bucket_seconds=bucket_seconds,
    )
    apart = F.col("before").isNull() | (F.col("node.t") - F.col("before.t") >= us)
    nodes = cut_lineage(before.select(*keys, ts, "node", apart.alias("apart")))
    # Head: first at its instant and no event in the cooldown before it.
    first_at_instant = nodes.where("apart").groupBy(*keys, F.col("node.t").alias("__t0")).agg(
        F.min("node.tb").alias("__min_tb"))
    heads = (
        nodes.where("apart").withColumn("__t0", F.col("node.t"))
        .join(first_at_instant, [*keys, "__t0"])
        .where(F.col("__min_tb") == F.col("node.tb"))
        .select(*keys, "node")
    )
    ready = nodes.select(*keys, "node", F.timestamp_micros(F.col("node.t") + us).alias("__ready"))
    linked = asof_join(
        ready, nodes, keys, "__ready", ts, F.struct("node", "apart"), "nxt",
        direction="forward", inclusive=True, bucket_seconds=bucket_seconds,
    )
    jump = cut_lineage(linked.where(~F.col("nxt.apart")).select(*keys, "node", F.col("nxt.node").alias("nxt")))
    kept = cut_lineage(heads)
    while True:
        reached = kept.join(jump, [*keys, "node"]).select(*keys, F.col("nxt").alias("node"))
        kept = cut_lineage(kept.unionByName(reached).dropDuplicates())
        a, b = jump.alias("a"), jump.alias("b")
        cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.nxt") == F.col("b.node")]
        jump = cut_lineage(
            a.join(b, cond).select(*[F.col(f"a.{k}") for k in keys], F.col("a.node"), F.col("b.nxt"))
        )
        if jump.isEmpty():
            break
    return events.withColumn("node", node).join(kept, [*keys, "node"], "left_semi").drop("node")


def interval_point_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    point_time: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Pairs (interval, point) of one key with ``start <= point < end`` (null end = open).

    Both sides are cut into time buckets and joined on (key, bucket): a point
    meets only the intervals overlapping its own bucket, never all intervals of
    its key. An open interval is spread only up to the key's last point, so its
    expansion is bounded by the points that can match it.
    """
    step = bucket_seconds * 1_000_000

    def bucket_of(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / step)

    last_point = points.groupBy(*keys).agg(F.max(point_time).alias("__last"))
    spans = (
        intervals.join(last_point, keys)
        .withColumn("__b0", bucket_of(F.col(start)))
        .withColumn("__b1", bucket_of(F.least(F.coalesce(F.col(end), F.col("__last")), F.col("__last"))))
        .where(F.col("__b1") >= F.col("__b0"))
        .withColumn("__b", F.explode(F.sequence("__b0", "__b1")))
        .drop("__b0", "__b1", "__last")
    )
    pts = points.withColumn("__b", bucket_of(F.col(point_time)))
    i, p = spans.alias("i"), pts.alias("p")
    cond = [F.col(f"i.{k}") == F.col(f"p.{k}") for k in keys] + [
        F.col("i.__b") == F.col("p.__b"),
        F.col(f"i.{start}") <= F.col(f"p.{point_time}"),
        F.col(f"i.{end}").isNull() | (F.col(f"p.{point_time}") < F.col(f"i.{end}")),
    ]
    return i.join(p, cond)
