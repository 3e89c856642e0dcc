"""Request costs: execution profiles to cost numbers, and the query-keyed cost table.

Workers count executed bytecodes by category and store one cost per raw query
string (parameter order, case and spaces matter); later writes win, ordered by
(ts, seq). The balancer looks a request's query up in that table, and falls back
to a per-strategy linear model when the query is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.opcodes import is_allocation, is_branch, is_load_store, weighted
from gridfleet.functions.query_string import add_query_params
from gridfleet.operators.requests import distinct_requests, with_params
from gridfleet.operators.sequences import asof_join

COUNTERS = ["alloc", "load_store", "branch", "other"]


def instruction_mix(instructions: DataFrame) -> DataFrame:
    """Per basic block: allocations and loads/stores among all but the last
    instruction, whether the last one is a conditional branch, and the rest.

    Blocks are small and fixed, so ordering within a block is a window over a
    handful of rows.
    """
    ins = instructions.dropDuplicates(["block_id", "pos"])
    last = ins.groupBy("block_id").agg(F.max_by("opcode", "pos").alias("last_op"),
                                       F.max("pos").alias("last_pos"), F.count("*").alias("size"))
    body = ins.join(last, "block_id").where(F.col("pos") != F.col("last_pos"))
    counts = body.groupBy("block_id").agg(
        F.count_if(is_allocation(F.col("opcode"))).alias("alloc"),
        F.count_if(is_load_store(F.col("opcode"))).alias("load_store"),
    )
    out = last.join(counts, "block_id", "left").select(
        "block_id",
        F.coalesce("alloc", F.lit(0)).cast("bigint").alias("alloc"),
        F.coalesce("load_store", F.lit(0)).cast("bigint").alias("load_store"),
        F.when(is_branch(F.col("last_op")), 1).otherwise(0).cast("bigint").alias("branch"),
        "size",
    )
    return out.select(
        "block_id", "alloc", "load_store", "branch",
        (F.col("size") - F.col("alloc") - F.col("load_store") - F.col("branch")).cast("bigint").alias("other"),
    )


def request_counters(block_hits: DataFrame, mix: DataFrame) -> DataFrame:
    """Per request: sum over its profiled blocks of hits x the block's counters.

    The mix has one row per block of the solver's code (a fixed, small table),
    which the join planner broadcasts after checking its size; exact repeated
    profile rows count once.
    """
    hits = block_hits.dropDuplicates()
    joined = hits.join(mix, "block_id", "left")
    return joined.groupBy("request_id").agg(
        *[F.coalesce(F.sum(F.col("hits") * F.col(c)), F.lit(0)).cast("bigint").alias(c)
          for c in COUNTERS]
    )


def weighted_cost(counters: DataFrame) -> DataFrame:
    """1000 * alloc + 5 * load_store + 4 * branch + 3 * other."""
    return counters.select(
        "request_id",
        weighted(F.col("alloc"), F.col("load_store"), F.col("branch"), F.col("other")).alias("cost"),
    )


def cost_table(cost_log: DataFrame) -> DataFrame:
    """Latest write per query: the row with the largest (ts, seq)."""
    latest = F.max_by(F.struct("cost", "ts", "seq"), F.struct("ts", "seq"))
    return cost_log.groupBy("query").agg(latest.alias("r")).select("query", "r.cost", "r.ts", "r.seq")


def upsert_costs(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge updates into a cost table; a missing table counts as empty.

    The result per query is the row with the largest (ts, seq) over both,
    so it does not depend on how records were split into batches, and applying
    the same updates twice changes nothing.
    """
    cols = ["query", "cost", "ts", "seq"]
    both = updates.select(*cols) if existing is None else existing.select(*cols).unionByName(updates.select(*cols))
    return cost_table(both)


def compact_costs(batches: DataFrame) -> DataFrame:
    """The cost table of all ``batches``, with the number of older writes that each row supersedes."""
    latest = F.max_by(F.struct("cost", "ts", "seq"), F.struct("ts", "seq"))
    return batches.dropDuplicates(["query", "seq"]).groupBy("query").agg(
        latest.alias("r"), (F.count("*") - 1).alias("superseded")).select("query", "r.*", "superseded")


def lookup_costs(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Each distinct request with the stored cost for its exact query, if any."""
    reqs = distinct_requests(requests).select("request_id", "query")
    return reqs.join(table.select("query", F.col("cost").alias("stored_cost")), "query", "left").select(
        "request_id", "stored_cost", F.col("stored_cost").isNotNull().alias("hit")
    )


def costs_as_of(requests: DataFrame, cost_log: DataFrame) -> DataFrame:
    """The cost stored for each request's query strictly before it arrived.

    An as-of join keyed on the query string. One popular query holds a large
    share of the rows, so the join runs per (query, hour) with a carry of
    earlier hours rather than one window per query.
    """
    reqs = distinct_requests(requests).select("request_id", "query", "ts")
    got = asof_join(
        reqs, cost_log.select("query", "ts", "seq", "cost"), ["query"], "ts", "ts",
        F.struct(F.unix_micros("ts").alias("t"), "seq", "cost"), "w",
        direction="backward", inclusive=False,
    )
    return got.select("request_id", "query", "ts", F.col("w.cost").alias("stored_cost"),
                      F.col("w.seq").alias("stored_seq"))


def next_cost_after(requests: DataFrame, cost_log: DataFrame) -> DataFrame:
    """The first cost written for each request's query strictly after it arrived."""
    got = asof_join(
        requests, cost_log.select("query", "ts", "seq", "cost"), ["query"], "ts", "ts",
        F.struct(F.unix_micros("ts").alias("t"), "seq", "cost"), "nxt",
        direction="forward", inclusive=False,
    )
    return got.withColumn("actual", F.col("nxt.cost")).drop("nxt")


def request_features(requests: DataFrame) -> DataFrame:
    """Distinct requests whose query parses with a strategy: (request_id, ts, query, strategy, un, n1, n2)."""
    return (
        with_params(requests)
        .where(F.col("p.ok") & F.col("p.strategy").isNotNull())
        .select("request_id", "ts", "query", F.col("p.strategy").alias("strategy"),
                F.col("p.un").alias("un"), F.col("p.n1").alias("n1"), F.col("p.n2").alias("n2"))
    )


def cost_by_puzzle_size(cost_log: DataFrame) -> DataFrame:
    """Current cost table summarised by strategy and declared board size.

    Queries are parsed on the log rows, below the latest-per-query aggregate,
    so the filter on the parse result stays above that aggregate.
    """
    latest = F.max_by(F.struct("cost", "p"), F.struct("ts", "seq"))
    parsed = (
        add_query_params(cost_log).groupBy("query").agg(latest.alias("r"))
        .select("query", "r.cost", "r.p").where("p.ok")
    )
    return parsed.groupBy(
        F.col("p.strategy").alias("strategy"), F.col("p.n1").alias("n1"), F.col("p.n2").alias("n2")
    ).agg(
        F.count("*").alias("n_queries"), F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"), F.avg(F.col("cost").cast("double")).alias("avg_cost"),
    )


def record_request_costs(
    block_hits: DataFrame, instructions: DataFrame, requests: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Profiles to weighted costs per request, upserted into the query-keyed table.

    The latest request per query wins, by (ts, request_id); an existing table's
    rows take part with their own (ts, request_id).
    """
    costs = weighted_cost(request_counters(block_hits, instruction_mix(instructions)))
    reqs = distinct_requests(requests).select("request_id", "query", "ts")
    fresh = costs.join(reqs, "request_id").select("query", "cost", "request_id", "ts")
    both = fresh if existing is None else existing.select("query", "cost", "request_id", "ts").unionByName(fresh)
    win = F.max_by(F.struct("cost", "request_id", "ts"), F.struct("ts", "request_id"))
    return both.groupBy("query").agg(win.alias("r")).select("query", "r.cost", "r.request_id", "r.ts")


def strategy_savings(cost_log: DataFrame) -> DataFrame:
    """Per puzzle name: solves, mean cost by strategy, the cheapest one, and what always using it had saved.

    Every solve counts, not only the last per query; repeated log rows count
    once. Ties go to the first of BFS, DLX and CP.
    """
    strategies = ("BFS", "DLX", "CP")
    solves = add_query_params(cost_log.dropDuplicates(["seq"])).where(
        F.col("p.ok") & F.col("p.puzzle_name").isNotNull() & F.col("p.strategy").isin(*strategies))
    sums = solves.groupBy(F.col("p.puzzle_name").alias("puzzle_name")).agg(
        F.count("*").alias("n_solves"), F.sum("cost").alias("total"),
        *[F.avg(F.when(F.col("p.strategy") == s, F.col("cost"))).alias(f"{s.lower()}_cost") for s in strategies])
    means = [F.col(f"{s.lower()}_cost") for s in strategies]
    lowest = F.least(*means)
    best = F.coalesce(*[F.when(mean == lowest, s) for s, mean in zip(strategies, means)])
    # Solves by the cheapest strategy differ from its mean by 0 in total, so all solves can be summed.
    return sums.select("puzzle_name", "n_solves", *means, best.alias("best_strategy"),
                       (F.col("total") - F.col("n_solves") * lowest).alias("saving"))


def method_cost_profile(block_hits: DataFrame, instructions: DataFrame, requests: DataFrame) -> DataFrame:
    """Cost that each method of the solver causes under each strategy, and its share.

    A block belongs to the method of its first instruction. Requests that are
    missing, malformed or name no strategy form a group of their own (null).
    Repeated profile rows count once, hits of unknown blocks not at all.
    """
    methods = instructions.groupBy("block_id").agg(F.min_by("method", "pos").alias("method"))
    blocks = instruction_mix(instructions).join(methods, "block_id").select(
        "block_id", "method", weighted(*[F.col(c) for c in COUNTERS]).alias("unit"))
    spent = (block_hits.dropDuplicates().join(blocks, "block_id")
             .groupBy("request_id", "method").agg(F.sum(F.col("hits") * F.col("unit")).alias("cost")))
    asked = with_params(requests).select("request_id", F.col("p.strategy").alias("strategy"))
    profile = spent.join(asked, "request_id", "left").groupBy("strategy", "method").agg(
        F.count("*").alias("n_requests"), F.sum("cost").alias("cost"))
    total = F.sum("cost").over(Window.partitionBy("strategy"))
    return profile.select("strategy", "method", "n_requests", "cost",
                          F.when(total != 0, F.col("cost") / total).alias("share"))
