"""Puzzle requests: parameters, boards, admission, and request-level summaries.

Requests arrive with repeated rows (identical copies of one request id) and
late rows. Every operator here first keeps one row per request id, then works
with built-in column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.boards import admission_error, board_json, parse_board
from gridfleet.functions.query_string import add_query_params
from gridfleet.functions.timeutil import millis_between, utc_day


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (copies are identical, so any copy will do)."""
    return requests.dropDuplicates(["request_id"])


def with_params(requests: DataFrame) -> DataFrame:
    """Distinct requests with the parameter struct ``p``.

    Parsing runs before the de-duplication, so later filters on ``p`` stay above
    that aggregate and the parse is computed once per row.
    """
    return distinct_requests(add_query_params(requests))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed parameters per request; malformed query strings get ok = false and a reason."""
    return with_params(requests).select(
        "request_id", "p.ok", "p.strategy", "p.un", "p.n1", "p.n2", "p.puzzle_name", "p.error"
    )


def parse_boards(requests: DataFrame) -> DataFrame:
    """The decoded grid and its row count per request (null when not a grid of integers)."""
    parsed = requests.withColumn("board", parse_board("board_json"))
    return distinct_requests(parsed).select(
        "request_id", "board", F.when(F.col("board").isNotNull(), F.size("board")).alias("n"))


def admitted(requests: DataFrame) -> DataFrame:
    """Distinct requests with parameters, board, admission error and N.

    Columns: the request's own, plus p (parameter struct), board, error, ok, n.
    Every expensive column is its own projection, computed before the
    de-duplication that ends the plan.
    """
    staged = (
        add_query_params(requests)
        .withColumn("board", parse_board("board_json"))
        .withColumn("error", admission_error(F.col("p"), F.col("board")))
    )
    return distinct_requests(staged).withColumn("ok", F.col("error").isNull()).withColumn(
        "n", F.when(F.col("board").isNotNull(), F.size("board")))


def validate_puzzles(requests: DataFrame) -> DataFrame:
    """Admission per request; the first failing rule names the error."""
    return admitted(requests).select("request_id", "ok", "error", "n")


def admitted_boards(requests: DataFrame) -> DataFrame:
    """Admitted requests as puzzles: (puzzle_id, strategy, n, board)."""
    return admitted(requests).where("ok").select(
        F.col("request_id").alias("puzzle_id"), F.col("p.strategy").alias("strategy"),
        "n", "board",
    )


def boards_to_json(requests: DataFrame) -> DataFrame:
    """Admitted boards as canonical JSON text."""
    return admitted_boards(requests).select(
        F.col("puzzle_id").alias("request_id"), board_json(F.col("board")).alias("board_text")
    )


def distinct_boards(requests: DataFrame) -> DataFrame:
    """Admitted boards, equal ones once: (board_text, puzzle_id, n, board, n_requests, n_names).

    ``puzzle_id`` is the lowest request id with the board.
    """
    sent = admitted(requests).where("ok").select(
        "request_id", F.col("p.puzzle_name").alias("name"), board_json(F.col("board")).alias("board_text"))
    by_name = sent.groupBy("board_text", "name").agg(
        F.min("request_id").alias("puzzle_id"), F.count("*").alias("n_requests"))
    return by_name.groupBy("board_text").agg(
        F.min("puzzle_id").alias("puzzle_id"), F.sum("n_requests").alias("n_requests"), F.count("*").alias("n_names"),
    ).withColumn("board", parse_board("board_text")).withColumn("n", F.size("board"))


def ingest_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests as stored, with the admission verdict and reason."""
    return admitted(requests).select(
        "request_id", "fleet_id", "ts", "query", "board_json",
        F.col("ok").alias("admitted"), "error",
    )


def admission_error_summary(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and rejection reason (null reason = admitted)."""
    return (
        validate_puzzles_with_ts(requests)
        .groupBy(utc_day("ts").alias("day"), "error")
        .agg(F.count("*").alias("n"))
    )


def validate_puzzles_with_ts(requests: DataFrame) -> DataFrame:
    return admitted(requests).select("request_id", "ts", "error")


def distinct_queries_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog++ estimate of distinct query strings and the exact request count.

    The sketch merges map-side, so the cost per day stays constant however many
    requests arrive; ``rsd`` 0.01 keeps estimates well inside 5%. The exact count
    is an aggregate of its own: in one with the sketch, every request would get one.
    """
    by_day = requests.groupBy(utc_day("ts").alias("day"))
    sketches = by_day.agg(F.approx_count_distinct("query", rsd).alias("distinct_queries"))
    return sketches.join(by_day.agg(F.count_distinct("request_id").alias("exact_rows")), "day")


def solve_time_percentiles(assignments: DataFrame, requests: DataFrame) -> DataFrame:
    """Nearest-rank p50/p90/p99 of completed solve durations by strategy and board rows.

    Durations are first counted per value range, which tells the range that holds
    each rank; only values inside these ranges are then put in order.
    """
    params = parse_requests(requests).where("ok").select("request_id", "strategy", "n1")
    done = assignments.where(F.col("end_ts").isNotNull()).select(
        "request_id", millis_between("end_ts", "start_ts").alias("ms")
    )
    group = F.struct("strategy", "n1").alias("g")  # as a struct, groups without a strategy join too
    span = F.floor(F.log2(F.greatest("ms", F.lit(0.0)) + 1) * 16)
    counts = done.join(params, "request_id").groupBy(group, span.alias("span"), "ms").agg(F.count("*").alias("k"))

    whole = Window.partitionBy("g")
    earlier = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.floor((F.col("n") * p + 99) / 100).alias("rank"))
                               for p in (50, 90, 99)])).alias("r")
    spans = (counts.groupBy("g", "span").agg(F.sum("k").alias("k"))
             .select("g", "span", "k", F.sum("k").over(whole).alias("n"),
                     F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("before"))
             .select("g", "span", "k", "n", "before", rank)
             .where("r.rank > before and r.rank <= before + k").drop("k"))
    upto = Window.partitionBy("g", "r.p").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(spans, ["g", "span"]).withColumn("upto", F.col("before") + F.sum("k").over(upto))
    return (reached.where("upto >= r.rank").groupBy("g")
            .agg(F.max("n").alias("n"), *[F.min(F.when(F.col("r.p") == p, F.col("ms"))).alias(f"p{p}_ms")
                                          for p in (50, 90, 99)])
            .select("g.strategy", "g.n1", "n", "p50_ms", "p90_ms", "p99_ms"))


def answers(assignments: DataFrame) -> DataFrame:
    """Dispatches per request, and the one that answered it: ``a`` (end_ts, recent, instance_id, start_ts) or null.

    The dispatch that ended first gave the answer; of several, the one that
    started last, then the lowest instance.
    """
    # Struct order: earliest end, then latest start, then lowest instance.
    ended = F.when(F.col("end_ts").isNotNull(), F.struct(
        "end_ts", (-F.unix_micros("start_ts")).alias("recent"), "instance_id", "start_ts"))
    return assignments.groupBy("fleet_id", "request_id").agg(F.count("*").alias("attempts"), F.min(ended).alias("a"))


def request_trace(requests: DataFrame, waits: DataFrame, assignments: DataFrame) -> DataFrame:
    """One record per request: admission, queue wait, dispatches, answering worker and times in ms.

    ``answers`` tells which dispatch gave the answer. ``waits`` comes from ``queue_wait``.
    Dispatches and waits of unknown requests give no row.
    """
    key = ["fleet_id", "request_id"]
    sent = answers(assignments)
    asked = admitted(requests).select(*key, "ts", "error")
    outcome = (F.when(F.col("a").isNotNull(), "answered").when(F.col("attempts") > 0, "unfinished")
               .otherwise("not_dispatched"))
    return asked.join(waits.select(*key, "wait_ms"), key, "left").join(sent, key, "left").select(
        "request_id", "fleet_id", "ts", "error", "wait_ms", F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "a.instance_id", millis_between("a.end_ts", "a.start_ts").alias("solve_ms"),
        millis_between("a.end_ts", "ts").alias("total_ms"), outcome.alias("outcome"))
