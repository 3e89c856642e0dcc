"""Request and cost jobs against reference SQL, a plain-loop model, and literal cases."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridfleet.functions.boards import parse_board
from gridfleet.functions.logs import parse_line
from gridfleet.functions.query_string import add_query_params
from gridfleet.operators import cost_fit
from gridfleet.operators import cost_model as cm
from gridfleet.operators import costs as co
from gridfleet.operators import requests as rq
from gridfleet.plans import costs as cjobs
from gridfleet.plans import requests as rjobs
from tests.oracle import assert_matches

CASES = [
    (rjobs.parse_requests, rjobs.PARSE_REQUESTS_SQL),
    (rjobs.parse_boards, rjobs.PARSE_BOARDS_SQL),
    (rjobs.validate_puzzles, rjobs.VALIDATE_PUZZLES_SQL),
    (rjobs.admission_error_summary, rjobs.ADMISSION_ERROR_SUMMARY_SQL),
    (rjobs.solve_time_percentiles, rjobs.SOLVE_TIME_PERCENTILES_SQL),
    (cjobs.instruction_mix, cjobs.INSTRUCTION_MIX_SQL),
    (cjobs.request_counters, cjobs.REQUEST_COUNTERS_SQL),
    (cjobs.weighted_cost, cjobs.WEIGHTED_COST_SQL),
    (cjobs.lookup_costs, cjobs.LOOKUP_COSTS_SQL),
    (cjobs.costs_as_of, cjobs.COSTS_AS_OF_SQL),
    (cjobs.upsert_costs, cjobs.UPSERT_COSTS_SQL),
    (cjobs.read_cost_log, cjobs.READ_COST_LOG_SQL),
    (cjobs.write_cost_log, cjobs.WRITE_COST_LOG_SQL),
    (cjobs.record_request_costs, cjobs.RECORD_REQUEST_COSTS_SQL),
    (cjobs.cost_by_puzzle_size, cjobs.COST_BY_PUZZLE_SIZE_SQL),
    (cjobs.method_cost_profile, cjobs.METHOD_COST_PROFILE_SQL),
    (cjobs.compact_cost_table, cjobs.COMPACT_COST_TABLE_SQL),
    (rjobs.request_trace, rjobs.REQUEST_TRACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches(job(spark, root), root, sql)


def test_distinct_queries_within_five_percent(spark, sf001):
    got = rjobs.distinct_queries_approx(spark, sf001).collect()
    reqs = spark.read.parquet(f"{sf001}/requests.parquet")
    exact = {r["day"]: (r["q"], r["n"]) for r in rq.distinct_queries_approx(reqs).select(
        "day").join(reqs.groupBy(F.to_date("ts").alias("day")).agg(
            F.count_distinct("query").alias("q"), F.count_distinct("request_id").alias("n")), "day").collect()}
    for r in got:
        q, n = exact[r["day"]]
        assert abs(r["distinct_queries"] - q) <= 0.05 * q and r["exact_rows"] == n


def _parse(spark, q):
    return add_query_params(spark.createDataFrame([(q,)], "query STRING")).first()["p"]


@pytest.mark.parametrize(
    "query,ok,strategy,un,n1,n2,name",
    [
        ("s=BFS&un=40&n1=9&n2=9&i=P1", True, "BFS", 40, 9, 9, "P1"),
        ("s=BFS&s=CP&i=a=b", True, "CP", 0, 0, 0, "a"),
        ("i=x&un=5&", True, None, 5, 0, 0, "x"),
        ("un=", False, None, None, None, None, None),
        ("un=x", False, None, None, None, None, None),
        ("z=1", False, None, None, None, None, None),
        ("", False, None, None, None, None, None),
        ("un= 5", False, None, None, None, None, None),
        ("un=+7&i=été", True, None, 7, 0, 0, "été"),
        ("un=99999999999", False, None, None, None, None, None),
        ("s=DLX&&i=a", False, None, None, None, None, None),
    ],
)
def test_query_strings(spark, query, ok, strategy, un, n1, n2, name):
    p = _parse(spark, query)
    assert (p["ok"], p["strategy"], p["un"], p["n1"], p["n2"], p["puzzle_name"]) == (ok, strategy, un, n1, n2, name)
    assert (p["error"] is None) == ok


def _board(n, fill=0):
    return "[" + ",".join("[" + ",".join(str(fill) for _ in range(n)) + "]" for _ in range(n)) + "]"


@pytest.mark.parametrize(
    "query,board,error",
    [
        ("s=BFS&un=0&i=p", _board(4), "size"),
        ("s=BFS&un=0&i=p", "[" + ",".join(["[" + ",".join(["0"] * 10) + "]"] * 9) + "]", "square"),
        ("s=BFS&un=82&i=p", _board(9), "un"),
        ("s=bfs&un=3&i=p", _board(9), "strategy"),
        ("s=BFS&i=p", _board(9), "un"),
        ("s=BFS&un=3&i=  ", _board(9), "name"),
        ("s=BFS&un=3&i=p", '[["1",0]]', "board"),
        ("s=BFS&un=3&i=p&n1=16", _board(9), "n1"),
        ("s=BFS&un=3&i=p", _board(10), "box"),
        ("s=BFS&un=3&i=p", _board(9, 10), "digit"),
        ("s=BFS&un=3&i=p", "[[1,2,3,4,5,6,7,8,9]," + ",".join(["[0,0,0,0,0,0,0,0,0]"] * 7) + ",[0]]", "ragged"),
        ("s=CP&un=81&i=p", "  " + _board(9).replace(",", " ,\n ") + "  ", None),
    ],
)
def test_admission_rules(spark, query, board, error):
    df = spark.createDataFrame([(1, 1, dt.datetime(2026, 3, 2), query, board)],
                               "request_id BIGINT, fleet_id BIGINT, ts TIMESTAMP, query STRING, board_json STRING")
    assert rq.validate_puzzles(df).first()["error"] == error


def test_instruction_categories(spark):
    ins = spark.createDataFrame(
        [(1, "m", 0, 187), (1, "m", 1, 21), (1, "m", 2, 96), (1, "m", 3, 153), (2, "m", 0, 21), (2, "m", 1, 54)],
        "block_id BIGINT, method STRING, pos INT, opcode INT",
    )
    mix = {r["block_id"]: r for r in co.instruction_mix(ins).collect()}
    assert tuple(mix[1][c] for c in co.COUNTERS) == (1, 1, 1, 1)
    assert tuple(mix[2][c] for c in co.COUNTERS) == (0, 1, 0, 1)
    hits = spark.createDataFrame([(7, 1, 1), (8, 2, 1)], "request_id BIGINT, block_id BIGINT, hits BIGINT")
    costs = {r["request_id"]: r["cost"] for r in co.weighted_cost(co.request_counters(hits, co.instruction_mix(ins))).collect()}
    assert costs == {7: 1012, 8: 8}


def test_weighted_cost_example(spark):
    c = spark.createDataFrame([(1, 2, 10, 3, 7)], "request_id BIGINT, alloc BIGINT, load_store BIGINT, branch BIGINT, other BIGINT")
    assert co.weighted_cost(c).first()["cost"] == 2083


def _loop(rows):
    """The balancer's sequential pass, written plainly."""
    w = {}
    out = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        k = r["strategy"]
        w1, w2, b = w.get(k, cm.W0)
        x = (float(r["un"]), float(r["n2"]) * float(r["n1"]), 1.0)
        if r["y"] is not None:
            est = float(r["y"])
            e = w1 * x[0] + w2 * x[1] + b - r["y"]
            w1, w2, b = w1 - cm.ETA * 2 * e * x[0], w2 - cm.ETA * 2 * e * x[1], b - cm.ETA * 2 * e * x[2]
            w[k] = (w1, w2, b)
        else:
            est = w1 * x[0] + w2 * x[1] + b
        out[r["request_id"]] = est
    return w, out


def _close(a, b):
    if math.isfinite(a) and math.isfinite(b):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return not math.isfinite(a) and not math.isfinite(b)


def test_online_model_matches_plain_loop(spark, sf001):
    rows = cjobs._training_rows(spark, sf001).collect()
    weights, estimates = _loop(rows)
    fit = {r["strategy"]: r for r in cjobs.fit_cost_model(spark, sf001).collect()}
    for k, (w1, w2, b) in weights.items():
        assert _close(fit[k]["w1"], w1) and _close(fit[k]["w2"], w2) and _close(fit[k]["bias"], b)
    got = {r["request_id"]: r for r in cjobs.request_cost_estimates(spark, sf001).collect()}
    assert set(got) == set(estimates)
    for rid, est in estimates.items():
        assert _close(got[rid]["estimate"], est)


def test_one_step_example(spark):
    rows = spark.createDataFrame(
        [(1, "BFS", dt.datetime(2026, 3, 2, 0, 0, 1), 40, 9, 9, 20000000), (2, "BFS", dt.datetime(2026, 3, 2, 0, 0, 2), 40, 9, 9, None)],
        "request_id BIGINT, strategy STRING, ts TIMESTAMP, un INT, n1 INT, n2 INT, y BIGINT",
    )
    fit = cm.fit_models(rows).first()
    assert round(fit["w1"]) == 100948 and round(fit["w2"], 1) == 101919.7 and round(fit["bias"], 1) == 23.7
    est = {r["request_id"]: r for r in cm.online_estimates(rows).collect()}
    assert est[1]["source"] == "stored" and est[2]["cost"] == 12293439
    pred = cm.predict(rows.where("request_id = 2"), fit_models_empty(spark)).first()["prediction"]
    assert pred == 12100000.0


def fit_models_empty(spark):
    return spark.createDataFrame([], "strategy STRING, w1 DOUBLE, w2 DOUBLE, bias DOUBLE")


def test_text_after_a_value_is_not_ignored(spark):
    """Line ends and second arrays, made up for this test, don't slip past the grammar."""
    boards = ["[[1,2]][[3]]", "[[1,2]] x", "[]x", "[]", " [ [1, 2] , [3] ] ", "[[]]"]
    got = spark.createDataFrame([(b,) for b in boards], "b string").select(parse_board("b").alias("g")).collect()
    assert [r.g for r in got] == [None, None, None, [], [[1, 2], [3]], [[]]]

    queries = spark.createDataFrame([("un=81\n",), ("s=BFS&un=81",), ("i=a&\n",)], "query string")
    assert [r.p.ok for r in add_query_params(queries).collect()] == [False, True, False]

    line = "[2026-03-02 00:00:00.000] [info] [tag] one\u2028two\r"
    row = spark.createDataFrame([(line,)], "value string").select(parse_line("value").alias("l")).first()
    assert row.l.parsed and row.l.message == "one\u2028two\r"


def test_a_diverged_model_stays_diverged(spark):
    """Steps on large boards overshoot until the weights are no numbers any more."""
    start = dt.datetime(2026, 3, 2)
    schema = "request_id long, strategy string, ts timestamp, un int, n1 int, n2 int, y double"
    rows = [(i, "BFS", start + dt.timedelta(seconds=10 * i), 1296, 36, 36, 5e6) for i in range(900)]
    models = cm.fit_models(spark.createDataFrame(rows, schema)).cache()
    assert models.first()["diverged"] is True
    asked = [(1000, "BFS", start + dt.timedelta(days=1), 40, 9, 9, None)]
    later = spark.createDataFrame(asked, schema)
    guess = cm.predict(later, models).select("prediction", cm.truncate_cost(F.col("prediction")).alias("cost")).first()
    assert not math.isfinite(guess.prediction) and guess.cost is None
    split = cm.online_estimates(later, initial=models).first()
    whole = cm.online_estimates(spark.createDataFrame(rows + asked, schema)).where("request_id = 1000").first()
    for r in (split, whole):
        assert r.diverged and math.isnan(r.estimate) and r.cost is None


def test_many_requests_in_one_hour_are_cut_into_segments(spark, monkeypatch):
    monkeypatch.setattr(cm, "SEGMENT_ROWS", 7)
    start = dt.datetime(2026, 3, 2)
    rows = [(i, "BFS", start + dt.timedelta(seconds=i // 2), 40 + i % 20, 9, 9, None if i % 5 == 0 else 2e7 + i)
            for i in range(100)]
    frame = spark.createDataFrame(rows, "request_id long, strategy string, ts timestamp, un int, n1 int, n2 int, y double")
    w, expected = list(cm.W0), {}
    for i, _, _, un, n1, n2, y in rows:
        x = (un, n1 * n2, 1)
        guess = sum(a * b for a, b in zip(w, x))
        expected[i] = guess if y is None else y
        if y is not None:
            w = [a - 2 * cm.ETA * (guess - y) * b for a, b in zip(w, x)]
    got = {r.request_id: r.estimate for r in cm.online_estimates(frame).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_percentiles_of_solve_times(spark):
    """Ties, one value, and requests without a strategy; durations are made up for this test."""
    start = dt.datetime(2026, 3, 2)
    times = {"s=BFS&n1=9": [5, 5, 5, 7, 9000, 2, 0, 81, 80, 79], "n1=9": [4], "s=CP&n1=16": list(range(1, 101))}
    asked, done = [], []
    for query, values in times.items():
        for ms in values:
            asked.append((len(asked), 1, start, query, None))
            done.append((len(done), 1, 1, start, start + dt.timedelta(milliseconds=ms), 0))
    got = rq.solve_time_percentiles(
        spark.createDataFrame(done, "request_id long, fleet_id long, instance_id long, start_ts timestamp, "
                                    "end_ts timestamp, cost long"),
        spark.createDataFrame(asked, "request_id long, fleet_id long, ts timestamp, query string, board_json string"))
    assert {tuple(r) for r in got.collect()} == {
        ("BFS", 9, 10, 5.0, 81.0, 9000.0), (None, 9, 1, 4.0, 4.0, 4.0), ("CP", 16, 100, 50.0, 90.0, 99.0)}


def test_strategy_savings(spark):
    at = dt.datetime(2026, 3, 2)
    solves = [("s=BFS&i=a", 10), ("i=a&s=BFS", 30), ("s=CP&i=a", 5), ("s=CP&i=a", 9), ("s=DLX&i=b", 4), ("s=BFS&i=b", 4),
              ("s=bfs&i=a", 1), ("i=a", 1), ("s=CP", 1), ("broken", 1)]
    rows = [(q, cost, at, seq, 1) for seq, (q, cost) in enumerate(solves)]
    log = spark.createDataFrame(rows + rows[:3], "query string, cost long, ts timestamp, seq long, instance_id long")
    assert {tuple(r) for r in co.strategy_savings(log).collect()} == {
        ("a", 4, 20.0, None, 7.0, "CP", 26.0), ("b", 2, 4.0, 4.0, None, "BFS", 0.0)}


def _log(spark, rows):
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(q, cost, at, seq, 1) for seq, (q, cost) in enumerate(rows)],
                                 "query string, cost long, ts timestamp, seq long, instance_id long")


def test_predictor_settings(spark, sf001):
    log = spark.read.parquet(f"{sf001}/cost_log.parquet")
    parsed = add_query_params(log.dropDuplicates(["seq"])).where("p.ok and p.strategy is not null").select("p.*", "cost")
    rows = [(r.strategy, (r.un, r.n1 * r.n2, 1), r.cost) for r in parsed.collect()]
    got = {r.strategy: r for r in cost_fit.predictor_settings(log).collect()}
    assert set(got) == {r[0] for r in rows} | {None}
    for strategy, r in got.items():
        x, y = (np.array([row[i] for row in rows if strategy in (None, row[0])], float) for i in (1, 2))
        w = np.linalg.lstsq(x, y)[0]
        assert r.n_rows == len(y) and np.allclose((r.w1, r.w2, r.bias), w, rtol=1e-6)
        assert r.rmse == pytest.approx(np.sqrt(np.mean((x @ w - y) ** 2)))
        assert r.start_rmse == pytest.approx(np.sqrt(np.mean((x @ np.array(cm.W0) - y) ** 2)))
        assert r.max_rate == pytest.approx(1 / (x ** 2).sum(axis=1).max())


def test_settings_that_the_records_leave_open(spark):
    exact = [(f"s=BFS&un={un}&n1={n}&n2={n}", 7 * un + 5 * n * n + 3) for un, n in ((1, 9), (2, 9), (3, 16), (9, 25))]
    one_size = [(f"s=CP&un={un}&n1=9&n2=9", un) for un in (1, 2, 3)]
    huge = [(f"s=DLX&n1={2**31 - 1}&n2={2**31 - 1}", 1)] * 9
    got = {r.strategy: r for r in cost_fit.predictor_settings(_log(spark, exact + one_size + huge)).collect()}
    assert tuple(got["BFS"])[1:6] == (4, 7.0, 5.0, 3.0, 0.0)
    assert tuple(got["CP"])[2:6] == (None,) * 4 and got["CP"].start_rmse > 0
    assert got["DLX"].n_rows == 9 and got["DLX"].rmse is None and got["DLX"].max_rate > 0


def test_estimates_prefer_stored_costs(spark, sf001):
    models = {r.strategy: r for r in cjobs.fit_cost_model(spark, sf001).collect()}
    stored = {r.query: r.cost for r in co.cost_table(spark.read.parquet(f"{sf001}/cost_log.parquet")).collect()}
    asked = {r.request_id: r for r in co.request_features(spark.read.parquet(f"{sf001}/requests.parquet")).collect()}
    predicted = {r.request_id: r.prediction for r in cjobs.predict_cost(spark, sf001).collect()}
    estimates = {r.request_id: r for r in cjobs.estimate_costs(spark, sf001).collect()}
    assert set(asked) == set(predicted) == set(estimates)
    for i, r in asked.items():
        m = models.get(r.strategy)
        w = cm.W0 if m is None else (m.w1, m.w2, m.bias)
        want = w[0] * r.un + w[1] * r.n1 * r.n2 + w[2]
        assert _close(predicted[i], want)
        if r.query in stored:
            assert (estimates[i].source, estimates[i].cost) == ("stored", stored[r.query])
        else:
            guess = int(predicted[i]) if math.isfinite(predicted[i]) and abs(predicted[i]) < 2**63 else None
            assert (estimates[i].source, estimates[i].cost) == ("model", guess)


def test_estimate_errors(spark, sf001):
    log = sorted((r.query, r.ts, r.seq, r.cost) for r in spark.read.parquet(f"{sf001}/cost_log.parquet").collect())
    asked = {r.request_id: r for r in co.request_features(spark.read.parquet(f"{sf001}/requests.parquet")).collect()}
    errors = {}
    for e in cjobs.request_cost_estimates(spark, sf001, write=False).where("source = 'model'").collect():
        r = asked[e.request_id]
        at = bisect.bisect_right(log, (r.query, r.ts, math.inf))
        if math.isfinite(e.estimate) and at < len(log) and log[at][0] == r.query:
            errors.setdefault((e.strategy, r.n1), []).append((abs(e.estimate - log[at][3]), log[at][3]))
    got = {(r.strategy, r.n1): (r.n, r.mean_abs_error, r.mean_rel_error)
           for r in cjobs.estimate_error_report(spark, sf001).collect()}
    want = {k: (len(v), sum(e for e, _ in v) / len(v), sum(e / c for e, c in v if c > 0) / sum(c > 0 for _, c in v))
            for k, v in errors.items()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])
