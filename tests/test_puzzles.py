"""Puzzle jobs against reference SQL; the solver against literal boards and brute force."""

from __future__ import annotations

import itertools
import json
import random

import pandas as pd
import pytest

from gridfleet.operators import puzzles as pz
from gridfleet.operators import solver as sv
from gridfleet.plans import puzzles as pjobs
from gridfleet.plans import requests as rjobs
from tests.oracle import assert_matches

CASES = [
    (pjobs.board_cells, pjobs.BOARD_CELLS_SQL),
    (pjobs.assemble_boards, pjobs.ASSEMBLE_BOARDS_SQL),
    (pjobs.check_boards, pjobs.CHECK_BOARDS_SQL),
    (pjobs.cell_candidates, pjobs.CELL_CANDIDATES_SQL),
    (pjobs.forced_cells, pjobs.FORCED_CELLS_SQL),
    (pjobs.exact_cover, pjobs.EXACT_COVER_SQL),
    (pjobs.tightest_constraint, pjobs.TIGHTEST_CONSTRAINT_SQL),
    (rjobs.boards_to_json, rjobs.BOARDS_TO_JSON_SQL),
    (rjobs.ingest_requests, rjobs.INGEST_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf0001, job, sql):
    assert_matches(job(spark, sf0001), sf0001, sql)


def _grid(text: str) -> list[list[int]]:
    n = int(len(text) ** 0.5)
    return [[int(ch) for ch in text[r * n:(r + 1) * n]] for r in range(n)]


FULL = "123456789456789123789123456234567891567891234891234567345678912678912345912345678"
UNIQUE = "023456789050789123789103456234567091567891230801234567345078912678910345912345608"
AMBIGUOUS = "103056789056789103789103056030567891567891030891030567305678910678910305910305678"
CP_ANSWER = "143256789256789143789143256432567891567891432891432567325678914678914325914325678"
UNSOLVABLE = "123456780000000009" + "0" * 63


def _solve(spark, rows, **kw):
    df = spark.createDataFrame(
        [(i, s, len(b), b) for i, (s, b) in enumerate(rows)],
        "puzzle_id BIGINT, strategy STRING, n INT, board ARRAY<ARRAY<INT>>",
    )
    return {r["puzzle_id"]: r for r in sv.solve_boards(df, **kw).collect()}


def test_literal_boards(spark):
    conflict = "2" + FULL[1:]
    rows = [("BFS", _grid(FULL)), ("BFS", _grid(UNIQUE)), ("CP", _grid(UNIQUE)), ("DLX", _grid(UNIQUE)),
            ("BFS", _grid(AMBIGUOUS)), ("CP", _grid(AMBIGUOUS)), ("DLX", _grid(AMBIGUOUS)),
            ("BFS", _grid(UNSOLVABLE)), ("BFS", _grid(conflict))]
    got = _solve(spark, rows)
    full, cp = _grid(FULL), _grid(CP_ANSWER)
    assert [got[i]["status"] for i in range(9)] == ["solved"] * 7 + ["unsolvable", "conflict"]
    assert [got[i]["solution"] for i in range(7)] == [full, full, full, full, full, cp, full]
    assert got[7]["solution"] == _grid(UNSOLVABLE) and got[8]["solution"] == _grid(conflict)


@pytest.mark.parametrize("side", [5, 8])
def test_large_boards(spark, side):
    n = side * side
    full = [[(r % side * side + r // side + c) % n + 1 for c in range(n)] for r in range(n)]
    board = [[0 if (r * 7 + c * 3) % 11 == 0 else d for c, d in enumerate(row)] for r, row in enumerate(full)]
    assert _solve(spark, [("BFS", board)])[0]["solution"] == full
    puzzle = spark.createDataFrame([(1, n, board)], "puzzle_id BIGINT, n INT, board ARRAY<ARRAY<INT>>")
    options = pz.cell_candidates(puzzle).collect()
    assert {(o.r, o.c, full[o.r][o.c]) for o in options} <= {(o.r, o.c, o.digit) for o in options}
    assert {(o.r, o.c) for o in options} == {(r, c) for r in range(n) for c in range(n) if not board[r][c]}
    assert pz.tightest_constraint(puzzle).first()["size"] == 1


def _completions(board: list[list[int]]):
    """Every completion, by exhaustive backtracking that only skips digits already in a unit."""
    n = len(board)
    b = int(n ** 0.5)
    g = [row[:] for row in board]
    blanks = [(r, c) for r in range(n) for c in range(n) if g[r][c] == 0]

    def fits(r, c, d):
        if d in g[r] or any(g[i][c] == d for i in range(n)):
            return False
        r0, c0 = (r // b) * b, (c // b) * b
        return all(g[r0 + i][c0 + j] != d for i in range(b) for j in range(b))

    def go(k):
        if k == len(blanks):
            yield [row[:] for row in g]
            return
        r, c = blanks[k]
        for d in range(1, n + 1):
            if fits(r, c, d):
                g[r][c] = d
                yield from go(k + 1)
                g[r][c] = 0

    yield from go(0)


def test_smallest_completion_matches_brute_force(spark):
    rng = random.Random(7)
    base = [[1, 2, 3, 4], [3, 4, 1, 2], [2, 1, 4, 3], [4, 3, 2, 1]]
    rows = []
    for _ in range(40):
        g = [row[:] for row in base]
        # Relabel digits and shuffle rows within bands to vary the solution.
        perm = rng.sample(range(1, 5), 4)
        g = [[perm[x - 1] for x in row] for row in g]
        for r in range(4):
            for c in range(4):
                if rng.random() < 0.65:
                    g[r][c] = 0
        if rng.random() < 0.2:
            g[rng.randrange(4)][rng.randrange(4)] = rng.randrange(1, 5)
        rows.append((rng.choice(["BFS", "CP", "DLX"]), g))
    got = _solve(spark, rows, active=2, search_budget=1)
    for i, (strategy, g) in enumerate(rows):
        conflict = any(
            len([x for x in u if x]) != len({x for x in u if x})
            for u in ([g[r] for r in range(4)] + [[g[r][c] for r in range(4)] for c in range(4)]
                      + [[g[(k // 2) * 2 + j // 2][(k % 2) * 2 + j % 2] for j in range(4)] for k in range(4)])
        )
        if conflict:
            assert got[i]["status"] == "conflict"
            continue
        sols = list(_completions(g))
        if not sols:
            assert got[i]["status"] == "unsolvable" and got[i]["solution"] == g
            continue
        key = (lambda s: [s[r][c] for c in range(4) for r in range(4)]) if strategy == "CP" else (
            lambda s: [x for row in s for x in row])
        assert got[i]["status"] == "solved"
        assert got[i]["solution"] == min(sols, key=key), (strategy, g)


def test_solutions_are_valid_and_keep_clues(spark, sf0001):
    puzzles = pjobs.puzzles(spark, sf0001)
    solved = sv.solve_boards(puzzles).where("status = 'solved'")
    checked = pz.check_boards(solved.select("puzzle_id", "solution").withColumnRenamed("solution", "board")
                              .join(puzzles.select("puzzle_id", "n"), "puzzle_id"))
    assert checked.where("NOT valid").count() == 0
    kept = solved.join(puzzles, "puzzle_id").collect()
    for r in kept:
        for row_b, row_s in zip(r["board"], r["solution"]):
            assert all(b == 0 or b == s for b, s in zip(row_b, row_s))


def test_solve_requests_answers(spark, sf0001):
    answers = {r["request_id"]: r for r in pjobs.solve_requests(spark, sf0001).collect()}
    verdicts = {r["request_id"]: r for r in rjobs.validate_puzzles(spark, sf0001).collect()}
    boards = {r["request_id"]: r["board"] for r in rjobs.parse_boards(spark, sf0001).collect()}
    assert set(answers) == set(verdicts)
    for rid, a in answers.items():
        if not verdicts[rid]["ok"]:
            assert a["status"] == "rejected" and a["answer_json"] is None
            continue
        assert a["status"] in ("solved", "unsolvable", "conflict")
        assert " " not in a["answer_json"]
        grid = json.loads(a["answer_json"])
        if a["status"] == "solved":
            assert all(b == 0 or b == s for rb, rs in zip(boards[rid], grid) for b, s in zip(rb, rs))
            assert all(0 not in row for row in grid)
        else:
            assert grid == boards[rid]


def test_completions_match_brute_force(spark):
    rng = random.Random(11)
    base = [[1, 2, 3, 4], [3, 4, 1, 2], [2, 1, 4, 3], [4, 3, 2, 1]]
    boards = [[[0 if rng.random() < share else d for d in row] for row in base] for share in (0, 0.5, 0.7, 0.8, 1) for _ in range(8)]
    for g in boards[8:20:3]:
        g[rng.randrange(4)][rng.randrange(4)] = rng.randrange(1, 5)
    puzzles = spark.createDataFrame([(i, 4, g) for i, g in enumerate(boards)], "puzzle_id long, n int, board array<array<int>>")
    repeats = {r.request_id for r in pz.check_boards(puzzles).where("has_conflict").collect()}
    want = {i: 0 if i in repeats else min(2, sum(1 for _ in _completions(g))) for i, g in enumerate(boards)}
    assert set(want.values()) == {0, 1, 2}
    for budget, active in ((1, 1), (256, 8)):
        got = sv.count_completions(puzzles, search_budget=budget, active=active).collect()
        assert {r.puzzle_id: r.completions for r in got} == want


def test_puzzle_catalogue(spark, sf0001):
    rows = pjobs.puzzle_catalogue(spark, sf0001).collect()
    admitted = rjobs.validate_puzzles(spark, sf0001).where("ok").count()
    assert sum(r.n_requests for r in rows) == admitted and len({r.board_text for r in rows}) == len(rows)
    for r in rows:
        cells = [d for line in json.loads(r.board_text) for d in line]
        assert (r.n ** 2, r.blanks) == (len(cells), cells.count(0)) and 1 <= r.n_names <= r.n_requests


def _boards(spark):
    """Boards of three sizes, with some cells left blank."""
    def board(side, shift):
        n = side * side
        return [[0 if (r * 7 + c * 3 + shift) % 5 == 0 else (r % side * side + r // side + c + shift) % n + 1
                 for c in range(n)] for r in range(n)]

    rows = [(i, side * side, board(side, i)) for i, side in enumerate((3, 4, 3, 6, 4, 3))]
    return spark.createDataFrame(rows, "puzzle_id long, n int, board array<array<int>>")


def test_boards_are_assembled_without_lists_of_cells(spark):
    puzzles = _boards(spark)
    boards = pz.assemble_boards(pz.board_cells(puzzles).repartition(5, "digit"))
    assert {r.puzzle_id: r.board for r in boards.collect()} == {r.puzzle_id: r.board for r in puzzles.collect()}
    plan = boards._jdf.queryExecution().executedPlan().toString().splitlines()
    over_cells = [line.lstrip(" :+-") for line in plan if "Aggregate(" in line][-1]
    assert over_cells.startswith("HashAggregate(")  # lists would need an ObjectHashAggregate, which sorts and spills


def test_exact_cover_works_out_boards_together(spark):
    puzzles = _boards(spark)
    cover = pz.exact_cover(puzzles)
    want = set()
    clues = pz.board_cells(puzzles).where("digit > 0").select("puzzle_id", "r", "c", "digit")
    sizes = {r.puzzle_id: r.n for r in puzzles.collect()}
    for i, r, c, digit in clues.union(pz.cell_candidates(puzzles)).collect():
        n, d = sizes[i], digit - 1
        side = int(n ** 0.5)
        for met in (3 * n * d + r, 3 * n * d + n + c, 3 * n * d + 2 * n + r // side * side + c // side, 3 * n * n + c + n * r):
            want.add((i, c + n * r + n * n * d, met))
    got = [tuple(row) for row in cover.collect()]
    assert len(got) == len(want) and set(got) == want
    assert "Generate" not in cover._jdf.queryExecution().executedPlan().toString()  # no step for each single cell


def test_searches_advance_together(monkeypatch):
    calls = []
    propagate = sv.propagate
    monkeypatch.setattr(sv, "propagate", lambda boards, n: calls.append(len(boards)) or propagate(boards, n))
    board = [d for row in _grid(AMBIGUOUS) for d in row]
    rows = pd.DataFrame({"puzzle_id": range(20), "n": 9, "b": [board] * 20})
    (found,) = sv.expand_with(256)([rows])
    assert found["complete"].all() and {"".join(map(str, b)) for b in found["b"]} == {FULL}
    assert len(found) == 20 and set(calls) == {20}
