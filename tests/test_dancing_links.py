"""The answer of an exact-cover search that runs to its end, against one that really does."""

from __future__ import annotations

import json

import numpy as np
import pytest

from gridfleet.operators.dancing_links import last_solutions
from gridfleet.plans import puzzles


def enumerate_cover(board: list[list[int]]) -> list[list[list[int]]]:
    """All solutions in search order: fewest choices first, choices ascending.

    Choices that clash with a clue are left out beforehand only in part: not in the
    first row and column of the clue's box. The search has to drop the others itself.
    """
    n, box = len(board), int(len(board) ** 0.5)
    clues = [(r, c, d - 1) for r in range(n) for c, d in enumerate(board[r]) if d]

    def clashes(d: int, r: int, c: int) -> bool:
        for i, j, e in clues:
            same_cell = (i, j) == (r, c)
            inside = r // box == i // box and c // box == j // box and r % box and c % box
            if (same_cell and d != e) or (d == e and not same_cell and (r == i or c == j or inside)):
                return True
        return False

    choices = {}
    for d, r, c in np.ndindex(n, n, n):
        if not clashes(d, r, c):
            start = 3 * n * d
            choices[d, r, c] = {start + r, start + n + c, start + 2 * n + c // box + r // box * box,
                                3 * n * n + c + n * r}
    found = []

    def search(unmet: set[int], left: dict, chosen: list) -> None:
        if not unmet:
            grid = np.zeros((n, n), int)
            for d, r, c in chosen:
                grid[r, c] = d + 1
            found.append(grid.tolist())
            return
        sizes = dict.fromkeys(sorted(unmet), 0)
        for met in left.values():
            for k in met:
                sizes[k] += 1
        tightest = min(sizes, key=sizes.get)
        for choice in [c for c, met in left.items() if tightest in met]:
            met = left[choice]
            search(unmet - met, {c: m for c, m in left.items() if not m & met}, [*chosen, choice])

    search(set(range(4 * n * n)), choices, [])
    return found


def boards() -> list[list[list[int]]]:
    full = [[(3 * (r % 3) + r // 3 + c) % 9 + 1 for c in range(9)] for r in range(9)]
    rng = np.random.default_rng(4)
    out = [[[0] * 4 for _ in range(4)], [[1, 0, 0, 0], [0] * 4, [0] * 4, [0, 0, 0, 2]]]
    for share in (0.45, 0.5, 0.55):
        out.append(np.where(rng.random((9, 9)) < share, 0, np.array(full)).tolist())
    return out


@pytest.mark.parametrize("budget", [1, 256])
def test_last_solution_of_a_full_enumeration(spark, budget):
    given = boards()
    rows = spark.createDataFrame([(i, len(b), b) for i, b in enumerate(given)],
                                 "puzzle_id long, n int, board array<array<int>>")
    got = {r.puzzle_id: r.solution for r in last_solutions(rows, active=2, search_budget=budget).collect()}
    want = [enumerate_cover(b) for b in given]
    assert max(map(len, want)) > 1
    assert got == {i: w[-1] for i, w in enumerate(want)}


def test_boards_without_a_solution_and_empty_tables(spark):
    board = [[1, 2, 3, 0], [0, 0, 0, 4], [0] * 4, [0] * 4]
    rows = spark.createDataFrame([(1, 4, board)], "puzzle_id long, n int, board array<array<int>>")
    assert last_solutions(rows).count() == last_solutions(rows.where("false")).count() == 0


def test_answers_keep_the_clues(spark, sf0001):
    for row in puzzles.dlx_last_solution(spark, sf0001).collect():
        board, solution = np.array(json.loads(row.board_text)), np.array(json.loads(row.solution_text))
        assert (solution[board > 0] == board[board > 0]).all()
        assert (np.sort(solution, axis=0) == np.arange(1, row.n + 1)[:, None]).all()
