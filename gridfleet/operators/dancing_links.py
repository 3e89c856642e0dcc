"""The solution that an exact-cover search which never stops early ends with.

The service's DLX strategy walks through all solutions of a board and keeps the
last. It branches on the open constraint with the fewest choices (of equal ones
the first) and tries that constraint's choices in ascending order. The last solution is
therefore the first one met when choices are tried in descending order, so no
other solution has to be listed.

Constraints with one choice leave nothing to branch on and come before all others,
so filling them together keeps the order of the search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.boards import unflatten
from gridfleet.operators.solver import board_units, propagate
from gridfleet.session import cut_lineage

_NODES = "puzzle_id BIGINT, n INT, path ARRAY<INT>, b ARRAY<INT>, complete BOOLEAN"


def branches(board: np.ndarray, fits: np.ndarray, n: int) -> list[np.ndarray]:
    """The boards below an open one, last choice first; ``fits`` tells which digits each blank can take.

    Constraints are numbered digit by digit - its rows, columns and boxes - and then cell by cell;
    choices by digit, row and column.
    """
    units = board_units(n)
    sizes = np.concatenate([fits[units].sum(axis=1).T.ravel(), fits.sum(axis=1)])
    at = int(np.where(sizes > 0, sizes, n + 1).argmin())
    if at < 3 * n * n:
        digit, unit = divmod(at, 3 * n)
        choices = [(cell, digit + 1) for cell in np.sort(units[unit][fits[units[unit], digit]])]
    else:
        choices = [(at - 3 * n * n, digit + 1) for digit in np.flatnonzero(fits[at - 3 * n * n])]
    out = []
    for cell, digit in reversed(choices):
        out.append(board.copy())
        out[-1][cell] = digit
    return out


def _search(path: list[int], board: np.ndarray, n: int, budget: int) -> list[tuple[list[int], np.ndarray, bool]]:
    """Expand at most ``budget`` boards depth first: the first solution, after it or without it what is left."""
    stack = [(path, board)]
    while stack and budget > 0:
        path, board = stack.pop()
        budget -= 1
        (board,), (alive,), (fits,) = propagate(board[None, :], n)
        if alive and (board > 0).all():
            return [(path, board, True)]
        if alive:
            below = [([*path, place], b) for place, b in enumerate(branches(board, fits, n))]
            stack.extend(reversed(below))
    return [(path, board, False) for path, board in stack]


def last_solutions(puzzles: DataFrame, active: int = 8, search_budget: int = 256) -> DataFrame:
    """(puzzle_id, n, board) -> (puzzle_id, solution) for the boards that have one.

    Boards whose sides differ from a square number are not admitted. Each round
    searches a bounded part of every unfinished board, in parallel, and keeps what is
    left in search order.
    """
    frontier = puzzles.select("puzzle_id", "n", F.array().cast("array<int>").alias("path"),
                              F.flatten("board").alias("b"), F.lit(True).alias("active"))
    by_puzzle = Window.partitionBy("puzzle_id")
    tasks = 4 * puzzles.sparkSession.sparkContext.defaultParallelism
    solved = None
    while True:
        def expand(batches, budget=search_budget):
            for rows in batches:
                found = [(r.puzzle_id, r.n, path, b.astype(np.int32), complete) for r in rows.itertuples()
                         for path, b, complete in _search([*map(int, r.path)], np.asarray(r.b, np.int64), r.n, budget)]
                yield pd.DataFrame(found, columns=["puzzle_id", "n", "path", "b", "complete"])

        grown = (frontier.where("active").drop("active").repartition(tasks, "puzzle_id", "path")
                 .mapInPandas(expand, _NODES))
        waiting = frontier.where("not active").select("puzzle_id", "n", "path", "b", F.lit(False).alias("complete"))
        if solved is not None:  # a solution may wait for boards that come before it
            waiting = waiting.unionByName(held)
        order = F.row_number().over(by_puzzle.orderBy("path"))
        nodes = cut_lineage(grown.unionByName(waiting).withColumn("place", order).withColumn(
            "first", F.min(F.when(F.col("complete"), F.col("place"))).over(by_puzzle)))
        done = nodes.where("complete and place = 1").select("puzzle_id", "n", "b")
        solved = done if solved is None else solved.unionByName(done)
        # What follows the first solution can't change the result.
        rest = nodes.where("first is null or (first > 1 and place <= first)")
        held = rest.where("complete").select("puzzle_id", "n", "path", "b", "complete")
        frontier = rest.where("not complete").select(
            "puzzle_id", "n", "path", "b", (F.col("place") <= active).alias("active"))
        if frontier.isEmpty():
            return solved.select("puzzle_id", unflatten(F.col("b"), F.col("n")).alias("solution"))
        search_budget *= 2
