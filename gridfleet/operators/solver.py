"""Solve a table of boards with a frontier search that Spark distributes.

Each row of the frontier is a partial board of one puzzle. One round:

1. every active partial board is propagated - a blank with one candidate gets
   it (naked single), a digit with one possible cell in a unit goes there
   (hidden single) - until nothing changes; contradictions drop the board.
   This runs as an Arrow-batched numpy step over whole batches of boards;
2. a complete board is kept; otherwise the board is searched below, branching
   on the first blank (in the strategy's cell order) with digits ascending,
   for a bounded number of expansions (twice as many each round): the search
   returns the smallest completion below the board, or the boards it had no
   budget left to expand;
3. Spark ranks each puzzle's boards (a window per puzzle). Boards compare cell
   by cell in the strategy's order, which is exactly the order of the search
   paths, so when a puzzle's smallest board is complete it is the smallest
   completion and the puzzle is solved. Only the ``active`` smallest boards
   of a puzzle expand next round; the rest wait, so an almost empty board
   never floods the frontier.

Propagation never removes a digit that appears in some completion, so the
result is the completion smallest in row-major order for BFS and DLX, and in
column-major order for CP (solved on the transposed board). Boards of every
size are searched to their end. Rounds are checkpointed to the shared
checkpoint folder, and each deals its active boards out over all tasks anew.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.boards import unflatten
from gridfleet.operators.puzzles import conflict
from gridfleet.session import cut_lineage

#: Boards propagated together, times the fourth power of their side.
_TOGETHER = 1 << 23

NODE_SCHEMA = "puzzle_id BIGINT, n INT, b ARRAY<INT>, complete BOOLEAN"

_GEOMETRY: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _geometry(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Units (3n x n cell indices: rows, columns, boxes) and each cell's three unit ids."""
    if n not in _GEOMETRY:
        b = isqrt(n)
        idx = np.arange(n * n).reshape(n, n)
        boxes = idx.reshape(b, b, b, b).transpose(0, 2, 1, 3).reshape(n, n)
        units = np.concatenate([idx, idx.T, boxes])
        r, c = np.divmod(np.arange(n * n), n)
        cell_units = np.stack([r, n + c, 2 * n + (r // b) * b + c // b], axis=1)
        _GEOMETRY[n] = (units, cell_units)
    return _GEOMETRY[n]


def board_units(n: int) -> np.ndarray:
    """The cells of each row, column and box of an n x n board (3n x n), counted row by row."""
    return _geometry(n)[0]


def propagate(boards: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill naked and hidden singles to a fixed point, for a (k, n*n) batch of boards.

    Returns the boards, which of them are still consistent, and which digits
    fit each blank, as booleans (k, n*n, n); filled cells have none.
    """
    units, cu = _geometry(n)
    b = boards.astype(np.int64, copy=True)
    dead = np.zeros(len(b), dtype=bool)
    while True:
        counts = (b[:, units, None] == np.arange(1, n + 1)).sum(axis=2)
        dead |= (counts > 1).any(axis=(1, 2))
        placed = counts > 0
        blank = b == 0
        cand = blank[:, :, None] & ~(placed[:, cu[:, 0]] | placed[:, cu[:, 1]] | placed[:, cu[:, 2]])
        fits = cand.sum(axis=2)
        dead |= (blank & (fits == 0)).any(axis=1)
        nb = b.copy()
        single = fits == 1
        nb[single] = cand[single].argmax(axis=1) + 1
        places = cand[:, units].sum(axis=2)
        dead |= ((places == 0) & ~placed).any(axis=(1, 2))
        kk, uu, dd = np.nonzero((places == 1) & ~placed)
        nb[kk, units[uu, cand[kk[:, None], units[uu], dd[:, None]].argmax(axis=1)]] = dd + 1
        changed = (nb != b).any(axis=1) & ~dead
        b = np.where(dead[:, None], b, nb)
        if not changed.any():
            return b, ~dead, cand


def _children(b: np.ndarray, cand: np.ndarray, n: int) -> list[np.ndarray]:
    """Branch on the first blank: one child per candidate digit, ascending."""
    cell = int(np.flatnonzero(b == 0)[0])
    out = []
    for d in np.flatnonzero(cand[cell]) + 1:
        child = b.copy()
        child[cell] = d
        out.append(child)
    return out


def search(boards: np.ndarray, cand: np.ndarray, n: int, budget: int,
           wanted: int = 1) -> list[list[tuple[np.ndarray, bool]]]:
    """Depth-first search below each propagated board, smallest branch first, for at most ``budget`` expansions each.

    Gives for each board (completion, True) for the ``wanted`` smallest completions
    below it. If fewer are found, all are returned; when the budget ran out, the
    boards not yet expanded (all larger than everything explored) follow as
    (board, False). The searches advance side by side, so that each step
    propagates one board of every search together.
    """
    stacks = [list(reversed(_children(b, c, n))) for b, c in zip(boards, cand)]
    found: list[list[tuple[np.ndarray, bool]]] = [[] for _ in stacks]
    going = [i for i, stack in enumerate(stacks) if stack]
    while going and budget > 0:
        budget -= 1
        b, alive, c = propagate(np.stack([stacks[i].pop() for i in going]), n)
        still_open = (b == 0).any(axis=1)
        for k in np.flatnonzero(alive):
            i = going[k]
            if still_open[k]:
                stacks[i].extend(reversed(_children(b[k], c[k], n)))
            else:
                found[i].append((b[k], True))
                if len(found[i]) == wanted:
                    stacks[i] = []
        going = [i for i in going if stacks[i]]
    return [done + [(x, False) for x in stack] for done, stack in zip(found, stacks)]


def expand_with(budget: int, wanted: int = 1):
    """mapInPandas step: propagate a batch of boards together, then search the open ones a bounded amount."""
    def expand(batches):
        for pdf in batches:
            out = []
            for n, grp in pdf.groupby("n", sort=False):
                n = int(n)
                boards = np.stack([np.asarray(x, dtype=np.int64) for x in grp["b"]])
                ids = grp["puzzle_id"].to_numpy()
                step = max(1, _TOGETHER // n**4)  # keeps the arrays of large boards small
                for start in range(0, len(boards), step):
                    b, alive, cand = propagate(boards[start:start + step], n)
                    blank = (b == 0).any(axis=1)
                    out += [(ids[start + i], n, b[i].astype(np.int32), True) for i in np.flatnonzero(alive & ~blank)]
                    below = np.flatnonzero(alive & blank)
                    for i, nodes in zip(below, search(b[below], cand[below], n, budget, wanted)):
                        out += [(ids[start + i], n, node.astype(np.int32), complete) for node, complete in nodes]
            yield pd.DataFrame(out, columns=["puzzle_id", "n", "b", "complete"])
    return expand


def _transpose(board: Column) -> Column:
    n = F.size(board)
    return F.transform(F.sequence(F.lit(0), n - 1), lambda c: F.transform(board, lambda row: F.get(row, c)))


def solve_boards(
    puzzles: DataFrame,
    active: int = 8,
    search_budget: int = 256,
) -> DataFrame:
    """(puzzle_id, strategy, n, board) -> (puzzle_id, strategy, status, solution)."""
    column_major = F.col("strategy") == "CP"
    prepared = cut_lineage(
        puzzles.select(
            "puzzle_id", "strategy", "n", "board",
            F.flatten(F.when(column_major, _transpose(F.col("board"))).otherwise(F.col("board"))).alias("b"),
        )
    )
    # Popular boards are sent again and again; each is searched once per cell order.
    distinct = cut_lineage(prepared.groupBy("n", "b").agg(F.min("puzzle_id").alias("puzzle_id")))
    frontier = distinct.select("puzzle_id", "n", "b", F.lit(False).alias("complete"), F.lit(True).alias("active"))
    by_puzzle = Window.partitionBy("puzzle_id")
    ranked_w = by_puzzle.orderBy("b")
    solved_parts: list[DataFrame] = []
    tasks = 4 * puzzles.sparkSession.sparkContext.defaultParallelism
    while not frontier.isEmpty():
        # Boards are small rows with long searches: deal them by number, not by bytes.
        grown = (frontier.where("active").select("puzzle_id", "n", "b").repartition(tasks, "puzzle_id", "b")
                 .mapInPandas(expand_with(search_budget), NODE_SCHEMA))
        nodes = grown.unionByName(frontier.where(~F.col("active")).select("puzzle_id", "n", "b", "complete"))
        ranked = (
            nodes.withColumn("rk", F.row_number().over(ranked_w))
            .withColumn("solved", F.max((F.col("rk") == 1) & F.col("complete")).over(by_puzzle))
        )
        ranked = cut_lineage(ranked)
        solved_parts.append(ranked.where((F.col("rk") == 1) & F.col("complete")).select("puzzle_id", "b"))
        rest = ranked.where(~F.col("solved"))
        frontier = rest.select(
            "puzzle_id", "n", "b", "complete",
            ((F.col("rk") <= active) & ~F.col("complete")).alias("active"),
        )
        frontier = cut_lineage(frontier)
        search_budget *= 2  # few boards are left, and each round has a fixed cost
    spark = puzzles.sparkSession
    solved = _union(solved_parts, spark, "puzzle_id BIGINT, b ARRAY<INT>")
    answers = distinct.drop("n").join(solved.withColumnRenamed("b", "answer"), "puzzle_id").drop("puzzle_id")
    grid = unflatten(F.col("answer"), F.col("n"))
    solution = F.when(column_major, _transpose(grid)).otherwise(grid)
    # Boards whose clues repeat have no completion, so only boards without one are looked through for repeats.
    result = conflict(prepared.join(answers, "b", "left"))
    answered = F.col("answer").isNotNull()
    status = F.when(answered, "solved").when(F.col("conflict"), "conflict").otherwise("unsolvable")
    return result.select("puzzle_id", "strategy", status.alias("status"),
                         F.when(answered, solution).otherwise(F.col("board")).alias("solution"))


def count_completions(puzzles: DataFrame, enough: int = 2, active: int = 8, search_budget: int = 256) -> DataFrame:
    """(puzzle_id, n, board) -> (puzzle_id, completions), counted no further than ``enough``.

    Boards of every size are searched until they have ``enough`` completions or
    nothing is left to try; boards whose clues repeat have none.
    """
    prepared = cut_lineage(conflict(puzzles).select("puzzle_id", "n", F.flatten("board").alias("b"), "conflict"))
    frontier = prepared.where(~F.col("conflict")).select(
        "puzzle_id", "n", "b", F.lit(False).alias("complete"), F.lit(True).alias("active"))
    by_puzzle = Window.partitionBy("puzzle_id")
    counted = []
    tasks = 4 * puzzles.sparkSession.sparkContext.defaultParallelism
    while not frontier.isEmpty():
        grown = (frontier.where("active").select("puzzle_id", "n", "b").repartition(tasks, "puzzle_id", "b")
                 .mapInPandas(expand_with(search_budget, enough), NODE_SCHEMA))
        nodes = grown.unionByName(frontier.where("not active").select("puzzle_id", "n", "b", "complete"))
        # Boards with the fewest blanks are nearest to a completion; completions come first.
        blanks = F.size(F.filter("b", lambda d: d == 0))
        ranked = cut_lineage(nodes.withColumns({
            "found": F.count_if("complete").over(by_puzzle), "size": F.count("*").over(by_puzzle),
            "place": F.row_number().over(by_puzzle.orderBy(blanks, "b"))}))
        settled = (F.col("found") >= enough) | (F.col("found") == F.col("size"))
        counted.append(ranked.where(settled & (F.col("place") == 1)).select(
            "puzzle_id", F.least("found", F.lit(enough)).alias("found")))
        frontier = ranked.where(~settled).select(
            "puzzle_id", "n", "b", "complete",
            (~F.col("complete") & (F.col("place") <= F.col("found") + active)).alias("active"))
        search_budget *= 2
    found = _union(counted, puzzles.sparkSession, "puzzle_id BIGINT, found BIGINT")
    return prepared.join(found, "puzzle_id", "left").select(
        "puzzle_id", F.coalesce("found", F.lit(0)).cast("int").alias("completions"))


def _union(parts: list[DataFrame], spark, schema: str) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out
