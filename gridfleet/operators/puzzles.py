"""Puzzle tables: cells, checks, candidates and the exact-cover relation.

Puzzles are rows (puzzle_id, strategy, n, board). A board is one row, so what its
rows, columns and boxes hold is computed from arrays inside that row, for boards
of any size, and only results are unnested. Nothing here shuffles but
``assemble_boards`` and ``tightest_constraint``.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfleet.functions.boards import box_side, unflatten
from gridfleet.session import cut_lineage

#: Digits of a board that are gathered as one row.
_STRETCH = 32
#: Boards whose choices are worked out together, times the third power of their side.
_TOGETHER = 1 << 18


def _bsz(n: Column) -> Column:
    return box_side(n)


def board_cells(puzzles: DataFrame) -> DataFrame:
    """One row per cell: (puzzle_id, n, r, c, box, digit), 0 for a blank."""
    b = _bsz(F.col("n"))
    cells = puzzles.select("puzzle_id", "n", F.posexplode(F.flatten("board")).alias("pos", "digit"))
    r = (F.col("pos") / F.col("n")).cast("int")
    c = (F.col("pos") % F.col("n")).cast("int")
    return cells.select(
        "puzzle_id", "n", r.alias("r"), c.alias("c"),
        ((r / b).cast("int") * b + (c / b).cast("int")).alias("box"),
        "digit",
    )


def assemble_boards(cells: DataFrame) -> DataFrame:
    """Grids from long-form cells (the inverse of ``board_cells``).

    Cells first become stretches of ``_STRETCH`` digits, one column each: aggregates of
    fixed width stay small in memory, where lists of single cells would be sorted and spilled.
    """
    pos = F.col("r") * F.col("n") + F.col("c")
    stretches = cells.select("puzzle_id", "n", "digit", F.floor(pos / _STRETCH).cast("int").alias("part"),
                             (pos % _STRETCH).alias("at")).groupBy("puzzle_id", "part").agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("at") == k, F.col("digit"))).alias(f"d{k}") for k in range(_STRETCH)])
    digits = F.array(*[f"d{k}" for k in range(_STRETCH)]).alias("digits")
    grouped = stretches.groupBy("puzzle_id").agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("part", digits))).alias("parts"))
    return grouped.select("puzzle_id", unflatten(F.flatten("parts.digits"), F.col("n")).alias("board"))


def with_units(puzzles: DataFrame) -> DataFrame:
    """Add the digits of each row, column and box (arrays ``rows``, ``cols``, ``boxes``, blanks included)."""
    board, n, b = F.col("board"), F.col("n"), _bsz(F.col("n"))
    index = F.sequence(F.lit(0), n - 1)
    cols = F.transform(index, lambda c: F.transform(board, lambda row: F.get(row, c)))
    boxes = F.transform(index, lambda k: F.flatten(F.transform(
        F.slice(board, F.floor(k / b).cast("int") * b + 1, b), lambda row: F.slice(row, k % b * b + 1, b))))
    return puzzles.withColumns({"rows": board, "cols": cols, "boxes": boxes})


def repeats(units: Column) -> Column:
    """Whether some unit holds a digit twice."""
    def clues(u: Column) -> Column:
        return F.filter(u, lambda d: d != 0)

    return F.exists(units, lambda u: F.size(clues(u)) != F.size(F.array_distinct(clues(u))))


def conflict(puzzles: DataFrame) -> DataFrame:
    """Add ``conflict``: a non-zero digit repeats within a row, column or box."""
    return with_units(puzzles).withColumn(
        "conflict", repeats(F.col("rows")) | repeats(F.col("cols")) | repeats(F.col("boxes"))
    ).drop("rows", "cols", "boxes")


def cell_digits(puzzles: DataFrame) -> DataFrame:
    """One row per cell: (puzzle_id, n, r, c, blank, digits), the clue alone or all digits that fit a blank."""
    n, b = F.col("n"), _bsz(F.col("n"))
    cells = with_units(puzzles).select(
        "puzzle_id", "n", "rows", "cols", "boxes", F.posexplode(F.flatten("board")).alias("pos", "digit"))
    r, c = F.floor(F.col("pos") / n).cast("int"), F.col("pos") % n
    seen = F.concat(F.get("rows", r), F.get("cols", c), F.get("boxes", F.floor(r / b).cast("int") * b + F.floor(c / b).cast("int")))
    fits = F.array_except(F.sequence(F.lit(1), n), seen)
    return cells.select("puzzle_id", "n", r.alias("r"), c.alias("c"), (F.col("digit") == 0).alias("blank"),
                        F.when(F.col("digit") == 0, fits).otherwise(F.array("digit")).alias("digits"))


def cell_candidates(puzzles: DataFrame) -> DataFrame:
    """One row per (blank cell, digit) where the digit is absent from the cell's row, column and box."""
    return cell_digits(puzzles).where("blank").select("puzzle_id", "r", "c", F.explode("digits").alias("digit"))


def forced_cells(puzzles: DataFrame) -> DataFrame:
    """Blanks with exactly one candidate digit, and that digit."""
    return cell_digits(puzzles).where(F.col("blank") & (F.size("digits") == 1)).select(
        "puzzle_id", "r", "c", F.get("digits", F.lit(0)).alias("digit"))


def check_boards(puzzles: DataFrame) -> DataFrame:
    """valid: complete with no repeats; has_conflict: some clue repeats in a unit."""
    full = ~F.array_contains(F.flatten("board"), 0)
    return conflict(puzzles).select(F.col("puzzle_id").alias("request_id"), (full & ~F.col("conflict")).alias("valid"),
                                    F.col("conflict").alias("has_conflict"))


def _constraints(digit: Column) -> Column:
    """The four constraints that putting ``digit`` into the row's cell meets."""
    n, b = F.col("n").cast("bigint"), _bsz(F.col("n")).cast("bigint")
    r, c, d = F.col("r").cast("bigint"), F.col("c").cast("bigint"), digit.cast("bigint") - 1
    box = (F.floor(r / b) * b + F.floor(c / b)).cast("bigint")
    return F.array(3 * n * d + r, 3 * n * d + n + c, 3 * n * d + 2 * n + box, 3 * n * n + c + n * r)


def _cover(boards: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices of a (k, n*n) batch of boards: which board each belongs to, its id and its four constraints."""
    side, cell = isqrt(n), np.arange(n * n)
    r, c = np.divmod(cell, n)
    units = np.stack([r, n + c, 2 * n + r // side * side + c // side], axis=1)
    k, at = np.nonzero(boards)
    digit = boards[k, at] - 1
    taken = np.zeros((len(boards), 3 * n, n), dtype=bool)
    for unit in units.T:
        taken[k, unit[at], digit] = True
    open_ = ~(taken[:, units[:, 0]] | taken[:, units[:, 1]] | taken[:, units[:, 2]])
    open_ &= (boards == 0)[:, :, None]
    open_[k, at, digit] = True
    k, at, digit = np.nonzero(open_)
    met = np.column_stack([(3 * n * digit)[:, None] + units[at], 3 * n * n + at])
    return k, at + n * n * digit, met


def _cover_batches(batches):
    """mapInArrow step of ``exact_cover``: boards of one size are worked out together."""
    for batch in batches:
        sizes = batch["n"].to_numpy()
        for n in map(int, np.unique(sizes)):
            rows = np.flatnonzero(sizes == n)
            cells = batch["b"].take(pa.array(rows)).flatten().to_numpy().reshape(-1, n * n)
            step = max(1, _TOGETHER // n**3)  # keeps the arrays of large boards small
            for start in range(0, len(rows), step):
                k, choice, met = _cover(cells[start:start + step], n)
                ids = batch["puzzle_id"].take(pa.array(np.repeat(rows[start + k], 4)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.repeat(choice, 4)), pa.array(met.ravel())],
                    names=["puzzle_id", "choice_id", "constraint_id"])


def exact_cover(puzzles: DataFrame) -> DataFrame:
    """The exact-cover relation of each board: clues and open candidates, four constraints each."""
    return puzzles.select("puzzle_id", "n", F.flatten("board").alias("b")).mapInArrow(
        _cover_batches, "puzzle_id BIGINT, choice_id BIGINT, constraint_id BIGINT")


def tightest_constraint(puzzles: DataFrame) -> DataFrame:
    """Per board, the open constraint met by the fewest candidate choices (ties: lowest id).

    A board has four constraints for each cell. Each cell names four of them, so
    that one that no candidate meets is counted as well, with size 0. Equal
    boards are worked out once.
    """
    puzzles = cut_lineage(puzzles.select("puzzle_id", "n", "board"))
    distinct = puzzles.groupBy("n", "board").agg(F.min("puzzle_id").alias("puzzle_id"))
    cells = cell_digits(distinct)
    first = 4 * (F.col("r") * F.col("n") + F.col("c")).cast("bigint")
    named = F.array(*[F.struct((first + k).alias("constraint_id"), F.lit(0).alias("met")) for k in range(4)])
    met = F.transform(F.flatten(F.transform("digits", _constraints)),
                      lambda k: F.struct(k.alias("constraint_id"), F.lit(1).alias("met")))
    sizes = (cells.select("puzzle_id", "blank", F.explode(F.concat(named, met)).alias("k"))
             .groupBy("puzzle_id", F.col("k.constraint_id").alias("constraint_id"))
             .agg(F.sum("k.met").alias("size"), F.max(~F.col("blank") & (F.col("k.met") == 1)).alias("closed"))
             .where(~F.col("closed")))
    best = sizes.groupBy("puzzle_id").agg(F.min(F.struct("size", "constraint_id")).alias("best"))
    found = distinct.join(best, "puzzle_id").select("board", "best.constraint_id", "best.size")
    return puzzles.join(found, "board").select("puzzle_id", "constraint_id", "size")
