"""Puzzle boards as columns: JSON decoding, admission rules, geometry and JSON output.

A board is an N x N grid of digits with 0 for a blank, sent as a JSON array of
rows. Boxes are B x B with B = sqrt(N); cell (r, c) lies in box
``(r div B) * B + c div B``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOARD_TYPE = "array<array<int>>"
STRATEGIES = ("BFS", "DLX", "CP")


def parse_board(text: str | Column) -> Column:
    """The grid when the text is a JSON array of arrays of JSON integers, else null.

    ``from_json`` rejects quoted, fractional and exponent digits; null cells
    and non-array rows are rejected here, as is text after the closing bracket,
    which ``from_json`` ignores. Rows may differ in length.
    """
    t = F.col(text) if isinstance(text, str) else text
    raw = F.from_json(t, BOARD_TYPE)
    clean = F.forall(raw, lambda row: row.isNotNull() & F.forall(row, lambda x: x.isNotNull()))
    outer = F.regexp_replace(t, r"\[[^\[\]]*\]", "")
    whole = F.when(F.size(raw) == 0, outer.rlike(r"\A\s*\z")).otherwise(outer.rlike(r"\A\s*\[[\s,]*\]\s*\z"))
    return F.when(F.coalesce(clean & whole, F.lit(False)), raw)


def box_side(n: Column) -> Column:
    return F.floor(F.sqrt(n)).cast("int")


def admission_error(p: Column, board: Column) -> Column:
    """First failing admission rule, in the service's order; null when admitted.

    ``p`` is the struct from ``add_query_params``; ``board`` the parsed grid.
    """
    n = F.size(board)
    first = F.size(F.get(board, 0))
    b = box_side(n)
    name = p["puzzle_name"]
    return (
        F.when(~p["ok"], "query")
        .when(name.isNull() | (F.regexp_replace(name, r"^\s+|\s+$", "") == ""), "name")
        .when(board.isNull(), "board")
        .when((n < 9) | (first < 9), "size")
        .when(n != first, "square")
        .when((p["n1"] != 0) & (p["n1"] != n), "n1")
        .when((p["n2"] != 0) & (p["n2"] != first), "n2")
        .when(~p["has_un"] | (p["un"] < 0) | (p["un"] > n * n), "un")
        .when(p["strategy"].isNull() | ~p["strategy"].isin(*STRATEGIES), "strategy")
        .when(F.exists(board, lambda row: F.size(row) != n), "ragged")
        .when(b * b != n, "box")
        .when(F.exists(F.flatten(board), lambda x: (x < 0) | (x > n)), "digit")
    )


def board_json(board: Column) -> Column:
    """Canonical JSON text of a grid: rows as arrays, no white space."""
    return F.to_json(board)


def unflatten(cells: Column, n: Column) -> Column:
    """The n rows of a board from its cells in row order."""
    return F.transform(F.sequence(F.lit(0), n - 1), lambda r: F.slice(cells, r * n + 1, n))
