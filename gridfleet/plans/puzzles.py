"""Puzzle jobs over ``requests``: cells, checks, candidates, exact cover, solving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.functions.boards import board_json
from gridfleet.operators import dancing_links as dl
from gridfleet.operators import puzzles as pz
from gridfleet.operators import requests as rq
from gridfleet.operators import solver as sv
from gridfleet.plans.common import table, write_result
from gridfleet.plans.requests import ADMITTED_SQL
from gridfleet.session import cut_lineage, job_dir


def puzzles(spark: SparkSession, root: str) -> DataFrame:
    """Admitted requests as puzzles (puzzle_id, strategy, n, board)."""
    return rq.admitted_boards(table(spark, root, "requests"))


def board_cells(spark: SparkSession, root: str) -> DataFrame:
    return pz.board_cells(puzzles(spark, root))


def assemble_boards(spark: SparkSession, root: str) -> DataFrame:
    return pz.assemble_boards(pz.board_cells(puzzles(spark, root)))


def check_boards(spark: SparkSession, root: str) -> DataFrame:
    return pz.check_boards(puzzles(spark, root))


def cell_candidates(spark: SparkSession, root: str) -> DataFrame:
    return pz.cell_candidates(puzzles(spark, root))


def forced_cells(spark: SparkSession, root: str) -> DataFrame:
    return pz.forced_cells(puzzles(spark, root))


def exact_cover(spark: SparkSession, root: str) -> DataFrame:
    return pz.exact_cover(puzzles(spark, root))


def tightest_constraint(spark: SparkSession, root: str) -> DataFrame:
    return pz.tightest_constraint(puzzles(spark, root))


def solve_boards(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Every admitted board solved with its strategy; written as the solutions table."""
    solved = sv.solve_boards(puzzles(spark, root))
    return write_result(solved, "solve_boards") if write else solved


def solve_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The worker path in bulk: admit, solve, answer as JSON; rejected requests are quarantined.

    Repeated request rows collapse to one answer per request id.
    """
    base = out or job_dir(spark, "solve_requests")
    verdicts = rq.admitted(table(spark, root, "requests"))
    verdicts = write_result(
        verdicts.select("request_id", "query", "board_json", "ok", "error",
                        F.col("p.strategy").alias("strategy"), "n", "board"),
        "solve_requests", path=f"{base}/verdicts",
    )
    verdicts.where(~F.col("ok")).select("request_id", "query", "board_json", "error") \
        .write.mode("errorifexists").parquet(f"{base}/rejected")
    admitted = verdicts.where("ok").select(F.col("request_id").alias("puzzle_id"), "strategy", "n", "board")
    solved = sv.solve_boards(admitted)
    answers = verdicts.select("request_id", "ok").join(
        solved.withColumnRenamed("puzzle_id", "request_id"), "request_id", "left"
    ).select(
        "request_id",
        F.when(F.col("ok"), F.col("status")).otherwise("rejected").alias("status"),
        F.when(F.col("ok"), board_json(F.col("solution"))).alias("answer_json"),
    )
    answers = write_result(answers, "solve_requests", path=f"{base}/answers")
    answers.select("answer_json").where(F.col("answer_json").isNotNull()).write.mode("errorifexists").text(
        f"{base}/answers_json")
    return answers


def puzzle_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct board, how often it was sent, and whether it has no, one or several solutions."""
    boards = cut_lineage(rq.distinct_boards(table(spark, root, "requests")))
    counts = sv.count_completions(boards.select("puzzle_id", "n", "board"))
    return boards.join(counts, "puzzle_id").select(
        "board_text", "n", F.size(F.filter(F.flatten("board"), lambda d: d == 0)).alias("blanks"), "n_requests", "n_names",
        F.element_at(F.array(F.lit("none"), F.lit("one"), F.lit("several")), F.col("completions") + 1).alias("completions"))


def dlx_last_solution(spark: SparkSession, root: str) -> DataFrame:
    """For requests sent with DLX whose board has several solutions: the one that DLX answers with.

    The strategies disagree on such boards. Equal boards are searched once.
    """
    asked = puzzles(spark, root).where("strategy = 'DLX'").select("puzzle_id", "n", "board")
    boards = cut_lineage(asked.groupBy("n", "board").agg(F.min("puzzle_id").alias("puzzle_id")))
    several = sv.count_completions(boards).where("completions > 1").select("puzzle_id")
    answers = dl.last_solutions(cut_lineage(boards.join(several, "puzzle_id")))
    return (asked.withColumnRenamed("puzzle_id", "request_id").join(boards.join(answers, "puzzle_id"), ["n", "board"])
            .select("request_id", "n", board_json(F.col("board")).alias("board_text"),
                    board_json(F.col("solution")).alias("solution_text")))


_CELLS = ADMITTED_SQL + """
, cells AS (SELECT puzzle_id, n, CAST(floor(sqrt(n)) AS INTEGER) AS bs, pos, flatten(board)[pos + 1] AS digit
            FROM (SELECT puzzle_id, n, board, unnest(range(n * n)) AS pos FROM adm)),
cells2 AS (SELECT puzzle_id, n, CAST(pos // n AS INTEGER) AS r, CAST(pos % n AS INTEGER) AS c,
                  CAST((pos // n // bs) * bs + (pos % n) // bs AS INTEGER) AS box, digit FROM cells),
cl AS (SELECT * FROM cells2 WHERE digit <> 0),
opts AS (SELECT puzzle_id, n, r, c, box, CAST(unnest(range(1, n + 1)) AS INTEGER) AS d FROM cells2 WHERE digit = 0),
cand AS (SELECT o.puzzle_id, o.r, o.c, o.d AS digit FROM opts o
         WHERE NOT EXISTS (SELECT 1 FROM cl WHERE cl.puzzle_id = o.puzzle_id AND cl.digit = o.d AND cl.r = o.r)
           AND NOT EXISTS (SELECT 1 FROM cl WHERE cl.puzzle_id = o.puzzle_id AND cl.digit = o.d AND cl.c = o.c)
           AND NOT EXISTS (SELECT 1 FROM cl WHERE cl.puzzle_id = o.puzzle_id AND cl.digit = o.d AND cl.box = o.box)),
choices AS (SELECT puzzle_id, r, c, digit, true AS is_clue FROM cl
            UNION ALL SELECT puzzle_id, r, c, digit, false FROM cand),
ch AS (SELECT x.puzzle_id, CAST(x.r AS BIGINT) AS r, CAST(x.c AS BIGINT) AS c, CAST(x.digit - 1 AS BIGINT) AS d,
              CAST(a.n AS BIGINT) AS n, CAST(floor(sqrt(a.n)) AS BIGINT) AS bs, x.is_clue
       FROM choices x JOIN adm a USING (puzzle_id)),
cover AS (SELECT puzzle_id, c + n * r + n * n * d AS choice_id, is_clue,
                 unnest([3 * n * d + r, 3 * n * d + n + c, 3 * n * d + 2 * n + (r // bs) * bs + c // bs,
                         3 * n * n + c + n * r]) AS constraint_id
          FROM ch)
"""

BOARD_CELLS_SQL = _CELLS + "SELECT puzzle_id, n, r, c, box, digit FROM cells2"

ASSEMBLE_BOARDS_SQL = ADMITTED_SQL + "SELECT puzzle_id, board FROM adm"

CHECK_BOARDS_SQL = _CELLS + """
, units AS (SELECT puzzle_id, digit, 0 AS kind, r AS idx FROM cl
            UNION ALL SELECT puzzle_id, digit, 1, c FROM cl
            UNION ALL SELECT puzzle_id, digit, 2, box FROM cl),
dup AS (SELECT DISTINCT puzzle_id FROM units GROUP BY puzzle_id, kind, idx, digit HAVING count(*) > 1),
bl AS (SELECT puzzle_id, bool_or(digit = 0) AS blank FROM cells2 GROUP BY 1)
SELECT bl.puzzle_id AS request_id, (NOT blank AND dup.puzzle_id IS NULL) AS valid,
       dup.puzzle_id IS NOT NULL AS has_conflict
FROM bl LEFT JOIN dup USING (puzzle_id)
"""

CELL_CANDIDATES_SQL = _CELLS + "SELECT puzzle_id, r, c, digit FROM cand"

FORCED_CELLS_SQL = _CELLS + """
SELECT puzzle_id, r, c, min(digit) AS digit FROM cand GROUP BY 1, 2, 3 HAVING count(*) = 1
"""

EXACT_COVER_SQL = _CELLS + "SELECT puzzle_id, choice_id, constraint_id FROM cover"

TIGHTEST_CONSTRAINT_SQL = _CELLS + """
, met AS (SELECT DISTINCT puzzle_id, constraint_id FROM cover WHERE is_clue),
cnt AS (SELECT puzzle_id, constraint_id, count(*) AS size FROM cover WHERE NOT is_clue GROUP BY 1, 2),
every AS (SELECT puzzle_id, CAST(unnest(range(4 * n * n)) AS BIGINT) AS constraint_id FROM adm),
open_ AS (SELECT e.puzzle_id, e.constraint_id, CAST(coalesce(cnt.size, 0) AS BIGINT) AS size
          FROM every e LEFT JOIN cnt USING (puzzle_id, constraint_id)
          WHERE NOT EXISTS (SELECT 1 FROM met WHERE met.puzzle_id = e.puzzle_id AND met.constraint_id = e.constraint_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY puzzle_id ORDER BY size, constraint_id) AS rn FROM open_)
SELECT puzzle_id, constraint_id, size FROM ranked WHERE rn = 1
"""
