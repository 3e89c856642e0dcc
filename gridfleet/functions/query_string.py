"""Request query strings (``k=v&k=v``) into typed parameters, as one SQL expression.

Rules, matching how the balancer splits a query:

* split on ``&`` and drop trailing empty pieces (an empty query is malformed);
* split each piece on ``=`` and drop trailing empty parts; a piece needs a key
  and a value, and the value is the second part (``i=a=b`` gives ``a``);
* keys are ``s`` (strategy), ``un`` (declared blanks), ``n1``/``n2`` (rows,
  columns) and ``i`` (puzzle name), case-sensitive; a repeated key keeps its
  last value;
* integers must be digits with an optional sign, nothing after them, and fit 32 bits; absent integers are 0.

Everything runs as built-in array functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("s", "un", "n1", "n2", "i")
INTEGER = r"^[+-]?[0-9]+\\z"  # escaped once more, as it stands inside SQL text


def add_query_params(df: DataFrame, query: str = "query", out: str = "p") -> DataFrame:
    """Add struct column ``out`` = (ok, strategy, un, has_un, n1, n2, puzzle_name, error).

    The work is staged in separate projections - pieces, then raw values and
    the first fault, then the typed struct - so each step is computed once per
    row rather than repeated inside every field's expression.
    """
    q = f"`{query}`"
    stripped = f"regexp_replace({q}, '&+\\\\z', '')"
    pieces = (
        f"CASE WHEN {q} = '' THEN array('') WHEN {stripped} = '' THEN CAST(array() AS array<string>) "
        f"ELSE split({stripped}, '&', -1) END"
    )
    parts = f"transform({pieces}, p -> split(regexp_replace(p, '=+\\\\z', ''), '=', -1))"
    keys = ", ".join(f"'{k}'" for k in KEYS)
    staged = df.withColumn("__parts", F.expr(parts))
    raw = {
        "bad_piece": "try_element_at(filter(__parts, x -> size(x) < 2), 1)",
        "bad_key": f"try_element_at(filter(__parts, x -> size(x) >= 2 AND NOT array_contains(array({keys}), x[0])), 1)",
        **{k: f"try_element_at(filter(__parts, x -> size(x) >= 2 AND x[0] = '{k}'), -1)[1]" for k in KEYS},
    }
    staged = staged.withColumn("__raw", F.struct(*[F.expr(v).alias(k) for k, v in raw.items()])).drop("__parts")

    def int_ok(k: str) -> str:
        v = f"__raw.{k}"
        return f"({v} IS NULL OR ({v} RLIKE '{INTEGER}' AND try_cast({v} AS INT) IS NOT NULL))"

    error = (
        f"CASE WHEN {q} = '' THEN 'empty query' "
        "WHEN __raw.bad_piece IS NOT NULL THEN concat('malformed parameter: ', array_join(__raw.bad_piece, '=')) "
        "WHEN __raw.bad_key IS NOT NULL THEN concat('unknown parameter: ', __raw.bad_key[0]) "
        + "".join(f"WHEN NOT {int_ok(k)} THEN concat('not an integer: {k}=', __raw.{k}) " for k in ("un", "n1", "n2"))
        + "END"
    )
    staged = staged.withColumn("__err", F.expr(error))
    ok = F.col("__err").isNull()

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    def int_value(k: str) -> Column:
        return when_ok(F.coalesce(F.expr(f"try_cast(__raw.{k} AS INT)"), F.lit(0)))

    params = F.struct(
        ok.alias("ok"),
        when_ok(F.col("__raw.s")).alias("strategy"),
        int_value("un").alias("un"),
        when_ok(F.col("__raw.un").isNotNull()).alias("has_un"),
        int_value("n1").alias("n1"),
        int_value("n2").alias("n2"),
        when_ok(F.col("__raw.i")).alias("puzzle_name"),
        F.col("__err").alias("error"),
    )
    return staged.withColumn(out, params).drop("__raw", "__err")
