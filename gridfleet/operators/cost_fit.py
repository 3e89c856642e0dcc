"""Start settings for the online cost models, fitted to all recorded costs at once.

The least-squares fit needs only sums over the records, which Spark adds up as
exact decimals. The three weights of each strategy then come from one small row,
in exact fractions: records that leave the weights open are told apart with
certainty, and errors near zero lose no digits.
"""

from __future__ import annotations

from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfleet.functions.query_string import add_query_params
from gridfleet.operators.cost_model import W0

_FEATURES = ("un", "cells", "one")
_PRODUCTS = [(a, b) for i, a in enumerate((*_FEATURES, "cost")) for b in (*_FEATURES, "cost")[i:]]
SETTINGS = "w1 double, w2 double, bias double, rmse double, start_rmse double"


def least_squares(gram: list[list[int]], target: list[int]) -> list[Fraction] | None:
    """The only solution of the normal equations, or None if there are several."""
    rows = [[Fraction(x) for x in (*line, y)] for line, y in zip(gram, target)]
    for i in range(len(rows)):
        pivot = next((r for r in rows[i:] if r[i]), None)
        if pivot is None:
            return None
        rows.remove(pivot)
        rows.insert(i, [x / pivot[i] for x in pivot])
        rows = [r if k == i else [x - r[i] * p for x, p in zip(r, rows[i])] for k, r in enumerate(rows)]
    return [r[-1] for r in rows]


def fitted_settings(sums):
    """``SETTINGS`` of one strategy from the sums of ``_PRODUCTS``."""
    if any(s is None for s in sums):
        return None
    total = {pair: int(s) for pair, s in zip(_PRODUCTS, sums)}
    gram = [[total.get((a, b), total.get((b, a))) for b in _FEATURES] for a in _FEATURES]
    target = [total[a, "cost"] for a in _FEATURES]

    def rmse(w):
        error = total["cost", "cost"] + sum(
            x * (sum(y * g for y, g in zip(w, line)) - 2 * t) for x, line, t in zip(w, gram, target))
        return sqrt(error / total["one", "one"])

    w = least_squares(gram, target)
    fitted = (None,) * 4 if w is None else (*map(float, w), rmse(w))
    return (*fitted, rmse([Fraction(x) for x in W0]))


def predictor_settings(cost_log: DataFrame) -> DataFrame:
    """Per strategy, and over all (strategy null): weights with the least squared error, and a safe learning rate.

    Weights and ``rmse`` are null if several vectors fit equally well.
    ``start_rmse`` is the error of the settings in use. With a rate up to
    ``max_rate`` no step enlarges the error on its own record. Repeated log rows
    count once; sums beyond 38 digits leave all but the count and the rate null.
    """
    parsed = add_query_params(cost_log.dropDuplicates(["seq"])).where(F.col("p.ok") & F.col("p.strategy").isNotNull())
    rows = parsed.select(
        F.col("p.strategy").alias("strategy"), F.col("p.un").cast("bigint").alias("un"),
        (F.col("p.n1").cast("bigint") * F.col("p.n2")).alias("cells"), F.lit(1).cast("bigint").alias("one"), "cost")
    length = F.pow("un", F.lit(2)) + F.pow("cells", F.lit(2)) + 1
    products = [F.try_multiply(F.col(a).cast("decimal(19, 0)"), F.col(b).cast("decimal(19, 0)"))
                for a, b in _PRODUCTS]
    return (rows.rollup("strategy")
            .agg(F.count("*").alias("n_rows"), F.array(*[F.try_sum(p) for p in products]).alias("sums"),
                 (1 / F.max(length)).alias("max_rate"))
            .withColumn("s", F.udf(fitted_settings, SETTINGS)("sums")).select("strategy", "n_rows", "s.*", "max_rate"))
