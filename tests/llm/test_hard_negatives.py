"""Hard negatives against all inner products; the vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridfleet.llm import hard_negatives
from gridfleet.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for, remainders

SCHEMA = "vec_id long, label int, embedding array<float>, score string, anchor string, id string"


def rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    found = [(i, int(i % 4), [float(x) for x in centres[i % 4] * (0.4 + i % 3) + rng.normal(size=6) / 2])
             for i in range(120)]
    found += [(i, 1, found[5][2]) for i in range(120, 150)]  # ties
    odd = [(200, None, [1.0] * 6), (201, 1, None), (202, 1, [1.0, None, 1.0]), (203, 2, [math.nan] * 6),
           (204, 2, [math.inf] + [0.0] * 5), (205, 2, [3e38] * 6), (210, 3, []), (211, 3, [5.0]), (5, 1, found[5][2])]
    return [(*r, "x", "y", "z") for r in found + odd]


def expected() -> list[tuple]:
    fit = [(i, label, np.pad([math.floor(256 * x) for x in v], (0, 6 - len(v)))) for i, label, v, *_ in rows()
           if label is not None and v is not None and all(x is not None and abs(x) < 1e30 for x in v)]
    out = []
    for i, label, v in fit:
        if i % 5:
            continue
        near = sorted((-int(v @ w), j, other) for j, other, w in fit if j != i)
        for p, j, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and 50 * -p <= 100 * -n[0] <= 95 * -p][:3]
            out += [(i, j, rank, n[1], -p, -n[0]) for rank, n in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("group", [1 << 16, 7])
def test_negatives_match_all_products(spark, monkeypatch, group):
    monkeypatch.setattr(hard_negatives, "ANCHORS", group)
    monkeypatch.setattr(hard_negatives, "_TILE_ROWS", 16)
    vectors = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    assert sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect())) == expected()


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame(rows(), SCHEMA)
    assert mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 10**5, 10**8])
def test_scores_are_exact(size):
    rng = np.random.default_rng(size)
    left, right = (rng.integers(-size, size + 1, (9, 130)) for _ in range(2))
    count = primes_for(left.astype(float), right.astype(float))
    scores = exact_scores(*(remainders(m.astype(float), count) for m in (left, right)))
    assert (scores == left @ right.T).all()
