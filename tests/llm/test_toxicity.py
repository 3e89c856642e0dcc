"""Toxicity scores on held-out documents and on odd texts, which are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from gridfleet.llm import toxicity
from gridfleet.llm.toxicity import character_classes, count_strings, fit_toxicity, score_toxicity


def test_unseen_documents(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001)
    assert scored.count() == scored.select("doc_id").distinct().count() == 1000
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    held = [r for r in scored.join(labels, "doc_id").where("held_out and toxic is not null").collect()]
    toxic = [r.score for r in held if r.toxic == 1]
    clean = [r.score for r in held if r.toxic == 0]
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert max(Counter(r.predicted for r in held if r.toxic == 0)) == 0


def test_strings_are_counted_once_a_text(monkeypatch):
    monkeypatch.setattr(toxicity, "_SLICE", 8)
    texts = ["ab ab, AB", None, "", "ab cd", "x" * 40]
    found = {int(s): (int(a), int(b)) for s, a, b in zip(*count_strings(texts, np.array([1, 0, 0, 0, 0])))}
    want: dict[int, list[int]] = {}
    for text, side in zip(texts, (0, 1, 1, 1, 1)):
        own = set()
        for word in "".join(c if c.isalnum() else " " for c in text or "").split():
            codes = [0, 0, 0, *character_classes(word).tolist(), 0]
            own |= {sum(c << 6 * (3 - k) for k, c in enumerate(codes[i:i + 4])) for i in range(len(word) + 1)}
        for code in own:
            want.setdefault(code, [0, 0])[side] += 1
    # The long word is cut where a slice ends; all its strings but those at a border are the same.
    assert found == {k: tuple(v) for k, v in want.items()}


def test_likelihoods_add_up():
    rng = np.random.default_rng(1)
    strings = np.unique(rng.integers(0, 5, (400, 4)) @ (64 ** np.arange(4)))
    shared = toxicity.shared_likelihoods(strings).reshape(-1, 64)
    assert np.allclose(shared.sum(axis=1), 1)


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_texts(spark, labelled):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(
        ["you stupid fool", "a fine day", None, "", "!!!", "a fine day", "stupid " * 50_000, "x" * 300_000, "日本語"] * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, key string").repartition(3)
    labels = spark.createDataFrame([(i, [1, 0, None, 7][i % 4]) for i in range(40 * labelled)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id % 9 in (2, 3, 4)}) == 1
    assert score_toxicity(docs.where("false"), model).count() == 0
