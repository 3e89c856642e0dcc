"""Toxicity of whole texts from two character language models.

One Kneser-Ney model is learnt from toxic texts and one from ordinary texts.
Both predict the next character of a word from the three before it, and both
fall back on the same counts of shorter strings, so an expression that is rare
in one class gets its likelihood from what the two classes share. Every word has
a log-likelihood under each model; the difference, as far as it exceeds a
margin that chance reaches, is added up and divided by the number of words. A
logistic curve, fitted on texts that the models didn't count, turns the result
into a probability.

Counts cover all labelled texts. Characters fall into 64 classes, so there are at
most 2 ** 24 different strings to count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import broadcast_if_small, read_corpus
from gridfleet.session import cut_lineage

#: Bits of a character class, and the characters of a counted string.
_BITS, _LENGTH = 6, 4
_STRINGS = 1 << (_BITS * _LENGTH)
_DISCOUNT = 0.75
#: Differences of a word's log-likelihoods that chance may reach; the texts kept from the counts choose one.
MARGINS = (1.5, 2.0, 3.0, 4.0, 6.0)
#: One text in so many is kept from the counts, to fit the probabilities.
_CALIBRATE = 5
_SLICE = 1 << 19

#: Classes: 0 is a gap between words, 1 to 26 are a to z, 27 is any digit, and all others share the rest.
_ASCII = np.zeros(128, dtype=np.int32)
_ASCII[97:123] = np.arange(1, 27)
_ASCII[65:91] = _ASCII[97:123]
_ASCII[48:58] = 27


class ToxicityModel(NamedTuple):
    strings: np.ndarray  # codes of the strings that the labelled texts hold
    ratios: np.ndarray  # log-likelihood ratio (toxic to ordinary) of each string's last character
    margin: float
    slope: float
    offset: float


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    others = 28 + (points * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(36)
    return np.where(points < 128, _ASCII[np.minimum(points, 127)], others).astype(np.int32)


def _strings(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code, place) of the string that ends at each character of a word or just behind the word.

    What lies before the word counts as gap. ``classes`` begins with a gap.
    """
    one = np.append(np.int32(0), classes[:-1])
    two = np.where(one == 0, 0, np.append(np.int32(0), one[:-1]))
    three = np.where(two == 0, 0, np.append(np.int32(0), two[:-1]))
    place = np.flatnonzero(classes | one)
    return ((three << 18) | (two << 12) | (one << 6) | classes)[place], place


def _slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(classes, row of each character) of all texts in slices; long texts are cut where a word ends."""
    pieces: list[str] = []
    rows: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = at + _SLICE
            if end < len(text):
                gap = text.find(" ", end, end + _SLICE)
                end = gap if gap >= 0 else end + _SLICE
            pieces.append(" " + text[at:end] + " ")
            rows.append(row)
            size += len(pieces[-1])
            at = end
            if size >= _SLICE:
                yield character_classes("".join(pieces)), np.repeat(rows, [len(p) for p in pieces])
                pieces, rows, size = [], [], 0
    if pieces:
        yield character_classes("".join(pieces)), np.repeat(rows, [len(p) for p in pieces])


def count_strings(texts: list[str | None], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, toxic texts with it, ordinary texts with it); repetitions within a text count once."""
    found = [np.zeros(0, np.int64)]
    for classes, rows in _slices(texts):
        codes, place = _strings(classes)
        found.append(np.unique(rows[place] * _STRINGS + codes))
    keys = np.unique(np.concatenate(found))
    strings, at = np.unique(keys % _STRINGS, return_inverse=True)
    is_toxic = toxic[keys // _STRINGS]
    n_toxic = np.bincount(at, is_toxic, len(strings)).astype(np.int64)
    return strings, n_toxic, np.bincount(at, minlength=len(strings)) - n_toxic


def shared_likelihoods(strings: np.ndarray) -> np.ndarray:
    """Likelihood of the last character of each string one shorter, from both classes together.

    As usual for Kneser-Ney, a shorter string counts once for each different character before it.
    """
    likelihood = np.full(1 << _BITS, 1 / (1 << _BITS))
    present = []
    for length in range(_LENGTH - 1, 0, -1):
        size = 1 << (_BITS * length)
        counts = np.bincount(strings & (size - 1), minlength=size)
        present.append(counts)
        strings = np.flatnonzero(counts)
    for counts in reversed(present):
        table = counts.reshape(-1, 1 << _BITS)
        total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        shorter = np.resize(likelihood, counts.shape).reshape(table.shape)
        known = np.maximum(table - _DISCOUNT, 0) + _DISCOUNT * kinds * shorter
        likelihood = np.where(total > 0, known / np.maximum(total, 1), shorter).ravel()
    return likelihood


def likelihood_ratios(strings: np.ndarray, n_toxic: np.ndarray, n_ordinary: np.ndarray) -> np.ndarray:
    """How much likelier each string's last character is in toxic texts, as a logarithm."""
    shared = shared_likelihoods(strings)[strings & (_STRINGS // (1 << _BITS) - 1)]
    before = strings >> _BITS
    logs = []
    for counts in (n_toxic, n_ordinary):
        total = np.bincount(before, counts)[before]
        kinds = np.bincount(before, counts > 0)[before]
        known = (np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT * kinds * shared) / np.maximum(total, 1)
        logs.append(np.log(np.where(total > 0, known, shared)))
    return logs[0] - logs[1]


def excess(texts: list[str | None], ratios: np.ndarray, margins: Sequence[float]) -> np.ndarray:
    """For each text (a row) and margin, the words' log-likelihood ratios beyond it, divided by the number of words.

    ``ratios`` holds one number for each possible string, 0 for unknown ones.
    """
    total, words = np.zeros((len(texts), len(margins))), np.zeros(len(texts))
    for classes, rows in _slices(texts):
        codes, place = _strings(classes)
        first = np.flatnonzero(classes[place - 1] == 0)
        if len(first):
            of = rows[place[first]]
            words += np.bincount(of, minlength=len(texts))
            by_word = np.add.reduceat(ratios[codes], first)
            for column, margin in enumerate(margins):
                total[:, column] += np.bincount(of, np.maximum(by_word - margin, 0), len(texts))
    return total / np.maximum(words, 1)[:, None]


def _level(excess: Column) -> Column:
    """An excess on a scale of 0 to 100, finer where it is small."""
    return F.least(F.rint(20 * F.log1p(50 * excess)), F.lit(100.0))


def fit_curve(levels: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float, float]:
    """(loss, slope, offset) of a logistic curve through the numbers of texts at each level."""
    x, w = np.stack([levels / 100, np.ones(len(levels))]), np.array([10.0, -3.0])
    prior = w.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        gradient = x @ ((toxic + ordinary) * p - toxic) + 0.02 * (w - prior)
        curvature = (x * ((toxic + ordinary) * p * (1 - p))) @ x.T + 0.02 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
    return float(-toxic @ np.log(p) - ordinary @ np.log(1 - p)), float(max(w[0], 0.0)), float(w[1])


def _dense(model: ToxicityModel) -> np.ndarray:
    ratios = np.zeros(_STRINGS, np.float32)
    ratios[model.strings] = model.ratios
    return ratios


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in count_strings(batch["text"].to_pylist(), toxic)],
            names=["string", "n_toxic", "n_ordinary"])


def _excess_of(docs: DataFrame, model: ToxicityModel, margins: Sequence[float]) -> DataFrame:
    """``docs`` (any columns and ``text``) with ``excess``, a number for each margin, in place of the text."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = _dense(known.value)
        for batch in batches:
            values = list(excess(batch["text"].to_pylist(), ratios, margins))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(values, pa.list_(pa.float64()))], names=[*kept, "excess"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(step, f"{schema}, excess array<double>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (same id column) marks with 1 or 0.

    Equal texts are one example, with the label that most of them have. Null
    texts and other labels teach nothing; without examples all texts score alike.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("marked"), F.col(label_col).cast("double").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where("text is not null")
    examples = cut_lineage(
        texts.select("id", F.xxhash64("text").alias("key"))
        .join(broadcast_if_small(marks), F.col("id") == F.col("marked"))
        .groupBy("key").agg(F.min("id").alias("marked"), (F.avg("toxic") > 0.5).cast("int").alias("toxic")))
    rows = (texts.join(broadcast_if_small(examples), F.col("id") == F.col("marked"))
            .withColumn("kept", F.pmod("key", F.lit(_CALIBRATE)) == 0))
    counts = (rows.where("not kept").select("toxic", "text")
              .mapInArrow(_count_batches, "string long, n_toxic long, n_ordinary long")
              .groupBy("string").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_ordinary").alias("n_ordinary"))
              .toArrow())  # at most 2 ** 24 rows, far fewer in practice
    strings, n_toxic, n_ordinary = (counts[c].to_numpy() for c in ("string", "n_toxic", "n_ordinary"))
    ratios = likelihood_ratios(strings, n_toxic, n_ordinary) if len(strings) else np.zeros(0)
    model = ToxicityModel(strings, ratios.astype(np.float32), 0.0, 0.0, 0.0)

    kept = _excess_of(rows.where("kept").select("toxic", "text"), model, MARGINS)
    levels = (kept.select("toxic", F.posexplode("excess").alias("margin", "excess"))
              .groupBy("margin", _level(F.col("excess")).alias("level"))
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())  # at most 101 rows a margin
    curves = []
    for place, margin in enumerate(MARGINS):
        x, toxic, n = np.array([r[1:] for r in levels if r[0] == place], float).reshape(-1, 3).T
        curves.append((*fit_curve(x, toxic, n - toxic), margin))
    _, slope, offset, margin = min(curves)
    return model._replace(margin=margin, slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: (doc_id, score), the probability that the text is toxic.

    Texts without words, null ones too, score as a text in which nothing speaks for toxicity.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col).alias("text"))
    level = _level(F.col("excess")[0]) / 100
    return _excess_of(rows, model, [model.margin]).select(
        "doc_id", (1 / (1 + F.exp(-(model.slope * level + model.offset)))).alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the labels of a fixed third of them."""
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    model = fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
