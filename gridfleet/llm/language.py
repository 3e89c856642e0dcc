"""Language of whole texts from their character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted n-grams, trained
with follow-the-regularised-leader updates under an elastic-net penalty. A
temperature, fitted on rows that training didn't use, turns its scores into
probabilities.

Document frequencies cover every labelled text. The weights are fitted on at most
``per_language`` texts of each language, in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfleet.llm.tables import broadcast_if_small, keep_rows, read_corpus
from gridfleet.session import cut_lineage

#: n-grams of one to LONGEST characters are hashed into 2 ** BITS features.
BITS, LONGEST = 15, 3
FEATURES = 1 << BITS
#: Up to 1000, Spark drops later rows before it shuffles them, so a frequent language doesn't fill one task.
PER_LANGUAGE = 1000
UNKNOWN = "und"

#: Learning rate, its smoothing, and the two penalties of the elastic net.
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.02, 0.1
_PASSES = 3
#: One row in so many is kept from training, to fit the temperature.
_CALIBRATE = 5
_SLICE = 2_000_000
_SPACE = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row for each feature, and one for the bias
    temperature: float


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, their counts) of a whole text; case, digits and signs make no difference."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    last = np.full(LONGEST - 1, _SPACE, dtype=np.uint64)
    for at in range(0, len(text), _SLICE):
        codes = np.frombuffer(text[at:at + _SLICE].lower().encode("utf-32-le", "replace"), "<u4")
        letters = np.where(((codes >= 97) & (codes <= 122)) | (codes >= 192), codes, _SPACE).astype(np.uint64)
        letters = np.concatenate([last, letters])
        last = letters[-len(last):]
        gram = letters[LONGEST - 1:]
        for n in range(1, LONGEST + 1):
            if n > 1:
                gram = gram * np.uint64(0x1F123BB5) + letters[LONGEST - n:len(letters) - n + 1]
            hashed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
            counts += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _weighted(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[features]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> np.ndarray:
    """Weights from (features, values, language) rows, by follow-the-regularised-leader."""
    z = np.zeros((FEATURES + 1, n_languages))
    n = np.zeros_like(z)

    def leader(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - _L1, 0)
        return -pull / ((_BETA + np.sqrt(n[at])) / _ALPHA + _L2)

    order = np.random.default_rng(0)
    for _ in range(_PASSES):
        for i in order.permutation(len(rows)):
            features, values, language = rows[i]
            at, x = np.append(features, FEATURES), np.append(values, 1.0)
            w = leader(at)
            error = _probabilities(x @ w)
            error[language] -= 1
            gradient = x[:, None] * error
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / _ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient**2
    return leader(slice(None))


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The divisor of the scores that makes the true languages most likely."""
    if not len(scores):
        return 1.0
    grid = np.geomspace(0.05, 20, 200)
    loss = [-np.log(_probabilities(scores / t)[np.arange(len(scores)), languages] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            seen[count_ngrams(text.as_py())[0]] += 1
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["feature", "n"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, counts = zip(*[count_ngrams(t.as_py()) for t in batch["text"]]) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["lang"], batch["rank"], pa.array(features, pa.list_(pa.int64())),
             pa.array(counts, pa.list_(pa.int64()))], names=["lang", "rank", "features", "counts"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages in ``labelled``; None if no row has both a text and a language.

    Every text counts for document frequencies. Of each language, the
    ``per_language`` rows that come first by a hash of the id train the weights.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                           ).where("text is not null and lang is not null")
    frequencies = (rows.select("text").mapInArrow(_document_frequencies, "feature long, n long")
                   .groupBy("feature").agg(F.sum("n")).collect())  # at most FEATURES rows
    if not frequencies:
        return None
    seen = np.zeros(FEATURES)
    seen[[f for f, _ in frequencies]] = [n for _, n in frequencies]
    idf = np.log((1 + seen.max()) / (1 + seen)) + 1

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = cut_lineage(rows.select("id", "lang").withColumn("rank", F.row_number().over(by_hash))
                         .where(F.col("rank") <= per_language))
    sample = (rows.select("id", "text").join(broadcast_if_small(chosen), "id")
              .select("text", "lang", "rank").mapInArrow(_sample_counts, "lang string, rank int, "
                                                         "features array<long>, counts array<long>"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("lang", "ascending"), ("rank", "ascending")])
        languages = sorted(set(table["lang"].to_pylist()))
        examples = []
        for lang, features, counts in zip(table["lang"].to_pylist(), table["features"], table["counts"]):
            at = features.values.to_numpy()
            examples.append((at, _weighted(at, counts.values.to_numpy(), idf), languages.index(lang)))
        held = examples[::_CALIBRATE] if len(examples) >= 10 * _CALIBRATE else []
        weights = fit_weights([e for i, e in enumerate(examples) if not held or i % _CALIBRATE], len(languages))
        scores = np.array([v @ weights[f] + weights[-1] for f, v, _ in held])
        model = LanguageModel(languages, idf, weights.astype(np.float32),
                              fit_temperature(scores, np.array([e[2] for e in held])))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    return pickle.loads(sample.repartition(1).mapInArrow(train, "model binary").first()["model"])


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: (doc_id, lang_pred, score).

    ``score`` is the calibrated probability of the language. Null texts and texts
    without a letter are 'und' with score 0, as is everything without a model.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            found = []
            for text, letters in zip(batch["text"], batch["letters"]):
                if model is None or not letters.as_py():
                    found.append((UNKNOWN, 0.0))
                    continue
                features, counts = count_ngrams(text.as_py())
                scores = _weighted(features, counts, model.idf) @ model.weights[features] + model.weights[-1]
                likely = _probabilities(scores / model.temperature)
                found.append((model.languages[int(likely.argmax())], float(likely.max())))
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def keep_known_languages(docs: DataFrame, least_score: float = 0.5, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts in no known language, or of one that scores below ``least_score``.

    If no document is labelled, no language is known, and all texts with a letter stay.
    """
    model = fit_languages(docs, id_col, text_col, lang_col)
    if model is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    known = predict_languages(docs, model, id_col, text_col).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return keep_rows(docs, known.select("doc_id"), id_col)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted by a model that never saw a fixed quarter of them."""
    docs = read_corpus(spark, root, "documents")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
