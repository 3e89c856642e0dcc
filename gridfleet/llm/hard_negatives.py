"""Hard negatives: vectors of another label that score almost as high as a true match.

Scores are exact integer inner products. Matrices are multiplied modulo a few
small primes in single precision, where every sum stays below 2 ** 24 and is
exact; Chinese remaindering puts the signed scores together again.

Anchors are taken in groups of a fixed size. Each group is sent to all tasks, which
scan their part of the vectors twice: for the best rows of the anchor's own label,
then for rows of other labels whose scores lie in a window below each of these.
Tasks return a few rows for each anchor, so nothing but these is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.session import cut_lineage

#: Products of remainders below 512 over 64 components stay under 2 ** 24; all seven cover 64-bit scores.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
_COMPONENTS = 64
#: Anchors sent to the tasks at once, and the tile of the score matrix worked on at once.
ANCHORS, _TILE_ANCHORS, _TILE_ROWS = 1 << 16, 2048, 1024
#: Squared length that no vector may exceed, so that every score fits 64 bits.
_LONGEST = 2.0**62


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray  # scores of each anchor's positives, -1 where there are fewer


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of whole numbers, as near to zero as possible."""
    return values - prime * np.rint(values * values.dtype.type(1 / prime))


def remainders(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """Whole numbers (as doubles) modulo each of the first primes, in single precision."""
    return [_balanced(np.fmod(vectors, p), p).astype(np.float32) for p in PRIMES[:count]]


def primes_for(left: np.ndarray, right: np.ndarray) -> int:
    """How many primes tell apart all inner products of two matrices' rows."""
    if not len(left) or not len(right):
        return 1
    reach = np.sqrt((left**2).sum(axis=1).max()) * np.sqrt((right**2).sum(axis=1).max())
    product = np.cumprod(np.array(PRIMES, dtype=float))
    return int(min(np.searchsorted(product, 2.1 * reach + 2) + 1, len(PRIMES)))


def exact_scores(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Inner products of all rows from their remainders, as 64-bit integers."""
    digits: list[np.ndarray] = []
    total, weight = np.zeros((len(left[0]), len(right[0])), dtype=np.int64), 1
    for place, prime in enumerate(PRIMES[:len(left)]):
        digit = np.zeros(total.shape, dtype=np.float32)
        for at in range(0, left[place].shape[1], _COMPONENTS):
            part = left[place][:, at:at + _COMPONENTS] @ right[place][:, at:at + _COMPONENTS].T
            digit = _balanced(digit + _balanced(part, prime), prime)
        # Mixed-radix digits: take off what smaller primes explain, then divide by them.
        for known, smaller in zip(digits, PRIMES):
            digit = _balanced((digit - known) * np.float32(_balanced(np.float64(pow(smaller, -1, prime)), prime)), prime)
        digits.append(digit)
        # Sums wrap around at 64 bits, which is harmless as the true score fits.
        total += digit.astype(np.int64) * np.int64(weight - (1 << 64) if weight >= 1 << 63 else weight)
        weight = weight * prime % (1 << 64)
    return total


def _first(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each owner's first ``count`` entries: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, owner))
    owner = owner[order]
    start = np.flatnonzero(np.diff(owner, prepend=owner[:1] - 1)) if len(owner) else owner
    rank = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
    return order[rank < count]


def _padded(vectors: pa.Array) -> np.ndarray:
    """Components as rows of doubles; shorter vectors end in zeros."""
    ends = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(ends.max(initial=0))))
    out[np.arange(out.shape[1]) < ends[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _same_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(left.shape[1], right.shape[1], 1)
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))


class _Best:
    """The best rows seen so far for each owner, and the score that a new row must reach."""

    def __init__(self, owners: int, count: int) -> None:
        self.count = count
        self.least = np.full(owners, np.iinfo(np.int64).min)
        self.rows = np.zeros((3, 0), dtype=np.int64)  # owner, score, id

    def offer(self, owner: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        reach = scores >= self.least[owner]
        if not reach.any():
            return
        rows = np.concatenate([self.rows, np.stack([owner[reach], scores[reach], ids[reach]])], axis=1)
        self.rows = rows[:, _first(*rows, self.count)]
        full = np.bincount(self.rows[0], minlength=len(self.least)) == self.count
        last = np.append(self.rows[0][1:] != self.rows[0][:-1], True)
        ends = self.rows[:, last]
        self.least[ends[0][full[ends[0]]]] = ends[1][full[ends[0]]]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple[slice, np.ndarray, ...]]:
    """(anchors, scores, ids of the rows, labels of the rows) for each tile of the score matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TILE_ROWS):
            rows = batch.slice(start, _TILE_ROWS)
            own, other = _same_width(anchors.vectors, _padded(rows["vector"]))
            count = primes_for(own, other)
            right = remainders(other, count)
            for at in range(0, len(own), _TILE_ANCHORS):
                part = slice(at, at + _TILE_ANCHORS)
                yield (part, exact_scores(remainders(own[part], count), right),
                       rows["id"].to_numpy(), rows["label"].to_numpy())


def _find_positives(batches: Iterator[pa.RecordBatch], anchors: Anchors, count: int) -> _Best:
    best = _Best(len(anchors.ids), count)
    for part, scores, ids, labels in _tiles(batches, anchors):
        fits = anchors.labels[part, None] == labels
        fits &= (anchors.ids[part, None] != ids) & (scores >= best.least[part, None])
        a, r = np.nonzero(fits)
        best.offer(a + part.start, scores[a, r], ids[r])
    return best


def _find_negatives(batches: Iterator[pa.RecordBatch], anchors: Anchors, count: int,
                    window: tuple[int, int]) -> _Best:
    wanted = anchors.positives
    best = _Best(wanted.size, count)
    # Scores from ceil(low %) to floor(high %) of the positive's score; below zero no score fits.
    whole, rest = np.divmod(wanted, 100)
    low = np.where(wanted >= 0, window[0] * whole - (-window[0] * rest // 100), np.iinfo(np.int64).max)
    high = np.where(wanted >= 0, window[1] * whole + window[1] * rest // 100, -1)
    for part, scores, ids, labels in _tiles(batches, anchors):
        least = np.maximum(best.least.reshape(wanted.shape)[part], low[part])
        fits = (scores >= least.min(axis=1)[:, None]) & (scores <= high[part].max(axis=1)[:, None])
        fits &= anchors.labels[part, None] != labels
        a, r = np.nonzero(fits)
        found, found_ids = scores[a, r], ids[r]
        for place in range(wanted.shape[1]):
            inside = (found >= least[a, place]) & (found <= high[part][a, place])
            best.offer((a[inside] + part.start) * wanted.shape[1] + place, found[inside], found_ids[inside])
    return best


def _ranked(df: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each row that ``is_anchor`` selects has as positives the ``n_positives`` other rows of its label that score
    highest with it, and for each of them up to ``n_negatives`` negatives: the highest scores among
    rows of other labels from ``window[0]`` to ``window[1]`` percent of the positive's score. Ties go
    to the smaller id. Components count as whole numbers, ``floor(scale * x)``.

    Rows without a label or vector, with a null or non-finite component, or so long that scores
    pass 64 bits take no part. Where lengths differ, missing components are zero. Rows that repeat an
    id are one row each; as positives and negatives of one anchor they count separately.
    """
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.when(whole, F.col(vector_col)).alias(vector_col), is_anchor.alias("anchor"))
            .where(f"id is not null and label is not null and `{vector_col}` is not null")
            .select("id", "label", "anchor", parts.alias("vector")).where(length < _LONGEST))
    chosen = cut_lineage(rows.where("anchor").select("id", "label", "vector"))
    groups = max(1, -(-chosen.count() // ANCHORS))
    context = vectors.sparkSession.sparkContext

    mined = None
    for group in range(groups):
        held = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow().combine_chunks()
        table = held.to_batches()[0] if held.num_rows else None
        anchors = Anchors(*(table[c].to_numpy() for c in ("id", "label")), _padded(table["vector"]),
                          np.zeros((table.num_rows, n_positives), np.int64)) if table else Anchors(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros((0, n_positives), np.int64))
        sent = context.broadcast(anchors)

        def own_label(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = _find_positives(batches, sent.value, n_positives)
            yield pa.RecordBatch.from_arrays([*map(pa.array, best.rows)], names=["anchor", "score", "other"])

        positives = cut_lineage(_ranked(
            rows.select("id", "label", "vector").mapInArrow(own_label, "anchor long, score long, other long"),
            ["anchor"], n_positives))
        scores = np.full((len(anchors.ids), n_positives), -1, dtype=np.int64)
        known = positives.select("anchor", "rank", "score").toArrow()  # n_positives for each anchor of the group
        scores[known["anchor"].to_numpy(), known["rank"].to_numpy() - 1] = known["score"].to_numpy()
        windows = context.broadcast(anchors._replace(positives=scores))

        def other_labels(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            best = _find_negatives(batches, windows.value, n_negatives, window)
            slot, score, other = best.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (slot // n_positives, slot % n_positives + 1, score, other)],
                names=["anchor", "place", "score", "other"])

        negatives = _ranked(
            rows.select("id", "label", "vector").mapInArrow(
                other_labels, "anchor long, place long, score long, other long"), ["anchor", "place"], n_negatives)
        names = vectors.sparkSession.createDataFrame(pa.table(
            {"anchor": np.arange(len(anchors.ids)), "anchor_id": anchors.ids}))
        found = (negatives.toDF("anchor", "place", "negative_score", "negative_id", "rank")
                 .join(positives.toDF("anchor", "positive_score", "positive_id", "place"), ["anchor", "place"])
                 .join(names, "anchor")
                 .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
        found = cut_lineage(found) if groups > 1 else found
        mined = found if mined is None else mined.unionByName(found)
    return mined
