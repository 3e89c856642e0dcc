"""Near duplicates: documents that share most of their five-word shingles.

Each document gets one MinHash signature by one-permutation hashing: its shingles
fall into bins, each bin keeps its smallest hash, and an empty bin borrows from a
random filled one (optimal densification). Bands of the signature name buckets.
Within a bucket each member is compared with a centre only, so the pairs of a
bucket grow with its size, not with the square of it. All pairs are confirmed on
the full shingle sets, and linked documents form groups.

A second round takes other, random centres, for members that the first round
left in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.components import connected_components
from gridfleet.llm.shingles import mix, shingle_sets
from gridfleet.llm.tables import broadcast_if_small, keep_rows, read_corpus, small_batches
from gridfleet.session import cut_lineage

#: Two documents at the threshold of 0.75 share no bucket with a chance of 5 in a million.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_BIN_SHIFT = np.uint64(64 - (BINS - 1).bit_length())
#: For each bin, the order in which it tries the others when it is empty.
_BORROW = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1).argsort(axis=1)

#: Pairs of one centre that are compared in one task.
PAIRS_PER_TASK = 2000


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each bin, from a non-empty sorted set."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    out = np.zeros(BINS, np.uint64)
    out[filled] = shingles[first]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    out[empty] = out[filled[_BORROW[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket for each band of each signature (a row); bands never share a bucket."""
    bands = signatures.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in small_batches(batch, size=4 << 20)):
        sets = shingle_sets(rows["text"])
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        some = np.flatnonzero(sizes)
        keys = band_keys(np.array([signature(sets[i]) for i in some], np.uint64).reshape(-1, BINS)).ravel()
        ends = np.cumsum(np.append(0, (sizes > 0) * BANDS))
        # Equal sets are told by two sums over their hashes.
        sums = [[int(f(s).sum(dtype=np.uint64).view(np.int64)) for s in sets] for f in (np.array, mix)]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(sizes), *map(pa.array, sums),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The similar pairs; each centre's own text (without ``doc``) comes before those of its partners."""
    centre = np.zeros(0, np.uint64)
    for batch in batches:
        for rows in small_batches(batch):
            linked = []
            for own, doc in zip(shingle_sets(rows["text"]), rows["doc"].to_pylist()):
                if doc is None:
                    centre = own
                small, large = sorted((own, centre), key=len)
                shared = 0
                if doc is not None and 100 * len(small) >= percent * len(large):
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    shared = int((large[at] == small).sum())
                linked.append(doc is not None and 100 * shared >= percent * (len(own) + len(centre) - shared))
            yield rows.select(["doc", "centre"]).filter(pa.array(linked, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the (doc, centre) ``pairs`` that are similar, by the full texts (doc_id, text)."""
    wanted = pairs.select("doc").union(pairs.select("centre")).distinct().toDF("doc_id")
    texts = texts.join(broadcast_if_small(cut_lineage(wanted)), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    # A centre with many partners is dealt out over several tasks, each with one copy of its text.
    tasks = pairs.groupBy("centre").agg((F.floor(F.count("*") / PAIRS_PER_TASK) + 1).alias("tasks"))
    partners = (pairs.join(tasks, "centre")
                .select("centre", F.pmod(F.xxhash64("doc"), F.col("tasks")).alias("task"), "doc", F.col("doc").alias("of")))
    centres = tasks.select("centre", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
                           F.lit(None).cast("long").alias("doc"), F.col("centre").alias("of"))
    return (partners.unionByName(centres).join(texts, F.col("of") == F.col("doc_id"))
            .select("centre", "task", "doc", "text")
            .repartition("centre", "task").sortWithinPartitions("centre", "task", F.asc_nulls_first("doc"))
            .mapInArrow(lambda batches: _confirm(batches, percent), "doc long, centre long"))


def find_near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if they share at least ``percent`` of all their
    distinct shingles; ``component_id`` is the smallest id that links lead to.
    Ids are whole numbers. A text with under five words is one shingle; texts
    without words and null texts are linked with nothing. Rows that repeat an id
    are one document, and so are all rows without an id, which are linked with nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"))

    # Documents with one and the same set need no comparison: the smallest id stands for all.
    same = ["n_shingles", "set_a", "set_b"]
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    first = cut_lineage(worded.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    # Sets with over a thousandth of all rows, at most a thousand, reach their many copies without a shuffle.
    often = F.broadcast(first.where(F.col("copies") > sketches.count() / 1000))
    copies = worded.select("doc_id", *same)
    equal = cut_lineage(copies.join(often, same).select("doc_id", "first").union(
        copies.join(often, same, "left_anti").join(first, same).select("doc_id", "first")))

    distinct = sketches.join(first.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    places = distinct.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("doc"))
    shared = (places.groupBy("bucket").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
              .where("low < high").select("bucket"))
    members = cut_lineage(places.join(shared, "bucket", "left_semi"))

    links = None
    for centre in (F.min("doc"), F.min(F.col("doc").bitwiseXOR(F.col("bucket"))).bitwiseXOR(F.col("bucket"))):
        pairs = _with_centres(members, centre)
        if links is not None:
            pairs = _between_groups(pairs, connected_components(links))
        found = cut_lineage(_linked(cut_lineage(pairs), texts, percent))
        links = found if links is None else links.union(found)

    groups = connected_components(links)
    labels = (equal.join(groups, equal["first"] == groups["node"], "left")
              .select(F.col("doc_id").alias("id"), F.coalesce("component", "first").alias("component")).distinct())
    return (sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(labels, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _with_centres(members: DataFrame, centre: Column) -> DataFrame:
    """Distinct pairs (doc, centre) of each bucket's members with its centre."""
    centres = members.groupBy("bucket").agg(centre.alias("centre"))
    return members.join(centres, "bucket").where("doc <> centre").select("doc", "centre").distinct()


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends aren't in one group yet."""
    groups = cut_lineage(groups)
    own, other = groups.toDF("doc", "own"), groups.toDF("centre", "other")
    return (pairs.join(own, "doc", "left").join(other, "centre", "left")
            .where(F.coalesce("own", "doc") != F.coalesce("other", "centre")).select("doc", "centre"))


def drop_near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies; columns unchanged."""
    return keep_rows(docs, find_near_copies(docs, percent, id_col, text_col).where("kept").select("doc_id"), id_col)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal documents, each named by its smallest id."""
    return find_near_copies(read_corpus(spark, root, "documents"))
