"""Exact duplicates by digest, with frequent digests handled apart.

A text copied into a large share of all rows would send that share to one
reducer. Misra-Gries summaries of every partition, added up, name all digests
that can hold more than ``1 / HEAVY_SHARE`` of the rows. Their exact counts and
winners (a bounded table) are broadcast and resolve these rows where they lie.
All other digests go through an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import broadcast_if_small, read_corpus
from gridfleet.session import cut_lineage

#: Counters of each Misra-Gries summary; a summary undercounts by at most rows / (COUNTERS + 1).
COUNTERS = 2000
#: A digest with over 1 / HEAVY_SHARE of all rows is always found; at most COUNTERS candidates can be.
HEAVY_SHARE = 1000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """The SHA-256 of the normalised text."""
    return F.unhex(F.sha2(normalised(text), 256))


def summarise(batches: Iterator[pa.RecordBatch], counters: int = COUNTERS) -> Iterator[pa.RecordBatch]:
    """The Misra-Gries summary (digest, at_least) of one partition's ``digest`` column."""
    held: Counter = Counter()
    for batch in batches:
        held.update(batch["digest"].to_pylist())
        if len(held) > counters:
            # Lower all counts by the first one that has no room; what reaches zero goes.
            cut = sorted(held.values(), reverse=True)[counters]
            held = Counter({k: n - cut for k, n in held.items() if n > cut})
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
        names=["digest", "at_least"])


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may hold more than 1 / HEAVY_SHARE of the rows; none with more is missing.

    The counts of all summaries fall short by at most rows / (COUNTERS + 1) in
    total, and they add up to at most all rows, which bounds this table.
    """
    rows = digests.count()
    least = max(rows / HEAVY_SHARE - rows / (COUNTERS + 1), 1)
    return (digests.select("digest").mapInArrow(summarise, "digest binary, at_least long")
            .groupBy("digest").agg(F.sum("at_least").alias("at_least"))
            .where(F.col("at_least") >= least).select("digest"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (doc_id, keep_id, group_size, kept, digest).

    Rows with equal normalised text form a group; ``keep_id`` is its smallest id.
    Null and empty texts are equal. Rows that repeat an id together with its text
    are each counted and share one verdict; a null id never wins against another.
    ``digest`` is the SHA-256 of the normalised text.
    """
    digests = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("digest")))
    winner = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    heavy = cut_lineage(digests.join(F.broadcast(frequent_digests(digests)), "digest", "left_semi")
                        .groupBy("digest").agg(*winner))
    resolved = digests.join(F.broadcast(heavy), "digest")
    rest = digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    ordinary = rest.join(rest.groupBy("digest").agg(*winner), "digest")
    return resolved.unionByName(ordinary).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns unchanged.

    It is a row with the group's smallest id, any one if several have it.
    """
    winners = cut_lineage(find_copies(docs, id_col, text_col).where("kept")
                          .groupBy("doc_id", "digest").agg(F.count("*").alias("n_rows")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                       text_digest(F.col(text_col)).alias("digest"))

    def rows_of(wanted: DataFrame) -> DataFrame:
        return rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["doc_id"]) & (rows["digest"] == wanted["digest"]),
                         "left_semi")

    kept = rows_of(winners.where("n_rows = 1").hint("shuffle_hash")).select("row.*")
    repeated = winners.where("n_rows > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(rows_of(broadcast_if_small(repeated)).groupBy("digest")
                            .agg(F.first("row").alias("row")).select("row.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each document, by normalised text."""
    return find_copies(read_corpus(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
