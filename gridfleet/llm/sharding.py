"""Contiguous shards of near-equal byte size.

Documents are ordered by id. Each partition of that order reports its bytes and
rows; prefix sums over these totals place every partition in the whole corpus,
and the global byte range is cut at equal targets. A document belongs to the
shard that holds its midpoint, so a shard misses its target by at most one
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import read_corpus
from gridfleet.session import cut_lineage


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Assign every row to a shard: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 length plus 1 (a null text counts as empty), so
    empty documents take room too. ``slot`` numbers a shard's rows from 0 without
    gaps. Null ids come first, repeated rows each get a slot of their own, and an
    empty table gives an empty result. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["doc_id", "size", "text_crc32"]
    placed = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).repartitionByRange(*order).sortWithinPartitions(*order)
    ).withColumn("part", F.spark_partition_id())

    # One row per partition, whatever the number of documents.
    starts: dict[int, tuple[int, int]] = {}
    total = rows = 0
    for part, size, n in sorted(placed.groupBy("part").agg(F.sum("size"), F.count("*")).collect()):
        starts[part] = (total, rows)
        total, rows = total + size, rows + n
    # A doubled midpoint at or beyond cuts[k] lies in shard k + 1 or later.
    cuts = np.array([-(-2 * total * k // n_shards) for k in range(1, n_shards)], dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: tuple[int, int] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = at or starts[batch["part"][0].as_py()]
            size = batch["size"].to_numpy()
            end = at[0] + np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["size"], batch["text_crc32"],
                 pa.array(np.searchsorted(cuts, 2 * end - size, side="right").astype(np.int32)),
                 pa.array(at[1] + np.arange(batch.num_rows))],
                names=["doc_id", "size", "text_crc32", "shard", "row"])
            at = (int(end[-1]), at[1] + batch.num_rows)

    id_type = placed.schema["doc_id"].dataType.simpleString()
    cut = placed.mapInArrow(
        place, f"doc_id {id_type}, size long, text_crc32 long, shard int, row long")
    first = F.broadcast(cut.groupBy("shard").agg(F.min("row").alias("first")))  # n_shards rows
    return cut.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``docs`` (distinct ids) as one folder ``shard=K`` per shard under the new folder ``path``."""
    shards = assign_shards(docs, n_shards, id_col, text_col).select(
        F.col("doc_id").alias("__id"), "shard")
    (docs.join(shards, docs[id_col].eqNullSafe(shards["__id"])).drop("__id")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str, n_shards: int = 16) -> DataFrame:
    """Shards of near-equal bytes over all documents, with the checksum of each text."""
    return assign_shards(read_corpus(spark, root, "documents"), n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
