"""Corpus tables and joins shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side with at most this many narrow rows (an id or a digest and a few numbers) is broadcast.
BROADCAST_ROWS = 200_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages`` or ``benchmark``) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_batches(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs with about ``size`` bytes of text; a longer text is a run of its own."""
    limits = np.frombuffer(batch[column].cast(pa.large_binary()).buffers()[1], np.int64)
    limits = limits[batch[column].offset:][:batch.num_rows + 1] if batch.num_rows else limits[:0]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(limits, limits[start] + size, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``limit`` rows, else left to a shuffle join.

    Counts the rows, so ``df`` should be cheap to read (checkpointed or aggregated already).
    """
    return F.broadcast(df) if df.count() <= limit else df


def keep_rows(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids`` (one column), all their columns unchanged."""
    wanted = ids.toDF("__wanted")
    return docs.join(wanted.hint("shuffle_hash"), docs[id_col].eqNullSafe(wanted["__wanted"]), "left_semi")


def drop_rows(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among ``ids`` (one column, checkpointed)."""
    unwanted = broadcast_if_small(ids.toDF("__unwanted"))
    return docs.join(unwanted, docs[id_col].eqNullSafe(unwanted["__unwanted"]), "left_anti")
