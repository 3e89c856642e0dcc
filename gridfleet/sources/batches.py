"""Tables kept as appended batches, compacted apart from the writes.

Every append and every compaction is a folder of its own under the table's root,
and counts once Spark has finished writing it. A compaction first notes which
folders it replaces. Readers take all finished folders that no finished
compaction replaces, so they never see a partly written table, and writers never
wait for each other: at worst, two compactions hold the same rows, which the
merge of such a table must tolerate (the latest write per key does).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridfleet.session import hadoop_fs

_NOTES = "_replaced"


class BatchTable:
    """A table of appended batches under ``root``; it may be shared by several writers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()

    def _finished(self, below: str = "") -> list[str]:
        fs, path = hadoop_fs(self.spark, self.root + below)
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        done = [hadoop_fs(self.spark, f"{self.root}{below}/{n}/_SUCCESS")[1] for n in names if n[0] != "_"]
        return sorted(p.getParent().getName() for p in done if fs.exists(p))

    def _live(self, finished: list[str]) -> list[str]:
        """Those of the ``finished`` folders that none of them replaces."""
        notes = [f"{self.root}/{_NOTES}/{n}" for n in self._finished(f"/{_NOTES}") if n in finished]
        replaced = {r.value for r in self.spark.read.text(notes).collect()} if notes else set()
        return [n for n in finished if n not in replaced]

    def read(self) -> DataFrame | None:
        """All rows of the table, or None if nothing was written yet."""
        names = self._live(self._finished())
        return self.spark.read.parquet(*[f"{self.root}/{n}" for n in names]) if names else None

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` without touching earlier ones."""
        name = f"batch-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{name}")
        self._made.add(name)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Write ``merge`` of all rows as one folder that replaces them, and return it.

        Batches appended meanwhile stay beside it. Replaced folders stay readable
        until ``remove_replaced``.
        """
        finished = self._finished()
        names = self._live(finished)
        if not names:
            return None
        rows = self.spark.read.parquet(*[f"{self.root}/{n}" for n in names])
        name = f"compacted-{uuid.uuid4().hex}"
        # All folders ever replaced are noted again, so that this note suffices.
        gone = self.spark.createDataFrame([(n,) for n in finished], "value string")
        gone.coalesce(1).write.text(f"{self.root}/{_NOTES}/{name}")
        merge(rows).write.parquet(f"{self.root}/{name}")
        self._made.add(name)
        return self.spark.read.parquet(f"{self.root}/{name}")

    def remove_replaced(self) -> list[str]:
        """Delete replaced folders that this object wrote; returns the names of those that others wrote.

        Call it when no reader of the earlier state is left.
        """
        others, finished = [], self._finished()
        for name in sorted(set(finished) - set(self._live(finished))):
            if name in self._made:
                fs, path = hadoop_fs(self.spark, f"{self.root}/{name}")
                fs.delete(path, True)
            else:
                others.append(name)
        return others
