"""Versioned Parquet tables: every write is a new version, published by one rename.

Parquet has no MERGE, so an upsert reads the latest version, merges in Spark and
writes the result as the next version. The new version is written under a
temporary name and renamed into place only when complete, so readers - who
always pick the highest complete version - never see a partly written table,
and a version being read is never overwritten. The rename fails if another
writer took the number first; the merge then starts again from that version.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from gridfleet.session import hadoop_fs, rename_new

VERSION = re.compile(r"^v=(\d{8})$")


def versions(spark: SparkSession, root: str) -> list[int]:
    fs, path = hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = VERSION.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when the table does not exist yet."""
    vs = versions(spark, root)
    return spark.read.parquet(f"{root}/v={vs[-1]:08d}") if vs else None


def update(spark: SparkSession, root: str, build: Callable[[DataFrame | None], DataFrame],
           attempts: int = 10) -> str:
    """Write ``build(newest version or None)`` as the next version and return its path.

    No concurrent update is lost: if another writer publishes first, this one
    builds again from the newer version.
    """
    for attempt in range(attempts):
        vs = versions(spark, root)
        newest = vs[-1] if vs else 0
        path = f"{root}/v={newest + 1:08d}"
        staging = f"{root}/_staging-{uuid.uuid4().hex}"
        build(spark.read.parquet(f"{root}/v={newest:08d}") if vs else None).write.parquet(staging)
        try:
            rename_new(spark, staging, path)
            return path
        except Py4JJavaError:
            if attempt + 1 == attempts or newest + 1 not in versions(spark, root):
                raise
    raise ValueError("attempts must be positive")
