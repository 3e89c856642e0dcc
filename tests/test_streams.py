"""Streams equal their batch jobs after a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from gridfleet.sources.tables import SCHEMAS, read_table
from gridfleet.streaming import costs as sc


def _halves(spark, root, name, src):
    """Write a table's rows in stored order as two files, returning a function that adds the second."""
    df = read_table(spark, root, name).coalesce(1).withColumn("__pos", F.monotonically_increasing_id()).persist()
    n = df.count()
    df.where(F.col("__pos") < n // 2).drop("__pos").coalesce(1).write.parquet(f"{src}/a")

    def second():
        df.where(F.col("__pos") >= n // 2).drop("__pos").coalesce(1).write.parquet(f"{src}/b")

    return second


def _same(a, b):
    x = sorted(map(str, a.collect()))
    y = sorted(map(str, b.collect()))
    assert x == y, (len(x), len(y))


def test_requests_later_than_allowed_are_kept_apart(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame([], SCHEMAS["cost_log"])

    def run(*requests):
        rows = [(i, 1, start + dt.timedelta(minutes=m), "s=BFS&un=40&i=a", None) for i, m in requests]
        spark.createDataFrame(rows, SCHEMAS["requests"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        return sc.stream_cost_estimates(spark, str(tmp_path / "in"), log, str(tmp_path / "out"), str(tmp_path / "ck"))

    assert {r.request_id for r in run((1, 0), (2, 60)).collect()} == {1}
    # The first is a copy, the second too late, the third late but allowed.
    got = run((1, 0), (3, 1), (4, 50), (5, 120))
    assert sorted(r.request_id for r in got.collect()) == [1, 2, 4]
    assert [r.request_id for r in spark.read.parquet(str(tmp_path / "out" / "late")).collect()] == [3]
