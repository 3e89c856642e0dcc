"""Shared tables keep every write, whatever other writers do meanwhile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridfleet.operators import costs as co
from gridfleet.plans import costs as cjobs
from gridfleet.sources import cost_log_text, versioned
from gridfleet.sources.batches import BatchTable

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "query string, cost long, ts timestamp, seq long"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _batch(spark, *rows):
    return spark.createDataFrame([(q, cost, T0 + dt.timedelta(seconds=seq), seq) for q, cost, seq in rows], SCHEMA)


def test_batches_are_compacted_apart_from_writes(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "costs"))
    assert table.read() is None and table.compact(co.compact_costs) is None
    first = _batch(spark, ("a", 1, 1), ("b", 2, 2), ("a", 3, 3))
    table.append(first)
    table.append(_batch(spark, ("a", 4, 4)))
    before = _rows(co.cost_table(table.read()))
    other = BatchTable(spark, str(tmp_path / "costs"))

    def merge(rows):
        other.append(_batch(spark, ("c", 5, 5)))  # another writer, while the compaction runs
        return co.compact_costs(rows)

    compacted = table.compact(merge)
    assert {(r.query, r.cost, r.superseded) for r in compacted.collect()} == {("a", 4, 2), ("b", 2, 0)}
    now = _rows(co.cost_table(table.read()))
    assert [r for r in now if r[0] != "c"] == before and len(now) == 3
    assert other.remove_replaced() and _rows(co.cost_table(table.read())) == now  # those batches are not its own
    assert table.remove_replaced() == [] and _rows(co.cost_table(table.read())) == now
    table.append(first)  # again, after the compaction
    assert _rows(co.cost_table(table.read())) == now
    again = table.compact(lambda rows: co.compact_costs(rows.select("query", "cost", "ts", "seq")))
    assert _rows(again.drop("superseded")) == now
    assert {r.superseded for r in table.compact(co.compact_costs).collect()} == {0}


def test_a_version_taken_by_another_writer_is_not_lost(spark, tmp_path):
    root, calls = str(tmp_path / "table"), []

    def build(table):
        calls.append(table)
        if len(calls) == 1:
            versioned.update(spark, root, lambda t: co.upsert_costs(t, _batch(spark, ("b", 2, 2))))
        return co.upsert_costs(table, _batch(spark, ("a", 1, 1)))

    versioned.update(spark, root, build)
    assert [r[0] for r in _rows(versioned.read_latest(spark, root))] == ["a", "b"]
    assert len(calls) == 2 and versioned.versions(spark, root) == [1, 2]


def test_queries_that_look_like_a_record_prefix(spark, tmp_path):
    """The queries are made up for this test."""
    rows = [("Query: b", 1), ("a", -2), ("Query: Query: ", 3), ("Query: b", 4), ("", 5)]
    for i, part in enumerate((rows, rows[::-1])):
        cost_log_text.write_cost_log(spark.createDataFrame(part, "query string, cost long").coalesce(1), str(tmp_path / "log"))
    assert _rows(cost_log_text.read_cost_log(spark, str(tmp_path / "log"))) == sorted(rows * 2)


def test_compacted_log_has_the_current_costs(spark, odd):
    compacted = cjobs.compact_cost_table(spark, odd)
    want = co.cost_table(spark.read.parquet(f"{odd}/cost_log.parquet"))
    assert _rows(compacted.drop("superseded")) == _rows(want.select(F.col("query"), "cost", "ts", "seq"))
