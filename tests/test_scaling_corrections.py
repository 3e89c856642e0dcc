"""Corrected live votes equal the batch job, whatever the order of arrival."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridfleet.operators.telemetry import fleet_scaling_advice
from gridfleet.sources.tables import read_table
from gridfleet.streaming.corrections import latest_votes, stream_scaling_corrections


def test_late_samples_correct_votes(spark, sf0001, tmp_path):
    """Every third sample comes only after a restart, in some cases days late; then all come again."""
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    samples = read_table(spark, sf0001, "cpu_samples")
    late = F.pmod(F.xxhash64("instance_id", "ts"), F.lit(3)) == 0
    samples.where(~late).write.parquet(f"{src}/a")
    first = stream_scaling_corrections(spark, f"{src}/*", out, ck).count()
    samples.where(late).write.parquet(f"{src}/b")
    votes = stream_scaling_corrections(spark, f"{src}/*", out, ck)
    expected = fleet_scaling_advice(samples)
    key = [c for c in expected.columns]
    got = latest_votes(votes)
    assert sorted(map(str, got.select(*key).collect())) == sorted(map(str, expected.collect()))
    assert got.where("revision > 0").count() > 0
    total = votes.count()
    assert first < total

    samples.write.parquet(f"{src}/c")
    assert stream_scaling_corrections(spark, f"{src}/*", out, ck).count() == total
    # Revisions of a vote are gapless, and neighbours differ in a count.
    seen = votes.groupBy("fleet_id", "eval_ts").agg(
        F.array_sort(F.collect_list(F.struct("revision", F.struct("n_workers", "n_over", "n_under").alias("v")))).alias("r"))
    for row in seen.collect():
        assert [r.revision for r in row.r] == list(range(len(row.r)))
        assert all(a.v != b.v for a, b in zip(row.r, row.r[1:]))
