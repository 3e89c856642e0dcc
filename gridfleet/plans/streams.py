"""Streaming jobs over the raw tables: each reads its table as a stream until drained.

Outputs and checkpoints live in a fresh job folder; calling a job with the same
``out`` and ``checkpoint`` again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfleet.plans.common import table
from gridfleet.session import job_dir
from gridfleet.streaming import corrections as sc
from gridfleet.streaming import jobs as sj


def _dirs(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    base = out or job_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_unreachable_workers(spark: SparkSession, root: str, out: str | None = None,
                               include_errors: bool = False) -> DataFrame:
    o, ck = _dirs(spark, "stream_unreachable_workers", out)
    return sj.stream_unreachable_workers(spark, sj.source_of(spark, root, "pings"), o, ck, include_errors)


def stream_service_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    o, ck = _dirs(spark, "stream_service_log", out)
    return sj.stream_service_log(spark, sj.source_of(spark, root, "service_log"), o, ck)


def stream_backlog_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    o, ck = _dirs(spark, "stream_backlog_alerts", out)
    return sj.stream_backlog_alerts(spark, sj.source_of(spark, root, "service_log"),
                                    table(spark, root, "workers"), o, ck)


def stream_upsert_costs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    o, ck = _dirs(spark, "stream_upsert_costs", out)
    return sj.stream_upsert_costs(spark, sj.source_of(spark, root, "cost_log"), o, ck)


def stream_scaling_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The scaling votes in force: of each vote and its corrections, the last one."""
    o, ck = _dirs(spark, "stream_scaling_corrections", out)
    return sc.latest_votes(sc.stream_scaling_corrections(spark, sj.source_of(spark, root, "cpu_samples"), o, ck))
