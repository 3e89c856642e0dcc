"""Shared plumbing for jobs: reading tables, writing results, default instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.session import job_dir
from gridfleet.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def write_result(df: DataFrame, name: str, partition_by: list[str] | None = None,
                 path: str | None = None) -> DataFrame:
    """Write a job's result as Parquet to a fresh folder and return it read back.

    A fresh folder per run means a reader of an earlier result is never
    disturbed, and reading back gives the caller a short lineage.
    """
    spark = df.sparkSession
    out = path or job_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return spark.read.parquet(out)


def midpoint(df: DataFrame, col: str) -> Column:
    """The instant halfway through a column's range, as a literal (one scalar on the driver)."""
    row = df.agg(F.min(F.unix_micros(col)).alias("lo"), F.max(F.unix_micros(col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return F.lit(None).cast("timestamp")
    return micros_literal((row["lo"] + row["hi"]) // 2)


def micros_literal(us: int) -> Column:
    return F.timestamp_micros(F.lit(int(us)))


def instant(value: str | dt.datetime | Column | None) -> Column | None:
    """A timestamp parameter: a Column, a datetime, or 'yyyy-MM-dd HH:mm:ss' text read as UTC."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return micros_literal(int(value.timestamp() * 1_000_000))
    return F.to_timestamp(F.lit(value.replace(" ", "T") + "Z"))
