"""Declared schemas of the service's raw tables and a reader that enforces them.

Reading with a declared schema (no inference) keeps column types stable across
files and lets Parquet push filters and prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "requests": "request_id BIGINT, fleet_id BIGINT, ts TIMESTAMP, query STRING, board_json STRING",
    "assignments": (
        "request_id BIGINT, fleet_id BIGINT, instance_id BIGINT, start_ts TIMESTAMP, "
        "end_ts TIMESTAMP, cost BIGINT"
    ),
    "cost_log": "query STRING, cost BIGINT, ts TIMESTAMP, seq BIGINT, instance_id BIGINT",
    "block_hits": "request_id BIGINT, block_id BIGINT, hits BIGINT",
    "instructions": "block_id BIGINT, method STRING, pos INT, opcode INT",
    "cpu_samples": "fleet_id BIGINT, instance_id BIGINT, ts TIMESTAMP, cpu DOUBLE",
    "pings": "fleet_id BIGINT, instance_id BIGINT, ts TIMESTAMP, latency_ms BIGINT, ok BOOLEAN",
    "workers": (
        "instance_id BIGINT, fleet_id BIGINT, state STRING, "
        "tags ARRAY<STRUCT<key: STRING, value: STRING>>, cores INT, threads_per_core INT, "
        "draining BOOLEAN, launch_ts TIMESTAMP"
    ),
    "service_log": "fleet_id BIGINT, line_no BIGINT, value STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None,
                closing: str | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with the table's declared schema.

    ``closing`` is a folder with rows later than all others, read along with them:
    they move event time past the end of a table that gets no more rows. Leave
    ``max_files`` unset with it, so that one batch takes everything.
    """
    if closing:
        return read_stream(spark, path, name, max_files).unionByName(read_stream(spark, closing, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
