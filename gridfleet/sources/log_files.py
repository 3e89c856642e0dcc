"""Balancer logs as plain text files, one folder for each fleet.

Each line stands behind its number in the fleet's log and a tab, as a log shipper
writes it. So the lines' order survives wherever files are cut and in whichever
order they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBERED = r"(?s)^(\d+)\t(.*)$"


def write_log_files(lines: DataFrame, path: str) -> None:
    """Write (fleet_id, line_no, value) as text files."""
    (lines.repartitionByRange("fleet_id", "line_no").sortWithinPartitions("fleet_id", "line_no")
     .select("fleet_id", F.concat_ws("\t", "line_no", "value").alias("value"))
     .write.partitionBy("fleet_id").option("lineSep", "\n").text(path))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """(fleet_id, line_no, value) of every numbered line; other lines are not part of a log."""
    lines = spark.read.schema("value STRING, fleet_id BIGINT").option("lineSep", "\n").text(path)
    return lines.where(F.col("value").rlike(_NUMBERED)).select(
        "fleet_id", F.regexp_extract("value", _NUMBERED, 1).cast("bigint").alias("line_no"),
        F.regexp_extract("value", _NUMBERED, 2).alias("value"))
