"""The workers' plain-text cost log: two-line records 'Query: ...' then 'Cost: ...'.

Writing turns each record into its two lines next to each other, so within a
file a Cost line always follows its Query line. Reading splits the text on
the record separator (a newline followed by 'Query: '), so one record is one
row however the files are split across tasks. Only the first record of a file
keeps its own 'Query: ' prefix, and the last its final newline; both are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = r"(?s)^(.*)\nCost: ([+-]?\d+)\n?$"


def write_cost_log(costs: DataFrame, path: str) -> None:
    """Append (query, cost) rows as two-line text records to the folder at ``path``."""
    lines = F.array(F.concat(F.lit("Query: "), F.col("query")),
                    F.concat(F.lit("Cost: "), F.col("cost").cast("string")))
    costs.select(F.explode(lines).alias("value")).write.mode("append").text(path)


def read_cost_log(spark: SparkSession, path: str) -> DataFrame:
    """(query, cost) per record of the text log under ``path``."""
    raw = spark.read.option("lineSep", "\nQuery: ").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("at"))
    # A query may start with 'Query: ' itself, so a file's first record is known by its place.
    prefixed = F.col("value").startswith("Query: ")
    first = raw.where(prefixed).groupBy("file").agg(F.min("at").alias("first"))
    marked = raw.where(prefixed).join(first, "file").select(
        F.when(F.col("at") == F.col("first"), F.substring("value", 8, 1 << 30)).otherwise(F.col("value")).alias("value"))
    return raw.where(~prefixed).select("value").unionByName(marked).where(F.col("value").rlike(RECORD)).select(
        F.regexp_extract("value", RECORD, 1).alias("query"),
        F.regexp_extract("value", RECORD, 2).cast("bigint").alias("cost"))
