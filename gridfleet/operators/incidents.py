"""Failures in a balancer log, each with the stack trace that follows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.logs import parse_line


def incidents(lines: DataFrame, bucket_lines: int = 100_000) -> DataFrame:
    """(fleet_id, line_no, value) -> one row for each record of level 'erro'.

    A line that parses starts a record; all others belong to the record above. To find
    it, a fleet's log is cut into runs of ``bucket_lines`` line numbers, and each run
    gets the last record of the runs before it, so a busy fleet spreads over many tasks.
    """
    parsed = lines.select("fleet_id", "line_no", "value", parse_line("value").alias("p")).select(
        "fleet_id", "line_no", "value", "p.parsed", "p.ts", "p.level", "p.tag", "p.message",
        F.floor(F.col("line_no") / bucket_lines).alias("bucket"))
    record = F.when(F.col("parsed"), F.struct("line_no", "level"))
    upto = Window.partitionBy("fleet_id", "bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("fleet_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parsed.groupBy("fleet_id", "bucket").agg(F.max(record).alias("last"))
               .select("fleet_id", "bucket", F.max("last").over(before).alias("carried")))
    owned = (parsed.withColumn("own", F.max(record).over(upto)).join(carried, ["fleet_id", "bucket"])
             .withColumn("record", F.coalesce("own", "carried")).where("record.level = 'erro'"))
    head = {c: F.max(F.when(F.col("parsed"), F.col(c))).alias(c) for c in ("ts", "tag", "message")}
    further = F.collect_list(F.when(~F.col("parsed"), F.struct("line_no", "value")))
    texts = F.transform(F.array_sort("further"), lambda line: line["value"])
    named = F.get(F.filter("texts", lambda line: line.rlike(r"^[^\s\[]")), F.lit(0))
    return (owned.groupBy("fleet_id", F.col("record.line_no").alias("line_no")).agg(*head.values(), further.alias("further"))
            .withColumn("texts", texts)
            .select("fleet_id", "line_no", "ts", "tag", "message", F.size("texts").cast("bigint").alias("n_lines"),
                    F.substring_index(named, ":", 1).alias("exception"),
                    F.when(F.size("texts") > 0, F.array_join("texts", "\n")).alias("trace")))
