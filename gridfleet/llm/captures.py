"""The stored response whose payload a web archive's revisit stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import read_corpus
from gridfleet.operators.sequences import asof_join


def entity_tag(headers: Column) -> Column:
    """The first ETag header's value without white space around it and without the mark of a weak tag."""
    first = F.get(F.filter(headers, lambda h: F.lower(h["name"]) == "etag"), F.lit(0))["value"]
    tag = F.regexp_replace(F.regexp_replace(first, r"^\s+|\s+$", ""), "^W/", "")
    return F.when(tag != "", tag)


def find_payloads(captures: DataFrame) -> DataFrame:
    """One row per revisit: (capture_id, url, ts, source_id, digest).

    ``captures`` has capture_id, url, ts, kind ('response' or 'revisit'), status, headers and digest. A revisit
    with status 304 stands for the latest earlier capture of its address with status 200, and with its
    ETag if it has one; any other for the earliest response with its digest, if that came before. Where
    such a capture is itself a revisit, its own response counts. Ties go to the lowest id. Both results are null if
    a capture is missing. Rows that repeat an id count once.
    """
    rows = captures.dropDuplicates(["capture_id"]).withColumn("tag", entity_tag(F.col("headers"))).drop("headers")
    firsts = (rows.where("kind = 'response' and digest is not null").groupBy("digest")
              .agg(F.min(F.struct("ts", "capture_id")).alias("first")))
    # The response behind each capture that has a payload: a response's own, or the first with the digest.
    by_digest = F.when(F.col("first.ts") < F.col("ts"), F.col("first.capture_id"))
    stored = (rows.where("kind = 'response' or status <> 304").join(firsts, "digest", "left")
              .withColumn("source_id", F.when(F.col("kind") == "response", F.col("capture_id")).otherwise(by_digest)))
    met = stored.where("kind = 'revisit'").select("capture_id", "url", "ts", "source_id", "digest")

    value = F.struct(F.unix_micros("ts").alias("t"), (-F.col("capture_id")).alias("order"), "source_id", "digest")
    ok = stored.where("status = 200")
    unchanged = rows.where("kind = 'revisit' and status = 304").select("capture_id", "url", "ts", "tag")
    by_tag = asof_join(unchanged.where("tag is not null"), ok.where("tag is not null"), ["url", "tag"], "ts", "ts", value, "of")
    by_url = asof_join(unchanged.where("tag is null"), ok, ["url"], "ts", "ts", value, "of")
    confirmed = by_tag.select("capture_id", "url", "ts", "of").union(by_url.select("capture_id", "url", "ts", "of"))
    return met.unionByName(confirmed.select("capture_id", "url", "ts", "of.source_id", "of.digest")).withColumn(
        "digest", F.when(F.col("source_id").isNotNull(), F.col("digest")))


def web_captures(spark: SparkSession, root: str) -> DataFrame:
    """Which stored response each revisit in ``captures`` stands for."""
    return find_payloads(read_corpus(spark, root, "captures"))


WEB_CAPTURES_SQL = r"""
WITH c AS (
  SELECT DISTINCT ON (capture_id) capture_id, url, ts, kind, status, digest,
         nullif(regexp_replace(regexp_replace(list_filter(headers, lambda h: lower(h.name) = 'etag')[1].value,
                               '^\s+|\s+$', '', 'g'), '^W/', ''), '') AS tag
  FROM captures),
other AS (
  SELECT r.capture_id, arg_min(s.capture_id, (s.ts, s.capture_id)) AS source_id
  FROM c r JOIN c s ON s.kind = 'response' AND s.digest = r.digest AND s.ts < r.ts
  WHERE r.kind = 'revisit' AND r.status <> 304 GROUP BY 1),
same AS (
  SELECT r.capture_id, arg_max(s.capture_id, (s.ts, -s.capture_id)) AS target
  FROM c r JOIN c s ON s.url = r.url AND s.status = 200 AND s.ts < r.ts AND (r.tag IS NULL OR s.tag = r.tag)
  WHERE r.kind = 'revisit' AND r.status = 304 GROUP BY 1),
found AS (
  SELECT capture_id, source_id FROM other
  UNION ALL
  SELECT same.capture_id, CASE WHEN t.kind = 'response' THEN t.capture_id ELSE other.source_id END
  FROM same JOIN c t ON t.capture_id = same.target LEFT JOIN other ON other.capture_id = same.target)
SELECT r.capture_id, r.url, r.ts, f.source_id, s.digest
FROM c r LEFT JOIN found f USING (capture_id) LEFT JOIN c s ON s.capture_id = f.source_id
WHERE r.kind = 'revisit'
"""
