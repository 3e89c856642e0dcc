"""Not-modified revisits in web archives, resolved to the response they confirm.

A crawler that asks "changed since?" and gets 304 stores a revisit without a
body. Such a record stands for the latest earlier full response of the same
canonical address, if the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfleet.llm.url_filter import canonical_address
from gridfleet.operators.sequences import asof_join

#: Headers that a 304 response may bring up to date; all others stay those of the full response.
UPDATED_BY_304 = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

CAPTURE_COLUMNS = ("record_id", "url", "ts", "status", "headers", "payload_digest", "payload_length")


def _headers(c: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last one counts."""
    entries = F.map_entries(F.coalesce(c, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(
        F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def _etag(headers: Column) -> Column:
    """The entity tag without its weak mark, as validators of a 304 compare weakly."""
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(captures: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """One row per 304 capture: (record_id, url, ts, state, refers_to, headers, payload_digest, payload_length).

    ``captures`` has CAPTURE_COLUMNS; others are ignored. A full response is one
    with status 200. ``state`` is 'resolved' if the latest earlier full response
    has the same entity tag, or, where either lacks one, the same Last-Modified
    date, or if the revisit names no validator; 'changed' if they differ;
    'missing' if there is no earlier response. Only resolved revisits get a
    payload and merged headers; others keep their own. A response at the very
    same time isn't earlier; of several at one time, the largest record_id counts.
    Null addresses and times match nothing. Repeated rows are resolved each.

    Captures of one address are cut into time buckets, so that an address with a
    large share of all rows spreads over many tasks; only validators, headers and
    the payload's digest travel, never the payload.
    """
    rows = captures.select(
        *CAPTURE_COLUMNS[:4], _headers(F.col("headers")).alias("headers"), "payload_digest", "payload_length",
        F.coalesce(canonical_address(F.col("url")), F.lit("")).alias("address"))
    timed = (F.col("address") != "") & F.col("ts").isNotNull()
    full = rows.where(timed & (F.col("status") == 200))
    # Maps have no order; as-of picks the largest struct, so headers travel as sorted entries.
    value = F.struct(F.unix_micros("ts").alias("at"), "record_id", "payload_digest", "payload_length",
                     F.array_sort(F.map_entries("headers")).alias("headers"))
    asked = rows.where(F.col("status") == 304).drop("payload_digest", "payload_length", "status")
    alone = asked.where(~timed).withColumn("base", F.lit(None).cast(full.select(value.alias("v")).schema["v"].dataType))
    paired = asof_join(asked.where(timed).withColumn("headers", F.map_entries("headers")), full, ["address"],
                       "ts", "ts", value, "base", bucket_seconds=bucket_seconds)
    both = (paired.withColumn("headers", F.map_from_entries("headers")).unionByName(alone)
            .withColumn("old", F.map_from_entries("base.headers")))

    own, old = F.col("headers"), F.col("old")
    same = F.coalesce(
        _etag(own) == _etag(old), own["last-modified"] == old["last-modified"],
        own["etag"].isNull() & own["last-modified"].isNull())
    state = F.when(F.col("base").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.map_filter(own, lambda k, v: k.isin(*UPDATED_BY_304) & v.isNotNull())
    kept = F.map_filter(old, lambda k, v: ~F.map_contains_key(updates, k))
    good = F.col("state") == "resolved"
    return both.withColumn("state", state).select(
        "record_id", "url", "ts", "state",
        F.when(good, F.col("base.record_id")).alias("refers_to"),
        F.when(good, F.map_concat(kept, updates)).otherwise(own).alias("headers"),
        F.when(good, F.col("base.payload_digest")).alias("payload_digest"),
        F.when(good, F.col("base.payload_length")).alias("payload_length"))
