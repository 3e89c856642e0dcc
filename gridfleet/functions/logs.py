"""Balancer log line grammar, as column expressions.

A line reads ``[yyyy-MM-dd HH:mm:ss.SSS] [level] [tag] message`` with the tag
optional and level ``info`` or ``erro``. Queue lines say
``Enqueued request [value=ID], pending P`` or ``Dequeued request [value=ID], pending P``.
Anything else (stack traces, truncated or empty lines) does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time, level, optional tag (no ']'), then the rest of the line.
LINE_PATTERN = r"(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})\] \[(info|erro)\] (?:\[([^\]]*)\] )?(.*)\z"
QUEUE_PATTERN = r"^(Enqueued|Dequeued) request \[value=([+-]?\d+)\], pending ([+-]?\d+)\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSX"


def parse_line(value: str | Column) -> Column:
    """Struct (parsed, ts, level, tag, message, event, request_id, pending) for one line."""
    v = F.col(value) if isinstance(value, str) else value
    matched = F.coalesce(v.rlike(LINE_PATTERN), F.lit(False))
    raw_ts = F.regexp_extract(v, LINE_PATTERN, 1)
    # The log writes UTC; the explicit zone keeps parsing independent of the session zone.
    ts = F.try_to_timestamp(F.concat(raw_ts, F.lit("Z")), F.lit(TIME_FORMAT))
    parsed = matched & ts.isNotNull()
    tag_group = F.regexp_extract(v, LINE_PATTERN, 3)
    has_tag = v.rlike(r"^\[[^\]]*\] \[[a-z]{4}\] \[[^\]]*\] ")
    message = F.regexp_extract(v, LINE_PATTERN, 4)
    is_queue = parsed & message.rlike(QUEUE_PATTERN)
    verb = F.regexp_extract(message, QUEUE_PATTERN, 1)
    req = F.regexp_extract(message, QUEUE_PATTERN, 2).try_cast("bigint")
    pending = F.regexp_extract(message, QUEUE_PATTERN, 3).try_cast("bigint")
    is_event = is_queue & req.isNotNull() & pending.isNotNull()
    event = F.when(is_event, F.when(verb == "Enqueued", "enqueue").otherwise("dequeue"))
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, ts).alias("ts"),
        F.when(parsed, F.regexp_extract(v, LINE_PATTERN, 2)).alias("level"),
        F.when(parsed & has_tag, tag_group).alias("tag"),
        F.when(parsed, message).alias("message"),
        event.alias("event"),
        F.when(is_event, req).alias("request_id"),
        F.when(is_event, pending).alias("pending"),
    )
