"""Scored rows to and from JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.sources.archive import JSON_TIME_FORMAT

JSON_OPTIONS = {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "true"}

SCORED_POST_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("sentiment", T.DoubleType()),
])

# A scored message: the post, its sentiment, and where the message sat in
# its topic.
SCORED_ROW_SCHEMA = T.StructType(
    SCORED_POST_SCHEMA.fields[:1]
    + [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + SCORED_POST_SCHEMA.fields[1:])


def to_payload(df: DataFrame, exclude: tuple[str, ...] = ("partition", "offset")) -> Column:
    """Compact JSON object of the row's columns; null columns left out,
    times as ISO-8601 with microseconds and offset, doubles exact."""
    cols = [c for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def from_payload(payload: Column, schema: T.StructType = SCORED_POST_SCHEMA) -> Column:
    """Parse a payload written by :func:`to_payload` back into a struct."""
    return F.from_json(payload, schema, {"timestampFormat": JSON_TIME_FORMAT,
                                         "allowNonNumericNumbers": "false"})
