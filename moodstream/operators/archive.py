"""Archived scored records: typed scans, snapshots, latest copies and splits.

The archiver stores each consumed record as one JSON object whose key
encodes its arrival time
(``output/json_data/year=YYYY/month=MM/day=DD/hour=HH/min=MM/sec=SS/ms=ffffff.json``,
``ms`` holding microseconds).  Records are scored payloads of either
source with no source tag, so the source is inferred from the fields.
Restarts and re-deliveries leave several copies of one post.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.text import join_title_body
from moodstream.functions.times import epoch_seconds_to_ts, hour_start, parse_store_time

ARCHIVE_PREFIX = "output/json_data/"

# Time parts of an archive object key.
KEY_PARTS = (r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})"
             r"/min=(\d{1,2})/sec=(\d{1,2})/ms=(\d{1,6})(?:\D|$)")

STRING_FIELDS = ["title", "id", "url", "selftext", "username", "comment"]
NUMBER_FIELDS = ["created_utc", "now_time", "time", "sentiment"]

# The fixed column set of a snapshot export, in order.
SNAPSHOT_COLUMNS = ["title", "id", "url", "created_utc", "selftext", "now_time",
                    "username", "comment", "time", "sentiment"]
SNAPSHOT_SCHEMA = ("title string, id string, url string, created_utc double, "
                   "selftext string, now_time double, username string, comment string, "
                   "time string, sentiment double")


def key_arrival_time(object_key: Column) -> Column:
    """Arrival time encoded in an object key, in UTC; null without the parts."""
    def part(i: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(object_key, KEY_PARTS, i), width, "0")
    text = F.concat(part(1, 4), F.lit("-"), part(2, 2), F.lit("-"), part(3, 2), F.lit(" "),
                    part(4, 2), F.lit(":"), part(5, 2), F.lit(":"), part(6, 2), F.lit("."),
                    part(7, 6))
    return F.when(object_key.rlike(KEY_PARTS), parse_store_time(text))


def parse_objects(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Objects under ``prefix`` with the parsed body (``doc``, null when the
    body is not one JSON object)."""
    picked = objects.where(F.col("object_key").startswith(F.lit(prefix)))
    parsed = F.inline(F.array(F.struct(J.parse_object(F.col("body")).alias("doc"))))
    return picked.select("object_key", "body", parsed)


def scan_records(objects: DataFrame, prefix: str = ARCHIVE_PREFIX,
                 observation: Observation | None = None) -> DataFrame:
    """Typed records of the JSON objects under ``prefix``.

    One row per object whose body is a JSON object; strings are null when
    absent or null and hold the JSON text of other values; the numeric fields
    accept numbers and numeric text.  With an ``observation``, the objects scanned and the
    rejects among them are counted as ``n_objects`` and ``n_rejects``.
    """
    doc = F.col("doc")
    parsed = parse_objects(objects, prefix)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("n_objects"),
                                F.count(F.when(doc.isNull(), 1)).alias("n_rejects"))
    parsed = parsed.where(J.is_object(doc))
    return parsed.select(
        "object_key",
        key_arrival_time(F.col("object_key")).alias("arrival_time"),
        *[J.text_field("doc", f, "body").alias(f) for f in STRING_FIELDS],
        *[J.double_field("doc", f).alias(f) for f in NUMBER_FIELDS])


def scan_rejects(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Objects under ``prefix`` whose body is not a JSON object."""
    return (parse_objects(objects, prefix).where(F.col("doc").isNull())
            .select("object_key", "body"))


def snapshot_rows(objects: DataFrame) -> DataFrame:
    """Archived records shaped as snapshot rows, one per object.

    Texts and ``time`` are kept as text (a number as its JSON text); the other
    numeric fields are doubles.
    """
    doc = F.col("doc")
    parsed = parse_objects(objects, ARCHIVE_PREFIX).where(J.is_object(doc))
    cols = []
    for name in SNAPSHOT_COLUMNS:
        if name in ("created_utc", "now_time", "sentiment"):
            cols.append(J.double_field("doc", name).alias(name))
        else:
            cols.append(J.text_field("doc", name, "body").alias(name))
    return parsed.select(*cols)


def snapshot_path(at: datetime) -> str:
    """Where the snapshot exported at time ``at`` lies below the export root."""
    utc = at.astimezone(timezone.utc)
    return (f"output/aggregated_data/year={utc:%Y}/month={utc:%m}/day={utc:%d}/hour={utc:%H}"
            f"/minute={utc:%M}/second={utc:%S}/ms={utc.microsecond // 1000:03d}.csv")


def missing_records(published: DataFrame, archived: DataFrame) -> DataFrame:
    """Records that were not archived exactly as often as they were published.

    ``published`` has (doc, timestamp), ``archived`` has doc.  Records are told
    apart by id and score.  Both sides are counted in one aggregate.
    """
    both = published.select("doc", "timestamp", F.lit(1).alias("p"), F.lit(0).alias("a")).unionByName(
        archived.select("doc", F.lit(None).cast("timestamp").alias("timestamp"),
                        F.lit(0).alias("p"), F.lit(1).alias("a")))
    counts = (both.where(J.is_object(F.col("doc")))
              .groupBy(J.string_field("doc", "id").alias("post_id"),
                       J.number_field("doc", "sentiment").alias("sentiment"))
              .agg(F.sum("p").alias("n_published"), F.sum("a").alias("n_archived"),
                   F.min("timestamp").alias("first_published")))
    return (counts.where(F.col("n_published") != F.col("n_archived"))
            .select("post_id", "sentiment", "n_published", "n_archived",
                    (F.col("n_published") - F.col("n_archived")).alias("n_missing"), "first_published"))


def infer_source(username: Column, comment: Column) -> Column:
    """'twitter' when a Twitter field is present, else 'reddit'."""
    return F.when(username.isNotNull() | comment.isNotNull(), F.lit("twitter")).otherwise(
        F.lit("reddit"))


def training_rows(snapshot: DataFrame) -> DataFrame:
    """(id, source, text) training rows of a snapshot; rows without id or
    text are left out and repeated ids kept."""
    source = infer_source(F.col("username"), F.col("comment"))
    text = F.when(source == "twitter", F.col("comment")).otherwise(
        join_title_body(F.col("title"), F.col("selftext")))
    return (snapshot.select("id", source.alias("source"), text.alias("text"))
            .where(F.col("id").isNotNull() & F.col("text").isNotNull()))


def latest_records(records: DataFrame) -> DataFrame:
    """One row per (source, post id): the latest copy's score and the copies.

    The latest copy has the greatest arrival time, then object key.  This is
    a hash aggregate with a partial step, so a post copied many times is
    collapsed before the shuffle.
    """
    rows = records.where(F.col("id").isNotNull() & (F.col("id") != ""))
    source = infer_source(F.col("username"), F.col("comment"))
    latest = F.max(F.struct("arrival_time", "object_key", "sentiment")).alias("latest")
    return (rows.groupBy(source.alias("source"), F.col("id").alias("post_id"))
            .agg(latest, F.count(F.lit(1)).alias("n_copies"),
                 F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"))
            .select("source", "post_id", F.col("latest.sentiment").alias("sentiment"),
                    "n_copies", "first_arrival", "last_arrival"))


def archive_trend(latest: DataFrame) -> DataFrame:
    """Hourly mean of the archived scores per source, one vote per post,
    bucketed by the post's last arrival."""
    rows = latest.where(F.col("sentiment").isNotNull() & F.col("last_arrival").isNotNull())
    return (rows.groupBy("source", hour_start(F.col("last_arrival")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.avg("sentiment").alias("mean_sentiment")))


def record_source_and_text() -> tuple[Column, Column]:
    """Source and text of a scored record parsed as ``doc``.

    Any field that only Twitter sends tells a tweet, else any that only Reddit
    sends a submission; a record without both has neither source nor text.
    """
    def sent(*names: str) -> Column:
        return reduce(or_, [J.has_value("doc", name) for name in names])
    source = F.when(sent("username", "comment"), F.lit("twitter")).when(
        sent("title", "url", "selftext"), F.lit("reddit"))
    text = F.when(source == "twitter", J.string_field("doc", "comment")).when(
        source == "reddit", join_title_body(J.string_field("doc", "title"), J.string_field("doc", "selftext")))
    return source, text


def rescored_objects(objects: DataFrame, score: Callable[[DataFrame], DataFrame],
                     prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """(object_key, body) of the records under ``prefix`` with new scores.

    Only the member ``sentiment`` changes: it becomes the score of the record's
    text, or is left out where there is no text.  ``score`` adds ``sentiment``
    to rows with ``text``.
    """
    _, text = record_source_and_text()
    records = parse_objects(objects, prefix).where(J.is_object(F.col("doc")))
    scored = score(records.select("object_key", "doc", text.alias("text")))
    return scored.select("object_key", J.with_member("doc", "sentiment", F.col("sentiment")).alias("body"))


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new score of every record that two archives share."""
    source, _ = record_source_and_text()
    before = parse_objects(old).where(J.is_object(F.col("doc"))).select(
        "object_key", source.alias("source"), J.text_field("doc", "id", "body").alias("post_id"),
        J.double_field("doc", "sentiment").alias("old_sentiment"))
    after = parse_objects(new).select("object_key", J.double_field("doc", "sentiment").alias("sentiment"))
    return before.join(after, "object_key")


def record_event_time(created_utc: Column, time: Column, source: Column) -> Column:
    """Event time of a scored record: created_utc for Reddit, time for Twitter."""
    seconds = F.when(source == "twitter", time).when(source == "reddit", created_utc)
    return epoch_seconds_to_ts(seconds)
