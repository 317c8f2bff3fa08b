"""Batch forms of the enrichment job's sinks: the processed topic, the
event-hour JSON archive, the keyed post store and the mean series.

Each job takes the scored rows of both topics (every valid message, repeats
included), writes them the way the streaming job's sink does, and returns
what was written, read back.  The broker-time minute of a message stands in
for the micro-batch that carried it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.json import decode_utf8
from moodstream.functions.times import utc_parts
from moodstream.operators import trends as Tr
from moodstream.operators.encode import (SCORED_POST_SCHEMA, SCORED_ROW_SCHEMA, from_payload,
                                         to_payload)
from moodstream.plans.posts import SCORED_COLUMNS, scored_messages
from moodstream.session import scratch_path
from moodstream.sources.archive import TIME_PARTS, read_partitioned, write_partitioned_batch
from moodstream.sources.topics import Topic, as_messages, read_topic, write_topic
from moodstream.streaming.sinks import append_points, latest_per_post, upsert_store

STORE_COLUMNS = ["source", "post_id", "batch_id", "author", "title", "body", "url", "text",
                 "event_time", "ingest_time", "sentiment"]


def publish(scored: DataFrame, topic: Topic) -> None:
    """Publish scored rows as keyless JSON (partition and offset left out)."""
    write_topic(as_messages(scored.select(to_payload(scored).alias("value"))), topic)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """A topic of scored rows, each message parsed with the row schema."""
    parsed = from_payload(decode_utf8(F.col("value")))
    return read_topic(spark, topic).select(parsed.alias("r")).select("r.*")


def topic_batch_write(spark: SparkSession, root: str, topic: Topic | None = None) -> DataFrame:
    """Scored rows published to a topic, read back and parsed."""
    topic = topic or Topic("processed-data", path=scratch_path(spark, "processed_topic"))
    publish(scored_messages(spark, root), topic)
    return read_published(spark, topic).select(*[f.name for f in SCORED_POST_SCHEMA.fields])


def write_event_hour_archive(scored: DataFrame, path: str, batch_id: int) -> None:
    """One batch of scored rows as JSON partitioned by event hour (UTC)."""
    parts = utc_parts(F.col("event_time"))
    rows = scored.select(*SCORED_COLUMNS, *[v.alias(k) for k, v in parts.items()])
    write_partitioned_batch(rows, path, batch_id, TIME_PARTS)


def read_event_hour_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SCORED_ROW_SCHEMA, TIME_PARTS).select(
        *SCORED_COLUMNS, *TIME_PARTS)


def archive_batch_write(spark: SparkSession, root: str, path: str | None = None,
                        batch_id: int = 0) -> DataFrame:
    """Scored rows written as one batch of the event-hour archive, read back."""
    path = path or scratch_path(spark, "event_archive")
    write_event_hour_archive(scored_messages(spark, root), path, batch_id)
    return read_event_hour_archive(spark, path)


def _minute_batches(spark: SparkSession, root: str) -> DataFrame:
    return Tr.with_minute_batch(scored_messages(spark, root, keep_timestamp=True))


def read_post_store(spark: SparkSession, store: str) -> DataFrame:
    """The keyed store collapsed to the latest row per post."""
    return latest_per_post(spark.read.parquet(store)).select(*STORE_COLUMNS)


def post_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The keyed post store after every minute batch is applied.

    Each call adds a load of its own; posts stored before stay unless newer
    rows replace them.
    """
    store = store or scratch_path(spark, "post_store")
    upsert_store(_minute_batches(spark, root).drop("timestamp"), store, load_id=uuid.uuid4().hex)
    return read_post_store(spark, store)


def mean_series_append(spark: SparkSession, root: str, points: str | None = None) -> DataFrame:
    """The points table after one mean point per source and minute batch is
    appended (a batch already appended adds nothing)."""
    points = points or scratch_path(spark, "mean_points")
    append_points(Tr.mean_points(Tr.batch_means(_minute_batches(spark, root))), points)
    return spark.read.parquet(points).select(
        "source", "batch_id", "series", "value", "n_posts", "ts", "uuid", "point_key")
