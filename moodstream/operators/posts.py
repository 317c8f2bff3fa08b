"""Raw topic messages to canonical posts.

Each source publishes its own JSON shape.  These operators decode and parse
the payloads, decide which messages can become posts, map both shapes onto
one post schema and remove repeated deliveries.  They are row-wise (no
shuffle) except :func:`dedupe_posts`, so they run unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.text import join_title_body
from moodstream.functions.times import epoch_seconds_to_ts

REDDIT = "reddit"
TWITTER = "twitter"

# Declared payload fields of each source: (name, kind).
REDDIT_FIELDS = [("title", "string"), ("id", "string"), ("url", "string"),
                 ("created_utc", "double"), ("selftext", "string"),
                 ("now_time", "double")]
TWITTER_FIELDS = [("id", "string"), ("username", "string"),
                  ("comment", "string"), ("time", "double")]

POST_COLUMNS = ["source", "post_id", "author", "title", "body", "url", "text",
                "event_time", "ingest_time"]

PARSED_COLUMNS = ["source", "partition", "offset", "id", "title", "url",
                  "selftext", "created_utc", "now_time", "username", "comment",
                  "time", "corrupt_record"]


def _read(name: str, kind: str) -> Column:
    """Payload member ``name`` of the parsed ``doc`` column, typed."""
    return J.string_field("doc", name) if kind == "string" else J.double_field("doc", name)


def decode_messages(messages: DataFrame, source: str) -> DataFrame:
    """Add ``source``, decoded ``payload`` text and the parsed ``doc``.

    The parse runs inside a generator so that it happens once per message:
    filters on fields of ``doc`` stay above it instead of being pushed down
    with a second copy of the parse.
    """
    payload = J.decode_utf8(F.col("value"))
    parsed = F.inline(F.array(F.struct(
        payload.alias("payload"), J.parse_message(F.col("value")).alias("doc"))))
    keep = [c for c in messages.columns if c != "value"]
    return messages.select(*keep, F.lit(source).alias("source"), parsed)


def reject_reason(payload: Column, doc: Column) -> Column:
    """Why a message cannot become a post, or null when it can."""
    post_id = J.string_field("doc", "id")
    return (F.when(payload.isNull(), F.lit("null"))
            .when(doc.isNull(), F.lit("not_json"))
            .when(post_id.isNull() | (post_id == ""), F.lit("no_id")))


def parse_payloads(messages: DataFrame, source: str) -> DataFrame:
    """One row per message, payload fields typed with the source's schema.

    Fields of the other source are null.  Text that is not one JSON object
    is kept in ``corrupt_record``.
    """
    decoded = decode_messages(messages, source)
    fields = REDDIT_FIELDS if source == REDDIT else TWITTER_FIELDS
    own = {name: _read(name, kind) for name, kind in fields}
    kinds = dict(REDDIT_FIELDS + TWITTER_FIELDS)
    cols = [F.col("source"), F.col("partition"), F.col("offset")]
    for name in PARSED_COLUMNS[3:-1]:
        value = own.get(name, F.lit(None).cast(kinds[name]))
        cols.append(value.alias(name))
    corrupt = F.when(F.col("payload").isNotNull() & F.col("doc").isNull(),
                     F.col("payload"))
    cols.append(corrupt.alias("corrupt_record"))
    return decoded.select(*cols)


def _raw_fields(source: str) -> list[Column]:
    fields = REDDIT_FIELDS if source == REDDIT else TWITTER_FIELDS
    return [_read(name, kind).alias(name) for name, kind in fields]


def _reddit_post() -> list[Column]:
    title, body = F.col("title"), F.col("selftext")
    return [
        F.col("id").alias("post_id"),
        F.lit(None).cast("string").alias("author"),
        title.alias("title"),
        body.alias("body"),
        F.col("url"),
        join_title_body(title, body).alias("text"),
        epoch_seconds_to_ts(F.col("created_utc")).alias("event_time"),
        epoch_seconds_to_ts(F.col("now_time")).alias("ingest_time"),
    ]


def _twitter_post() -> list[Column]:
    body = F.col("comment")
    sent = epoch_seconds_to_ts(F.col("time"))
    return [
        F.col("id").alias("post_id"),
        F.col("username").alias("author"),
        F.lit(None).cast("string").alias("title"),
        body.alias("body"),
        F.lit(None).cast("string").alias("url"),
        join_title_body(F.lit(None).cast("string"), body).alias("text"),
        sent.alias("event_time"),
        sent.alias("ingest_time"),
    ]


def classify_messages(messages: DataFrame, source: str,
                      keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                      ) -> DataFrame:
    """Every message with its reject ``reason`` (null when valid), its
    decoded ``payload`` and, for valid ones, the canonical post columns."""
    decoded = decode_messages(messages, source)
    doc = F.col("doc")
    typed = decoded.select(
        *keep, "source", "payload",
        reject_reason(F.col("payload"), doc).alias("reason"),
        *_raw_fields(source))
    mapper = _reddit_post if source == REDDIT else _twitter_post
    return typed.select(*keep, "payload", "reason", "source", *mapper())


def valid_only(classified: DataFrame,
               keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*keep, *POST_COLUMNS)


def rejects_only(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("source", "partition", "offset", "payload", "reason"))


def split_messages(messages: DataFrame, source: str,
                   keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                   ) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) of one topic's messages.

    posts: the message columns in ``keep`` plus the canonical post columns,
    one row per valid message (repeats included).  rejects: source,
    partition, offset, payload and reason of every other message.
    """
    classified = classify_messages(messages, source, keep)
    return valid_only(classified, keep), rejects_only(classified)


def messages_to_posts(messages: DataFrame, source: str,
                      keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                      ) -> DataFrame:
    """Valid messages of one topic as canonical posts (repeats included)."""
    return split_messages(messages, source, keep)[0]


def message_rejects(messages: DataFrame, source: str) -> DataFrame:
    """Messages of one topic that cannot become posts, with the reason."""
    return split_messages(messages, source)[1]


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per (source, post_id): the earliest delivery wins.

    Earliest means least broker ``timestamp``, then ``partition``, then
    ``offset``.  Written as a min over a struct, so it is a hash aggregate
    with a map-side partial step: a post delivered many times, or a hot
    source, is collapsed before the shuffle instead of sorted in one task.
    """
    order = ["timestamp", "partition", "offset"]
    rest = [c for c in posts.columns if c not in order + ["source", "post_id"]]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("first")
    return (posts.groupBy("source", "post_id").agg(first)
            .select("source", "post_id", *[F.col(f"first.{c}").alias(c)
                                           for c in order + rest]))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack per-source frames by column name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
