"""Intake: fetched submissions and the tweet file as posts and raw messages.

The producers of the raw topics send one JSON message per fetched record.
Here the same records are mapped in bulk: a submissions table or the tweet
file becomes canonical posts, or keyless topic messages in each source's
payload shape, ready for a topic writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import join_title_body
from moodstream.functions.times import epoch_seconds_to_ts

ALL_COMMUNITIES = "all"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def new_submissions(submissions: DataFrame, community: str = ALL_COMMUNITIES,
                    since: float = 0.0) -> DataFrame:
    """Submissions of ``community`` (ASCII case ignored; 'all' keeps every
    one) created at or after ``since`` epoch seconds."""
    rows = submissions.where(F.col("created_utc") >= F.lit(float(since)))
    if community.lower() != ALL_COMMUNITIES:
        rows = rows.where(ascii_lower(F.col("subreddit")) == F.lit(community.translate(
            str.maketrans(_UPPER, _LOWER))))
    return rows


def submissions_to_posts(submissions: DataFrame, fetched_at: Column) -> DataFrame:
    """Canonical posts of submissions, stamped with the fetch time."""
    return submissions.select(
        F.lit("reddit").alias("source"),
        F.col("id").alias("post_id"),
        F.lit(None).cast("string").alias("author"),
        "title",
        F.col("selftext").alias("body"),
        "url",
        join_title_body(F.col("title"), F.col("selftext")).alias("text"),
        epoch_seconds_to_ts(F.col("created_utc")).alias("event_time"),
        fetched_at.cast("timestamp").alias("ingest_time"))


def stable_id(namespace: str, key: Column) -> Column:
    """A UUID-shaped id from md5('<namespace>:<key>'): the same on every run."""
    h = F.md5(F.concat(F.lit(f"{namespace}:"), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def tweets_to_posts(corpus: DataFrame, sent_at: Column) -> DataFrame:
    """Canonical posts of the tweet file rows, keyed by a stable id."""
    sent = sent_at.cast("timestamp")
    return corpus.select(
        "row_id",
        F.lit("twitter").alias("source"),
        stable_id("tweet", F.col("row_id")).alias("post_id"),
        F.col("username").alias("author"),
        F.lit(None).cast("string").alias("title"),
        F.col("text").alias("body"),
        F.lit(None).cast("string").alias("url"),
        F.col("text").alias("text"),
        sent.alias("event_time"),
        sent.alias("ingest_time"))


def tweet_messages(corpus: DataFrame, sent_at: float) -> DataFrame:
    """One Twitter payload per tweet file row: id, username, comment, time.

    Null values are sent as JSON null, never NaN.
    """
    payload = F.to_json(F.struct(
        stable_id("tweet", F.col("row_id")).alias("id"),
        F.col("username").alias("username"),
        F.col("text").alias("comment"),
        F.lit(float(sent_at)).alias("time")), {"ignoreNullFields": "false"})
    return corpus.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(payload, "UTF-8").alias("value"))


def submission_messages(submissions: DataFrame, fetched_at: float) -> DataFrame:
    """One Reddit payload per submission: title, id, url, created_utc,
    selftext and now_time (the fetch time)."""
    payload = F.to_json(F.struct(
        "title", "id", "url", F.col("created_utc").cast("double").alias("created_utc"),
        "selftext", F.lit(float(fetched_at)).alias("now_time")), {"ignoreNullFields": "false"})
    return submissions.select(F.lit(None).cast("binary").alias("key"),
                              F.encode(payload, "UTF-8").alias("value"))
