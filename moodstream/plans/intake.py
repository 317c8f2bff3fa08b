"""Intake jobs: submissions and the tweet file as posts, bulk backfills of
the raw topics, and the tweet file's CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.json import decode_utf8
from moodstream.operators import intake as I
from moodstream.plans.inputs import table
from moodstream.session import scratch_path, use_utc
from moodstream.sources.archive import read_csv, write_csv
from moodstream.sources.topics import Topic, read_topic, write_topic

# Default for the clock arguments: the end of the period the input tables
# cover, in epoch seconds and as UTC time text.
PERIOD_END = 1711929600.0            # 2024-04-01 00:00:00 UTC
PERIOD_END_TEXT = "2024-04-01 00:00:00"

REDDIT_PAYLOAD = ("title string, id string, url string, created_utc double, "
                  "selftext string, now_time double")
TWITTER_PAYLOAD = "id string, username string, comment string, time double"


def new_submissions(spark: SparkSession, root: str, community: str = I.ALL_COMMUNITIES,
                    since: float = 0.0) -> DataFrame:
    """Submissions of ``community`` created at or after ``since``."""
    return I.new_submissions(table(spark, root, "submissions"), community, since)


def reddit_posts(spark: SparkSession, root: str,
                 fetched_at: str = PERIOD_END_TEXT) -> DataFrame:
    """Every submission as a canonical post, fetched at ``fetched_at`` (UTC)."""
    use_utc(spark)
    return I.submissions_to_posts(table(spark, root, "submissions"),
                                  F.to_timestamp(F.lit(fetched_at)))


def twitter_posts(spark: SparkSession, root: str,
                  sent_at: str = PERIOD_END_TEXT) -> DataFrame:
    """Every tweet file row as a canonical post, sent at ``sent_at`` (UTC)."""
    use_utc(spark)
    return I.tweets_to_posts(table(spark, root, "tweet_corpus"),
                             F.to_timestamp(F.lit(sent_at)))


def _published(spark: SparkSession, topic: Topic, schema: str) -> DataFrame:
    """A topic's messages parsed with a payload schema."""
    value = decode_utf8(F.col("value"))
    return read_topic(spark, topic).select(F.from_json(value, schema).alias("m")).select("m.*")


def twitter_post_backfill(spark: SparkSession, root: str, sent_at: float = PERIOD_END,
                          topic: Topic | None = None) -> DataFrame:
    """Publish the tweet file to the Twitter topic; the messages read back."""
    topic = topic or Topic("twitter", path=scratch_path(spark, "twitter_topic"))
    write_topic(I.tweet_messages(table(spark, root, "tweet_corpus"), sent_at), topic)
    return _published(spark, topic, TWITTER_PAYLOAD)


def reddit_post_backfill(spark: SparkSession, root: str, community: str = I.ALL_COMMUNITIES,
                         since: float = 0.0, fetched_at: float = PERIOD_END,
                         topic: Topic | None = None) -> DataFrame:
    """Publish new submissions of ``community`` to the Reddit topic; the
    messages read back."""
    topic = topic or Topic("reddit", path=scratch_path(spark, "reddit_topic"))
    picked = new_submissions(spark, root, community, since)
    write_topic(I.submission_messages(picked, fetched_at), topic)
    return _published(spark, topic, REDDIT_PAYLOAD).select(
        "id", "title", "url", "created_utc", "selftext", "now_time")


def csv_scan(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The tweet file written as CSV (row_id, Username, Text) and read back
    with a declared schema."""
    path = path or scratch_path(spark, "tweets_csv")
    corpus = table(spark, root, "tweet_corpus").select(
        "row_id", F.col("username").alias("Username"), F.col("text").alias("Text"))
    write_csv(corpus, path)
    back = read_csv(spark, path, "row_id bigint, Username string, Text string")
    return back.select("row_id", F.col("Username").alias("username"),
                       F.col("Text").alias("text"))


# ---- the same results in SQL over the tables (DuckDB dialect) -------------

NEW_SUBMISSIONS_SQL = """
SELECT id, subreddit, author, title, selftext, url, created_utc, score, num_comments
FROM submissions WHERE created_utc >= 1709251200
"""

REDDIT_POSTS_SQL = """
SELECT 'reddit' AS source, id AS post_id, CAST(NULL AS VARCHAR) AS author, title,
       selftext AS body, url,
       CASE WHEN title IS NULL THEN selftext WHEN selftext IS NULL THEN title
            ELSE title || chr(10) || selftext END AS text,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS event_time,
       TIMESTAMP '2024-04-01 00:00:00' AS ingest_time
FROM submissions
"""

TWITTER_POSTS_SQL = """
SELECT row_id, 'twitter' AS source,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
         || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS post_id,
       username AS author, CAST(NULL AS VARCHAR) AS title, text AS body,
       CAST(NULL AS VARCHAR) AS url, text,
       TIMESTAMP '2024-04-01 00:00:00' AS event_time,
       TIMESTAMP '2024-04-01 00:00:00' AS ingest_time
FROM (SELECT *, md5('tweet:' || row_id) AS h FROM tweet_corpus)
"""

CSV_SCAN_SQL = "SELECT row_id, username, text FROM tweet_corpus"

TWITTER_POST_BACKFILL_SQL = """
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
         || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id,
       username, text AS comment, CAST(1711929600 AS DOUBLE) AS time
FROM (SELECT *, md5('tweet:' || row_id) AS h FROM tweet_corpus)
"""

REDDIT_POST_BACKFILL_SQL = """
SELECT id, title, url, created_utc, selftext, CAST(1711929600 AS DOUBLE) AS now_time
FROM submissions WHERE created_utc >= 1709251200
"""
