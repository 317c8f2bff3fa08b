"""Jobs that turn the raw topics into posts, scores and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.json import decode_utf8
from moodstream.functions.text import join_title_body, tokens
from moodstream.functions.times import epoch_seconds_to_ts
from moodstream.operators import posts as P
from moodstream.operators import trends as Tr
from moodstream.operators.archive import record_event_time, record_source_and_text
from moodstream.operators.encode import to_payload
from moodstream.operators.scoring import JoinedLexicon, Lexicon
from moodstream.operators.service import LexiconClient
from moodstream.operators.service import service_scores as score_through_service
from moodstream.plans.inputs import any_lexicon, lexicon, scored_topic, table, topic_table
from moodstream.plans.lexicon_sql import lexicon_scores_sql
from moodstream.session import scratch_path, ship_package
from moodstream.sources.topics import read_topic

SOURCES = (P.REDDIT, P.TWITTER)

SCORED_COLUMNS = ["source", "partition", "offset", "post_id", "author", "title",
                  "body", "url", "text", "event_time", "ingest_time", "sentiment"]


def all_messages(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    return [(s, topic_table(spark, root, s)) for s in SOURCES]


def valid_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid message of both topics as a post (repeats included)."""
    return P.union_sources(*[P.messages_to_posts(m, s)
                             for s, m in all_messages(spark, root)])


def score_posts(posts: DataFrame, lex: Lexicon | JoinedLexicon) -> DataFrame:
    return lex.add_scores(posts, "text", "sentiment")


def canonical_posts(spark: SparkSession, root: str) -> DataFrame:
    """One post per (source, post_id), the earliest delivery kept."""
    return P.dedupe_posts(valid_posts(spark, root)).select(*P.POST_COLUMNS)


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every message parsed with its source's declared payload schema."""
    return P.union_sources(*[P.parse_payloads(m, s)
                             for s, m in all_messages(spark, root)])


def payload_rejects(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Messages that cannot become posts, with the reason, written to the
    quarantine table ``destination`` and read back."""
    destination = destination or scratch_path(spark, "payload_rejects")
    rejects = P.union_sources(*[P.message_rejects(m, s) for s, m in all_messages(spark, root)])
    rejects.write.mode("overwrite").parquet(destination)
    return spark.read.schema(rejects.schema).parquet(destination)


def scored_messages(spark: SparkSession, root: str,
                    keep_timestamp: bool = False) -> DataFrame:
    """Every valid message scored with the lexicon (the enrichment output)."""
    scored = score_posts(valid_posts(spark, root), any_lexicon(spark, root))
    cols = SCORED_COLUMNS + (["timestamp"] if keep_timestamp else [])
    return scored.select(*cols)


def source_enrichment(spark: SparkSession, root: str, source: str) -> DataFrame:
    """One source's scored messages with that job's output columns."""
    posts = P.messages_to_posts(topic_table(spark, root, source), source)
    scored = score_posts(posts, any_lexicon(spark, root))
    if source == P.REDDIT:
        cols = ["partition", "offset", "post_id", "title", "url", "body", "text",
                "event_time", "ingest_time", "sentiment"]
    else:
        cols = ["partition", "offset", "post_id", "author", "body", "text",
                "event_time", "ingest_time", "sentiment"]
    return scored.select(*cols)


def post_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per (source, post_id): event_time and the lexicon score
    (null for null text) of the post's earliest delivery.

    Each delivery is scored where it is read, and only the narrow
    (time, score) facts are shuffled to pick the earliest copy, so post
    texts never cross the network.
    """
    facts = score_posts(valid_posts(spark, root), any_lexicon(spark, root)).select(
        "source", "post_id", "timestamp", "partition", "offset", "event_time", "sentiment")
    return P.dedupe_posts(facts).select("source", "post_id", "event_time", "sentiment")


def scored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Canonical posts (one per source and post id) with lexicon scores."""
    return score_posts(canonical_posts(spark, root), any_lexicon(spark, root))


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon sentiment per source per event-time hour."""
    return Tr.hourly_trend(post_scores(spark, root))


def trend_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily means per source from the hourly trend, weighted by posts."""
    return Tr.daily_rollup(sentiment_trend(spark, root))


def sentiment_classes(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative, neutral and null-text posts per source."""
    return Tr.sentiment_classes(post_scores(spark, root))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages per source and broker-time minute."""
    frames = [Tr.with_minute_batch(m.withColumn("source", F.lit(s)))
              for s, m in all_messages(spark, root)]
    return Tr.batch_counts(P.union_sources(*frames))


def batch_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per source and broker-time minute of the scored messages."""
    scored = Tr.with_minute_batch(scored_messages(spark, root, keep_timestamp=True))
    return Tr.batch_means(scored)


def approx_unique_posts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posts per source per broker-time hour."""
    return Tr.approx_unique_posts(valid_posts(spark, root))


def topic_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Both topics' messages with the payload decoded as text."""
    return P.union_sources(*[
        m.select(F.lit(s).alias("source"), "partition", "offset",
                 decode_utf8(F.col("value")).alias("payload"))
        for s, m in all_messages(spark, root)])


def scored_records(spark: SparkSession, root: str) -> DataFrame:
    """The processed topic's records typed, with their source inferred."""
    decoded = P.decode_messages(read_topic(spark, scored_topic(root)), "processed")
    doc = F.col("doc")
    source, text = record_source_and_text()
    typed = decoded.where(J.is_object(doc)).select(
        "partition", "offset", source.alias("source"),
        J.string_field("doc", "id").alias("post_id"),
        text.alias("text"),
        J.double_field("doc", "created_utc").alias("created_utc"),
        J.double_field("doc", "time").alias("time"),
        J.double_field("doc", "sentiment").alias("sentiment"))
    return typed.select(
        "partition", "offset", "source", "post_id", "text",
        record_event_time(F.col("created_utc"), F.col("time"), F.col("source")).alias("event_time"),
        "sentiment")


def community_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean lexicon sentiment of submissions per community."""
    subs = table(spark, root, "submissions")
    posts = subs.select("subreddit", epoch_seconds_to_ts(F.col("created_utc")).alias("event_time"),
                        join_title_body(F.col("title"), F.col("selftext")).alias("text"))
    scored = score_posts(posts, any_lexicon(spark, root))
    return Tr.daily_community_trend(scored)


def payload_encode(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows as JSON payload text, keyed by source, partition, offset."""
    scored = scored_messages(spark, root)
    return scored.select("source", "partition", "offset", to_payload(scored).alias("payload"))


def service_scores(spark: SparkSession, root: str, make_client=None,
                   timeout_s: float = 5.0) -> DataFrame:
    """Canonical posts scored through a scoring service.

    ``make_client`` builds the service client on each executor; by default
    an in-process client applying the lexicon.
    """
    ship_package(spark)
    if make_client is None:
        entries = lexicon(spark, root).entries
        make_client = _lexicon_client_factory(LexiconClient(entries))
    return score_through_service(canonical_posts(spark, root), make_client, timeout_s=timeout_s)


def _lexicon_client_factory(client):
    def make():
        return client
    return make


def lexicon_polarity(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, polarity, hits) of every tweet file row."""
    lex = any_lexicon(spark, root)
    return lex.add_scores(table(spark, root, "tweet_corpus"), "text", hits="hits").select(
        "row_id", "polarity", "hits")


def term_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean score per source, day and word, beside the day's mean.

    Each delivery is scored and cut into its distinct words where it is read.
    """
    facts = score_posts(valid_posts(spark, root), any_lexicon(spark, root)).select(
        "source", "post_id", "timestamp", "partition", "offset", "event_time", "sentiment",
        F.array_distinct(tokens(F.col("text"))).alias("terms"))
    # Only a post's earliest delivery tells whether it has a text.
    return Tr.daily_terms(P.dedupe_posts(facts).where("event_time IS NOT NULL AND terms IS NOT NULL"))


# ---- the same results in SQL over the tables (DuckDB dialect) -------------

BATCH_COUNTS_SQL = """
SELECT source, batch_id, count(*) AS n_rows FROM (
  SELECT 'reddit' AS source, "timestamp" AS ts FROM reddit_topic
  UNION ALL SELECT 'twitter', "timestamp" FROM twitter_topic)
CROSS JOIN LATERAL (SELECT CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00'))
                                      / 60000000) AS BIGINT) AS batch_id)
GROUP BY source, batch_id
"""

COMMUNITY_TREND_SQL = """
SELECT s.subreddit, CAST(make_timestamp(CAST(round(s.created_utc * 1000000) AS BIGINT)) AS DATE)
         AS day,
       count(*) AS n_posts, avg(p.polarity) AS mean_sentiment
FROM submissions s JOIN (""" + lexicon_scores_sql(
    "SELECT id AS key, CASE WHEN title IS NULL THEN selftext WHEN selftext IS NULL THEN title "
    "ELSE title || chr(10) || selftext END AS text FROM submissions") + """) p
  ON s.id = p.key
WHERE p.polarity IS NOT NULL AND s.created_utc IS NOT NULL
GROUP BY s.subreddit, day
"""


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per source and reason, with the broker-time
    range they span: a health view of the intake."""
    frames = []
    for source, messages in all_messages(spark, root):
        classified = P.classify_messages(messages, source)
        frames.append(classified.where(F.col("reason").isNotNull())
                      .select("source", "reason", "timestamp"))
    return (P.union_sources(*frames).groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))
