"""Aggregations over scored posts: trends, classes, batch counts and means.

Every aggregate here is a hash aggregate with a map-side partial step
(sums and counts), so hot sources or hours are collapsed before the
shuffle, and means stay mergeable through ``n_posts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.times import hour_start, minute_end, minute_index

# Micro-batches of the stored topics are stood in for by broker-time minutes
# counted from this origin.
BATCH_ORIGIN = "2024-03-01 00:00:00"

SERIES = {"reddit": "reddit_mean", "twitter": "twitter_mean"}


def hourly_trend(scored: DataFrame, time_col: str = "event_time",
                 score_col: str = "sentiment") -> DataFrame:
    """Mean score per source per UTC clock hour.

    Rows with a null time or score are left out.  Null scores are skipped
    by the aggregates themselves rather than by a filter, so a costly score
    expression below is never evaluated twice.
    """
    rows = scored.where(F.col(time_col).isNotNull())
    window_start = hour_start(F.col(time_col))
    return (rows.groupBy("source", window_start.alias("window_start"))
            .agg(F.count(score_col).alias("n_posts"),
                 F.avg(score_col).alias("mean_sentiment"))
            .where(F.col("n_posts") > 0)
            .select("source", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "n_posts", "mean_sentiment"))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Hourly means to daily means, each hour weighted by its post count."""
    day = F.to_date(F.col("window_start"))
    weighted = F.col("mean_sentiment") * F.col("n_posts")
    return (hourly.groupBy("source", day.alias("day"))
            .agg(F.sum("n_posts").alias("n_posts"),
                 F.sum(weighted).alias("_w"))
            .select("source", "day", "n_posts",
                    (F.col("_w") / F.col("n_posts")).alias("mean_sentiment")))


def sentiment_classes(scored: DataFrame, score_col: str = "sentiment") -> DataFrame:
    """Positive, negative, neutral and unscored post counts per source."""
    s = F.col(score_col)
    return scored.groupBy("source").agg(
        F.count(F.when(s > 0, 1)).alias("n_positive"),
        F.count(F.when(s < 0, 1)).alias("n_negative"),
        F.count(F.when(s == 0, 1)).alias("n_neutral"),
        F.count(F.when(s.isNull(), 1)).alias("n_null"))


def with_minute_batch(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``batch_id``: the broker-time minute standing in for a micro-batch."""
    return df.withColumn("batch_id", minute_index(F.col(ts_col), BATCH_ORIGIN))


def batch_counts(messages: DataFrame) -> DataFrame:
    """Messages per source and batch, malformed and repeated ones included."""
    return (messages.groupBy("source", "batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def batch_means(scored: DataFrame, score_col: str = "sentiment") -> DataFrame:
    """Mean non-null score per source and batch; empty batches give no row.

    The aggregates skip nulls: a filter on the score would compute it twice.
    """
    return (scored.groupBy("source", "batch_id")
            .agg(F.count(score_col).alias("n_posts"),
                 F.avg(score_col).alias("mean_sentiment"))
            .where(F.col("n_posts") > 0))


def mean_points(means: DataFrame, ts: Column | None = None, uuid: Column | None = None) -> DataFrame:
    """Shape batch means as stored points of the mean series.

    ``ts`` is the point time; by default the end of the batch minute.
    The point key is 'mean_store:' + time + '::' + ``uuid`` (random by default).
    """
    ts = ts if ts is not None else minute_end(BATCH_ORIGIN, F.col("batch_id"))
    series = F.concat(F.col("source"), F.lit("_mean"))
    out = (means.withColumn("ts", ts)
           .withColumn("uuid", uuid if uuid is not None else F.expr("uuid()"))
           .withColumn("series", series))
    key = F.concat(F.lit("mean_store:"),
                   F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                   F.lit("::"), F.col("uuid"))
    return out.select("source", "batch_id", "series",
                      F.col("mean_sentiment").alias("value"), "n_posts", "ts",
                      "uuid", key.alias("point_key"))


def approx_unique_posts(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct post ids per source per broker-time hour.

    HyperLogLog++ sketches are merged across partitions, so the state per
    group is a few kilobytes whatever the number of deliveries.
    """
    window_start = hour_start(F.col("timestamp"))
    return (posts.groupBy("source", window_start.alias("window_start"))
            .agg(F.approx_count_distinct("post_id", rsd).cast("double")
                 .alias("approx_posts")))


def daily_terms(posts: DataFrame) -> DataFrame:
    """Posts and mean score per source, day and term, with the day's mean.

    ``posts`` has the distinct ``terms`` of each post.
    """
    daily = posts.withColumn("day", F.to_date("event_time"))
    days = daily.groupBy("source", "day").agg(F.avg("sentiment").alias("day_sentiment"))
    terms = (daily.select("source", "day", "sentiment", F.explode("terms").alias("term"))
             .groupBy("source", "day", "term")
             .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("sentiment").alias("mean_sentiment")))
    return terms.join(days, ["source", "day"]).select(
        "source", "day", "term", "n_posts", "mean_sentiment", "day_sentiment")


def daily_community_trend(scored: DataFrame) -> DataFrame:
    """Mean score per community per UTC day of creation, over scored posts."""
    return (scored.groupBy("subreddit", F.to_date("event_time").alias("day"))
            .agg(F.count("sentiment").alias("n_posts"),
                 F.avg("sentiment").alias("mean_sentiment"))
            .where(F.col("n_posts") > 0))
