"""Dashboard jobs over the mean-point store and the seen-key set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import points as Pt
from moodstream.plans.inputs import table, table_location
from moodstream.session import scratch_path, use_utc
from moodstream.sources.tables import folder_and_name
from moodstream.streaming.jobs import file_sink, run_to_end

PREFIX = Pt.DEFAULT_PREFIX
RECENT = Pt.DEFAULT_RECENT


def store(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "mean_points")


def valid_points(spark: SparkSession, root: str) -> DataFrame:
    """Typed points of the known series with a valid time and value."""
    return Pt.valid_points(store(spark, root))


def points_by_prefix(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Stored rows whose key starts with ``prefix``, unchanged."""
    return Pt.with_prefix(store(spark, root), prefix)


def points_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of the two known series, tagged with their source."""
    return Pt.by_source(store(spark, root))


def unseen_points(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Stored rows under ``prefix`` not yet in the seen set."""
    return Pt.unseen(store(spark, root), table(spark, root, "seen_keys"), prefix)


def recent_points(spark: SparkSession, root: str, prefix: str = PREFIX,
                  n: int = RECENT) -> DataFrame:
    """The ``n`` newest valid points per series under ``prefix``."""
    return Pt.recent_points(Pt.valid_points(store(spark, root), prefix), n)


def latest_point(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """The newest valid point per series under ``prefix``."""
    return Pt.latest_points(Pt.valid_points(store(spark, root), prefix))


def mean_history(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Valid points under ``prefix`` numbered per series, oldest first."""
    return Pt.history(Pt.valid_points(store(spark, root), prefix))


def points_newest_first(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Valid points under ``prefix``, both series numbered newest first."""
    return Pt.newest_first(Pt.valid_points(store(spark, root), prefix))


def series_union(spark: SparkSession, root: str) -> DataFrame:
    """Both series' recent points stacked and tagged by source."""
    return Pt.series_union(recent_points(spark, root))


def sentiment_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Recent points per series counted in ten bins from -1."""
    return Pt.histogram(recent_points(spark, root))


def combined_feed(spark: SparkSession, root: str) -> DataFrame:
    """Recent points of both series as one labelled, newest-first feed."""
    return Pt.combined_feed(recent_points(spark, root))


def point_key_time(spark: SparkSession, root: str) -> DataFrame:
    """The full time recorded in each store key."""
    return store(spark, root).select("redis_key",
                                     Pt.key_time(F.col("redis_key")).alias("key_time"))


def deliver_new_points(spark: SparkSession, store_path: str, seen: DataFrame,
                       delivered: str, checkpoint: str, prefix: str = PREFIX):
    """Start one delivery run for one consumer.

    The point store is read as a file stream; the consumer's checkpoint
    records which files it has taken, so each point is delivered once
    per consumer, and a run with nothing new writes nothing.  Seen keys
    are a static anti-join side.
    """
    use_utc(spark)
    folder, name = folder_and_name(store_path)
    reader = spark.readStream.schema(spark.read.parquet(store_path).schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    points = reader.parquet(folder)
    keys = seen.select(F.col("point_key").alias("redis_key")).where(F.col("redis_key").isNotNull())
    fresh = (Pt.valid_points(points, prefix).join(keys, "redis_key", "left_anti")
             .select("redis_key", "source", "ts", "value"))
    return run_to_end(file_sink(fresh, delivered, checkpoint))



def incremental_points(spark: SparkSession, root: str, prefix: str = PREFIX,
                       consumer: str = "dashboard", work: str | None = None) -> DataFrame:
    """Points delivered to one consumer: each new valid, unseen point once."""
    work = work or scratch_path(spark, "incremental_points")
    base = f"{work}/consumers/{consumer}"
    deliver_new_points(spark, table_location(root, "mean_points"),
                       table(spark, root, "seen_keys"), f"{base}/delivered",
                       f"{base}/_checkpoint", prefix)
    return spark.read.parquet(f"{base}/delivered")


# ---- the same results in SQL over the tables (DuckDB dialect) -------------

VALID_POINTS_SQL = r"""
SELECT redis_key, source, ts, value FROM (
  SELECT redis_key,
         CASE key WHEN 'reddit_mean' THEN 'reddit' WHEN 'twitter_mean' THEN 'twitter' END
           AS source,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(trim(value),
                                     '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value
  FROM mean_points)
WHERE source IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND isfinite(value)
"""

PREFIXED_VALID_POINTS_SQL = (
    "SELECT * FROM (" + VALID_POINTS_SQL + ") WHERE starts_with(redis_key, 'mean_store:')")

POINTS_BY_PREFIX_SQL = """
SELECT redis_key, key, value, timestamp, uuid, composite_key
FROM mean_points WHERE starts_with(redis_key, 'mean_store:')
"""

POINTS_BY_SOURCE_SQL = """
SELECT redis_key,
       CASE key WHEN 'reddit_mean' THEN 'reddit' ELSE 'twitter' END AS source,
       key, value, timestamp, uuid, composite_key
FROM mean_points WHERE key IN ('reddit_mean', 'twitter_mean')
"""

UNSEEN_POINTS_SQL = """
SELECT redis_key, key, value, timestamp, uuid, composite_key
FROM mean_points
WHERE starts_with(redis_key, 'mean_store:')
  AND redis_key NOT IN (SELECT point_key FROM seen_keys WHERE point_key IS NOT NULL)
"""

RECENT_POINTS_SQL = """
SELECT source, rank, ts, value, redis_key FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY ts DESC, redis_key DESC) AS rank
  FROM (""" + PREFIXED_VALID_POINTS_SQL + """))
WHERE rank <= 500
"""

LATEST_POINT_SQL = """
SELECT source, ts, value, redis_key FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY ts DESC, redis_key DESC) AS rank
  FROM (""" + PREFIXED_VALID_POINTS_SQL + """))
WHERE rank = 1
"""

MEAN_HISTORY_SQL = """
SELECT source, row_number() OVER (PARTITION BY source ORDER BY ts, redis_key) AS pos,
       ts, value, redis_key
FROM (""" + PREFIXED_VALID_POINTS_SQL + """)
"""

POINTS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC, redis_key) AS pos, redis_key, source, ts, value
FROM (""" + PREFIXED_VALID_POINTS_SQL + """)
"""

SERIES_UNION_SQL = "SELECT source, ts, value, redis_key FROM (" + RECENT_POINTS_SQL + ")"

SENTIMENT_HISTOGRAM_SQL = """
WITH recent AS (""" + RECENT_POINTS_SQL + """),
binned AS (
  SELECT source, CAST(least(9, floor((CAST(value AS DECIMAL(38, 18)) + 1) * 5)) AS INTEGER) AS bin
  FROM recent WHERE value >= -1),
grid AS (
  SELECT s.source, b.bin FROM (VALUES ('reddit'), ('twitter')) s(source),
                              range(10) b(bin))
SELECT g.source, CAST(g.bin AS INTEGER) AS bin,
       CAST(-1 + 0.2 * g.bin AS DOUBLE) AS bin_low,
       count(binned.bin) AS n
FROM grid g LEFT JOIN binned ON g.source = binned.source AND g.bin = binned.bin
GROUP BY g.source, g.bin
"""

COMBINED_FEED_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC, source, redis_key) AS pos, source, ts, value,
       strftime(ts, '%H:%M') AS time_label,
       CASE WHEN round(CAST(value AS DECIMAL(38, 9)), 2) = 0 THEN '0.00'
            ELSE CAST(CAST(round(CAST(value AS DECIMAL(38, 9)), 2) AS DECIMAL(38, 2)) AS VARCHAR)
       END AS value_label,
       redis_key
FROM (""" + RECENT_POINTS_SQL + """)
"""

POINT_KEY_TIME_SQL = r"""
SELECT redis_key,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(t AS TIMESTAMP) END AS key_time
FROM (SELECT redis_key,
             CASE WHEN regexp_matches(redis_key, '^[^:]*:.*?::')
                  THEN regexp_extract(redis_key, '^[^:]*:(.*?)::', 1) END AS t
      FROM mean_points)
"""
