"""The mean-point store behind the dashboard: typing, selection, ranking,
histograms and feeds.

The store keeps every field as text (``redis_key``, ``key``, ``value``,
``timestamp``, ``uuid``, ``composite_key``).  :func:`valid_points` types it
into ``(redis_key, source, ts, value)``; the other operators select and
order those points.

Scale.  Points are one per series per micro-batch, but the store is
append-only and unbounded, and there are only two series, so nothing here
ranks a whole series inside one task:

* top-N per series (:func:`recent_points`) counts points per hour first and
  ranks only the hours that hold the newest N, each hour on its own;
* the newest point per series is a ``max`` over a struct, a partial
  aggregate;
* numbering a whole ordered series (:func:`number_in_order`) ranks inside
  hour buckets and adds the counts of earlier buckets, taken from a small
  per-hour count table, so no task holds more than one hour of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.labels import clock_label, two_decimals
from moodstream.functions.times import format_store_time, parse_store_time

# Series names of the store and the source each one carries.
SERIES_SOURCE = {"reddit_mean": "reddit", "twitter_mean": "twitter"}
DEFAULT_PREFIX = "mean_store:"
DEFAULT_RECENT = 500

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Lower edges of the ten histogram bins, 0.2 wide from -1.
BIN_LOWS = [-1.0, -0.8, -0.6, -0.4, -0.2, 0.0, 0.2, 0.4, 0.6, 0.8]

POINT_COLUMNS = ["redis_key", "source", "ts", "value"]


def series_source(key: Column) -> Column:
    """'reddit' or 'twitter' for an exact series name, else null."""
    out = F.lit(None).cast("string")
    for series, source in SERIES_SOURCE.items():
        out = F.when(key == F.lit(series), F.lit(source)).otherwise(out)
    return out


def parse_value(text: Column) -> Column:
    """A stored value as a finite double, or null.

    Spaces at either end are ignored; the rest must be a decimal number.
    """
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(finite, number)


def with_prefix(points: DataFrame, prefix: str | None, key_col: str = "redis_key") -> DataFrame:
    """Rows whose store key starts with ``prefix``, compared literally."""
    if prefix is None:
        return points
    return points.where(F.col(key_col).startswith(F.lit(prefix)))


def by_source(points: DataFrame) -> DataFrame:
    """Rows of the two known series, with ``source`` added after the key."""
    routed = points.withColumn("source", series_source(F.col("key")))
    rest = [c for c in points.columns if c != "redis_key"]
    return routed.where(F.col("source").isNotNull()).select("redis_key", "source", *rest)


def valid_points(store: DataFrame, prefix: str | None = None) -> DataFrame:
    """Typed points with a known series, a valid time and a finite value."""
    typed = with_prefix(store, prefix).select(
        "redis_key",
        series_source(F.col("key")).alias("source"),
        parse_store_time(F.col("timestamp")).alias("ts"),
        parse_value(F.col("value")).alias("value"))
    return typed.where(F.col("source").isNotNull() & F.col("ts").isNotNull()
                       & F.col("value").isNotNull())


def store_rows(points: DataFrame) -> DataFrame:
    """Points of the mean series (series, value, ts, uuid, point_key) as rows
    of the store: every field as text, nothing rounded."""
    time = format_store_time(F.col("ts"))
    return points.select(
        F.col("point_key").alias("redis_key"), F.col("series").alias("key"),
        F.col("value").cast("string").alias("value"), time.alias("timestamp"), "uuid",
        F.concat(time, F.lit("::"), F.col("uuid")).alias("composite_key"))


def unseen(store: DataFrame, seen: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Stored rows under ``prefix`` whose key is not in the seen set."""
    keys = seen.select(F.col("point_key").alias("redis_key")).where(F.col("redis_key").isNotNull())
    return with_prefix(store, prefix).join(keys, "redis_key", "left_anti")


def recent_points(points: DataFrame, n: int = DEFAULT_RECENT) -> DataFrame:
    """The ``n`` newest points per source: rank 1 is the newest.

    Ties on time are broken by the greater store key.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    ranked = number_in_order(points, ["source"], [F.desc("ts"), F.desc("redis_key")],
                             -_hour_number(F.col("ts")), "rank", n)
    return ranked.select("source", "rank", "ts", "value", "redis_key")


def latest_points(points: DataFrame) -> DataFrame:
    """The newest point per source (greatest time, then greatest key)."""
    top = F.max(F.struct("ts", "redis_key", "value")).alias("top")
    return (points.groupBy("source").agg(top)
            .select("source", "top.ts", "top.value", "top.redis_key"))


def number_in_order(df: DataFrame, partition: list[str], order: list[Column],
                    bucket: Column, name: str = "pos", first: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... per ``partition`` in ``order``; ``first`` keeps
    only that many.

    ``bucket`` must be a coarse, order-preserving function of the first sort
    key, ascending or descending with it (an hour of the time, say).  Rows
    are ranked inside (partition, bucket); each bucket's offset is the count
    of rows in earlier buckets, computed over the small table of bucket
    counts.  ``order`` must sort buckets in the same direction as the first
    sort key, which the caller states with ``bucket``'s own sign.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*partition).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*partition, "_bucket",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    if first is not None:
        offsets = offsets.where(F.col("_offset") < first)
        keyed = keyed.join(offsets.select(*partition, "_bucket"), [*partition, "_bucket"], "left_semi")
    inner = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    ranked = keyed.withColumn("_rank", F.row_number().over(inner))
    numbered = (ranked.join(offsets, [*partition, "_bucket"])
                .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long"))
                .drop("_bucket", "_rank", "_offset"))
    return numbered if first is None else numbered.where(F.col(name) <= first)


def _hour_number(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def history(points: DataFrame) -> DataFrame:
    """Every point numbered per source, oldest first (ties: key ascending)."""
    numbered = number_in_order(points, ["source"], [F.asc("ts"), F.asc("redis_key")],
                               _hour_number(F.col("ts")))
    return numbered.select("source", "pos", "ts", "value", "redis_key")


def newest_first(points: DataFrame) -> DataFrame:
    """Both series numbered together, newest first (ties: key ascending)."""
    numbered = number_in_order(points, [], [F.desc("ts"), F.asc("redis_key")],
                               -_hour_number(F.col("ts")))
    return numbered.select("pos", "redis_key", "source", "ts", "value")


def series_union(recent: DataFrame) -> DataFrame:
    """Both series' recent points stacked, duplicates kept."""
    return recent.select("source", "ts", "value", "redis_key")


def histogram_bin(value: Column) -> Column:
    """Bin 0-9 of a value, or null below -1.

    A value is in bin k when it is at least the k-th lower edge; comparing
    with the edges themselves (rather than computing (v + 1) * 5 in floating
    point) keeps values that sit on an edge, such as -0.8, in the bin the
    edge opens.
    """
    above = [F.when(value >= F.lit(low), F.lit(1)).otherwise(F.lit(0)) for low in BIN_LOWS[1:]]
    count = above[0]
    for term in above[1:]:
        count = count + term
    return F.when(value >= F.lit(BIN_LOWS[0]), count.cast("int"))


def histogram(recent: DataFrame, sources: tuple[str, ...] = ("reddit", "twitter")) -> DataFrame:
    """Points per source and bin, every (source, bin) present, zero when empty."""
    spark = recent.sparkSession
    counts = (recent.select("source", histogram_bin(F.col("value")).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("source", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame(
        [(s, b, BIN_LOWS[b]) for s in sources for b in range(len(BIN_LOWS))],
        "source string, bin int, bin_low double")
    return (grid.join(counts, ["source", "bin"], "left")
            .select("source", "bin", "bin_low",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def combined_feed(recent: DataFrame) -> DataFrame:
    """Both series' recent points as one newest-first feed with labels.

    The input holds at most N points per series, so the single ordering
    window is bounded by 2N rows.
    """
    order = Window.orderBy(F.desc("ts"), F.asc("source"), F.asc("redis_key"))
    return (recent.withColumn("pos", F.row_number().over(order).cast("long"))
            .select("pos", "source", "ts", "value",
                    clock_label(F.col("ts")).alias("time_label"),
                    two_decimals(F.col("value")).alias("value_label"),
                    "redis_key"))


# The time inside a store key: the text between the key's first ':' and the
# first '::' after it.
KEY_TIME = r"^[^:]*:(.*?)::"


def key_time(redis_key: Column) -> Column:
    """The full time recorded inside a store key, or null."""
    found = redis_key.rlike(KEY_TIME)
    return F.when(found, parse_store_time(F.regexp_extract(redis_key, KEY_TIME, 1)))
