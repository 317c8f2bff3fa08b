"""Dashboard points: validity, ranking, histogram, feed labels, key times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moodstream.operators import points as Pt

STORE = "redis_key string, key string, value string, timestamp string, uuid string, " \
        "composite_key string"


def _store(spark, rows):
    """Made-up store rows: (redis_key, key, value, timestamp)."""
    return spark.createDataFrame([(k, s, v, t, "u", "c") for k, s, v, t in rows], STORE)


def _points(spark, rows):
    """Typed made-up points: (source, ts, value, redis_key)."""
    return spark.createDataFrame(rows, "source string, ts timestamp, value double, "
                                       "redis_key string")


def test_valid_points_rules(spark):
    store = _store(spark, [
        ("a", "reddit_mean", "0", "2024-03-01 00:00:00"),
        ("b", "reddit_mean", "x", "2024-03-01 00:00:00"),
        ("c", "reddit_mean", None, "2024-03-01 00:00:00"),
        ("d", "twitter_mean", "0.5", ""),
        ("e", "twitter_mean", " -1.5e-1 ", "2024-03-01 00:00:00.5"),
        ("f", "Reddit_mean", "1", "2024-03-01 00:00:00"),
        ("g", "twitter_mean ", "1", "2024-03-01 00:00:00"),
        ("h", "twitter_mean", "NaN", "2024-03-01 00:00:00"),
        ("i", "twitter_mean", "1e999", "2024-03-01 00:00:00"),
        ("j", "twitter_mean", "1", "not a time"),
        ("k", "twitter_mean", "1", "2024-02-30 00:00:00"),
    ])
    got = {r.redis_key: (r.source, r.ts, r.value) for r in Pt.valid_points(store).collect()}
    assert got == {"a": ("reddit", dt.datetime(2024, 3, 1), 0.0),
                   "e": ("twitter", dt.datetime(2024, 3, 1, 0, 0, 0, 500000), -0.15)}


def test_prefix_is_literal(spark):
    store = _store(spark, [("mean_store:1", "k", "1", "t"), ("mean_store_v0:1", "k", "1", "t"),
                           ("mean%store:1", "k", "1", "t"), ("MEAN_STORE:1", "k", "1", "t")])
    keys = lambda p: sorted(r.redis_key for r in Pt.with_prefix(store, p).collect())
    assert keys("mean_store:") == ["mean_store:1"]
    assert keys("mean_store") == ["mean_store:1", "mean_store_v0:1"]
    assert len(keys("")) == 4


def test_recent_points_keep_newest_n(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [("reddit", base + dt.timedelta(minutes=i), 0.1, f"r{i:04d}") for i in range(501)]
    rows += [("twitter", base, 0.2, f"t{i}") for i in range(3)]
    recent = Pt.recent_points(_points(spark, rows), 500).collect()
    reddit = [r for r in recent if r.source == "reddit"]
    twitter = sorted((r.rank, r.redis_key) for r in recent if r.source == "twitter")
    assert len(reddit) == 500 and min(r.redis_key for r in reddit) == "r0001"
    assert twitter == [(1, "t2"), (2, "t1"), (3, "t0")]


def test_histogram_example(spark):
    values = [-1.5, -1, -0.8, -0.6, -0.4, -0.2, -0.1, 0, 0.2, 0.4, 0.6, 0.8, 1, 1.5]
    rows = [("reddit", dt.datetime(2024, 3, 1), float(v), f"k{i}") for i, v in enumerate(values)]
    hist = Pt.histogram(_points(spark, rows)).collect()
    reddit = [r.n for r in sorted(hist, key=lambda r: r.bin) if r.source == "reddit"]
    twitter = [r.n for r in hist if r.source == "twitter"]
    assert reddit == [1, 1, 1, 1, 2, 1, 1, 1, 1, 3]
    assert twitter == [0] * 10 and len(hist) == 20
    assert sorted({round(r.bin_low, 10) for r in hist}) == [round(-1 + 0.2 * b, 10)
                                                            for b in range(10)]


def test_feed_ties_and_labels(spark):
    t = dt.datetime(2024, 3, 1, 13, 5)
    rows = [("twitter", t, 0.125, "a"), ("reddit", t, 0.145, "b"),
            ("reddit", t - dt.timedelta(hours=1), -0.5, "c"),
            ("twitter", t - dt.timedelta(hours=2), -0.001, "d")]
    feed = Pt.combined_feed(_points(spark, rows)).orderBy("pos").collect()
    assert [(r.source, r.value_label, r.time_label) for r in feed] == [
        ("reddit", "0.15", "13:05"), ("twitter", "0.13", "13:05"),
        ("reddit", "-0.50", "12:05"), ("twitter", "0.00", "11:05")]


def test_history_and_newest_first_numbering(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [("reddit", base + dt.timedelta(minutes=37 * i), float(i), f"r{i}") for i in range(60)]
    rows += [("twitter", base, 0.0, "t1"), ("twitter", base, 0.0, "t0")]
    points = _points(spark, rows)
    hist = {r.redis_key: r.pos for r in Pt.history(points).collect()}
    assert [hist[f"r{i}"] for i in range(60)] == list(range(1, 61))
    assert (hist["t0"], hist["t1"]) == (1, 2)
    newest = {r.redis_key: r.pos for r in Pt.newest_first(points).collect()}
    assert newest["r59"] == 1 and sorted(newest.values()) == list(range(1, 63))
    assert newest["t0"] < newest["t1"]


def test_key_time(spark):
    df = spark.createDataFrame([("mean_store:2024-03-01 03:56:29.836101::u1",),
                                ("dash_test:2024-03-01 03:56:29::u2",),
                                ("mean_store:2024-03-01 03:56:29",),
                                ("abc::2024-03-01 03:56:29::u",)], "redis_key string")
    got = [r.t for r in df.select(Pt.key_time(F.col("redis_key")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 3, 56, 29, 836101),
                   dt.datetime(2024, 3, 1, 3, 56, 29), None, None]
