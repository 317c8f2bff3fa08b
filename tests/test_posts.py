"""Raw topic messages to posts: validity, mapping, repeats and rejects."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain_posts as ref
from compare import rows_of
from conftest import tables
from moodstream.operators import posts as P
from moodstream.plans import posts as plans
from moodstream.sources.topics import TOPIC_SCHEMA


def _messages(spark, root):
    out = {}
    for source in ("reddit", "twitter"):
        df = spark.read.parquet(f"{root}/{source}_topic.parquet")
        out[source] = [r.asDict() for r in df.collect()]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_canonical_posts_match_plain_python(spark, folder):
    root = tables(folder)
    cols = P.POST_COLUMNS
    got = rows_of([r.asDict() for r in plans.canonical_posts(spark, root).collect()], cols, 9)
    want = rows_of(ref.canonical_posts(_messages(spark, root)), cols, 9)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_match_plain_python(spark, folder):
    root = tables(folder)
    cols = ["source", "partition", "offset", "payload", "reason"]
    got = rows_of([r.asDict() for r in plans.payload_rejects(spark, root).collect()], cols, 9)
    want = rows_of(ref.rejects(_messages(spark, root)), cols, 9)
    assert got == want


def test_every_message_is_a_post_or_a_reject(spark):
    root = tables("odd")
    messages = sum(spark.read.parquet(f"{root}/{s}_topic.parquet").count()
                   for s in ("reddit", "twitter"))
    scored = plans.scored_messages(spark, root).count()
    rejected = plans.payload_rejects(spark, root).count()
    assert scored + rejected == messages


def _topic(spark, rows):
    """A small topic of made-up messages: (partition, offset, value text)."""
    ts = dt.datetime(2024, 3, 1)
    data = [(None, None if v is None else v.encode("utf-8"), "t", p, o,
             ts + dt.timedelta(seconds=o)) for p, o, v in rows]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def test_float_times_keep_microseconds(spark):
    topic = _topic(spark, [(0, 0, '{"id": "a", "title": "x", "created_utc": 1700000001.123456,'
                                  ' "now_time": "1.7E9"}')])
    post = P.messages_to_posts(topic, P.REDDIT).first()
    assert post.event_time == dt.datetime(2023, 11, 14, 22, 13, 21, 123456)
    assert post.ingest_time == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_bad_payloads_are_rejected_with_reasons(spark):
    topic = _topic(spark, [(0, 0, "{oops"), (0, 1, "{}"), (0, 2, None),
                           (0, 3, '{"id": "b", "comment": NaN}'), (0, 4, "[1, 2]"),
                           (0, 5, '{"id": ""}'), (0, 6, '{"id": 7}'), (0, 7, '{"id": "ok"}')])
    rejects = {r.offset: r.reason for r in P.message_rejects(topic, P.TWITTER).collect()}
    assert rejects == {0: "not_json", 1: "no_id", 2: "null", 3: "not_json", 4: "not_json",
                       5: "no_id", 6: "no_id"}
    parsed = {r.offset: r.corrupt_record for r in P.parse_payloads(topic, P.TWITTER).collect()}
    assert parsed[0] == "{oops" and parsed[1] is None and parsed[2] is None
    assert [r.post_id for r in P.messages_to_posts(topic, P.TWITTER).collect()] == ["ok"]


def test_invalid_utf8_is_not_json(spark):
    ts = dt.datetime(2024, 3, 1)
    # A made-up message whose bytes are not UTF-8 inside an otherwise valid object.
    value = b'{"id": "x", "comment": "caf\xe9"}'
    topic = spark.createDataFrame([(None, value, "t", 0, 0, ts)], TOPIC_SCHEMA)
    assert [r.reason for r in P.message_rejects(topic, P.TWITTER).collect()] == ["not_json"]
    assert ref.classify("twitter", value)[0] == "not_json"


def test_earliest_delivery_wins(spark):
    topic = _topic(spark, [(1, 5, '{"id": "a", "comment": "late"}'),
                           (0, 2, '{"id": "a", "comment": "early"}')])
    posts = P.dedupe_posts(P.messages_to_posts(topic, P.TWITTER)).collect()
    assert [(p.post_id, p.body) for p in posts] == [("a", "early")]


def test_text_joins_title_and_body(spark):
    topic = _topic(spark, [(0, 0, '{"id": "a", "title": "T", "selftext": "B"}'),
                           (0, 1, '{"id": "b", "title": "T"}'),
                           (0, 2, '{"id": "c", "selftext": ""}'),
                           (0, 3, '{"id": "d"}')])
    texts = {p.post_id: p.text for p in P.messages_to_posts(topic, P.REDDIT).collect()}
    assert texts == {"a": "T\nB", "b": "T", "c": "", "d": None}


def test_sentiment_classes_sum_to_posts(spark):
    root = tables("sf0.01")
    classes = plans.sentiment_classes(spark, root)
    counts = plans.canonical_posts(spark, root).groupBy("source").count()
    joined = classes.join(counts, "source").select(
        (F.col("n_positive") + F.col("n_negative") + F.col("n_neutral") + F.col("n_null")
         - F.col("count")).alias("d")).collect()
    assert joined and all(r.d == 0 for r in joined)


def test_trend_rollup_equals_daily_means(spark):
    root = tables("sf0.01")
    rolled = {(r.source, r.day): (r.n_posts, r.mean_sentiment)
              for r in plans.trend_rollup(spark, root).collect()}
    scored = plans.scored_posts(spark, root).where(
        F.col("text").isNotNull() & F.col("event_time").isNotNull())
    direct = scored.groupBy("source", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("sentiment").alias("m")).collect()
    assert len(direct) == len(rolled)
    for r in direct:
        n, m = rolled[(r.source, r.day)]
        assert n == r.n and abs(m - r.m) < 1e-12


def test_approx_unique_posts_within_five_percent(spark):
    root = tables("sf0.01")
    posts = plans.valid_posts(spark, root)
    exact = {(r.source, r.w): r.n for r in posts.groupBy(
        "source", F.date_trunc("hour", "timestamp").alias("w")).agg(
        F.countDistinct("post_id").alias("n")).collect()}
    approx = plans.approx_unique_posts(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r.approx_posts - exact[(r.source, r.window_start)]) <= 0.05 * exact[
            (r.source, r.window_start)]


def test_reject_summary_counts_every_reject(spark):
    from collections import Counter
    root = tables("odd")
    want = Counter((r["source"], r["reason"]) for r in ref.rejects(_messages(spark, root)))
    got = {(r.source, r.reason): r.n_messages for r in plans.reject_summary(spark, root).collect()}
    assert got == dict(want)
