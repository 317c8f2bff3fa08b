"""Streaming jobs: stream equals batch, restarts, replays and late rows."""

from __future__ import annotations

import datetime as dt
import json
import pathlib
import os

from pyspark.sql import functions as F

from compare import rows_of
from conftest import tables
from moodstream.operators.scoring import Lexicon
from moodstream.plans import points as point_plans
from moodstream.plans import posts as post_plans
from moodstream.plans import streams as stream_plans
from moodstream.sources.topics import TOPIC_SCHEMA, Topic, as_messages, read_topic, write_topic
from moodstream.streaming import jobs as S
from moodstream.streaming.sinks import append_points, latest_per_post, upsert_store


def _split_topic(spark, source_path, folder, parts=2):
    """Copy a topic into ``folder`` as ``parts`` files, returned in order."""
    df = spark.read.parquet(source_path).orderBy("timestamp", "partition", "offset")
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(chunk, TOPIC_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _scored_rows(df):
    return rows_of([r.asDict() for r in df.collect()], S.SCORED_COLUMNS, 12)


def test_stream_enrich_equals_batch(spark):
    root = tables("sf0.01")
    streamed = stream_plans.stream_enrich(spark, root)
    batch = post_plans.scored_messages(spark, root)
    assert _scored_rows(streamed) == _scored_rows(batch)


def test_enrichment_survives_restarts_and_small_batches(spark, work):
    root = tables("odd")
    staged = os.path.join(work, "staged")
    files = []
    for s in ("reddit", "twitter"):
        files.append(_split_topic(spark, f"{root}/{s}_topic.parquet", f"{staged}/{s}", 3))
    topics = {"reddit": Topic("reddit", path=f"{work}/topics/reddit"),
              "twitter": Topic("twitter", path=f"{work}/topics/twitter")}
    lex = Lexicon.from_table(spark.read.parquet(f"{root}/lexicon.parquet"))
    out = S.EnrichOutputs(f"{work}/scored", f"{work}/rejects",
                          Topic("processed-data", path=f"{work}/processed"))
    for i in range(3):
        for s, parts in zip(("reddit", "twitter"), files):
            spark.read.parquet(parts[i]).write.mode("append").parquet(topics[s].path)
        S.run_to_end(S.enrich_stream(spark, topics, lex, out, f"{work}/ckpt", max_per_trigger=1))
    scored = spark.read.parquet(f"{work}/scored").select(*S.SCORED_COLUMNS)
    assert _scored_rows(scored) == _scored_rows(post_plans.scored_messages(spark, root))
    rejects = spark.read.parquet(f"{work}/rejects").count()
    assert rejects == post_plans.payload_rejects(spark, root).count()
    published = read_topic(spark, out.processed).count()
    assert published == scored.count()


def test_topic_reader_resumes_without_gaps_or_repeats(spark, work):
    root = tables("odd")
    parts = _split_topic(spark, f"{root}/twitter_topic.parquet", f"{work}/staged", 3)
    topic_dir = f"{work}/topic"
    for part in parts:
        spark.read.parquet(part).write.mode("append").parquet(topic_dir)
        stream_plans.topic_resume(spark, root, work=f"{work}/reader", runs=1, topic_path=topic_dir)
    out = spark.read.parquet(f"{work}/reader/out")
    n = spark.read.parquet(f"{root}/twitter_topic.parquet").count()
    assert out.count() == n == out.select("partition", "offset").distinct().count()


def test_late_row_is_dropped_and_window_emitted_once(spark, work):
    lex = Lexicon.from_table(spark.read.parquet(f"{tables('sf0.01')}/lexicon.parquet"))
    topic_dir = f"{work}/twitter"
    topic = {"twitter": Topic("twitter", path=topic_dir)}
    day = dt.datetime(2024, 3, 1)
    times = [day + dt.timedelta(minutes=5), day + dt.timedelta(hours=2),
             day + dt.timedelta(hours=2, minutes=30), day + dt.timedelta(minutes=10)]
    for i, t in enumerate(times):
        # One made-up tweet per micro-batch, sent at time t.
        payload = f'{{"id": "p{i}", "comment": "hello", "time": {t.replace(tzinfo=dt.timezone.utc).timestamp()}}}'
        row = [(None, payload.encode(), "twitter", 0, i, t)]
        spark.createDataFrame(row, TOPIC_SCHEMA).write.mode("append").parquet(topic_dir)
        trend = S.late_row_trend_stream(spark, topic, lex)
        S.run_to_end(S.file_sink(trend, f"{work}/trend", f"{work}/ckpt"))
    rows = spark.read.parquet(f"{work}/trend").collect()
    first = [r for r in rows if r.window_start == day]
    assert len(first) == 1 and first[0].n_posts == 1


def test_post_dedup_stream_keeps_one_row_per_post(spark):
    root = tables("odd")
    out = stream_plans.post_dedup_stream(spark, root)
    assert out.count() == out.select("source", "post_id").distinct().count()
    assert out.count() == post_plans.canonical_posts(spark, root).count()


def test_stream_trend_equals_batch_trend(spark):
    root = tables("sf0.01")
    cols = ["source", "window_start", "window_end", "n_posts", "mean_sentiment"]
    a = rows_of([r.asDict() for r in stream_plans.stream_trend(spark, root).collect()], cols, 12)
    b = rows_of([r.asDict() for r in post_plans.sentiment_trend(spark, root).collect()], cols, 12)
    assert a == b


def test_live_trend_moves_a_post_whose_earlier_delivery_comes_late(spark, work):
    # Made-up posts: "moved" and "silent" arrive again with an earlier broker time.
    def message(offset, minute, post_id, hour, title):
        body = {"id": post_id, "created_utc": 1709283600 + 3600 * hour, **({"title": title} if title else {})}
        return (None, json.dumps(body).encode(), "reddit", 0, offset, dt.datetime(2024, 3, 1, 9, minute))
    batches = [[message(5, 50, "moved", 5, "good"), message(6, 51, "silent", 5, "bad"), message(7, 52, "kept", 5, "bad")],
               [message(1, 10, "moved", 1, "bad"), message(2, 11, "silent", 5, None)],
               [message(8, 55, "kept", 2, "good")]]
    root = f"{work}/tables"
    for source in ("reddit", "twitter"):
        spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{root}/{source}_topic.parquet")
    spark.createDataFrame([("good", 1.0, 1.0, False), ("bad", -1.0, 1.0, False)],
                          "term string, polarity double, intensity double, negation boolean") \
        .write.parquet(f"{root}/lexicon.parquet")
    for batch in batches:
        spark.createDataFrame(batch, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/reddit_topic.parquet")
        live = stream_plans.stream_trend(spark, root, work=f"{work}/trend")
        assert sorted(live.collect()) == sorted(post_plans.sentiment_trend(spark, root).collect())
    assert sorted((r.n_posts, r.mean_sentiment) for r in live.collect()) == [(1, -1.0), (1, -1.0)]
    terms = post_plans.term_sentiment(spark, root).collect()
    assert [(r.term, r.n_posts) for r in terms] == [("bad", 2)]
    # The last batch repeats a post later than before, which changes no hour.
    changes = spark.read.parquet(f"{work}/trend/trend").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in changes} == {0: 1, 1: 2}


def test_incremental_points_per_consumer(spark, work):
    root = tables("sf0.01")
    first = point_plans.incremental_points(spark, root, consumer="a", work=work)
    n = first.count()
    again = point_plans.incremental_points(spark, root, consumer="a", work=work)
    assert again.count() == n  # nothing new was delivered on the second run
    other = point_plans.incremental_points(spark, root, consumer="b", work=work)
    assert other.count() == n
    expected = point_plans.unseen_points(spark, root)
    valid = point_plans.valid_points(spark, root).select("redis_key")
    assert n == expected.join(valid, "redis_key").count()


def test_mean_points_append_is_idempotent(spark, work):
    points = spark.createDataFrame(
        [("reddit", 1, "reddit_mean", 0.5, 2, dt.datetime(2024, 3, 1), "u", "k")],
        "source string, batch_id long, series string, value double, n_posts long, "
        "ts timestamp, uuid string, point_key string")
    append_points(points, f"{work}/points")
    append_points(points.withColumn("uuid", F.lit("other")), f"{work}/points")
    stored = spark.read.parquet(f"{work}/points").collect()
    assert len(stored) == 1 and stored[0].uuid == "u"


def test_post_store_replay_changes_nothing(spark, work):
    schema = "source string, post_id string, batch_id long, partition int, offset long, text string"
    b0 = spark.createDataFrame([("twitter", "a", 0, 0, 1, "first")], schema)
    b1 = spark.createDataFrame([("twitter", "a", 1, 0, 2, "second")], schema)
    upsert_store(b0, f"{work}/store", 0)
    upsert_store(b1, f"{work}/store", 1)
    upsert_store(b1, f"{work}/store", 1)
    rows = latest_per_post(spark.read.parquet(f"{work}/store")).collect()
    assert [(r.post_id, r.batch_id, r.text) for r in rows] == [("a", 1, "second")]


def test_archiver_restart_stores_each_record_once(spark, work):
    root = tables("odd")
    first = stream_plans.archive_stream_write(spark, root, work=work).count()
    second = stream_plans.archive_stream_write(spark, root, work=work).count()
    objects = post_plans.scored_records(spark, root).count()
    assert first == second == objects


def test_archiver_keeps_payloads_and_sets_rejects_aside(spark, work):
    # Made-up messages: two records, one of them with odd spacing, and a broken one.
    payloads = ['{"id": "a"}', '{ "id":"b" }', "{broken"]
    messages = spark.createDataFrame([(p,) for p in payloads], "value string")
    write_topic(as_messages(messages), Topic("processed", f"{work}/topic"))
    S.run_to_end(S.archiver(spark, Topic("processed", f"{work}/topic"), f"{work}/archive",
                            f"{work}/rejects", f"{work}/ckpt"))
    archived = stream_plans.read_archive(spark, f"{work}/archive").collect()
    assert sorted(r.body for r in archived) == sorted(payloads[:2])
    assert [r.payload for r in spark.read.parquet(f"{work}/rejects").collect()] == payloads[2:]
    assert stream_plans.read_archive(spark, f"{work}/nothing").count() == 0


def test_fanout_fills_every_sink_consistently(spark, work):
    from moodstream.plans.sinks import read_event_hour_archive
    root = tables("odd")
    paths = stream_plans.run_enrichment(spark, root, work=work, fanout=True)
    scored = spark.read.parquet(paths["scored"]).select(*S.SCORED_COLUMNS)
    n = scored.count()
    archived = read_event_hour_archive(spark, paths["archive"]).select(*S.SCORED_COLUMNS)
    assert _scored_rows(archived) == _scored_rows(scored)
    store = latest_per_post(spark.read.parquet(paths["store"]))
    assert store.count() == scored.select("source", "post_id").distinct().count()
    points = spark.read.parquet(paths["points"])
    per_batch = points.groupBy("source", "batch_id").count().collect()
    assert per_batch and all(r["count"] == 1 for r in per_batch)
    assert sum(r.n_posts for r in points.collect()) == scored.where(
        F.col("sentiment").isNotNull()).count()
    assert read_topic(spark, Topic("processed-data", path=paths["processed"])).count() == n


def test_compacted_store_reads_the_same(spark, work):
    from moodstream.streaming.sinks import compact_store
    schema = "source string, post_id string, batch_id long, partition int, offset long, text string"
    for i in range(4):
        rows = [("twitter", f"p{j}", i, 0, j, f"v{i}") for j in range(i + 1)]
        upsert_store(spark.createDataFrame(rows, schema), f"{work}/store", i)
    compact_store(spark, f"{work}/store", f"{work}/compact")
    newer = spark.createDataFrame([("twitter", "p0", 9, 0, 0, "new")], schema)
    upsert_store(newer, f"{work}/store", 9)
    upsert_store(newer, f"{work}/compact", 9)
    a = sorted(map(tuple, latest_per_post(spark.read.parquet(f"{work}/store")).collect()))
    b = sorted(map(tuple, latest_per_post(spark.read.parquet(f"{work}/compact")).collect()))
    assert a == b and ("twitter", "p0", 9, 0, 0, "new") in a


def test_live_trend_follows_a_post_that_moves_twice_without_python_workers(spark, work):
    # Made-up posts: each micro-batch brings an earlier delivery of "moved".
    root = f"{work}/moved"
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{root}/twitter_topic.parquet")
    spark.createDataFrame([("good", 1.0, 1.0, False)], "term string, polarity double, intensity double, negation boolean") \
        .write.parquet(f"{root}/lexicon.parquet")
    for offset, hour in ((3, 5), (2, 1), (1, 7)):
        body = json.dumps({"id": "moved", "created_utc": 1709283600 + 3600 * hour, "title": "good"}).encode()
        message = (None, body, "reddit", 0, offset, dt.datetime(2024, 3, 1, 9, offset))
        spark.createDataFrame([message], TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/reddit_topic.parquet")
        live = stream_plans.stream_trend(spark, root, work=f"{work}/moved_trend")
        assert [(r.window_start.hour, r.n_posts) for r in live.collect()] == [((9 + hour) % 24, 1)]
    state = json.loads(next(pathlib.Path(f"{work}/moved_trend/_checkpoint/state/0").glob("_metadata/metadata")).read_text().splitlines()[-1])
    assert state["operatorInfo"]["operatorName"] == "stateStoreSave"


def test_enrichment_stores_one_copy_of_a_batch(spark, work):
    # Made-up messages: a post that comes twice, one without text, and rejects with and without text.
    post, silent, nameless = '{"id": "a", "title": "good"}', '{"id": "b"}', '{"title": "good"}'
    values = [post, post, silent, nameless, "{broken", None]
    rows = [(None, v and v.encode(), "reddit", 0, i, dt.datetime(2024, 3, 1)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{work}/topic")
    stored = []

    def look(scored, batch_id, run):
        copies = spark.sparkContext._jsc.getPersistentRDDs().size()
        stored.append((copies, sorted((r.offset, r.text, r.sentiment) for r in scored.collect())))
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    out = S.EnrichOutputs(f"{work}/scored", f"{work}/rejects")
    lexicon = Lexicon({"good": (0, 0.5, 1.0)}, {"good": 0}, 1)
    S.run_to_end(S.enrich_stream(spark, {"reddit": Topic("reddit", f"{work}/topic")}, lexicon, out,
                                 f"{work}/ckpt", extra_sinks=[look]))
    assert stored == [(before + 1, [(0, "good", 0.5), (1, "good", 0.5), (2, None, None)])]
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert sorted((r.offset, r.payload, r.reason) for r in rejects) == [
        (3, nameless, "no_id"), (4, "{broken", "not_json"), (5, None, "null")]
