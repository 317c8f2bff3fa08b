"""From live topics to the dashboard and to dated exports; the archive's gaps."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import tables
from moodstream.operators import archive as A
from moodstream.operators import points as Pt
from moodstream.plans import archive, points, posts, sinks, streams
from moodstream.sources.topics import TOPIC_SCHEMA


def test_dashboard_reads_every_point_the_stream_stored(spark, work):
    root = tables("odd")
    shown = streams.live_dashboard(spark, root, work, queue=3).collect()
    assert {(r.source, r.ts, round(r.value, 9)) for r in shown} == {
        (r.source, r.ts, round(r.value, 9)) for r in sinks.mean_series_append(spark, root).collect()}
    assert sum(r.in_queue for r in shown) == 6
    again = streams.live_dashboard(spark, root, work, queue=3).collect()
    assert sorted(again) == sorted(shown)


def test_topic_reaches_a_dated_export_once(spark, work):
    root = tables("odd")
    rows = archive.live_snapshot(spark, root, work)
    n = rows.count()
    assert n == streams.archive_stream_write(spark, root).count()
    assert rows.first().destination.endswith("year=2024/month=04/day=01/hour=00/minute=00/second=00/ms=000.csv")
    later = dt.datetime(2024, 4, 2, 1, 2, 3, 4000, tzinfo=dt.timezone.utc)
    assert archive.live_snapshot(spark, root, work, later).count() == n == rows.count()
    assert A.snapshot_path(later).endswith("day=02/hour=01/minute=02/second=03/ms=004.csv")


def test_archived_members_keep_their_text(spark):
    bodies = ['{"id": 12, "time": 1709251200.0, "title": null, "comment": "say \\"time\\": 5"}',
              '{"id": {"a": 1}, "url": true, "time": "1.7E9"}']
    objects = spark.createDataFrame([(f"{A.ARCHIVE_PREFIX}{i}.json", b) for i, b in enumerate(bodies)],
                                    "object_key string, body string")
    one, two = sorted(A.snapshot_rows(objects).collect(), key=lambda r: r.time, reverse=True)
    assert (one.id, one.time, one.title, one.comment) == ("12", "1709251200.0", None, 'say "time": 5')
    assert (json.loads(two.id), two.url, two.time) == ({"a": 1}, "true", "1.7E9")


def test_missing_archive_gives_an_empty_export(spark, work):
    assert archive.snapshot_export(spark, f"{work}/nothing").count() == 0


def test_reconcile_counts_both_sides(spark, work):
    at = dt.datetime(2024, 3, 1)
    messages = ['{"id":"a","sentiment":0.5}', '{"sentiment":0.5,"id":"a"}', '{"sentiment":1}', "{oops"]
    spark.createDataFrame([(None, m.encode(), "t", 0, i, at) for i, m in enumerate(messages)],
                          TOPIC_SCHEMA).write.parquet(f"{work}/scored_topic.parquet")
    bodies = ['{"id": "a", "sentiment": 0.5}', '{"sentiment": 1.0}', '{"id": "b"}']
    spark.createDataFrame([(f"{A.ARCHIVE_PREFIX}{i}", b) for i, b in enumerate(bodies)],
                          "object_key string, body string").write.parquet(f"{work}/archive_objects.parquet")
    found = {(r.post_id, r.sentiment): (r.n_published, r.n_archived, r.n_missing)
             for r in archive.archive_reconcile(spark, work).collect()}
    assert found == {("a", 0.5): (2, 1, 1), ("b", None): (0, 1, -1)}


def test_rejects_are_kept_in_a_table(spark, work):
    rows = posts.payload_rejects(spark, tables("odd"), f"{work}/rejects").count()
    assert rows == spark.read.parquet(f"{work}/rejects").count() > 0


def test_recent_points_at_any_length(spark):
    valid = Pt.valid_points(points.store(spark, tables("odd"))).cache()
    order = sorted(((r.source, r.ts, r.redis_key) for r in valid.collect()), reverse=True)
    for n in (1, 7, 10_000):
        want = {(key, rank) for source in ("reddit", "twitter") for rank, (_, _, key)
                in enumerate([o for o in order if o[0] == source][:n], 1)}
        assert {(r.redis_key, r["rank"]) for r in Pt.recent_points(valid, n).collect()} == want


def test_terms_count_each_post_once(spark):
    found = posts.term_sentiment(spark, tables("odd"))
    scores = posts.scored_posts(spark, tables("odd")).where("text IS NOT NULL AND event_time IS NOT NULL")
    days = scores.groupBy("source", F.to_date("event_time").alias("day")).agg(F.count("*").alias("n"))
    assert found.join(days, ["source", "day"]).where("n_posts > n").count() == 0
    assert found.groupBy("source", "day", "term").count().where("count > 1").count() == 0
