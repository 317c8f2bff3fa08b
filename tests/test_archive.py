"""Archive scans, the CSV snapshot, training rows and event-hour archives."""

from __future__ import annotations

import datetime as dt
import json

from conftest import tables
from moodstream.operators import archive as A
from moodstream.plans import archive as plans
from moodstream.plans import posts as post_plans
from moodstream.plans import sinks
from moodstream.sources.archive import read_csv, write_csv

OBJECTS = "object_key string, body string, size long, last_modified timestamp"
KEY = "output/json_data/year=2024/month=03/day=01/hour=10/min=05/sec=07/ms={:06d}.json"


def _objects(spark, rows):
    """Made-up archive objects: (object_key, body)."""
    now = dt.datetime(2024, 3, 2)
    return spark.createDataFrame([(k, b, len(b), now) for k, b in rows], OBJECTS)


def test_csv_round_trip_keeps_every_value(spark, work):
    # Made-up awkward values for the round trip.
    values = ['a,b', 'say "hi"', 'back\\slash', 'line1\nline2', '  edge  ', '', None, '\\N',
              'tab\there', 'naïve 👍', '"', '""', 'null', '\r\nx', ' ', ',']
    df = spark.createDataFrame(list(enumerate(values)), "id long, s string")
    write_csv(df, f"{work}/csv")
    back = {r.id: r.s for r in read_csv(spark, f"{work}/csv", "id long, s string").collect()}
    assert back == dict(enumerate(values))


def test_csv_scan_equals_corpus(spark, work):
    root = tables("odd")
    from moodstream.plans import intake
    got = sorted(intake.csv_scan(spark, root, path=f"{work}/t").collect())
    want = sorted(spark.read.parquet(f"{root}/tweet_corpus.parquet").collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_scan_types_fields_and_arrival_time(spark):
    objs = _objects(spark, [
        (KEY.format(179575), '{"id": "a", "comment": "x", "time": "1.7E9", "sentiment": 0.5}'),
        (KEY.format(1), '{"id": "b", "title": "t", "created_utc": 1700000000, "extra": 1}'),
        (KEY.format(2), '{oops'),
        ("exports/snapshot.csv", "id,text"),
        ("output/json_data/no_time.json", "{}"),
    ])
    rows = {r.object_key: r for r in A.scan_records(objs).collect()}
    assert len(rows) == 3
    a = rows[KEY.format(179575)]
    assert a.arrival_time == dt.datetime(2024, 3, 1, 10, 5, 7, 179575)
    assert (a.id, a.comment, a.time, a.sentiment) == ("a", "x", 1.7e9, 0.5)
    assert rows["output/json_data/no_time.json"].arrival_time is None
    assert A.scan_rejects(objs).count() == 1


def test_prefix_matching_nothing_gives_no_rows(spark):
    root = tables("odd")
    empty = plans.archive_scan(spark, root, prefix="nothing/")
    assert empty.count() == 0 and len(empty.columns) == 12


def test_snapshot_of_empty_archive_is_header_only(spark, work):
    out = plans.export_snapshot(spark, _objects(spark, []), f"{work}/snap")
    assert out.count() == 0 and out.columns == A.SNAPSHOT_COLUMNS
    import glob
    texts = [open(p).read() for p in glob.glob(f"{work}/snap/*.csv")]
    assert any(t.startswith("title,id,url,created_utc") for t in texts)


def test_snapshot_keeps_time_text_and_rows(spark, work):
    objs = _objects(spark, [
        (KEY.format(1), '{"id": "a", "username": "u", "comment": "", "time": 1709251624.343561}'),
        (KEY.format(2), '{"id": "a", "username": "u", "comment": "", "time": "1.7093E9"}'),
        (KEY.format(3), '{"title": "T", "selftext": null, "id": "r"}'),
    ])
    rows = sorted(plans.export_snapshot(spark, objs, f"{work}/snap").collect(),
                  key=lambda r: (r.id, r.time or ""))
    assert [r.time for r in rows] == ["1.7093E9", "1709251624.343561", None]
    assert rows[0].comment == "" and rows[2].selftext is None
    training = sorted(A.training_rows(plans.export_snapshot(spark, objs, f"{work}/s2"))
                      .collect())
    assert [tuple(r) for r in training] == [("a", "twitter", ""), ("a", "twitter", ""),
                                            ("r", "reddit", "T")]


def test_latest_records_counts_copies(spark):
    objs = _objects(spark, [
        (KEY.format(1), '{"id": "a", "comment": "x", "sentiment": 0.1}'),
        (KEY.format(3), '{"id": "a", "comment": "x", "sentiment": 0.3}'),
        (KEY.format(2), '{"id": "a", "comment": "x", "sentiment": 0.2}'),
        (KEY.format(4), '{"id": "", "comment": "x", "sentiment": 0.2}'),
    ])
    rows = A.latest_records(A.scan_records(objs)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.source, r.post_id, r.sentiment, r.n_copies) == ("twitter", "a", 0.3, 3)
    assert r.first_arrival < r.last_arrival


def test_event_hour_archive_round_trip_and_rewrite(spark, work):
    root = tables("odd")
    scored = post_plans.scored_messages(spark, root)
    sinks.write_event_hour_archive(scored, f"{work}/arch", 0)
    sinks.write_event_hour_archive(scored, f"{work}/arch", 0)
    back = sinks.read_event_hour_archive(spark, f"{work}/arch")
    cols = scored.columns
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(
        tuple(r) for r in scored.collect())
    nulls = back.where("event_time IS NULL").collect()
    assert all(r.year is None and r.hour is None for r in nulls)


def test_topic_batch_write_round_trip(spark, work):
    from moodstream.sources.topics import Topic
    root = tables("odd")
    got = sinks.topic_batch_write(spark, root, topic=Topic("t", path=f"{work}/topic"))
    want = post_plans.scored_messages(spark, root).drop("partition", "offset")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)


def test_payload_encode_round_trip(spark):
    from pyspark.sql import functions as F
    from moodstream.operators.encode import from_payload
    root = tables("odd")
    encoded = post_plans.payload_encode(spark, root)
    parsed = encoded.select("source", "partition", "offset",
                            from_payload(F.col("payload")).alias("r"))
    back = parsed.select("source", "partition", "offset", "r.post_id", "r.author", "r.title",
                         "r.body", "r.url", "r.text", "r.event_time", "r.ingest_time",
                         "r.sentiment")
    want = post_plans.scored_messages(spark, root)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)


def test_objects_read_from_a_folder(spark, work):
    from moodstream.sources.archive import read_objects
    import os
    # Made-up archived records written as one JSON file each.
    files = {KEY.format(7): '{"id": "a", "comment": "hi", "sentiment": 0.25}',
             KEY.format(8): "{oops"}
    for key, body in files.items():
        path = os.path.join(work, "bucket", key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    objs = read_objects(spark, f"{work}/bucket")
    assert sorted((r.object_key, r.body) for r in objs.collect()) == sorted(files.items())
    records = A.scan_records(objs).collect()
    assert [(r.id, r.arrival_time) for r in records] == [
        ("a", dt.datetime(2024, 3, 1, 10, 5, 7, 7))]
    assert read_objects(spark, f"{work}/missing").count() == 0


def test_rescoring_changes_nothing_but_the_score(spark, work):
    root = tables("odd")
    rows = {r.object_key: r for r in plans.archive_rescore(spark, root, f"{work}/new").collect()}
    old = {r.object_key: json.loads(r.body) for r in plans.objects(spark, root)
           .join(plans.archive_scan(spark, root).select("object_key"), "object_key").collect()}
    new = {r.object_key: json.loads(r.body) for r in spark.read.parquet(f"{work}/new").collect()}
    assert rows.keys() == old.keys() == new.keys() and len(rows) > 500
    scores: dict = {}
    for key, record in old.items():
        row = rows[key]
        text = record.get("comment") if row.source == "twitter" else "\n".join(
            record[part] for part in ("title", "selftext") if record.get(part) is not None) \
            if any(record.get(part) is not None for part in ("title", "selftext")) else None
        assert (row.sentiment is None) == (text is None)
        assert row.old_sentiment == record.get("sentiment")
        expected = {name: value for name, value in record.items() if name != "sentiment"}
        assert new[key] == expected | ({} if text is None else {"sentiment": row.sentiment})
        assert scores.setdefault(text, row.sentiment) == row.sentiment
