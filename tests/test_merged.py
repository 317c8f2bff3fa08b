"""Archives that are merged while batches arrive and readers read."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from conftest import tables
from moodstream.plans import archive as plans
from moodstream.plans import streams
from moodstream.sources import merged
from moodstream.sources.archive import TIME_PARTS, write_partitioned_batch

COLUMNS = "object_key string, body string"


def _add(spark, root, batch_id, keys, hour=1):
    """Write a batch of made-up objects; equal bodies are meant."""
    rows = [(key, "same body", 2024, 3, 1, hour) for key in keys]
    write_partitioned_batch(spark.createDataFrame(rows, f"{COLUMNS}, year int, month int, day int, hour int"),
                            root, batch_id, TIME_PARTS, "parquet")


def _keys(spark, root):
    return Counter(row.object_key for row in merged.read_merged(spark, root, COLUMNS).collect())


def test_readers_see_every_object_once_at_any_time(spark, work):
    assert _keys(spark, work) == {}
    merged.merge_batches(spark, work, COLUMNS)
    _add(spark, work, 0, "ab")
    _add(spark, work, 1, "cd")
    before = merged.read_merged(spark, work, COLUMNS)
    assert _keys(spark, work) == Counter("abcd")
    merged.merge_batches(spark, work, COLUMNS)
    during = merged.read_merged(spark, work, COLUMNS)
    assert during.select("file").distinct().count() == 1
    _add(spark, work, 2, "e")           # the same hour again
    _add(spark, work, 3, "f", hour=2)
    _add(spark, work, 4, "", hour=2)    # a batch without objects
    assert _keys(spark, work) == Counter("abcdef")
    merged.merge_batches(spark, work, COLUMNS)
    merged.merge_batches(spark, work, COLUMNS)
    assert _keys(spark, work) == Counter("abcdef")
    assert merged.read_merged(spark, work, COLUMNS).select("file").distinct().count() == 2
    # Readers that began before a merge still find their files.
    assert before.count() == during.count() == 4


def test_a_merge_that_fails_can_be_run_again(spark, work, monkeypatch):
    _add(spark, work, 0, "ab")

    def fail(*_):
        raise OSError("stopped")  # made up: the merge ends before its manifest
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merged._Folder, "write_once", fail)
        merged.merge_batches(spark, work, COLUMNS)
    assert _keys(spark, work) == Counter("ab")
    merged.merge_batches(spark, work, COLUMNS)
    assert _keys(spark, work) == Counter("ab")
    with pytest.raises(Exception, match="(?i)exist"):
        merged._Folder(spark, work).write_once("_manifests/00000001.json", "{}")
    assert _keys(spark, work) == Counter("ab")


def test_a_large_hour_takes_several_files(spark, work, monkeypatch):
    monkeypatch.setattr(merged, "FILE_BYTES", 100)
    rows = [(str(i), f"body {i}", 2024, 3, 1, 1) for i in range(200)]
    write_partitioned_batch(spark.createDataFrame(rows, f"{COLUMNS}, year int, month int, day int, hour int"),
                            work, 0, TIME_PARTS, "parquet")
    merged.merge_batches(spark, work, COLUMNS)
    assert sum(_keys(spark, work).values()) == 200
    assert merged.read_merged(spark, work, COLUMNS).select("file").distinct().count() > 1


def test_merged_archive_holds_every_object(spark, work):
    root = tables("odd")
    found = plans.archive_compact(spark, root, work).collect()
    objects = {r.object_key: r.body for r in plans.objects(spark, root).collect()
               if r.object_key.startswith("output/json_data/")}
    assert {r.object_key: r.body for r in found} == objects and len(found) == len(objects)
    arrival = {r.object_key: r.arrival_time for r in plans.archive_scan(spark, root).collect()}
    files = defaultdict(set)
    for row in found:
        files[row.file].add((row.year, row.month, row.day, row.hour))
        at = arrival.get(row.object_key)
        assert at is None or (at.year, at.month, at.day, at.hour) == (row.year, row.month, row.day, row.hour)
    assert all(len(hours) == 1 for hours in files.values())
    assert len(files) == len(set.union(*files.values()))


def test_the_archiver_goes_on_after_a_merge(spark, work):
    root = tables("odd")
    bodies = sorted(r.body for r in streams.archive_stream_write(spark, root, work).collect())
    merged.merge_batches(spark, f"{work}/archive", "body string")
    assert sorted(r.body for r in streams.archive_stream_write(spark, root, work).collect()) == bodies
