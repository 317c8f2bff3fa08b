"""Values that must neither stop a job nor pass for something else."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodstream.functions.json import double_field, parse_object, string_field
from moodstream.functions.times import epoch_seconds_to_ts
from moodstream.operators.points import parse_value
from moodstream.plans.posts import lexicon
from moodstream.plans.sinks import post_upsert, read_post_store
from moodstream.plans.streams import _topics, run_enrichment
from moodstream.sources.archive import read_objects
from moodstream.sources.topics import Topic, read_topic
from moodstream.streaming import jobs
from conftest import tables


def test_only_one_whole_object_is_json(spark):
    # Made-up bodies: the first four hold one object, the others do not.
    good = ['{"id":"a"}', ' {"id":"a"}\n', '{"id":"x","id":"a"}', '{"id":"a","n":{"b":[1,2]}}']
    bad = ['{"id":"a"}{"id":"b"}', '{"id":"a"} junk }', '{"id":"a"},0] }', '[{"id":"a"}]', '{"id":"a"', "", "1", '{"id":"a"},{}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "body string") \
        .select("body", parse_object(F.col("body")).alias("doc")).select("body", string_field("doc", "id").alias("id"))
    assert {r.body: r.id for r in rows.collect()} == {**dict.fromkeys(good, "a"), **dict.fromkeys(bad)}


def test_times_out_of_range_are_null(spark):
    values = [0.0, 9.5e12, 1e300, float("nan"), float("inf"), None]
    rows = spark.createDataFrame([(v,) for v in values], "s double") \
        .select(epoch_seconds_to_ts(F.col("s")).isNull().alias("gone")).collect()
    assert [r.gone for r in rows] == [False, True, True, True, True, True]


def test_point_values_need_digits_and_no_line_break(spark):
    texts = {" 0.5 ": 0.5, "-1e-1": -0.1, "0.5\n": None, ".5": None, "x": None, "NaN": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_value(F.col("t")).alias("v"))
    assert {r.t: r.v for r in rows.collect()} == texts


def test_numeric_text_ends_where_the_number_ends(spark):
    rows = spark.createDataFrame([('{"n":"1.5"}',), ('{"n":"1.5\\n"}',)], "body string") \
        .select(parse_object(F.col("body")).alias("doc")).select(double_field("doc", "n").alias("n"))
    assert [r.n for r in rows.collect()] == [1.5, None]


def test_an_object_that_is_not_utf8_does_not_stop_the_archive(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b'{"id":"\xff"}')
    (tmp_path / "b.json").write_bytes(b'{"id":"b"}')
    assert read_objects(spark, str(tmp_path)).count() == 2


def test_a_second_upsert_keeps_the_first_ones_posts(spark, work):
    first = post_upsert(spark, tables("sf0.01"), f"{work}/store").count()
    post_upsert(spark, tables("sf0.001"), f"{work}/store")
    assert read_post_store(spark, f"{work}/store").count() >= first


def test_two_jobs_can_share_their_sinks(spark, work):
    root = tables("sf0.001")
    out = jobs.EnrichOutputs(f"{work}/scored", f"{work}/rejects", Topic("processed-data", path=f"{work}/topic"))
    for _ in range(2):  # the second round is a restart and adds nothing
        for source in ("reddit", "twitter"):
            jobs.run_to_end(jobs.enrich_stream(spark, _topics(root, (source,)), lexicon(spark, root), out, f"{work}/{source}"))
    apart = run_enrichment(spark, root, work=f"{work}/apart")
    scored = spark.read.parquet(apart["scored"]).count()
    assert spark.read.parquet(out.scored).count() == scored
    messages = read_topic(spark, out.processed)
    assert messages.count() == scored == messages.select("partition", "offset").distinct().count()
