"""Streaming jobs run over the stored topics of a table folder.

Each function starts the job with its own checkpoint under the session's
checkpoint folder, runs it until the topics are consumed (availableNow)
and returns what it wrote, read back as a table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.encode import SCORED_ROW_SCHEMA, from_payload
from moodstream.operators.points import DEFAULT_PREFIX, DEFAULT_RECENT, history, valid_points
from moodstream.operators.posts import REDDIT, TWITTER
from moodstream.plans.inputs import any_lexicon, lexicon, scored_topic, topic_of
from moodstream.plans.posts import topic_payloads
from moodstream.session import scratch_path, use_utc
from moodstream.sources.tables import path_exists
from moodstream.sources.archive import TIME_PARTS
from moodstream.sources.merged import read_merged
from moodstream.sources.topics import Topic, read_topic, stream_to_topic
from moodstream.operators.learn import apply_model
from moodstream.plans.learn import train
from moodstream.streaming import jobs as S
from moodstream.streaming.sinks import latest_per_post

SCORED_COLUMNS = S.SCORED_COLUMNS


def _topics(root: str, sources=(REDDIT, TWITTER)) -> dict[str, Topic]:
    return {s: topic_of(root, s) for s in sources}


def run_enrichment(spark: SparkSession, root: str, sources=(REDDIT, TWITTER),
                   work: str | None = None, fanout: bool = False,
                   max_per_trigger: int | None = None,
                   scorer: S.Scorer | None = None) -> dict[str, str]:
    """Run the enrichment stream to the end; return the output locations.

    Posts are scored by ``scorer``, by default with the folder's lexicon.
    """
    use_utc(spark)
    work = work or scratch_path(spark, "enrich")
    paths = {
        "scored": f"{work}/scored", "rejects": f"{work}/rejects",
        "processed": f"{work}/processed_topic", "archive": f"{work}/archive",
        "store": f"{work}/post_store", "points": f"{work}/mean_points",
        "checkpoint": f"{work}/_checkpoint",
    }
    out = S.EnrichOutputs(paths["scored"], paths["rejects"],
                          Topic("processed-data", path=paths["processed"]))
    sinks = []
    if fanout:
        sinks = [S.archive_sink(paths["archive"]), S.post_store_sink(paths["store"]),
                 S.mean_series_sink(paths["points"])]
    writer = S.enrich_stream(spark, _topics(root, sources), scorer or any_lexicon(spark, root), out,
                             paths["checkpoint"], max_per_trigger, sinks)
    S.run_to_end(writer)
    return paths


def _read_scored(spark: SparkSession, path: str) -> DataFrame:
    """The scored rows a run wrote; none when no valid message arrived."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCORED_ROW_SCHEMA).select(*SCORED_COLUMNS)
    return spark.read.schema(SCORED_ROW_SCHEMA).parquet(path).select(*SCORED_COLUMNS)


def stream_enrich(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Both topics parsed, validated, scored and published in one stream."""
    paths = run_enrichment(spark, root, work=work)
    return _read_scored(spark, paths["scored"])


def reddit_enrich(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The Reddit enrichment stream on its own."""
    paths = run_enrichment(spark, root, work=work, sources=(REDDIT,))
    return _read_scored(spark, paths["scored"]).select(
        "partition", "offset", "post_id", "title", "url", "body", "text",
        "event_time", "ingest_time", "sentiment")


def twitter_enrich(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The Twitter enrichment stream on its own."""
    paths = run_enrichment(spark, root, work=work, sources=(TWITTER,))
    return _read_scored(spark, paths["scored"]).select(
        "partition", "offset", "post_id", "author", "body", "text",
        "event_time", "ingest_time", "sentiment")


def stream_fanout(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Enrichment delivering each batch to topic, archive, store and series."""
    paths = run_enrichment(spark, root, work=work, fanout=True)
    return _read_scored(spark, paths["scored"])


def model_fanout(spark: SparkSession, root: str, model_path: str | None = None,
                 work: str | None = None) -> DataFrame:
    """The fan-out with a saved classifier as its scorer; the post store read back.

    Without ``model_path`` a model is first trained on the tweet file and saved.
    """
    work = work or scratch_path(spark, "model_fanout")
    model = _saved_model(spark, root, model_path or f"{work}/model")
    paths = run_enrichment(spark, root, work=work, fanout=True, scorer=S.model_scorer(model))
    return latest_per_post(spark.read.parquet(paths["store"])).select(
        "source", "post_id", "text", "event_time",
        ((F.col("sentiment") + 1) / 2).alias("probability"), "sentiment")


def _saved_model(spark: SparkSession, root: str, path: str) -> PipelineModel:
    """The model saved at ``path``, trained first when there is none."""
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        train(spark, root).model.write().overwrite().save(path)
    return PipelineModel.load(path)


def live_dashboard(spark: SparkSession, root: str, work: str | None = None,
                   queue: int = DEFAULT_RECENT) -> DataFrame:
    """Live posts to the dashboard: a stream stores one mean point per source
    and minute, and the dashboard's history reads that store.

    ``in_queue`` marks the ``queue`` newest points of each source.
    """
    use_utc(spark)
    work = work or scratch_path(spark, "live_dashboard")
    S.run_to_end(S.minute_points(spark, _topics(root), lexicon(spark, root), f"{work}/store",
                                 f"{work}/_checkpoint"))
    points = history(valid_points(S.stored_minute_points(spark, f"{work}/store"), DEFAULT_PREFIX))
    sizes = points.groupBy("source").agg(F.max("pos").alias("n"))
    return points.join(sizes, "source").select(
        "source", "pos", "ts", "value", (F.col("pos") > F.col("n") - queue).alias("in_queue"))


def processed_messages(spark: SparkSession, path: str) -> DataFrame:
    """A file-backed processed topic, payloads parsed with the row schema."""
    msgs = read_topic(spark, Topic("processed-data", path=path))
    parsed = from_payload(F.col("value").cast("string"))
    return msgs.select(parsed.alias("r")).select("r.*")


def topic_stream_write(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Scored stream published continuously to a topic; distinct messages."""
    use_utc(spark)
    work = work or scratch_path(spark, "topic_stream_write")
    target = Topic("processed-data", path=f"{work}/topic")
    scored = (S.post_stream(spark, _topics(root))
              .withColumn("sentiment", lexicon(spark, root).polarity(F.col("text"))))
    scored = scored.select(*SCORED_COLUMNS)
    messages = scored.select(S.to_payload(scored).alias("value"))
    S.run_to_end(stream_to_topic(messages, target, f"{work}/_checkpoint"))
    return processed_messages(spark, target.path).distinct()


def topic_stream_scan(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every message of both topics with its payload as text."""
    use_utc(spark)
    work = work or scratch_path(spark, "topic_scan")
    stream = S.payload_stream(spark, _topics(root))
    S.run_to_end(S.file_sink(stream, f"{work}/out", f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/out")


def topic_resume(spark: SparkSession, root: str, work: str | None = None,
                 runs: int = 2, topic_path: str | None = None) -> DataFrame:
    """A checkpointed reader of the Twitter topic, stopped and restarted.

    Each run resumes from the reader's checkpoint, so the rows committed
    by all runs hold every message once.  ``topic_path`` reads another
    file-backed copy of the topic instead of the table folder's.
    """
    use_utc(spark)
    work = work or scratch_path(spark, "topic_resume")
    topics = ({TWITTER: Topic("twitter", path=topic_path)} if topic_path
              else _topics(root, (TWITTER,)))
    for _ in range(runs):
        stream = S.payload_stream(spark, topics)
        S.run_to_end(S.file_sink(stream.drop("source"), f"{work}/out",
                                 f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/out")


def post_dedup_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Posts with re-delivered messages removed by a stateful stream."""
    use_utc(spark)
    work = work or scratch_path(spark, "post_dedup")
    stream = S.dedup_post_stream(spark, _topics(root)).select(
        "source", "post_id", "text", "event_time")
    S.run_to_end(S.file_sink(stream, f"{work}/out", f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_trend(spark: SparkSession, root: str, work: str | None = None,
                 topics: dict[str, Topic] | None = None) -> DataFrame:
    """The hourly trend kept up to date by a stream, which stores changes only.

    ``topics`` reads other copies of the topics than the table folder's.
    """
    use_utc(spark)
    work = work or scratch_path(spark, "stream_trend")
    counted = S.counted_posts(spark, topics or _topics(root), lexicon(spark, root))
    S.run_to_end(S.live_trend(counted, f"{work}/counted_posts", f"{work}/trend", f"{work}/_checkpoint"))
    return S.stored_trend(spark, f"{work}/trend")


def late_row_trend(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append-mode hourly trend with a ten-minute watermark."""
    use_utc(spark)
    work = work or scratch_path(spark, "late_row_trend")
    trend = S.late_row_trend_stream(spark, _topics(root), lexicon(spark, root))
    S.run_to_end(S.file_sink(trend, f"{work}/trend", f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/trend")


def archive_stream_write(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The archiver: processed topic to a folder partitioned by arrival hour."""
    use_utc(spark)
    work = work or scratch_path(spark, "archiver")
    S.run_to_end(S.archiver(spark, scored_topic(root), f"{work}/archive", f"{work}/rejects",
                            f"{work}/_checkpoint"))
    return read_archive(spark, f"{work}/archive")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive written by the archiver: body and its arrival-hour parts.

    Follows merges (see :mod:`moodstream.sources.merged`).  An archive that
    nothing was written to yet has no rows.
    """
    return read_merged(spark, path, "body string").select("body", *TIME_PARTS)


def batch_preview(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """Print each micro-batch of the raw topics (schema and first rows) and
    return the messages that were shown, with payloads as text."""
    use_utc(spark)
    work = scratch_path(spark, "preview")
    stream = S.payload_stream(spark, _topics(root))
    writer = S.preview_stream(stream, rows=rows).option("checkpointLocation", f"{work}/_checkpoint")
    S.run_to_end(writer)
    return topic_payloads(spark, root)


def model_stream_scoring(spark: SparkSession, root: str, model_path: str | None = None,
                         work: str | None = None) -> DataFrame:
    """Both post streams scored with a saved classifier instead of the lexicon.

    Without ``model_path`` a model is first trained on the tweet file and
    saved.  The model is loaded once, before the query starts; each valid
    message gets probability = P(positive) and sentiment = 2p - 1.
    """
    use_utc(spark)
    work = work or scratch_path(spark, "model_scoring")
    if model_path is None:
        model_path = f"{work}/model"
        train(spark, root).model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    posts = S.post_stream(spark, _topics(root)).select(
        "source", "partition", "offset", "post_id", "text")
    scored = apply_model(model, posts)
    out = scored.select("source", "partition", "offset", "post_id", "probability",
                        (F.col("probability") * 2 - 1).alias("sentiment"))
    S.run_to_end(S.file_sink(out, f"{work}/scores", f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/scores")
