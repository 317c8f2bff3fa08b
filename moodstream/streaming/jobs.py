"""Streaming jobs over the post topics.

Every job needs a checkpoint location; a restart from it resumes after the
last committed micro-batch.  Table sinks are written from ``foreachBatch``
through :mod:`moodstream.streaming.sinks`, which makes a replayed batch
replace its own output.  ``run_to_end`` drives a job with an
``availableNow`` trigger, which processes everything present and stops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodstream.functions.json import decode_utf8, parse_message
from moodstream.functions.times import hour_start, utc_parts
from moodstream.operators import posts as P
from moodstream.operators import trends as Tr
from moodstream.operators.encode import to_payload
from moodstream.operators.learn import apply_model
from moodstream.operators.points import store_rows
from moodstream.operators.scoring import JoinedLexicon, Lexicon
from moodstream.session import use_rocksdb_state
from moodstream.sources.archive import TIME_PARTS, write_partitioned_batch
from moodstream.sources.tables import path_exists
from moodstream.sources.topics import (Topic, as_messages, read_topic_stream, write_topic_batch,
                                       write_topic)
from moodstream.streaming.sinks import run_name, upsert_store, write_batch_table

#: Adds ``sentiment`` to posts: a lexicon, or any function of a DataFrame.
Scorer = Lexicon | JoinedLexicon | Callable[[DataFrame], DataFrame]

SCORED_COLUMNS = ["source", "partition", "offset", "post_id", "author", "title",
                  "body", "url", "text", "event_time", "ingest_time", "sentiment"]


def run_to_end(writer: DataStreamWriter, query_name: str | None = None) -> StreamingQuery:
    """Start a query with an availableNow trigger and wait for it."""
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def classified_stream(spark: SparkSession, topics: dict[str, Topic],
                      max_per_trigger: int | None = None) -> DataFrame:
    """Both topics as one stream of classified messages (see
    :func:`moodstream.operators.posts.classify_messages`)."""
    frames = [P.classify_messages(read_topic_stream(spark, t, max_per_trigger), s)
              for s, t in topics.items()]
    return P.union_sources(*frames)


def post_stream(spark: SparkSession, topics: dict[str, Topic],
                max_per_trigger: int | None = None) -> DataFrame:
    """Valid messages of the topics as canonical posts, repeats included."""
    return P.valid_only(classified_stream(spark, topics, max_per_trigger))


@dataclass(frozen=True)
class EnrichOutputs:
    """Where the enrichment job writes.

    ``scored``: table of scored rows; ``rejects``: quarantine table;
    ``processed``: topic the scored posts are published to (optional).
    """

    scored: str
    rejects: str
    processed: Topic | None = None


def publish_scored(scored: DataFrame, topic: Topic, batch_id: int | None = None,
                   run: str = "batch") -> None:
    """Publish scored rows as keyless JSON (partition and offset left out).

    A file-backed topic keeps one folder per micro-batch, so a replayed
    batch replaces its messages instead of adding copies.
    """
    messages = as_messages(scored.select(to_payload(scored).alias("value")))
    if topic.is_kafka or batch_id is None:
        write_topic(messages, topic, batch_id)
        return
    write_topic_batch(messages, topic, batch_id, run)


def with_scores(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """``posts`` with the ``sentiment`` that ``scorer`` gives their texts."""
    if isinstance(scorer, Lexicon | JoinedLexicon):
        return scorer.add_scores(posts, "text", "sentiment")
    return scorer(posts)


def model_scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """Scores posts with a trained classifier: 2 * P(positive) - 1."""
    def score(posts: DataFrame) -> DataFrame:
        scored = apply_model(model, posts)
        return scored.select(*posts.columns, (F.col("probability") * 2 - 1).alias("sentiment"))
    return score


def enrich_batch(batch: DataFrame, batch_id: int, scorer: Scorer,
                 out: EnrichOutputs,
                 extra_sinks: list[Callable[[DataFrame, int, str], None]] = (),
                 run: str = "batch") -> None:
    """Score one micro-batch once and deliver it to every sink.

    A lexicon scores row by row, so one stored copy of the batch serves all
    sinks.  Other scorers may read their posts several times: they get them from
    the stored batch, and their result is stored as well.
    """
    rejected, one_copy = F.col("reason").isNotNull(), isinstance(scorer, Lexicon)
    if one_copy:
        # Only rejects are delivered with their payload, and only posts with a text.
        batch = with_scores(batch.withColumns({
            "payload": F.when(rejected, F.col("payload")),
            "text": F.when(~rejected, F.col("text"))}), scorer)
    batch.persist()
    scored = batch.where(~rejected)
    try:
        if not one_copy:
            scored = with_scores(scored, scorer)
        scored = scored.select(*SCORED_COLUMNS, "timestamp")
        if not one_copy:
            scored.persist()
        rejects = P.rejects_only(batch)
        write_batch_table(scored, out.scored, batch_id, run=run)
        write_batch_table(rejects, out.rejects, batch_id, run=run)
        if out.processed is not None:
            publish_scored(scored.drop("timestamp"), out.processed, batch_id, run)
        for sink in extra_sinks:
            sink(scored, batch_id, run)
    finally:
        scored.unpersist()
        batch.unpersist()


def enrich_stream(spark: SparkSession, topics: dict[str, Topic], scorer: Scorer,
                  out: EnrichOutputs, checkpoint: str,
                  max_per_trigger: int | None = None,
                  extra_sinks: list[Callable[[DataFrame, int], None]] = ()) -> DataStreamWriter:
    """Parse, validate, score and publish the post topics as one stream.

    ``scorer`` is a lexicon, :func:`model_scorer` of a saved model, or
    :func:`moodstream.operators.service.service_scorer`.

    Each micro-batch's message counts per source (all messages, and the
    rejected ones) are recorded as the observed metric ``batch_counts`` of
    the query's progress reports.
    """
    run = run_name(checkpoint)
    source, rejected = F.col("source"), F.col("reason").isNotNull()
    counts = [F.count_if(source == F.lit(s)).alias(f"{s}_messages") for s in topics]
    counts += [F.count_if((source == F.lit(s)) & rejected).alias(f"{s}_rejects") for s in topics]
    stream = classified_stream(spark, topics, max_per_trigger).observe("batch_counts", *counts)
    return (stream.writeStream
            .foreachBatch(lambda b, i: enrich_batch(b, i, scorer, out, list(extra_sinks), run))
            .option("checkpointLocation", checkpoint))


# ---- fan-out sinks ---------------------------------------------------------

def archive_sink(root: str) -> Callable[[DataFrame, int], None]:
    """JSON archive partitioned by event hour (UTC), idempotent per batch."""
    def sink(scored: DataFrame, batch_id: int, run: str = "batch") -> None:
        parts = utc_parts(F.col("event_time"))
        rows = scored.drop("timestamp").select(
            "*", *[v.alias(k) for k, v in parts.items()])
        write_partitioned_batch(rows, root, batch_id, TIME_PARTS, run=run)
    return sink


def post_store_sink(root: str) -> Callable[[DataFrame, int], None]:
    """Keyed post store: each micro-batch applied as its own load.

    Rows are ordered by broker minute, so the newest row of a post does not
    depend on where micro-batches begin.
    """
    def sink(scored: DataFrame, batch_id: int, run: str = "batch") -> None:
        rows = Tr.with_minute_batch(scored).drop("timestamp")
        upsert_store(rows, root, f"{run}-{batch_id}")
    return sink


def mean_series_sink(root: str) -> Callable[[DataFrame, int], None]:
    """One mean point per source per micro-batch, appended once."""
    def sink(scored: DataFrame, batch_id: int, run: str = "batch") -> None:
        means = Tr.batch_means(scored.withColumn("batch_id", F.lit(batch_id).cast("long")))
        points = Tr.mean_points(means, ts=F.current_timestamp())
        folder = f"{root}/run={run}/batch={batch_id}"
        if not path_exists(scored.sparkSession, f"{folder}/_SUCCESS"):  # a replay keeps the first point
            points.write.mode("overwrite").parquet(folder)
    return sink


def minute_points(spark: SparkSession, topics: dict[str, Topic], scorer: Lexicon, store: str,
                  checkpoint: str, max_per_trigger: int | None = None) -> DataStreamWriter:
    """One mean point per source and broker minute in the dashboard's store.

    A minute can reach over several micro-batches: its sum stays in the
    checkpoint, and each batch stores the points that it changed anew, under
    the same key.  Read the store with :func:`stored_minute_points`.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        # The id follows from the point, so a later version has the same key.
        name = F.md5(F.concat_ws(":", "source", "batch_id"))
        uuid = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
        points = store_rows(Tr.mean_points(changed, uuid=uuid))
        write_batch_table(points, store, batch_id, run=run_name(checkpoint))
    scored = Tr.with_minute_batch(with_scores(post_stream(spark, topics, max_per_trigger), scorer))
    return (Tr.batch_means(scored).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def stored_minute_points(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of every point that :func:`minute_points` stored."""
    versions = spark.read.parquet(store)
    fields = [c for c in versions.columns if c not in ("redis_key", "run", "batch_id")]
    return (versions.groupBy("redis_key")
            .agg(F.max(F.struct("batch_id", *fields)).alias("newest"))
            .select("redis_key", *[f"newest.{c}" for c in fields]))


# ---- other streaming jobs --------------------------------------------------

def payload_stream(spark: SparkSession, topics: dict[str, Topic],
                   max_per_trigger: int | None = None) -> DataFrame:
    """Source, partition, offset and decoded payload of every message."""
    frames = [read_topic_stream(spark, t, max_per_trigger).select(
        F.lit(s).alias("source"), "partition", "offset",
        decode_utf8(F.col("value")).alias("payload")) for s, t in topics.items()]
    return P.union_sources(*frames)


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    """Exactly-once file sink (its log records committed files)."""
    return (df.writeStream.format(fmt).option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def dedup_post_stream(spark: SparkSession, topics: dict[str, Topic],
                      max_per_trigger: int | None = None) -> DataFrame:
    """Valid posts with re-deliveries removed; the checkpoint's state store
    keeps the (source, post_id) keys already passed."""
    posts = post_stream(spark, topics, max_per_trigger)
    return posts.dropDuplicates(["source", "post_id"])


def counted_posts(spark: SparkSession, topics: dict[str, Topic], lexicon: Lexicon,
                  max_per_trigger: int | None = None) -> DataFrame:
    """The delivery that counts for each post, its earliest, when it is new.

    ``again`` tells that another one counted in an earlier micro-batch.  The
    state keeps one delivery of every post, as no row is dropped for
    lateness; it holds times and scores, not texts.
    """
    use_rocksdb_state(spark)  # the state grows with the posts
    now = F.current_timestamp()  # one time for a micro-batch, also when it is replayed
    posts = post_stream(spark, topics, max_per_trigger).select(
        "source", "post_id", "timestamp", "partition", "offset", now.alias("arrived"),
        hour_start(F.col("event_time")).alias("window_start"), lexicon.polarity(F.col("text")).alias("sentiment"))
    delivery = F.struct("timestamp", "partition", "offset", "arrived", "window_start", "sentiment")
    first = posts.groupBy("source", "post_id").agg(F.min(delivery).alias("first"), F.min("arrived").alias("known"))
    return first.where(F.col("first.arrived") == now).select(
        "source", "post_id", "first.window_start", "first.sentiment", (F.col("known") != now).alias("again"))


def live_trend(counted: DataFrame, posts: str, store: str, checkpoint: str) -> DataStreamWriter:
    """Store each batch's changes of the trend: a row per hour that it changes.

    ``counted`` comes from :func:`counted_posts` and is kept in the table
    ``posts``.  A post that counted otherwise before is looked up there and
    leaves its old hour.  Sums are decimal, so a score that leaves an hour
    leaves nothing behind.  Read the trend with :func:`stored_trend`.
    """
    run = run_name(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_table(batch, posts, batch_id, run=run)
        stored = batch.sparkSession.read.schema(batch.schema.add("batch_id", "long")).parquet(f"{posts}/run={run}")
        new = stored.where(F.col("batch_id") == batch_id)
        changes = new.select("source", "window_start", "sentiment", F.lit(1).alias("posts"))
        moved = new.where("again").select(F.col("source").alias("_source"), F.col("post_id").alias("_post_id"))
        if not moved.isEmpty():
            same = (F.col("source") == F.col("_source")) & F.col("post_id").eqNullSafe(F.col("_post_id"))
            old = (stored.where(F.col("batch_id") < batch_id).join(moved, same, "left_semi")
                   .groupBy("source", "post_id").agg(F.max(F.struct("batch_id", "window_start", "sentiment")).alias("old")))
            changes = changes.union(old.select("source", "old.window_start", "old.sentiment", F.lit(-1)))
        # A delivery without time or text stands for a post that is not counted.
        changes = changes.where("window_start IS NOT NULL AND sentiment IS NOT NULL")
        total = F.sum(F.col("posts") * F.col("sentiment").cast("decimal(20,17)"))
        hours = changes.groupBy("source", "window_start").agg(F.sum("posts").alias("posts"), total.alias("total"))
        write_batch_table(hours.where("posts != 0 OR total != 0"), store, batch_id, run=run)
    return counted.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def stored_trend(spark: SparkSession, store: str) -> DataFrame:
    """The hourly trend as of the last batch that :func:`live_trend` stored."""
    hours = (spark.read.parquet(store).groupBy("source", "window_start")
             .agg(F.sum("posts").alias("n_posts"), F.sum("total").cast("double").alias("total")))
    return hours.where("n_posts > 0").select(
        "source", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_posts", (F.col("total") / F.col("n_posts")).alias("mean_sentiment"))


def late_row_trend_stream(spark: SparkSession, topics: dict[str, Topic],
                          lexicon: Lexicon, watermark: str = "10 minutes",
                          size: str = "1 hour",
                          max_per_trigger: int | None = None) -> DataFrame:
    """Event-time hourly trend for append mode: a window is emitted once,
    after the watermark passes its end; rows later than that are dropped.

    Re-delivered messages of a post are dropped within the watermark, so
    the deduplication state, like the window state, is bounded by it.
    """
    posts = (post_stream(spark, topics, max_per_trigger)
             .where(F.col("text").isNotNull() & F.col("event_time").isNotNull())
             # A time far ahead of the broker's would close all windows before it.
             .where(F.col("event_time") <= F.col("timestamp") + F.expr("INTERVAL 1 DAY"))
             .withWatermark("event_time", watermark)
             .dropDuplicatesWithinWatermark(["source", "post_id"]))
    scored = posts.withColumn("sentiment", lexicon.polarity(F.col("text")))
    return (scored
            .groupBy("source", F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.avg("sentiment").alias("mean_sentiment"))
            .select("source", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_posts", "mean_sentiment"))


def archive_records_stream(spark: SparkSession, topic: Topic,
                           max_per_trigger: int | None = None) -> DataFrame:
    """Processed-topic messages with the arrival-time partition values and a
    flag telling records (JSON objects) from rejects."""
    stream = read_topic_stream(spark, topic, max_per_trigger)
    parts = utc_parts(F.col("timestamp"))
    body = decode_utf8(F.col("value"))
    return stream.select(
        "partition", "offset", body.alias("body"),
        parse_message(F.col("value")).isNotNull().alias("is_record"),
        *[v.alias(k) for k, v in parts.items()])


def archiver(spark: SparkSession, topic: Topic, archive_root: str, rejects_root: str,
             checkpoint: str, max_per_trigger: int | None = None) -> DataStreamWriter:
    """Store every processed record unchanged, partitioned by arrival hour.

    Each micro-batch is read and parsed once.  Its records (JSON objects,
    kept as their exact payload text) go to a Parquet folder partitioned by
    year, month, day and hour of the broker time, grouped by hour first so
    that files are few; every other message goes to the quarantine folder.  A
    replayed batch replaces its own folders, so a restart neither loses nor
    repeats a record.
    """
    run = run_name(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            records = batch.where("is_record").select("body", *TIME_PARTS)
            write_partitioned_batch(records, archive_root, batch_id, TIME_PARTS, "parquet", run)
            rejects = batch.where("NOT is_record").select("partition", "offset", F.col("body").alias("payload"))
            write_batch_table(rejects, rejects_root, batch_id, run=run)
        finally:
            batch.unpersist()
    return (archive_records_stream(spark, topic, max_per_trigger).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def preview_stream(df: DataFrame, rows: int = 20) -> DataStreamWriter:
    """Print each micro-batch's schema and first rows to the console."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.printSchema()
        batch.show(rows, truncate=False)
    return df.writeStream.foreachBatch(show)
