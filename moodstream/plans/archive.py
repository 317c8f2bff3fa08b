"""Jobs over the archive bucket: typed scans, the CSV snapshot export, the
training set loaded from it, and per-post and hourly views of the archive."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import archive as A
from moodstream.operators.learn import with_split
from moodstream.functions.json import parse_message
from moodstream.functions.times import utc_parts
from moodstream.plans.inputs import any_lexicon, scored_topic, table, table_location
from moodstream.plans.streams import archive_stream_write
from moodstream.session import scratch_path, use_utc
from moodstream.sources.archive import (OBJECT_SCHEMA, TIME_PARTS, read_csv, write_csv,
                                        write_partitioned_batch)
from moodstream.sources.merged import merge_batches, next_batch, read_merged
from moodstream.sources.tables import path_exists
from moodstream.sources.topics import read_topic

SCAN_PREFIX = A.ARCHIVE_PREFIX
VALIDATION_SHARE = 10


def objects(spark: SparkSession, root: str) -> DataFrame:
    """The archive's objects; none when nothing has been archived yet."""
    if not path_exists(spark, table_location(root, "archive_objects")):
        return spark.createDataFrame([], OBJECT_SCHEMA)
    return table(spark, root, "archive_objects")


def archive_scan(spark: SparkSession, root: str, prefix: str = SCAN_PREFIX,
                 observation: Observation | None = None) -> DataFrame:
    """Typed records of the archived JSON objects under ``prefix``.

    Objects that are not JSON objects are counted as rejects in
    ``observation`` (``n_objects``, ``n_rejects``) when one is given.
    """
    return A.scan_records(objects(spark, root), prefix, observation)


def archive_rejects(spark: SparkSession, root: str, prefix: str = SCAN_PREFIX) -> DataFrame:
    """Archived objects under ``prefix`` that are not JSON objects."""
    return A.scan_rejects(objects(spark, root), prefix)


def export_snapshot(spark: SparkSession, objs: DataFrame, destination: str,
                    single_file: bool = False) -> DataFrame:
    """Write every archived record as one CSV dataset at ``destination``
    and return it read back.  ``objs`` is the object table: from the input
    tables, or from a bucket folder through
    :func:`moodstream.sources.archive.read_objects`."""
    use_utc(spark)
    write_csv(A.snapshot_rows(objs), destination, single_file)
    return read_csv(spark, destination, A.SNAPSHOT_SCHEMA)


def snapshot_export(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """The snapshot export of the archive, read back."""
    destination = destination or scratch_path(spark, "snapshot")
    return export_snapshot(spark, objects(spark, root), destination)


def live_snapshot(spark: SparkSession, root: str, work: str | None = None,
                  at: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The processed topic archived by the streaming archiver, then exported
    under the path that carries the export time ``at``.

    ``work`` keeps archive, checkpoint and exports; a later call with it
    archives only new messages and adds its own export.
    """
    work = work or scratch_path(spark, "live_snapshot")
    hour = F.concat_ws("/", *[F.concat(F.lit(f"{part}="), part) for part in TIME_PARTS])
    records = archive_stream_write(spark, root, f"{work}/archiver").select(
        F.concat(F.lit(A.ARCHIVE_PREFIX), hour).alias("object_key"), "body")
    destination = A.snapshot_path(at)
    return export_snapshot(spark, records, f"{work}/{destination}").withColumn(
        "destination", F.lit(destination))


def archive_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Records of the processed topic that the archive lacks or holds too often."""
    messages = read_topic(spark, scored_topic(root)).select(
        parse_message(F.col("value")).alias("doc"), "timestamp")
    return A.missing_records(messages, A.parse_objects(objects(spark, root)))


def archive_rescore(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """A new archive whose records carry lexicon scores, beside the old one.

    The old archive stays as it is; ``destination`` is written anew each time.
    """
    destination = destination or scratch_path(spark, "rescored_archive")
    archived = objects(spark, root)
    lexicon = any_lexicon(spark, root)
    rescored = A.rescored_objects(archived, lambda records: lexicon.add_scores(records, "text", "sentiment"))
    rescored.write.mode("overwrite").parquet(destination)
    return A.score_changes(archived, spark.read.parquet(destination))


def archive_compact(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The archive's one-record objects merged into few files per hour.

    A later call with the same ``work`` adds the objects that came since.
    """
    use_utc(spark)
    work = work or scratch_path(spark, "merged_archive")
    stored = read_merged(spark, work, "object_key string, body string")
    arrival = utc_parts(A.key_arrival_time(F.col("object_key")))
    new = (objects(spark, root).where(F.col("object_key").startswith(A.ARCHIVE_PREFIX))
           .join(stored.select("object_key"), "object_key", "left_anti")
           .select("object_key", "body", *[value.alias(part) for part, value in arrival.items()]))
    write_partitioned_batch(new, work, next_batch(spark, work), TIME_PARTS, "parquet")
    merge_batches(spark, work, "object_key string, body string")
    return read_merged(spark, work, "object_key string, body string")


def training_set_load(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """(id, source, text) rows of the snapshot export.

    ``snapshot`` names an export already written; without it the archive
    is exported first.
    """
    if snapshot is None:
        rows = snapshot_export(spark, root)
    else:
        rows = read_csv(spark, snapshot, A.SNAPSHOT_SCHEMA)
    return A.training_rows(rows)


def archive_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived post: latest score and copy counts."""
    return A.latest_records(archive_scan(spark, root))


def trend_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Hourly trend per source from the archive, one vote per post."""
    return A.archive_trend(archive_latest_records(spark, root))


def archive_dataset_splits(spark: SparkSession, root: str, validation: int = VALIDATION_SHARE,
                           destination: str | None = None) -> DataFrame:
    """Training rows of the snapshot stored by split (train, validation,
    test) and read back; every copy of an id lands in the same split."""
    destination = destination or scratch_path(spark, "dataset_splits")
    rows = with_split(training_set_load(spark, root), key="id", validation=validation)
    (rows.select("id", "source", "text", "split")
     .write.mode("overwrite").partitionBy("split").parquet(destination))
    return spark.read.parquet(destination).select("id", "source", "text", "split")
