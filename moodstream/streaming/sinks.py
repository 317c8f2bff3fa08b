"""Idempotent table sinks for ``foreachBatch``.

A micro-batch can be replayed after a failure.  Each sink here writes a
batch so that a replay replaces what the first attempt wrote (or adds
nothing), never doubles it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.sources.tables import path_exists



def run_name(checkpoint: str) -> str:
    """Tells the outputs of one checkpoint from those of all others.

    Batch numbers start at 0 with every new checkpoint, so sinks that several
    jobs or restarted jobs share keep each checkpoint's batches apart.
    """
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


def write_batch_table(df: DataFrame, root: str, batch_id: int,
                      fmt: str = "parquet", run: str = "batch") -> None:
    """Write one batch as the ``run=<run>/batch_id=<id>`` folder of a table,
    replacing that folder if the batch is written again."""
    df.write.mode("overwrite").format(fmt).save(f"{root}/run={run}/batch_id={batch_id}")


def upsert_store(rows: DataFrame, store: str, load_id: int | str) -> None:
    """Apply rows carrying ``batch_id`` to a keyed store as load ``load_id``.

    A load is one folder, replaced when the same load is applied again, so
    a replay changes nothing.  Readers collapse the store with
    :func:`latest_per_post`; because that keeps the greatest
    (batch_id, partition, offset) per key, the result does not depend on
    how batches were grouped into loads.
    """
    rows.write.mode("overwrite").parquet(f"{store}/load={load_id}")


def append_points(points: DataFrame, root: str, batch_ids: list[int] | None = None) -> None:
    """Append mean points whose (source, batch_id) is not stored yet.

    A replayed batch adds nothing and keeps the point (and its key) written
    first.  ``batch_ids`` names the batches being appended (one per
    micro-batch); the stored table is then read only for them, a filter
    the Parquet scan pushes down, so the check does not grow with the
    table's history.
    """
    spark = points.sparkSession
    if path_exists(spark, root):
        stored = spark.read.parquet(root).select("source", "batch_id")
        if batch_ids is not None:
            stored = stored.where(F.col("batch_id").isin(batch_ids))
        points = points.join(stored, ["source", "batch_id"], "left_anti")
    points.write.parquet(f"{root}/run=batch/batch={uuid.uuid4().hex}")


def latest_per_post(store: DataFrame) -> DataFrame:
    """Collapse a post store to the newest row per (source, post_id).

    Newest means highest batch_id, then partition, then offset.  A max over
    a struct is a partial aggregate, so replayed rows and hot keys collapse
    map-side before the shuffle.
    """
    order = ["batch_id", "partition", "offset"]
    rest = [c for c in store.columns if c not in order + ["source", "post_id", "load"]]
    top = F.max(F.struct(*order, *rest)).alias("top")
    return (store.groupBy("source", "post_id").agg(top)
            .select("source", "post_id", *[F.col(f"top.{c}").alias(c)
                                           for c in order + rest]))


def compact_store(spark: SparkSession, store: str, destination: str) -> None:
    """Collapse a keyed store's loads into one load at ``destination``.

    The latest row per key keeps its (batch_id, partition, offset), so
    loads applied to ``destination`` afterwards still win exactly when they
    are newer, and :func:`latest_per_post` over ``destination`` equals it
    over ``store``.  Nothing under ``store`` is changed; switching readers
    and writers to ``destination`` is left to the caller.
    """
    latest = latest_per_post(spark.read.parquet(store))
    latest.write.mode("overwrite").parquet(f"{destination.rstrip('/')}/load=0")
