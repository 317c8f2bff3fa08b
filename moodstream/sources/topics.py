"""Message topics, read and written as batches or streams.

A topic has Kafka's record layout: ``key`` and ``value`` (binary), ``topic``,
``partition``, ``offset`` and the broker ``timestamp``.  A :class:`Topic`
points either at a Kafka topic (connector options given) or at a Parquet
dataset in that layout, which is how topics are replayed, backfilled and
tested without a broker.  Both kinds give the same columns, so every job is
written once against the layout.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.sources.tables import folder_and_name

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``name`` is the topic name.  With ``kafka`` options (at least
    ``kafka.bootstrap.servers``) the Kafka connector is used; otherwise
    ``path`` is a Parquet dataset in the topic layout: a folder, or a single
    ``.parquet`` file.
    """

    name: str
    path: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)




def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as a batch DataFrame, from the earliest."""
    if topic.is_kafka:
        return (spark.read.format("kafka").options(**topic.kafka)
                .option("subscribe", topic.name)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load().select(*TOPIC_COLUMNS))
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic.path).select(*TOPIC_COLUMNS)


def read_topic_stream(spark: SparkSession, topic: Topic,
                      max_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream from its earliest message.

    ``max_per_trigger`` bounds a micro-batch: offsets for Kafka, files for a
    file-backed topic.
    """
    if topic.is_kafka:
        reader = (spark.readStream.format("kafka").options(**topic.kafka)
                  .option("subscribe", topic.name)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    folder, name = folder_and_name(topic.path)
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(folder).select(*TOPIC_COLUMNS)


def as_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Shape rows with a binary/string ``value`` column as keyless messages."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.col(value).cast("binary").alias("value"))


def stamp_messages(messages: DataFrame, topic: Topic, sequence: Column) -> DataFrame:
    """Give keyless messages the topic layout for a file-backed topic.

    ``partition`` is the writing task; ``offset`` is ``sequence`` (a write
    or micro-batch number) times 2^32 plus the row's position in its task,
    so offsets rise within a partition and two writes never share one.
    """
    row_in_task = F.monotonically_increasing_id() - (
        F.spark_partition_id().cast("long") * F.lit(1 << 33))
    return (messages
            .withColumn("key", F.lit(None).cast("binary"))
            .withColumn("topic", F.lit(topic.name))
            .withColumn("partition", F.spark_partition_id())
            .withColumn("offset", sequence.cast("long") * F.lit(1 << 32) + row_in_task)
            .withColumn("timestamp", F.current_timestamp())
            .select(*TOPIC_COLUMNS))


def write_topic(messages: DataFrame, topic: Topic, sequence: int | None = None) -> None:
    """Publish keyless messages (a ``value`` column) to a topic.

    Kafka assigns partition, offset and time itself.  A file-backed topic
    appends the messages, stamped by :func:`stamp_messages`; ``sequence``
    defaults to the write time in whole seconds.
    """
    if topic.is_kafka:
        (messages.select(F.col("value").cast("binary"))
         .write.format("kafka").options(**topic.kafka)
         .option("topic", topic.name).save())
        return
    seq = F.lit(sequence) if sequence is not None else F.unix_seconds(F.current_timestamp())
    stamp_messages(messages, topic, seq).write.mode("append").parquet(topic.path)


def write_topic_batch(messages: DataFrame, topic: Topic, batch_id: int, run: str) -> None:
    """Write one micro-batch of a file-backed topic, replacing it on a replay.

    ``run`` names the writing job's checkpoint: several jobs can share a topic.
    """
    sequence = (zlib.crc32(run.encode()) % 1024 << 20) + batch_id
    (stamp_messages(messages, topic, F.lit(sequence)).write.mode("overwrite")
     .parquet(f"{topic.path}/run={run}/batch={batch_id}"))


def stream_to_topic(messages: DataFrame, topic: Topic, checkpoint: str):
    """A streaming write of keyless messages to a topic.

    Kafka output is at-least-once.  A file-backed topic is written per
    micro-batch into its own folder, replaced if the batch is replayed.
    """
    if topic.is_kafka:
        return (messages.select(F.col("value").cast("binary"))
                .writeStream.format("kafka").options(**topic.kafka)
                .option("topic", topic.name)
                .option("checkpointLocation", checkpoint))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic_batch(batch, topic, batch_id, hashlib.sha256(checkpoint.encode()).hexdigest()[:12])

    return (messages.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint))
