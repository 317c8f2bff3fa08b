"""Loading the input tables of a job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators.posts import REDDIT, TWITTER
from moodstream.operators.scoring import JoinedLexicon, Lexicon, load_lexicon
from moodstream.session import use_utc
from moodstream.sources.tables import read_table, table_path
from moodstream.sources.topics import Topic, read_topic

# Topic name of each source, and of the scored output.
TOPIC_NAMES = {REDDIT: "reddit", TWITTER: "twitter"}
PROCESSED_TOPIC = "processed-data"


def topic_of(root: str, source: str) -> Topic:
    """The stored topic of a source in a table folder."""
    return Topic(TOPIC_NAMES[source], path=table_path(root, f"{source}_topic"))


def scored_topic(root: str) -> Topic:
    return Topic(PROCESSED_TOPIC, path=table_path(root, "scored_topic"))


def topic_table(spark: SparkSession, root: str, source: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, topic_of(root, source))


def table_location(root: str, name: str) -> str:
    """Where input table ``name`` is stored under ``root``."""
    return table_path(root, name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    """The lexicon for scores computed row by row, also on streams; bounded in size."""
    return Lexicon.from_table(table(spark, root, "lexicon"))


def any_lexicon(spark: SparkSession, root: str) -> Lexicon | JoinedLexicon:
    """The lexicon, however large, for scoring tables and micro-batches."""
    return load_lexicon(table(spark, root, "lexicon"))
