"""From raw documents to token ids, in stages over whole tables.

Each stage takes the documents that the stage before it left and is written
as Parquet before the next one reads it, so a lost executor costs one stage
at most.  All but the last keep the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.llm import bpe, decontaminate, lines, quality, simhash
from moodstream.llm.shared import written
from moodstream.sources.tables import read_table

STAGES = [
    ("quality rules", quality.keep_good),
    ("repeated lines", lines.drop_repeated_lines),
    ("near copies of documents", simhash.keep_one_copy),
    ("benchmark passages", decontaminate.drop_leaks),
    ("token ids", bpe.encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
