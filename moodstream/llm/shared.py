"""Helpers the corpus operators share: input columns and written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.session import scratch_path

#: Characters that separate words: space and \\x09 to \\x0D.
SPACES = " \t\n\x0b\x0c\r"
#: One word, as a regular expression that Java and Python both read.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The whole text; a null text counts as the empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(column: str = "text") -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(text_of(column), f"[{SPACES}]+"), "")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder.

    Cuts the lineage: what reads the result needs none of the executors
    that computed it.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, beside its own ``key``.

    No two rows share a key even if their ids do.  Keys sort by doc_id, null
    last; ``key.row`` alone is unique as well.  They are written once, so that
    every later read and retry agrees on them.  Inside ``doc``, the columns of
    the input cannot clash with those that an operator adds.
    """
    numbered = written(docs.select(F.struct(*docs.columns).alias("doc"),
                                   F.monotonically_increasing_id().alias("row")), "row-keys")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    return numbered.select("doc", key.alias("key"))
