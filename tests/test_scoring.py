"""Lexicon polarity: hits, intensifiers, negators and the Python client."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from moodstream.operators.scoring import JoinedLexicon, Lexicon, score_long_form, weak_label
from moodstream.operators.service import LexiconClient
from moodstream.plans import posts, streams
from moodstream.plans.inputs import any_lexicon

# The lexicon entries and texts below are made up for these tests.
LEXICON = "term string, polarity double, subjectivity double, intensity double, negation boolean"
SMALL = [("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.6, 1.0, False),
         ("very", 0.0, 0.3, 1.3, False), ("not", 0.0, 0.0, 1.0, True),
         ("awful", -1.0, 1.0, 1.0, False), ("árvíz", 0.5, 0.5, 1.0, False)]
TEXTS = ["good", "not good", "Very good", "good bad", "table", "not very good",
         "very very awful", "not", "", None, "ÁRVÍZ good", "goodness"]
EXPECTED = [(0.7, 1), (-0.35, 1), (0.91, 1), (0.0, 2), (0.0, 0), (-0.455, 1), (-1.0, 1),
            (0.0, 0), (0.0, 0), (None, None), (0.6, 2), (0.0, 0)]


@pytest.fixture
def lexicon(spark):
    return Lexicon.from_table(spark.createDataFrame(SMALL, LEXICON))


def test_rule_examples(spark, lexicon):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "k long, text string")
    got = sorted(lexicon.add_scores(df, "text", hits="hits").collect())
    for row, (pol, hits) in zip(got, EXPECTED):
        assert row.hits == hits
        assert (row.polarity is None and pol is None) or row.polarity == pytest.approx(pol)


def test_weak_labels(spark, lexicon):
    df = spark.createDataFrame([(t,) for t in TEXTS[:5]], "text string")
    labels = [r.l for r in df.select(weak_label(lexicon.polarity(F.col("text"))).alias("l"))
              .collect()]
    assert labels == [1, 0, 1, 0, 0]


def test_long_form_equals_row_form(spark):
    root = tables("sf0.01")
    lex_table = spark.read.parquet(f"{root}/lexicon.parquet")
    corpus = spark.read.parquet(f"{root}/tweet_corpus.parquet")
    row_form = Lexicon.from_table(lex_table).add_scores(corpus, "text", hits="hits")
    long_form = score_long_form(corpus, "row_id", "text", lex_table)
    a = sorted((r.row_id, r.polarity, r.hits) for r in row_form.collect())
    b = sorted((r.row_id, r.polarity, r.hits) for r in long_form.collect())
    assert a == b


def test_python_client_agrees_with_spark(spark):
    root = tables("odd")
    lex = Lexicon.from_table(spark.read.parquet(f"{root}/lexicon.parquet"))
    client = LexiconClient(lex.entries)
    rows = lex.add_scores(spark.read.parquet(f"{root}/tweet_corpus.parquet"), "text").collect()
    for r in rows:
        if r.text is not None:
            assert client(r.text) == pytest.approx(r.polarity, abs=1e-12)


def test_lexicon_size_is_checked(spark):
    with pytest.raises(ValueError):
        Lexicon.from_table(spark.createDataFrame(SMALL, LEXICON), max_terms=3)


def test_a_lexicon_of_any_size_scores_tables_and_streams(spark, work):
    root = tables("odd")
    small = spark.read.parquet(f"{root}/lexicon.parquet")
    # Made-up terms that no text holds take the lexicon above the plan's limit.
    more = spark.range(300_000).select(
        F.concat(F.lit("zz"), "id").alias("term"), F.lit(1.0).alias("polarity"), F.lit(0.5).alias("subjectivity"),
        F.lit(1.0).alias("intensity"), F.lit(False).alias("negation"))
    folder = f"{work}/tables"
    os.makedirs(folder)
    for name in ("tweet_corpus", "twitter_topic", "reddit_topic"):
        os.symlink(f"{root}/{name}.parquet", f"{folder}/{name}.parquet")
    small.unionByName(more, allowMissingColumns=True).write.parquet(f"{folder}/lexicon.parquet")
    assert isinstance(any_lexicon(spark, folder), JoinedLexicon)
    assert sorted(posts.lexicon_polarity(spark, folder).collect()) == sorted(posts.lexicon_polarity(spark, root).collect())

    def scores(where):
        return {(r.source, r.partition, r.offset): r.sentiment for r in streams.stream_enrich(spark, where).collect()}
    assert scores(folder) == scores(root)
