"""Stages of a corpus pipeline: extra columns, and all of them in a row.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from moodstream.llm import bpe, decontaminate, lines, quality, simhash, toxicity

#: Names that the operators use for columns of their own.
NAMES = ("places", "n_copies", "n_near", "row", "_row", "key", "_key", "doc", "_doc", "kept", "_kept", "leak",
         "_leak", "failed", "n_words", "fp", "item_id", "line", "at")
STAGES = [quality.keep_good, lines.drop_repeated_lines, simhash.keep_one_copy, decontaminate.drop_leaks]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))
    item, line = prose(25), prose(12)
    texts = {1: prose(60), 2: f"{prose(60)}\n{line}", 3: f"{prose(60)}\n{line}", 4: f"{prose(40)} {item} {prose(40)}",
             5: "too short", 6: None}
    texts[7] = texts[1].replace(" ", "\n", 1)  # other lines, the same words
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in texts.items()],
                                 "doc_id long, text string, n_chars long")
    return texts, line, docs, str(folder)


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_columns_of_any_name_pass_through(spark, corpus, stage):
    _, _, docs, folder = corpus
    more = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES})
    plain = {row.doc_id: row.text for row in stage(spark, docs, folder).collect()}
    result = stage(spark, more, folder)
    assert result.columns == more.columns
    found = result.collect()
    assert {row.doc_id: row.text for row in found} == plain
    assert all(row[name] == f"{name}{row.doc_id}" for row in found for name in NAMES)


def test_scores_replace_columns_of_their_name(spark, corpus):
    _, _, docs, _ = corpus
    more = docs.withColumns({name: F.lit("mine") for name in ("score", "passages", "found", "_found", "doc")})
    found = toxicity.score_toxicity(more, {"abc": 2.0}, -1.0)
    assert found.columns == ["doc_id", "text", "n_chars", "found", "_found", "doc", "score", "passages"]
    assert found.where("found = 'mine' AND score >= 0").count() == docs.count()


def test_stages_in_a_row(spark, corpus):
    texts, line, docs, folder = corpus
    for stage in STAGES:
        docs = stage(spark, docs, folder)
    kept = {row.doc_id: row for row in bpe.encode_corpus(spark, docs, folder).collect()}
    assert kept.keys() == {1, 2, 3}
    assert kept[2].text == texts[2] and kept[3].text == texts[3].removesuffix(f"\n{line}")
    assert all(row.n_chars == len(row.text) and row.n_tokens > 0 for row in kept.values())
