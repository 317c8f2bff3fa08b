"""Toxic passages as maximum-scoring segments of token log-odds.

Each token (a word's first letters, so that inflected forms count together)
scores the log of its odds in toxic against other text, with the counts of
all text as a Dirichlet prior.  A linear scan finds every segment that no
extension improves.  How unlikely the best one is in harmless text of the
same length follows from extreme-value theory: log-odds scores have scale 1,
so a text of n tokens holds a segment above s by chance with probability
1 - exp(-n * exp(-s)).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import text_of
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

#: Letters of a word that make its token.
STEM = 4
#: Labelled documents to learn from at most (a sample by hash of the id).
MAX_LABELLED = 200_000
#: Weight of the prior as a share of all tokens.
PRIOR = 0.02
TOXIC_FROM = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def learn_log_odds(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[dict[str, float], float]:
    """(score of each telling token, score of any other token).

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null
    rows are left out, a document labelled twice takes the larger label).
    Only tokens that tell more than chance would let any of them keep a score of
    their own: among V tokens without meaning, about one reaches a likelihood
    ratio of 2 ln V.  That takes several occurrences in the bounded sample,
    which bounds the table.  Without labels of both kinds nothing tells.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    stems = F.regexp_extract_all(F.lower(text_of()), F.lit(rf"(\p{{L}}{{1,{STEM}}})\p{{L}}*"), F.lit(1))
    counts = (docs.join(F.broadcast(known), "doc_id")
              .select("toxic", F.explode(stems).alias("token"))
              .groupBy("token").agg(F.sum(F.col("toxic").cast("double")).alias("bad"), F.count("*").alias("n")))
    totals = counts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("tokens")).first()
    if not totals.n or not totals.bad or totals.bad == totals.n:
        return {}, -1.0
    good = totals.n - totals.bad
    weight = PRIOR * totals.n
    prior = F.col("n") * PRIOR
    bad, fine = F.col("bad") + prior, F.col("n") - F.col("bad") + prior
    share = totals.bad / totals.n
    told = counts.select(
        "token", "bad", "n",
        (F.log(bad / (totals.bad + weight - bad)) - F.log(fine / (good + weight - fine))).alias("odds"),
        (2 * (F.col("bad") * F.log(F.greatest("bad", F.lit(1e-9)) / (F.col("n") * share))
              + (F.col("n") - F.col("bad")) * F.log(
                  F.greatest(F.col("n") - F.col("bad"), F.lit(1e-9)) / (F.col("n") * (1 - share))))).alias("ratio"))
    telling = told.where((F.col("odds") > 1) & (F.col("ratio") > 2 * np.log(totals.tokens))).toPandas()
    # What is left of the probability in toxic and in other text.
    rest = (1 - telling["bad"].sum() / totals.bad) / (1 - (telling["n"] - telling["bad"]).sum() / good)
    return dict(zip(telling["token"], telling["odds"])), float(min(np.log(max(rest, 1e-9)), -1e-3))


def best_segments(places: list[int], scores: list[float], length: int, other: float) -> list[tuple[float, int, int]]:
    """All maximal segments (score, start, end) of a text of ``length`` tokens.

    ``places`` and ``scores`` give the telling tokens; any other token scores
    ``other``, which is negative.  One pass: a segment joins the nearest one
    on its left that starts from less, as long as that one ends lower.
    """
    found: list[tuple[float, float, int, int]] = []  # total before, total after, start, end
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        total += other * (place - at)
        before, total, start, at = total, total + score, place, place + 1
        top, end = total, at
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k -= 1
            if k < 0 or found[k][1] >= top:
                break
            before, _, start, _ = found[k]
            del found[k:]
        found.append((before, top, start, end))
    return [(top - before, start, end) for before, top, start, end in found]


def score_toxicity(docs: DataFrame, odds: dict[str, float], other: float) -> DataFrame:
    """``docs`` with score (0 to 1) and the passages (start, end, score).

    start and end count words of letters.  A null, empty or wordless text
    scores 0 and has no passages.  Every row is scored by itself.  Columns of
    these names are replaced.
    """
    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def assess(texts: pd.Series) -> pd.DataFrame:
        out: list[tuple[float, list[dict]]] = []
        for text in texts:
            tokens = [word[:STEM] for word in _WORD.findall(text.lower())]
            places = [i for i, token in enumerate(tokens) if token in odds]
            segments = best_segments(places, [odds[tokens[i]] for i in places], len(tokens), other)
            kept = [s for s in segments if len(tokens) * np.exp(-s[0]) < 0.5]
            best = max((s[0] for s in segments), default=0.0)
            chance = float(np.exp(-len(tokens) * np.exp(-best))) if segments else 0.0
            out.append((chance, [{"start": a, "end": b, "score": s} for s, a, b in kept]))
        return pd.DataFrame(out, columns=["score", "passages"])
    ship_package(docs.sparkSession)
    kept = F.struct(*[name for name in docs.columns if name not in ("score", "passages")])
    return docs.select(kept.alias("doc"), assess(text_of()).alias("found")).select("doc.*", "found.*")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text") \
        .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    odds, other = learn_log_odds(docs.where("NOT held_out"), read_table(spark, tables, "labels"))
    scored = score_toxicity(docs, odds, other)
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")
