"""Sentiment scoring: lexicon polarity, weak labels and service scores.

Lexicon rule.  Text is lower-cased and split into tokens (maximal runs of two
or more letters, digits or underscores).  A lexicon term with ``negation``
true is a negator, one with ``intensity`` != 1 an intensifier, any other a
word.  Every token equal to a word is a hit worth its polarity, times the
intensity of an intensifier token directly before it, times -0.5 when a
negator directly precedes the hit or that intensifier; each hit is clamped
to [-1, 1].  The score is the mean of the hits, 0 with none; null text has
a null score.

The lexicon is usually a small dimension table.  :class:`Lexicon` checks its size
and ships it inside the plan as hash-bucketed map literals, so scoring is a
stateless per-row expression (no join, no shuffle) that works on streams as well
as tables.  :class:`JoinedLexicon` holds one of any size: it joins the tokens of
each distinct text with the lexicon table.  :func:`load_lexicon` picks by size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.functions.text import tokens

WORD, INTENSIFIER, NEGATOR = 0, 1, 2

# Largest lexicon embedded in a plan as a literal map.
MAX_LITERAL_TERMS = 200_000


def _role(intensity: Column, negation: Column) -> Column:
    return (F.when(negation, F.lit(NEGATOR))
            .when(intensity != 1.0, F.lit(INTENSIFIER))
            .otherwise(F.lit(WORD)))


@dataclass(frozen=True)
class Lexicon:
    """Term roles and weights: term -> (role, polarity, intensity).

    ``buckets`` holds each term's slot in a hash-bucketed layout, computed by
    Spark's ``hash`` so that a token's slot can be found from a column.
    """

    entries: dict[str, tuple[int, float, float]]
    buckets: dict[str, int]
    n_buckets: int

    @classmethod
    def from_table(cls, table: DataFrame,
                   max_terms: int = MAX_LITERAL_TERMS) -> "Lexicon":
        """Read a lexicon table (term, polarity, intensity, negation).

        The size is checked before anything is brought to the driver.
        """
        n = table.count()
        if n > max_terms:
            raise ValueError(
                f"lexicon has {n} terms, above the {max_terms} that can be "
                "embedded in a plan; use a JoinedLexicon instead")
        n_buckets = max(1, n // 4)
        rows = (table.where(F.col("term").isNotNull())
                .select("term", _role(F.col("intensity"), F.col("negation")).alias("role"),
                        "polarity", "intensity",
                        F.pmod(F.hash("term"), F.lit(n_buckets)).alias("bucket"))
                .collect())
        return cls({r.term: (int(r.role), float(r.polarity), float(r.intensity))
                    for r in rows},
                   {r.term: int(r.bucket) for r in rows}, n_buckets)

    def as_buckets(self) -> Column:
        """ARRAY<MAP<term, STRUCT<role, polarity, intensity>>>, one map per
        hash bucket, so that a lookup scans a handful of keys."""
        schema = ("array<map<string,struct<role:int,polarity:double,"
                  "intensity:double>>>")
        slots: list[dict] = [{} for _ in range(self.n_buckets)]
        for term, (role, pol, inten) in sorted(self.entries.items()):
            slots[self.buckets[term]][term] = {
                "role": role, "polarity": pol, "intensity": inten}
        return F.from_json(F.lit(json.dumps(slots)), schema)

    def lookup(self, token: Column) -> Column:
        """The lexicon entry of a token column, or null."""
        slot = F.pmod(F.hash(token), F.lit(self.n_buckets))
        return F.try_element_at(F.get(self.as_buckets(), slot), token)

    def score(self, text: Column, lowered: bool = False) -> Column:
        """STRUCT<polarity double, hits int> of a text; null for null text.

        One pass over the tokens: each token is looked up once, and the fold
        carries the roles of the two tokens before it.
        """
        found = F.transform(tokens(text, lowered), self.lookup)
        init = F.struct(
            F.lit(-1).alias("r1"), F.lit(1.0).alias("i1"), F.lit(-1).alias("r2"),
            F.lit(0.0).alias("total"), F.lit(0).alias("n"))

        def step(acc: Column, e: Column) -> Column:
            role = F.coalesce(e["role"], F.lit(-1))
            boosted = acc["r1"] == INTENSIFIER
            scale = F.when(boosted, acc["i1"]).otherwise(F.lit(1.0))
            negated = (acc["r1"] == NEGATOR) | (boosted & (acc["r2"] == NEGATOR))
            sign = F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))
            value = F.greatest(F.lit(-1.0), F.least(
                F.lit(1.0), e["polarity"] * scale * sign))
            is_hit = role == WORD
            return F.struct(
                role.alias("r1"),
                F.coalesce(e["intensity"], F.lit(1.0)).alias("i1"),
                acc["r1"].alias("r2"),
                F.when(is_hit, acc["total"] + value).otherwise(acc["total"]).alias("total"),
                F.when(is_hit, acc["n"] + 1).otherwise(acc["n"]).alias("n"))

        def finish(acc: Column) -> Column:
            polarity = F.when(acc["n"] > 0, acc["total"] / acc["n"]).otherwise(F.lit(0.0))
            return F.struct(polarity.alias("polarity"), acc["n"].alias("hits"))

        return F.when(text.isNotNull(), F.aggregate(found, init, step, finish))

    def polarity(self, text: Column, lowered: bool = False) -> Column:
        return self.score(text, lowered)["polarity"]

    def add_scores(self, df: DataFrame, text_col: str, polarity: str = "polarity",
                   hits: str | None = None, lowered: bool = False) -> DataFrame:
        """Add the score (and optionally the hit count) of ``text_col``."""
        scored = df.withColumn("_score", self.score(F.col(text_col), lowered))
        scored = scored.withColumn(polarity, F.col("_score.polarity"))
        if hits:
            scored = scored.withColumn(hits, F.col("_score.hits"))
        return scored.drop("_score")


@dataclass(frozen=True)
class JoinedLexicon:
    """A lexicon that stays a table (term, polarity, intensity, negation).

    Scores tables and the micro-batches of a stream, not a stream itself: the
    tokens of a text come together again in an aggregate.
    """

    table: DataFrame

    def add_scores(self, df: DataFrame, text_col: str, polarity: str = "polarity",
                   hits: str | None = None, lowered: bool = False) -> DataFrame:
        """As :meth:`Lexicon.add_scores`.

        Equal texts are scored once, and only digests of texts are joined, so
        it does not matter how often a text occurs.
        """
        told = df.withColumn("_told", F.sha2(F.col(text_col), 256))
        texts = told.where("_told IS NOT NULL").groupBy("_told").agg(F.first(text_col).alias("_text"))
        scores = score_long_form(texts, "_told", "_text", self.table).select(
            "_told", F.col("polarity").alias("_polarity"), F.col("hits").alias("_hits"))
        added = {polarity: F.col("_polarity"), **({hits: F.col("_hits")} if hits else {})}
        return told.join(scores, "_told", "left").withColumns(added).drop("_told", "_polarity", "_hits")


def load_lexicon(table: DataFrame, max_terms: int = MAX_LITERAL_TERMS) -> Lexicon | JoinedLexicon:
    """The lexicon in the form that suits its size."""
    if table.count() > max_terms:
        return JoinedLexicon(table)
    return Lexicon.from_table(table, max_terms)


def score_long_form(docs: DataFrame, key: str, text: str,
                    lexicon: DataFrame) -> DataFrame:
    """Lexicon polarity for any lexicon size: (key, polarity, hits).

    Tokens are exploded with their neighbours, joined with the lexicon (the
    join side is picked by AQE from its measured size) and averaged per key.
    """
    roles = lexicon.select("term", _role(F.col("intensity"), F.col("negation")).alias("role"),
                           "polarity", "intensity")
    toks = F.col("toks")
    triples = F.transform(toks, lambda t, i: F.struct(
        i.alias("pos"), t.alias("tok"),
        F.when(i >= 1, F.get(toks, i - 1)).alias("p1"),
        F.when(i >= 2, F.get(toks, i - 2)).alias("p2")))
    exploded = (docs.select(key, tokens(F.col(text)).alias("toks"))
                .select(key, F.explode(triples.alias("t")).alias("t"))
                .select(key, "t.pos", "t.tok", "t.p1", "t.p2"))
    words = roles.where(F.col("role") == WORD).select(
        F.col("term").alias("tok"), "polarity")
    mods = roles.where(F.col("role") != WORD)
    m1 = mods.select(F.col("term").alias("p1"), F.col("role").alias("r1"),
                     F.col("intensity").alias("i1"))
    m2 = mods.select(F.col("term").alias("p2"), F.col("role").alias("r2"))
    hits = (exploded.join(words, "tok").join(m1, "p1", "left").join(m2, "p2", "left"))
    boosted = F.col("r1") == INTENSIFIER
    scale = F.when(boosted, F.col("i1")).otherwise(1.0)
    negated = (F.col("r1") == NEGATOR) | (boosted & (F.col("r2") == NEGATOR))
    value = F.col("polarity") * scale * F.when(negated, -0.5).otherwise(1.0)
    hits = hits.select(key, "pos", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)).alias("v"))
    per_doc = hits.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("hv"))
    # Sum in token order so the mean is bit-identical to the row-wise form.
    total = F.aggregate(F.col("hv"), F.lit(0.0), lambda acc, x: acc + x["v"])
    scored = per_doc.select(key, (total / F.size("hv")).alias("polarity"),
                            F.size("hv").cast("int").alias("hits"))
    return (docs.select(key, text).join(scored, key, "left")
            .select(key,
                    F.when(F.col(text).isNull(), None)
                    .otherwise(F.coalesce("polarity", F.lit(0.0))).alias("polarity"),
                    F.when(F.col(text).isNull(), None)
                    .otherwise(F.coalesce("hits", F.lit(0))).cast("int").alias("hits")))


def weak_label(polarity: Column) -> Column:
    """1 when the polarity is strictly positive, else 0."""
    return F.when(polarity > 0, F.lit(1)).otherwise(F.lit(0))


SERVICE_SCHEMA = T.StructType([
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("score_error", T.StringType()),
])
