"""Licence notices in documents, found by a trained paragraph classifier.

A softmax regression over word n-grams tells the licence families and
ordinary text apart.  It learns from the notices below, whole, cut and joined
with ordinary words, and from a bounded sample of the corpus.  A temperature
fitted on held-back examples calibrates the probabilities.  A prediction
stands only if a notice of the family resembles the paragraph; a paragraph
that speaks of a licence without such a match is of the family "unknown".
Lines are judged alone, and then neighbouring lines together in windows as
long as a notice, since a notice may be wrapped.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import text_of
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

#: Common notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "Apache Software License 2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Released under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under GPL-3.0", "Licensed under the GNU GPL v2"],
    "lgpl": ["under the terms of the GNU Lesser General Public License", "Licensed under LGPL-2.1"],
    "mpl": ["subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public-domain": ["Released into the public domain", "CC0 1.0 Universal public domain dedication"],
    "all-rights-reserved": ["All rights reserved", "Copyright, all rights reserved by the author"],
}
#: Words that make a paragraph without a family one of unknown licence.
SPEAKS_OF = {"license", "licensed", "licence", "licenced", "copyright"}
#: Ordinary documents to learn from at most (a sample by hash of the id).
MAX_SAMPLE = 500
RESEMBLES = 0.6
CONFIDENT = 0.5

_TOKEN = re.compile(r"[^\W_]+(?:\.\d+)*")


def tokens(paragraph: str) -> list[str]:
    return _TOKEN.findall(paragraph.lower())


def grams(words: list[str]) -> list[str]:
    """Single words and pairs of neighbours."""
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


class LicenseModel:
    """Weights by n-gram; class 0 is ordinary text."""

    def __init__(self, ordinary: list[str]) -> None:
        rng = np.random.default_rng(7)
        self.families = ["none", *NOTICES]
        self.templates = {family: [set(grams(tokens(n))) for n in notices] for family, notices in NOTICES.items()}
        plain = [words for words in map(tokens, ordinary) if words and not SPEAKS_OF & set(words)] or [["text"]]
        rows: list[tuple[list[str], int]] = [(words[:60], 0) for words in plain]
        # Single words of notices also occur in ordinary text.
        common = [w for notices in NOTICES.values() for n in notices for w in tokens(n) if w not in SPEAKS_OF]
        rows += [([*rng.choice(common, 3), *plain[i % len(plain)][:20]], 0) for i in range(600)]
        for number, notices in enumerate(NOTICES.values(), 1):
            for notice in notices:
                words = tokens(notice)
                for copy in range(24):
                    start = int(rng.integers(0, max(1, len(words) // 4))) if copy % 3 == 1 else 0
                    around = plain[int(rng.integers(len(plain)))][:int(rng.integers(0, 12))] if copy % 2 else []
                    rows.append((words[start:] + around, number))
        self.longest = max(len(tokens(n)) for notices in NOTICES.values() for n in notices)
        self.index = {g: i for i, g in enumerate(sorted({g for family in self.templates.values() for t in family for g in t}))}
        x = np.stack([self.vector(words) for words, _ in rows])
        y = np.array([label for _, label in rows])
        held = rng.random(len(y)) < 0.2
        self.weights = np.zeros((x.shape[1], len(self.families)))
        goal = np.eye(len(self.families))[y[~held]]
        balance = (1 / np.bincount(y[~held], minlength=len(self.families)).clip(1))[y[~held]][:, None]
        for _ in range(400):
            slope = x[~held].T @ ((self._softmax(x[~held] @ self.weights) - goal) * balance)
            self.weights -= 4.0 * (slope + 1e-4 * self.weights)
        raw = x[held] @ self.weights

        def loss(heat: float) -> float:
            return -np.log(self._softmax(raw / heat)[np.arange(held.sum()), y[held]] + 1e-12).mean()
        self.weights /= min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        shares = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return shares / shares.sum(axis=-1, keepdims=True)

    def vector(self, words: list[str]) -> np.ndarray:
        """Presence of known n-grams, and a constant."""
        found = np.zeros(len(self.index) + 1)
        found[[self.index[g] for g in grams(words) if g in self.index]] = 1
        found[-1] = 1
        return found

    def classify(self, words: list[str]) -> tuple[str, float] | None:
        """(family, probability) of a paragraph's words; None for ordinary text."""
        # Every notice has a pair of words of its own: no pair, no notice.
        if not any(f"{a} {b}" in self.index for a, b in zip(words, words[1:])) and SPEAKS_OF.isdisjoint(words):
            return None
        shares = self._softmax(self.vector(words) @ self.weights)
        best = int(shares[1:].argmax()) + 1
        found = set(grams(words))
        if shares[best] >= CONFIDENT:
            family = self.families[best]
            if max(len(t & found) / len(t) for t in self.templates[family]) >= RESEMBLES:
                return family, float(shares[best])
        return None if SPEAKS_OF.isdisjoint(words) else ("unknown", float(1 - shares[0]))

    def notices(self, text: str) -> list[tuple[int, str, float]]:
        """(line, family, probability) of each notice, by the line where it begins."""
        found, words, at = [], [], []
        for i, line in enumerate([*text.split("\n"), ""]):
            some = tokens(line)
            if hit := self.classify(some):
                found.append((i, *hit))
            if line.strip():
                words += some
                at += [i] * len(some)
                continue
            if words and (at[0] != at[-1] or len(words) > self.longest):
                found = self._with_wrapped(found, words, at)
            words, at = [], []
        return sorted(found)

    def _with_wrapped(self, found: list[tuple[int, str, float]], words: list[str], at: list[int]) -> list[tuple[int, str, float]]:
        """``found`` and the notices that only a window of a paragraph shows."""
        pairs, done = [f"{a} {b}" for a, b in zip(words, words[1:])], 0
        for i, pair in enumerate(pairs):
            if i < done or pair not in self.index:
                continue
            window = words[i:i + self.longest]
            hit = self.classify(window)
            if hit is None or hit[0] == "unknown":
                continue
            seen = set(grams(window))
            notice = max(self.templates[hit[0]], key=lambda t: len(t & seen) / len(t))
            if pair not in notice:
                continue  # it begins further on
            done = 1 + max(k for k in range(i, min(i + self.longest - 1, len(pairs))) if pairs[k] in notice)
            first, last = at[i], at[done]
            if not any(first <= line <= last and family == hit[0] for line, family, _ in found):
                # Its lines spoke of a licence that is now known.
                found = [x for x in found if not (first <= x[0] <= last and x[1] == "unknown")] + [(first, *hit)]
        return found


def scan_licenses(docs: DataFrame, sample: int = MAX_SAMPLE) -> DataFrame:
    """``docs`` with ``licenses``: (line, family, probability) of each notice.

    Lines count from 0; the whole text is judged, wrapped notices included.  A null or
    empty text has none.  Repeated rows repeat their result.
    """
    chosen = docs.where("text IS NOT NULL").select("doc_id", F.substring_index("text", "\n", 1).alias("line")) \
        .orderBy(F.xxhash64("doc_id"), "line").limit(sample).select("line")
    model = LicenseModel([row.line for row in chosen.collect()])

    @F.pandas_udf("array<struct<line:int,family:string,probability:double>>")
    def notices(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [
            {"line": line, "family": family, "probability": share} for line, family, share in model.notices(text)])
    ship_package(docs.sparkSession)
    return docs.withColumn("licenses", notices(text_of()))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document and the most probable family."""
    found = scan_licenses(read_table(spark, tables, "documents").select("doc_id", "text"))
    best = F.expr("array_max(transform(licenses, x -> struct(x.probability AS p, x.family AS family)))")
    return found.select("doc_id", best["family"].alias("family"), F.size("licenses").alias("n_notices"), "licenses")
