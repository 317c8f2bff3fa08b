"""Benchmark passages in documents, edited copies included.

Texts are compared as sequences of lower-case words.  An item is cut into one
segment more than the edits that its copies may have, so each copy holds one
segment whole.  Wherever a document has the words of a segment, the edit
distance over words between the item and the text around decides.  No copy
within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import text_of, with_row_keys
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

#: Word edits that an item's copy may have, as a share of the item's words.
EDITS = 0.2
#: Items that one pass over the documents looks for.
BLOCK = 50_000
#: Words of the shortest item that is looked for.
SHORTEST = 4

#: Bits of a key that a first, quick look-up uses.
_QUICK = 22


def _mixed(codes: np.ndarray, salt: int) -> np.ndarray:
    """64 random bits for each word code."""
    x = (codes.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _codes(text: str) -> np.ndarray:
    words = text.encode().lower().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def segment_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash keys of all runs of ``size`` words, by first word."""
    n = max(0, len(codes) - size + 1)
    words, keys = _mixed(codes, 1), np.full(n, size, np.uint64)
    for k in range(size):
        keys = (keys ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys


def segments(length: int) -> list[tuple[int, int]]:
    """(first word, words) of the segments of an item of this many words."""
    parts = int(EDITS * length) + 1
    edges = [length * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(least edit distance of the item to any part of the text, its end)."""
    masks: dict[int, int] = {}
    for i, code in enumerate(item.tolist()):
        masks[code] = masks.get(code, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, score, best = full, 0, len(item), (len(item), 0)
    for end, code in enumerate(text.tolist(), 1):
        match = masks.get(code, 0)
        diagonal = ((((match & rises) + rises) ^ rises) | match | falls) & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        best = min(best, (score, end))
    return best


class ItemIndex:
    """Segments of a block of items, by size and key."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        self.items = [_codes(text or "") for _, text in items]
        self.keys: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for number, codes in enumerate(self.items):
            if len(codes) < SHORTEST:
                continue
            for start, size in segments(len(codes)):
                key = int(segment_keys(codes[start:start + size], size)[0])
                self.keys.setdefault(size, {}).setdefault(key, []).append((number, start))
        self.quick = {}
        for size, table in self.keys.items():
            self.quick[size] = np.zeros(1 << _QUICK, bool)
            self.quick[size][np.fromiter(table, np.uint64, len(table)) >> np.uint64(64 - _QUICK)] = True

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item_id, first word, end word, edits) of the closest
        copy of each item in each text."""
        coded = [_codes(text) for text in texts]
        ends = np.cumsum([len(codes) for codes in coded])
        joined = np.concatenate([*coded, np.zeros(0, np.uint32)])
        seen, found = set(), {}
        for size, known in self.keys.items():
            keys = segment_keys(joined, size)
            starts = np.nonzero(self.quick[size][keys >> np.uint64(64 - _QUICK)])[0]
            for start, key in zip(starts.tolist(), keys[starts].tolist()):
                if key not in known:
                    continue
                text = int(np.searchsorted(ends, start, side="right"))
                first, last = int(ends[text]) - len(coded[text]), int(ends[text])
                for number, offset in known[key]:
                    item, begin = self.items[number], start - offset
                    if (text, number, begin) in seen:
                        continue
                    seen.add((text, number, begin))
                    slack = int(EDITS * len(item))
                    low = max(first, begin - slack)
                    edits, end = best_match(item, joined[low:min(last, begin + len(item) + slack)])
                    if edits <= slack and ((text, number) not in found or edits < found[text, number][2]):
                        end += low - first
                        found[text, number] = max(0, end - len(item)), end, edits
        return [(text, self.ids[number], *span) for (text, number), span in sorted(found.items())]


def _batches(texts: list[str], size: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """(number of the first text, texts) in batches of about ``size`` characters."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield first, texts[first:i + 1]
            first, total = i + 1, 0
    yield first, texts[first:]


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, edits) of items in documents.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A row per
    document and item with a copy, for the closest one.  Items of fewer than
    four words, null and empty texts match nothing; repeated rows repeat
    their result.  Items are taken in blocks of bounded size, each in one
    pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    n_blocks = max(1, -(-usable.count() // BLOCK))
    schema = "doc_id long, item_id long, first_word int, end_word int, edits int"
    found = spark.createDataFrame([], schema)
    for block in range(n_blocks):
        chosen = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        index = spark.sparkContext.broadcast([(r.item_id, r.text) for r in chosen.collect()])

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            known = ItemIndex(index.value)
            for frame in frames:
                ids = frame["doc_id"].astype("Int64").tolist()
                rows = [(ids[first + number], *hit) for first, texts in _batches(frame["text"].tolist())
                        for number, *hit in known.find(texts)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "end_word", "edits"]) \
                    .astype({"doc_id": "Int64", "item_id": "Int64"})
        part = docs.select("doc_id", text_of().alias("text")).mapInPandas(search, schema)
        found = part if n_blocks == 1 else found.union(part)
    return found


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no passage of the table ``benchmark``.

    Every row is a document of its own, also if its id is null or repeated.
    """
    keyed = with_row_keys(docs)
    leaks = find_passages(keyed.select(F.col("key.row").alias("doc_id"), "doc.text"), read_table(spark, tables, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return keyed.join(leaks, F.col("key.row") == F.col("leak"), "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of the table ``benchmark`` in the table ``documents``."""
    return find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
