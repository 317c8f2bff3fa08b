"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

Two fingerprints within ``distance`` bits differ by at most
``distance // trees`` bits in one of ``trees`` disjoint ranges of bits.  Each
range has a vantage-point tree of its own: a node splits the fingerprints at
a median distance from a vantage point, and the triangle inequality says
which of them may have a partner on the other side.  Those visit the other
side as well, so that every close pair meets in one leaf.

The upper levels of the trees come from a bounded sample and deal the
distinct fingerprints out to tasks; each task goes on splitting its own leaf.
A task returns a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodstream.llm.components import connected_components
from moodstream.llm.shared import text_of, with_row_keys, written
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

SHINGLE = 4
DISTANCE = 4
TREES = 3
SEED = 42
#: Fingerprints that the upper tree levels are built from.
SAMPLE = 4_096
#: Distinct fingerprints that one task compares, about.
LEAF = 16_384
#: Below this size a task compares all pairs without splitting on.
SMALL = 2_048

_BITS = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text; zero if it has no words."""
    words = text.encode().lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        part = np.unpackbits(hashes[at:at + 4096].view(np.uint8)).reshape(-1, 64)
        counts += part.sum(axis=0, dtype=np.int64)
    return int(_BITS[2 * counts > n].sum())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with its SimHash in ``fp``, a signed 64-bit integer."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))
    ship_package(docs.sparkSession)
    return docs.withColumn("fp", simhash(text_of()))


def bit_ranges(trees: int) -> list[int]:
    """Masks of disjoint bit ranges that cover all 64 bits."""
    edges = [64 * k // trees for k in range(trees + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _apart(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask)).astype(np.int16)


def _split(points: np.ndarray, mask: int, rng: np.random.Generator) -> tuple[int, int] | None:
    """A vantage point and radius that halve the points; None if none does."""
    for vantage in rng.choice(points, 4):
        apart = _apart(points, vantage, mask)
        radius = int(np.median(apart))
        if apart.max() > radius or (radius := radius - 1) >= apart.min():
            return int(vantage), radius
    return None


def build_tree(sample: np.ndarray, mask: int, depth: int, rng: np.random.Generator) -> tuple | None:
    """(vantage, radius, inner, outer) down to ``depth`` levels."""
    if depth == 0 or len(sample) < 8 or (found := _split(sample, mask, rng)) is None:
        return None
    inside = _apart(sample, found[0], mask) <= found[1]
    return (*found, build_tree(sample[inside], mask, depth - 1, rng),
            build_tree(sample[~inside], mask, depth - 1, rng))


def _sides(apart: np.ndarray, at_home: np.ndarray, radius: int, reach: int):
    """Who goes inside and outside, and who is at home there.

    Of two residents on both sides of the border the inner one visits the
    outer side; a visitor goes wherever a resident may be in reach.
    """
    inside = apart <= radius
    near_in = inside | (~at_home & (apart <= radius + reach))
    near_out = ~inside | (apart > radius - reach)
    return (near_in, at_home & inside), (near_out, at_home & ~inside)


def route(points: np.ndarray, tree: tuple | None, mask: int, reach: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(leaf name, positions, at home there) of each leaf that points go to."""
    todo = [("", tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        name, node, rows, at_home = todo.pop()
        if not len(rows):
            continue
        if node is None:
            yield name, rows, at_home
            continue
        vantage, radius, inner, outer = node
        sides = _sides(_apart(points[rows], vantage, mask), at_home, radius, reach)
        for letter, child, (go, home) in zip("io", (inner, outer), sides):
            todo.append((name + letter, child, rows[go], home[go]))


def _hook(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair (a, b); a root is its set's smallest item."""
    while True:
        a, b = parent[a], parent[b]
        differ = a != b
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (above := parent[parent])).any():
            parent[:] = above


def leaf_links(points: np.ndarray, at_home: np.ndarray, mask: int, reach: int, distance: int) -> np.ndarray:
    """For each point the position of its set's first point, where points at
    most ``distance`` bits apart are in one set."""
    parent = np.arange(len(points))
    rng = np.random.default_rng(SEED)
    todo = [(np.arange(len(points)), at_home)]
    while todo:
        rows, home = todo.pop()
        here = rows[home]
        if not len(here):
            continue
        found = _split(points[rows], mask, rng) if len(rows) > SMALL else None
        if found is not None:
            sides = _sides(_apart(points[rows], found[0], mask), home, found[1], reach)
            # A split pays if it saves a good part of the comparisons.
            if sum(int(at.sum()) * int(go.sum()) for go, at in sides) < 0.85 * len(here) * len(rows):
                todo += [(rows[go], at[go]) for go, at in sides]
                continue
        block = max(1, (1 << 18) // len(rows))
        for at in range(0, len(here), block):
            part = here[at:at + block]
            x, y = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[rows]) <= distance)
            x, y = part[x], rows[y]
            other = x != y
            if other.any():
                _hook(parent, x[other], y[other])
    return parent


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE, trees: int = TREES) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` has one column ``fp``.  Two fingerprints are connected by the
    result exactly if a chain of close pairs connects them.
    """
    n = distinct.count()
    picked = distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))
    rng = np.random.default_rng(SEED)
    masks, reach = bit_ranges(trees), distance // trees
    forest = [build_tree(picked, mask, depth, rng) for mask in masks]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["fp"].to_numpy(np.int64).view(np.uint64)
            for number, (tree, mask) in enumerate(zip(forest, masks)):
                for leaf, rows, home in route(points, tree, mask, reach):
                    yield pd.DataFrame({"tree": number, "leaf": leaf, "fp": points[rows].view(np.int64), "home": home})

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        points = frame["fp"].to_numpy(np.int64).view(np.uint64)
        first = leaf_links(points, frame["home"].to_numpy(bool), masks[key[0]], reach, distance)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[first[linked]].view(np.int64)})

    dealt = distinct.mapInPandas(deal, "tree int, leaf string, fp long, home boolean")
    # A stated number of partitions: few bytes, but much to compare.
    return (dealt.repartition(max(2, trees << depth), "tree", "leaf")
            .groupBy("tree", "leaf").applyInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for each row of ``docs``.

    component_id is the smallest doc_id that a chain of fingerprints at most
    ``distance`` bits apart leads to.  A null text counts as empty; texts
    without words have fingerprint zero and link like any other.  Repeated
    rows repeat their result.  A null doc_id belongs to its component but
    does not name it, unless no row there has an id.
    """
    found = written(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fp"), "fingerprints")
    least = written(found.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(least.select("fp"), distance))
    joined = least.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))
    names = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    return found.join(joined.join(names, "root").select("fp", "component_id"), "fp") \
        .select("doc_id", "fp", "component_id")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Every row is a document of its own, also if its id is null or repeated.
    """
    keyed = with_row_keys(docs)
    chosen = near_copies(keyed.select(F.col("key").alias("doc_id"), "doc.text")) \
        .where("doc_id = component_id").select(F.col("doc_id.row").alias("kept"))
    return keyed.join(chosen, F.col("key.row") == F.col("kept"), "left_semi").select("doc.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(read_table(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
