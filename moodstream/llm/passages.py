"""Long byte strings that repeat across documents, by merged suffix indexes.

Every window of ``WINDOW`` bytes has an anchor: the place in it whose short
string hashes lowest.  Equal windows have equal anchors, at the same distance,
so a text falls into pieces: the runs of windows with one anchor and about one
distance.  The windows of a piece have ``CORE`` bytes in common, and pieces
can only share a window if they share that core.

Documents are dealt to blocks.  Each block sends the hashes of its pieces, not
their text, to the tasks of their cores and learns which pieces a smaller
document has as well, and which cores stand in pieces that differ.  Only of the
latter does text travel.  All this grows as the texts do, and a passage in very
many documents is sent once by each block.

Pieces that differ are indexed in two shards, each
by its Burrows-Wheeler transform, and the transforms are merged: the order of
the shards' suffixes is refined by two leading bytes in each round, from the
transforms alone.  Along the way, suffixes with a common prefix stay in one
interval; once ``WINDOW`` bytes count, the intervals are the repeated strings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import text_of
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

WINDOW = 50
#: Bytes of an anchor, and of what the windows of a piece have in common.
ANCHOR = 16
CORE = 32
#: Distances from window to anchor that go into one piece.
REACH = WINDOW - CORE
#: Windows compared at once when pieces are sifted, less one.
STEP = 6
#: Bytes of text whose pieces are found at once.
_SLICE = 1 << 18


def _mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + y
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each place on."""
    x = data.astype(np.uint64)
    for size in (1, 2, 4):
        x = x[:-size] | (x[size:] << np.uint64(8 * size))
    return _mixed(x[:-8] * np.uint64(0x9E3779B97F4A7C15), x[8:])


def _pieces_of(texts: list[bytes]) -> pd.DataFrame:
    """The pieces of some texts: text, start, n (windows), at (the anchor's
    place in the piece), core and digest (hashes)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return pd.DataFrame({name: np.zeros(0, np.int64) for name in ("text", "start", "n", "at")}
                            | {name: np.zeros(0, np.uint64) for name in ("core", "digest")})
    hashes = _hashes(data)
    # Lowest hash first, then the leftmost place.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < WINDOW - ANCHOR + 1:
        step = min(width, WINDOW - ANCHOR + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    far = place - np.arange(len(place)) >= REACH
    piece = 2 * place + far
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    for end in ends[:-1].tolist():  # no window crosses from one text to the next
        piece[max(0, end - WINDOW + 1):end] = -1
    first = np.concatenate([[0], np.nonzero(piece[1:] != piece[:-1])[0] + 1])
    n = np.diff(np.append(first, len(piece)))
    inside = piece[first] >= 0
    first, n = first[inside], n[inside]
    text = np.searchsorted(ends, first, "right")
    core = place[first] - REACH * far[first]
    last = first + n + WINDOW - 1 - ANCHOR
    digest = hashes[first] + n.astype(np.uint64)
    for at in (first + ANCHOR, first + 2 * ANCHOR, last - ANCHOR, last):
        digest = _mixed(digest, hashes[at])
    return pd.DataFrame({"text": text, "start": first - (ends - sizes)[text], "n": n, "at": place[first] - first,
                         "core": _mixed(hashes[core], hashes[core + ANCHOR]), "digest": digest})


def pieces_of(texts: list[bytes]) -> pd.DataFrame:
    """:func:`_pieces_of`, a slice of the texts at a time."""
    cuts = np.cumsum([len(text) for text in texts]) // _SLICE
    starts = [0, *(np.nonzero(np.diff(cuts))[0] + 1).tolist()]
    found = [_pieces_of(texts[a:b]) for a, b in zip(starts, [*starts[1:], len(texts)])]
    return pd.concat([some.assign(text=some["text"] + a) for some, a in zip(found, starts)], ignore_index=True)


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of texts without zero bytes.

    Sorts the rotations of every text and a zero byte behind it.  Returns the
    two bytes before each rotation (as one number), its text and its place
    there, in that order.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    after = np.arange(1, len(data) + 1)
    after[starts + sizes - 1] = starts
    before = np.empty_like(after)
    before[after] = np.arange(len(data))
    # The first eight bytes fit one number; from there, ranks double their reach.
    both, known = data.astype(np.uint64), 1
    while True:
        order = np.argsort(both) if known >= 8 else None
        if order is None:
            both = both << np.uint64(8 * known) | both[after]
        else:
            ranked = both[order]
            rank = np.empty_like(both)
            rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]), dtype=np.uint64)
            if known > sizes.max() or rank[order[-1]] == len(data) - 1:
                break
            both = rank << np.uint64(32) | rank[after]
        known *= 2
        after = after[after]
    last = before[order]
    pairs = data[before[last]].astype(np.uint16) << np.uint16(8) | data[last]
    return pairs, owner[order], order - starts[owner[order]]


def merged_intervals(one: np.ndarray, two: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge two transforms: (row in the joined pair, interval) in merged order.

    Rows of one interval begin with the same ``size`` bytes, an even number.
    """
    second = np.arange(len(one) + len(two)) >= len(one)
    interval = np.zeros(len(second), np.int32)

    def in_turn(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each shard's items in turn, wherever the merged order has its shard."""
        merged = np.empty(len(second), a.dtype)
        merged[~second], merged[second] = a, b
        return merged

    for _ in range(size // 2):
        letters = in_turn(one, two)
        order = np.argsort(letters, kind="stable")
        second, interval, letters = second[order], interval[order], letters[order]
        new = (letters[1:] != letters[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(new, out=interval[1:])
    return in_turn(np.arange(len(one)), np.arange(len(one), len(second))), interval


def repeated_windows(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of each window that also stands in a smaller document."""
    parts = [np.arange(0, len(texts), 2), np.arange(1, len(texts), 2)]
    built = [transform([texts[i] for i in part]) for part in parts]
    rows, interval = merged_intervals(built[0][0], built[1][0], WINDOW)
    text = np.concatenate([part[owner] for part, (_, owner, _) in zip(parts, built)])[rows]
    place = np.concatenate([places for _, _, places in built])[rows]
    whole = place + WINDOW <= np.array([len(t) for t in texts])[text]
    text, place, interval = text[whole], place[whole], interval[whole]
    if not len(text):
        return text, place
    first = np.concatenate([[0], np.nonzero(np.diff(interval))[0] + 1])
    least = np.repeat(np.minimum.reduceat(docs[text], first), np.diff(np.append(first, len(text))))
    later = docs[text] > least
    return text[later], place[later]


def _may_repeat(pieces: pd.Series, at: pd.Series) -> pd.Series:
    """Which pieces agree with another one around their anchors (at ``at``).

    The windows that begin from ``reach`` to ``reach + STEP`` bytes before the
    anchor have a string of WINDOW - STEP bytes in common, which must recur.
    """
    found = pd.Series(False, pieces.index)
    near = list(zip(pieces, at))
    for reach in range(0, WINDOW - ANCHOR + 1, STEP + 1):
        shared = pd.Series([piece[a - reach:a - reach + WINDOW - STEP] if a >= reach else None for piece, a in near],
                           pieces.index, object)
        found |= shared.duplicated(keep=False) & shared.notna()
    return found


def _joined(runs: pd.DataFrame) -> pd.DataFrame:
    """Runs (doc, row, start, n) in order, those that follow on each other as one."""
    doc, row, start, n = (runs[name].to_numpy() for name in ("doc", "row", "start", "n"))
    new = np.ones(len(runs), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]) | (start[1:] != start[:-1] + n[:-1])
    return runs.groupby(new.cumsum()).agg(doc=("doc", "first"), row=("row", "first"), start=("start", "first"), n=("n", "sum"))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers by byte planes, which compress well if most are small."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


class _Block:
    """The pieces of a block of documents, and the different ones among them.

    Those are in order of ``place`` (part and slot of the core) and digest,
    each with the smallest document that has it.
    """

    def __init__(self, docs: pd.DataFrame, parts: int) -> None:
        self.pieces = pieces_of(docs["text"].tolist())
        core = self.pieces["core"].to_numpy()
        place = (core & np.uint64(0xFFFFFFFF)) % np.uint64(parts) << np.uint64(32) | core >> np.uint64(36)
        digest = self.pieces["digest"].to_numpy() >> np.uint64(16)
        doc = docs["doc"].to_numpy()[self.pieces["text"].to_numpy()]
        order = np.lexsort((doc, digest, place))
        place, digest, doc = place[order], digest[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (place[1:] != place[:-1]) | (digest[1:] != digest[:-1])
        self.place, self.digest, self.doc = place[new], digest[new], doc[new]
        which = np.cumsum(new) - 1
        self.which, self.later = np.empty_like(which), np.empty_like(new)
        self.which[order], self.later[order] = which, doc > self.doc[which]

    def questions(self, block: int) -> pd.DataFrame:
        """What the task of each part must know of this block's pieces."""
        part = (self.place >> np.uint64(32)).astype(np.int32)
        first = np.nonzero(np.diff(part, prepend=-1))[0]
        cuts = list(zip(first, [*first[1:], len(part)]))
        slots = self.place.astype(np.uint32)
        return pd.DataFrame({
            "part": part[first], "block": np.full(len(first), block, np.int32),
            "slots": [_packed(np.diff(slots[a:b], prepend=np.uint32(0))) for a, b in cuts],
            # 48 bits, beside those of the place.
            "digests": [_packed(self.digest[a:b]) for a, b in cuts],
            "docs": [_packed(self.doc[a:b]) for a, b in cuts]})


#: Answers on a piece: a smaller document has it too; others differ around its core.
_COPY, _OPEN = 1, 2


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Compare the pieces of all blocks whose cores belong to one part."""
    slots = [np.cumsum(_unpacked(data, np.uint32), dtype=np.uint32) for data in asked["slots"]]
    ends = np.cumsum([len(some) for some in slots])
    slot = np.concatenate(slots)
    digest = np.concatenate([_unpacked(data, np.uint64) for data in asked["digests"]])
    doc = np.concatenate([_unpacked(data, np.int64) for data in asked["docs"]])
    answers = np.zeros(len(slot), np.uint8)
    order = np.argsort(slot)
    same = slot[order[1:]] == slot[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)]
    if len(order):
        order = order[np.lexsort((doc[order], digest[order], slot[order]))]
        slot, digest, doc = slot[order], digest[order], doc[order]
        core = np.append(True, slot[1:] != slot[:-1])
        piece = core | np.append(True, digest[1:] != digest[:-1])
        copy = doc > doc[piece][np.cumsum(piece) - 1]
        first = np.nonzero(core)[0]
        differ = (np.add.reduceat(piece, first, dtype=np.int64) > 1) \
            & (np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first))
        answers[order] = np.where(copy, _COPY, np.where(differ[np.cumsum(core) - 1], _OPEN, 0))
    return pd.DataFrame({"block": asked["block"], "part": asked["part"],
                         "answers": [some.tobytes() for some in np.split(answers, ends[:-1])]})


def _settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows among the pieces of text that met in a task."""
    known = frame["piece"].isna()
    out = [frame.loc[known, ["doc", "row", "start"]].assign(n=frame.loc[known, "at"])]
    rest = frame[~known]
    rest = rest[_may_repeat(rest["piece"], rest["at"])].reset_index(drop=True)
    if len(rest):
        # Zero bytes end texts in the index; another rare byte stands for them.
        texts = [piece.replace(b"\0", b"\xff") for piece in rest["piece"]]
        text, place = repeated_windows(texts, rest["doc"].to_numpy())
        found = rest.iloc[text][["doc", "row"]].assign(start=rest["start"].to_numpy()[text] + place)
        out.append(_joined(found.drop_duplicates().sort_values(["doc", "row", "start"]).assign(n=1)))
    return pd.concat(out)[["doc", "row", "start", "n"]]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc, row, start, n): runs of windows that also stand in a smaller doc.

    ``docs`` has doc (long), row (long, tells rows of one doc apart), text
    (binary) and block, by which it is partitioned.
    """
    parts = tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(docs: pd.DataFrame) -> pd.DataFrame:
        return _Block(docs, parts).questions(docs["block"].iloc[0])

    def cut(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(answers):
            return pd.DataFrame({name: [] for name in ("core", "doc", "row", "start", "piece", "at")})
        block = _Block(docs, parts)
        found = np.frombuffer(b"".join(answers.sort_values("part")["answers"]), np.uint8)[block.which]
        copy = block.later | (found == _COPY)
        pieces = block.pieces.assign(doc=docs["doc"].to_numpy()[block.pieces["text"]],
                                     row=docs["row"].to_numpy()[block.pieces["text"]])
        runs = _joined(pieces[copy]).rename(columns={"n": "at"}).assign(piece=None)
        rest = pieces[~copy & (found == _OPEN)]
        texts = docs["text"].tolist()
        rest = rest.assign(core=rest["core"].to_numpy().view(np.int64), piece=[
            texts[i][a:a + n + WINDOW - 1] for i, a, n in zip(rest["text"], rest["start"], rest["n"])])
        return pd.concat([runs.assign(core=runs["row"] ^ runs["start"]), rest])[["core", "doc", "row", "start", "piece", "at"]]

    answers = docs.groupBy("block").applyInPandas(ask, "part int, block int, slots binary, digests binary, docs binary") \
        .groupBy("part").applyInPandas(_answer, "block int, part int, answers binary")
    pieces = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        cut, "core long, doc long, row long, start long, piece binary, at long")
    # Several groups for each task even out.
    return (pieces.withColumn("part", F.pmod("core", F.lit(8 * tasks))).repartition(tasks, "part")
            .groupBy("part").applyInPandas(_settle, "doc long, row long, start long, n long"))


def _without(docs: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """The texts of a block without the bytes under its runs of windows."""
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for doc, row, start, n in zip(*(runs[name].tolist() for name in ("doc", "row", "start", "n"))):
        found.setdefault((doc, row), []).append((start, n))
    out = []
    for doc, row, unnamed, data in zip(*(docs[name].tolist() for name in ("doc", "row", "unnamed", "text"))):
        kept, at, spans, last = [], 0, 0, -1
        for start, n in sorted(found.get((doc, row), ())):
            if start > last:
                kept.append(data[at:start])
                spans += 1
            at = last = max(last, start + n + WINDOW - 1)
        rest = b"".join([*kept, data[at:]])
        out.append((doc, unnamed, rest, len(data), len(data) - len(rest), spans))
    return pd.DataFrame(out, columns=["doc", "unnamed", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``, the bytes that remain.

    A byte goes if a window over it also stands in a document with a smaller
    id.  Windows are judged on the input.  A null text counts as empty, a null
    doc_id as the smallest; rows of one doc_id do not remove from each other.
    Adds n_bytes, n_removed and n_spans (runs of removed bytes).
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc", "row"), F.lit(4 * tasks)).cast("int").alias("block")
    # One exchange of the texts serves all three passes over them.
    rows = (docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text_of()).alias("row"),
                        F.col("doc_id").isNull().alias("unnamed"), text_of().cast("binary").alias("text"))
            .select("*", block).repartition(tasks, "block"))
    runs = repeated_runs(rows).select("*", block)
    found = rows.groupBy("block").cogroup(runs.groupBy("block")).applyInPandas(
        _without, "doc long, unnamed boolean, kept binary, n_bytes long, n_removed long, n_spans long")
    doc_id = F.when(~F.col("unnamed"), F.col("doc")).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return found.select(doc_id, "kept", "n_bytes", "n_removed", "n_spans")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes removed from every document, and a digest of the rest."""
    found = without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
