"""Structure repair of conversations: the cheapest edits to a well-formed order.

A well-formed conversation is empty, or an optional system turn and then user
and assistant turns in alternation, the assistant last.  Rows can be kept (K),
given the role that fits (R) or deleted (D), and empty turns inserted (I).  Blank
and repeated rows must go; a row whose text breaks off costs extra if it stays.

The search uses precomputed blocks (the method of Four Russians).  What the rest
of a conversation costs from each state of the grammar is a vector of four
numbers, and less its minimum only few such vectors exist.  So a table holds, for
every vector and every block of rows, the vector in front of the block.  A
conversation is read from its end, one look-up a block.  Then each block is
expanded backward from the vector behind it, and edits are chosen from its start:
among equally cheap ones the first letter in the alphabet.

Only one byte a row is held for a conversation, as in the result; texts stream
by in order.  A conversation is one row of the result, so its rows meet in one task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodstream.llm.shared import SPACES
from moodstream.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows in a precomputed block.
BLOCK = 3

#: The grammar: state -> (state, role) that a new or re-roled turn leads to.
#: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
_STATES = tuple(_NEXT)
#: Role initials as they appear in a symbol; any other role is the last one.
_INITIALS = "sua"
#: A symbol is 0 for a row that must go, else 1 + 2 * initial + truncated.
_SYMBOLS = range(1 + 2 * (len(_INITIALS) + 1))


def _kept(state: int, initial: int) -> int | None:
    """The state that a row with this role leads to, or None if it may not stay."""
    if initial == 0:
        return 1 if state == 0 else None
    return _NEXT[state][0] if initial < 3 and _NEXT[state][1][0] == _INITIALS[initial] else None


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs from each state when turns may be inserted first."""
    for _ in _STATES:
        costs = [min(cost, INSERT + costs[_NEXT[state][0]]) for state, cost in enumerate(costs)]
    return costs


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """(cost to the end, letter, next state) of each edit of one row, by letter."""
    yield DELETE + after[state], "D", state
    if symbol:
        initial, truncated = divmod(symbol - 1, 2)
        extra = TRUNCATED * truncated
        kept = _kept(state, initial)
        if kept is not None:
            yield extra + after[kept], "K", kept
        yield REROLE + extra + after[_NEXT[state][0]], "R", _NEXT[state][0]


@cache
def _before(symbol: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The vector in front of one row, less its minimum, and that minimum."""
    costs = _with_inserts([min(_edits(symbol, state, after))[0] for state in _STATES])
    least = min(costs)
    return tuple(cost - least for cost in costs), least


_END = tuple(_with_inserts([0, 99, 99, 0]))


@cache
def _tables() -> tuple[list[tuple[int, ...]], dict[bytes, list[tuple[int, int]]]]:
    """All vectors, and for every block its (vector in front, cost) by vector."""
    vectors, numbers = [_END], {_END: 0}
    for vector in vectors:  # grows while it is read
        for symbol in _SYMBOLS:
            found = _before(symbol, vector)[0]
            if found not in numbers:
                numbers[found] = len(vectors)
                vectors.append(found)

    def behind(block: tuple[int, ...], vector: tuple[int, ...]) -> tuple[int, int]:
        total = 0
        for symbol in reversed(block):
            vector, cost = _before(symbol, vector)
            total += cost
        return numbers[vector], total
    return vectors, {bytes(block): [behind(block, vector) for vector in vectors]
                     for size in range(1, BLOCK + 1) for block in product(_SYMBOLS, repeat=size)}


@cache
def _block_edits(block: bytes, behind: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first of the cheapest edits of a block, and the state they lead to."""
    vectors = [behind]
    for symbol in reversed(block):
        vectors.append(_before(symbol, vectors[-1])[0])
    letters = []
    for symbol, after in zip(block, reversed(vectors[:-1])):
        while True:
            inserted = _NEXT[state][0]
            costs = _with_inserts([min(_edits(symbol, s, after))[0] for s in _STATES])
            options = [*_edits(symbol, state, after), (INSERT + costs[inserted], "I", inserted)]
            _, letter, state = min((o for o in options if o[0] == costs[state]), key=lambda o: o[1])
            letters.append(letter)
            if letter != "I":
                break
    return "".join(letters), state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of rows given as symbols."""
    vectors, table = _tables()
    behind, total = array("i", [0]), 0
    starts = range(0, len(symbols), BLOCK)
    for start in reversed(starts):
        number, cost = table[symbols[start:start + BLOCK]][behind[-1]]
        behind.append(number)
        total += cost
    total += vectors[behind.pop()][0]
    state, letters = 0, []
    for start in starts:
        done, state = _block_edits(symbols[start:start + BLOCK], vectors[behind.pop()], state)
        letters.append(done)
    while state in (1, 2):
        state = _NEXT[state][0]
        letters.append("I")
    return total, "".join(letters)


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string")
_TURNS = "conv_id long, place long, edit string, role string, text string"
_DIGEST = f"{_REPORT}, repaired_sha256 string"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    while some := list(islice(rows, 1_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                          zip(zip(*some), arrow)], schema=arrow)


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report per conversation from its rows (conv_id, turn, initial, fault)."""
    def reports() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            symbols, faults, turns = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0
            first = last = before = None
            illegal = 0
            for _, turn, initial, fault in rows:
                if initial is None:  # only names the conversation
                    continue
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    faults[fault] += 1
                kind = _INITIALS.find(initial) if initial else -1
                symbols.append(0 if fault in ("blank", "duplicate") else
                               1 + 2 * (kind if kind >= 0 else len(_INITIALS)) + (fault == "truncated"))
            gaps = last - first + 1 - turns if turns else 0
            yield (conv_id, gaps, *faults.values(), illegal, *cheapest_edits(bytes(symbols)))
    return _batches(reports(), _REPORT)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Each report with the repaired turns (edit, role, text) of its conversation."""
    def turns(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        state = 0
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(rows)[1:]
            if edit == "D":
                continue
            if edit == "K":
                state = _kept(state, _INITIALS.index(role[0]))
            else:
                state, role = _NEXT[state]
            yield edit, role, text
    for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
        report = next(rows)[3]
        yield report, turns(report["audit"], (row[:3] for row in rows))


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((report["conv_id"], place, *turn) for report, turns in _repaired(batches)
                     for place, turn in enumerate(turns)), _TURNS)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for report, turns in _repaired(batches):
            digest, mark = hashlib.sha256(), ""
            for _, role, text in turns:
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            yield (*report.values(), digest.hexdigest())
    return _batches(digests(), _DIGEST)


#: Order of the rows of a conversation.
_ORDER = ("turn", "role", "opening", "told")


def _prepared(rows: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                       F.substring(text, 1, 32).alias("opening"),
                       F.sha2(F.concat(role, F.lit("\0"), text), 256).alias("told"))


def repair_reports(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that mend it.

    ``rows`` holds conv_id, turn, role and text.  gaps counts missing turn
    numbers; blank, duplicate and truncated count rows by their first fault;
    illegal counts neighbours whose roles may not follow each other.  audit has
    one letter per edit, in order.

    Rows are ordered by turn (null first), then role and text.  A null role or
    text counts as empty.  Rows without conv_id form one conversation.  Other
    columns are ignored.  Conversations named only in ``ids`` are reported with
    zeros; without any rows there is no report.
    """
    ship_package(rows.sparkSession)
    text = F.rtrim(F.col("text"), F.lit(SPACES))
    # What the text shows is found first, so that no text is shuffled.
    slim = _prepared(rows).select(
        "conv_id", *_ORDER, F.substring("role", 1, 1).alias("initial"), (text == "").alias("blank"),
        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("truncated"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "told").orderBy("turn"))
    slim = slim.withColumn("fault", F.when(F.col("blank"), "blank").when(copy > 1, "duplicate")
                           .when(F.col("truncated"), "truncated"))
    if ids is not None:
        slim = slim.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    return (slim.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
            .select("conv_id", "turn", "initial", "fault").mapInArrow(_report, _REPORT))


def _with_reports(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """All rows in order, each conversation led by its report."""
    report = F.struct(*reports.columns).alias("report")
    return (_prepared(rows).unionByName(reports.select("conv_id", report), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), *_ORDER)
            .select("conv_id", "role", "text", "report"))


def repaired_turns(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of their reports.

    conv_id, place (from 0), edit (K, R or I), role and text.  An inserted turn
    has an empty text.
    """
    return _with_reports(rows, reports).mapInArrow(_turns, _TURNS)


def repair_digests(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """``reports`` with the digest of each repaired conversation, written as
    ``role:text`` lines."""
    return _with_reports(rows, reports).mapInArrow(_digests, _DIGEST)
