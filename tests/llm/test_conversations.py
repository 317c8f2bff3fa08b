"""Conversation repair against a shortest-path search over all edits.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random

import pytest
from pyspark.sql import functions as F

from moodstream.llm.conversations import cheapest_edits, repair_digests, repair_reports, repaired_turns

NEEDED = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def _search(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the first by alphabet among ties."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        needed = NEEDED[last][0]
        heapq.heappush(queue, (cost + 3, edits + "I", at, needed))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, needed))
                if initial == needed or (initial, last) == ("s", ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, initial))


def _symbols(rows: list[tuple[str, str | None]]) -> bytes:
    return bytes(0 if fault == "blank" else 1 + 2 * "suax".index(initial) + (fault == "truncated")
                 for initial, fault in rows)


@pytest.mark.parametrize("seed", range(5))
def test_blocks_find_the_cheapest_edits(seed):
    rng = random.Random(seed)
    for _ in range(400):
        rows = [(rng.choice("suuaax"), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 14))]
        assert cheapest_edits(_symbols(rows)) == _search(rows)


def test_a_very_long_conversation():
    rows = [("u", None), ("a", None)] * 150_000
    assert cheapest_edits(_symbols(rows)) == (0, "K" * 300_000)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Hi."), (2, 1, "user", "Are you there?"), (2, 4, "assistant", "Yes."), (2, 4, "assistant", "Yes."),
    (3, None, "user", " \t"), (3, None, None, None), (3, 5, "assistant", "I was cut"),
    (4, 0, "tool", "Result."), (4, 0, "assistant", "Same turn."),
    (None, 0, "user", "No id."), (None, 1, "assistant", "None here either."),
    (5, 0, "user", "long " * 100_000 + "."), (5, 1, "assistant", "Ok.")]


def test_reports_and_repaired_turns(spark):
    table = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string") \
        .withColumns({name: F.lit("mine") for name in ("told", "fault", "audit", "report", "initial")}).repartition(5)
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    reports = repair_reports(table, ids)
    got = {row[0]: tuple(row[1:]) for row in reports.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 7, "KIKKD"),
        3: (0, 2, 0, 1, 1, 12, "DDD"), 4: (0, 0, 0, 0, 1, 6, "RR"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    turns: dict = {}
    for row in repaired_turns(table, reports).orderBy("conv_id", "place").collect():
        turns.setdefault(row.conv_id, []).append((row.role, row.text))
    assert turns[1] == [(role, text) for conv_id, _, role, text in ROWS if conv_id == 1]
    for told in turns.values():
        roles = [role for role, _ in told if role != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2)
    digests = repair_digests(table, reports).select("conv_id", "repaired_sha256")
    written = repaired_turns(table, reports).groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("lines"))
    plain = {row.conv_id: row.digest for row in written.select(
        "conv_id", F.sha2(F.array_join("lines.line", "\n"), 256).alias("digest")).collect()}
    empty = F.sha2(F.lit(""), 256)
    nothing = spark.range(1).select(empty).first()[0]
    assert {row.conv_id: row.repaired_sha256 for row in digests.collect()} == {
        conv_id: plain.get(conv_id, nothing) for conv_id in got}


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    reports = repair_reports(none)
    assert reports.count() == 0 and repair_digests(none, reports).count() == 0
