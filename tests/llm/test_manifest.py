"""The Merkle manifest against a plain tree built level by level.

All rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from moodstream.llm.manifest import FIELDS, checked_rows, dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, per node, the siblings of every level."""
    proofs: list[list[str]] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // 3 * 3
            proofs[i] += [nodes[k] for k in range(run, min(run + 3, len(nodes))) if k != at]
            places[i] = at // 3
        nodes = [_digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> set[tuple]:
    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(),
                                           r[0] is not None, r[0] or 0, _leaf(r))):
        sources.setdefault(row[1], []).append(row)
    trees = [_tree([_leaf(row) for row in members]) for members in sources.values()]
    root, above = _tree([subroot for subroot, _ in trees])
    return {(row[0], _leaf(row), subroot, root, _digest("".join(own + top)))
            for members, (subroot, proofs), top in zip(sources.values(), trees, above)
            for row, own in zip(members, proofs)}


ROWS = [*[(i, "hot", "en", i, f"text {i}\nend") for i in range(100)],
        *[(i, f"s{i % 5}", None, None, "é\n" * i) for i in range(100, 111)],
        (200, None, "en", 3, "abc"), (201, "", "en", 0, ""), (202, "one", "en", 0, None),
        (None, "hot", "en", 1, "no id"), (None, "hot", "en", 1, "nor here"), (5, "hot", "en", 1, "the id of another"),
        (203, "long", "en", 1, "word " * 100_000)]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_plain_tree_for_any_block_size(spark, levels):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns({"at": F.lit("mine"), "tree": F.lit(1), "proof": F.lit(2)})
    got = checked_rows(dataset_manifest(docs.repartition(5), block_levels=levels)).collect()
    assert len(got) == len(ROWS)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == _expected(ROWS)
    assert all(r.verified for r in got)


def test_only_changed_copies_fail(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    text = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    copy = F.struct(*[text.alias("text") if name == "text" else F.col(name) for name in FIELDS])
    got = checked_rows(dataset_manifest(docs, copy)).collect()
    changed = {_leaf(row) for row in ROWS if row[0] is not None and row[0] % 2 == 0 and "\n" in (row[4] or "")}
    assert {r.leaf for r in got if not r.verified} == changed


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame(ROWS[:1], SCHEMA)
    row = checked_rows(dataset_manifest(one)).first()
    assert row.root == row.subroot == row.leaf == _leaf(ROWS[0])
    assert row.verified and row.proof_sha256 == _digest("")
    assert dataset_manifest(one.where("false")).count() == 0
