"""A Merkle manifest of a dataset: one digest for all rows, a proof for each.

Every row is a leaf.  The leaves of a source form a tree in which three
neighbours share a parent, and the roots of the sources form one more such
tree.  A row's proof lists the siblings on its way to the root: with it, anyone
can check a copy of the row against the root alone.

Trees are computed by time-forward processing.  A node's label is its level and
position; a priority queue ordered by label delivers child digests to parents,
then a reversed sweep delivers to each node the part of its proof that lies
above it.  Trees are cut into blocks of ``FAN_IN ** BLOCK_LEVELS`` neighbours.
A task holds the queue of one block; between blocks the messages travel through
Spark's shuffle.  No task or driver ever holds a whole source.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.window import Window

from moodstream.llm.shared import written
from moodstream.session import ship_package

#: Consecutive nodes under one parent.
FAN_IN = 3
#: Levels that one task computes at a time: 6,561 nodes at most.
BLOCK_LEVELS = 8

#: The fields of a row that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree string, n long, at long, digest string"


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each led by its length so that none can run
    into the next; a null field counts as ``-``."""
    def told(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[told(field) for field in fields]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their position within ``tree``, and its size ``n``.

    Rows are sorted over all partitions; only their counts per tree and
    partition are added up, so a tree of any size is spread over many tasks.
    """
    placed = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("place", 33).alias("part")
    runs = placed.groupBy("tree", part).agg(F.min("place").alias("start"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = runs.select("tree", "part", F.sum("size").over(tree).alias("n"), (before - F.col("start")).alias("shift"))
    return (placed.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def _levels(n: int, limit: int) -> int:
    """Levels that a block of a tree with ``n`` nodes rises, ``limit`` at most."""
    levels, width = 0, 1
    while width < n and levels < limit:
        levels, width = levels + 1, width * FAN_IN
    return levels


def _deliver(queue: list[tuple], visit: Callable[[tuple, list], Iterable[tuple]]) -> None:
    """Hand each node, by rising label, the messages sent to it; what ``visit``
    returns is sent on."""
    heapq.heapify(queue)
    while queue:
        label, inbox = queue[0][0], []
        while queue and queue[0][0] == label:
            inbox.append(heapq.heappop(queue)[1])
        for message in visit(label, inbox):
            heapq.heappush(queue, message)


def _rise(at: list[int], digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The digests that each node of a block receives from its children; a node
    of level 0 receives its own, the level above the top the block's digest."""
    received: dict[tuple[int, int], list[str]] = {}

    def visit(label: tuple[int, int], inbox: list) -> list[tuple]:
        level, position = label
        received[label] = [digest for _, digest in inbox]
        if level > levels:
            return []
        digest = received[label][0] if level == 0 else \
            hashlib.sha256("".join(received[label]).encode()).hexdigest()
        return [((level + 1, position // FAN_IN), (position % FAN_IN, digest))]
    _deliver([((0, a), (0, digest)) for a, digest in zip(at, digests)], visit)
    return received


def _block_digest(limit: int, nodes: pa.Table) -> pa.Table:
    """The nodes of one block as the single node they become."""
    tree, n = nodes["tree"][0].as_py(), nodes["n"][0].as_py()
    levels = _levels(n, limit)
    received = _rise(nodes["at"].to_pylist(), nodes["digest"].to_pylist(), levels)
    digest = received[max(received)][0]
    width = FAN_IN ** levels
    top = nodes["at"][0].as_py() // width
    return pa.table({"tree": [tree], "n": [-(-n // width)], "at": [top], "digest": [digest]})


def _block_proofs(limit: int, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """``nodes`` of one block with their proofs, from the proof of its top."""
    levels = _levels(nodes["n"][0].as_py(), limit)
    at = nodes["at"].to_pylist()
    received = _rise(at, nodes["digest"].to_pylist(), levels)
    proofs: dict[int, list[str]] = {}

    def visit(label: tuple[int, int], inbox: list) -> list[tuple]:
        level, position = -label[0], -label[1]
        if level == 0:
            proofs[position] = inbox[0]
            return []
        children = received[level, position]
        return [((1 - level, -(FAN_IN * position + i)),
                 ["".join(children[:i]), "".join(children[i + 1:]), *inbox[0]]) for i in range(len(children))]
    _deliver([((-levels, -(at[0] // FAN_IN ** levels)), above["proof"][0].as_py())], visit)
    return nodes.append_column("proof", pa.array([proofs[a] for a in at], pa.list_(pa.string())))


def _blocks(nodes: DataFrame, limit: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"at div {FAN_IN ** limit}L"))


def _roots(leaves: DataFrame, limit: int) -> list[DataFrame]:
    """The nodes at the edges of the blocks, from the leaves to the roots."""
    rounds = [leaves.select("tree", "n", "at", "digest")]
    while (rounds[-1].agg(F.max("n")).first()[0] or 0) > 1:
        risen = _blocks(rounds[-1], limit).groupBy("tree", "block") \
            .applyInArrow(lambda block: _block_digest(limit, block), _NODE)
        rounds.append(written(risen, "tree-nodes"))
    return rounds


def _proofs(rounds: list[DataFrame], leaves: DataFrame, above: DataFrame, limit: int) -> DataFrame:
    """``leaves`` with ``proof``, given the ``proof`` of each ``tree``'s root."""
    proved = above.select("tree", F.lit(0).cast("long").alias("at"), "proof")
    for nodes in [*rounds[-2:0:-1], leaves]:
        above = proved.select("tree", F.col("at").alias("block"), "proof").groupBy("tree", "block")
        blocks = _blocks(nodes, limit)
        schema = StructType([*blocks.schema.fields, StructField("proof", ArrayType(StringType()))])
        proved = blocks.groupBy("tree", "block").cogroup(above) \
            .applyInArrow(lambda block, top: _block_proofs(limit, block, top), schema)
    return proved.drop("block")


def dataset_manifest(docs: DataFrame, received: Column | None = None,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """doc_id, source, leaf, subroot, root and proof of every row of ``docs``.

    ``proof`` holds, level by level up to the root, the joined digests of the
    siblings left and right of the path (two strings a level, perhaps empty).
    ``received`` is a struct with the ``FIELDS`` of a copy of the row; its
    digest is returned as ``received_leaf``, to be checked with :func:`fold`.

    Within a source, leaves are ordered by doc_id (null first), then by digest,
    so rows that share an id have a defined place and equal rows equal leaves.
    Rows without source form a source of their own, before all others.  Other
    columns of ``docs`` are ignored; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    leaf = leaf_digest(*[F.col(name) for name in FIELDS])
    claimed = leaf_digest(*[received[name] for name in FIELDS]) if received is not None else leaf
    # The mark keeps a source without name apart from one with an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = _numbered(docs.select("doc_id", tree.alias("tree"), leaf.alias("digest"),
                                   claimed.alias("received_leaf")), ["doc_id", "digest"])
    rounds = _roots(leaves, block_levels)
    sources = _numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top = _roots(sources, block_levels)
    root = top[-1].first()
    start = docs.sparkSession.createDataFrame([("", [])] if root else [], "tree string, proof array<string>")
    subroots = written(_proofs(top, sources, start, block_levels), "source-proofs") \
        .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof")
    proved = _proofs(rounds, leaves, subroots, block_levels).join(subroots.drop("proof"), "tree")
    return proved.select(
        "doc_id", F.expr("CASE WHEN tree != '' THEN substring(tree, 2) END").alias("source"),
        F.col("digest").alias("leaf"), "received_leaf", "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), "proof")


def fold(leaf: str, proof: str) -> Column:
    """The root that a leaf and the siblings of ``proof`` lead to."""
    return F.expr(f"""CASE WHEN size({proof}) = 0 THEN {leaf}
        ELSE aggregate(sequence(1, size({proof}) div 2), {leaf},
            (node, i) -> sha2(concat({proof}[2 * i - 2], node, {proof}[2 * i - 1]), 256)) END""")


def checked_rows(manifest: DataFrame) -> DataFrame:
    """Each row of a manifest with the verdict on its received copy."""
    checked = manifest.withColumn("folded_root", fold("received_leaf", "proof"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
