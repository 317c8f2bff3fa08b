"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.shared import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``larger`` moves the neighbours above the node, otherwise those below it
    and the node itself.  Components stay as they are.
    """
    both = links.union(links.select("b", "a")) if larger else links
    lowest = both.groupBy("a").agg(F.min("b").alias("least")) \
        .withColumn("least", F.least("a", "least"))
    joined = both.join(lowest, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("node"))
    moved = moved.where("a > node" if larger else "true").select("a", "b")
    if not larger:
        moved = moved.union(lowest.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node reachable.

    ``links`` has two columns ``a`` and ``b`` of one orderable type without
    nulls.  Alternates two star contractions until nothing moves; the number
    of passes grows with the logarithm of the component size.  Every pass is
    written to the shared folder.  No links give no rows.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a != b").distinct()
    current, before = written(ordered, "links"), None
    while True:
        # Equal sets of links have equal counts and sums of hashes.
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        current = written(_star(_star(current, larger=True), larger=False), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(current.select("b", "b").distinct())
