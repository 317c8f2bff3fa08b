"""Repeated lines across documents, near copies included.

A line goes if an earlier line (by document id, then place) equals it or is
at most ``EDITS`` edits away; the earliest stays, and so do blank lines.  The
search is an edit join by segments.  A line is cut into one segment more than
the edits allowed, so a near copy holds one segment whole.  Each line offers
its segments under its own length, and asks for the substrings that a shorter
or equally long line's segments can have become: only those places from which
the rest can still match within the edits.  A banded edit distance decides.

Many different lines can share a segment, such as a notice with a date in it.
They are not compared each with each: for one edit, lines that share a segment
meet again by all their text but a short piece, then by all but one letter, and
each is compared with the earliest line it meets there.  So the work grows with
the lines, however many share a segment.  For more edits, lines that share a
segment are compared each with each.

Everything is built-in SQL functions.  Lines are compared by number and hash;
text is only looked up for lines that share a segment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.shared import WORD, text_of, with_row_keys, written
from moodstream.sources.tables import read_table

EDITS = 1
#: Shorter lines go only if an earlier line equals them.
MIN_CHARS = 30


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start from 0, size) of each segment of a line of this length."""
    small, parts = F.floor(length / (edits + 1)), edits + 1
    extra = length - small * parts  # the last segments take one letter more
    spans, start = [], F.lit(0)
    for i in range(parts):
        size = small + F.when(i >= parts - extra, 1).otherwise(0)
        spans.append((start, size))
        start = start + size
    return spans


def _key(line: Column, length: Column, segment: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(segment), F.substring(line, start + 1, size))


def offered(line: Column, edits: int = EDITS) -> Column:
    """Keys of a line's own segments."""
    length = F.length(line)
    return F.array(*[_key(line, length, i, *span) for i, span in enumerate(_segments(length, edits))])


def asked(line: Column, edits: int = EDITS) -> Column:
    """Keys of the segments that a near copy of at most this length may have.

    Without those that the line itself offers.
    """
    keys = []
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for i, (start, size) in enumerate(_segments(length, edits)):
            low = max(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            keys += [_key(line, length, i, start + shift, size) for shift in range(low, high + 1) if shorter or shift]
    return F.array(*keys)


def _met(keys: DataFrame) -> DataFrame:
    """The rows (key, asks, ...) whose key one line offers and another has too."""
    same = Window.partitionBy("key")
    return (keys.withColumns({"rows": F.count("*").over(same), "unoffered": F.min("asks").over(same)})
            .where("rows > 1 AND unoffered = 0").drop("rows", "unoffered"))


def _one_edit_apart(texts: DataFrame) -> DataFrame:
    """(one, two): each line of (id, at, line) beside the earliest of those one edit away.

    Lines of equal length meet if they are equal without the letter at one
    place.  A longer line asks for the line that it is without one letter.
    """
    # All but a piece as long as the root of the line: few keys, short pieces.
    size, start, asks = F.col("size"), F.col("start"), F.col("asks")
    pieces = (texts.select("id", "line", F.explode(F.array(F.lit(0), F.lit(1))).alias("asks"))
              .withColumn("length", F.length("line") - asks)
              .withColumn("size", F.ceil(F.sqrt("length")).cast("int"))
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, size)))
              .select("id", "asks", F.substring("line", start + 1, size + asks).alias("piece"),
                      F.xxhash64("length", start, F.substring("line", F.lit(1), start),
                                 F.substring("line", start + size + asks + 1, F.length("line"))).alias("key")))
    # All but one letter; place -1 leaves the piece whole.
    place, length = F.col("place"), F.length("piece")
    rest = F.concat(F.substring("piece", F.lit(1), place), F.substring("piece", place + 2, length))
    letters = (written(_met(pieces), "line-pieces").join(texts.select("id", "at"), "id")
               .withColumn("place", F.explode(F.sequence(asks - 1, length - 1)))
               .select("id", "at", "asks", F.xxhash64("key", F.when(asks == 1, -1).otherwise(place), rest).alias("key")))
    same = Window.partitionBy("key")
    earliest = [F.min(F.when(asks == kind, F.struct("at", "id"))).over(same)["id"] for kind in (0, 1)]
    return (_met(letters).select(F.col("id").alias("one"), F.array(*earliest).alias("others"))
            .select("one", F.explode("others").alias("two")).where("one != two"))


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, places, n_copies, n_near): the lines that go, per document.

    ``places`` counts lines from 0; ``n_copies`` of them equal an earlier
    line and ``n_near`` are near copies.  Documents that lose nothing have no
    row.  Rows of one doc_id count as one document.
    """
    line = F.col("line")

    def keys(of: Callable[[Column, int], Column]) -> Column:
        return F.when(F.length(line) >= MIN_CHARS, of(line, edits)).otherwise(F.array().cast("array<long>"))
    lines = (docs.select("doc_id", F.posexplode(F.split(text_of(), "\n")).alias("place", "line"))
             .where(line.rlike(WORD))
             # Two hashes: 128 bits tell any number of lines apart.
             .select(F.struct("doc_id", "place").alias("at"), F.xxhash64("line").alias("h1"),
                     F.xxhash64(F.lit(1), "line").alias("h2"),
                     keys(offered).alias("offered"), keys(asked).alias("asked")))
    distinct = written(lines.groupBy("h1", "h2").agg(
        F.min("at").alias("first"), F.count("*").alias("copies"),
        *[F.any_value(name).alias(name) for name in ("offered", "asked")])
        .withColumn("id", F.monotonically_increasing_id()), "lines")
    # One side of a pair asks; lines of equal length meet by what both offer.
    met = written(_met(distinct.select("id", F.posexplode(F.concat("offered", "asked")).alias("place", "key"))
                       .select("id", "key", (F.col("place") > edits).cast("int").alias("asks"))), "line-keys")
    # Fetch the text of the lines in question from their documents.  What is
    # looked up is written first: if it is small, the documents stay in place.
    ids = written(met.select("id").distinct(), "line-ids")
    wanted = written(distinct.select("id", "first").join(ids, "id").groupBy(F.col("first.doc_id").alias("_doc"))
                     .agg(F.collect_list(F.struct("first.place", "id")).alias("wanted")), "lines-wanted")
    texts = (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")))
             .select("doc_id", F.split(text_of(), "\n").alias("lines"), F.explode("wanted").alias("wanted"))
             .select("wanted.id", F.struct("doc_id", "wanted.place").alias("at"),
                     F.get("lines", F.col("wanted.place")).alias("line"))
             .groupBy("id", "at").agg(F.min("line").alias("line")))
    texts = written(texts, "line-texts")
    if edits == 1:
        pairs = _one_edit_apart(texts)
    else:
        pairs = (met.where("asks = 0").select("key", F.col("id").alias("one"))
                 .join(met.select("key", F.col("id").alias("two")), "key").where("one != two"))
    pairs = written(pairs.select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).distinct(), "line-pairs")
    near = (pairs.join(texts.select(F.col("id").alias("one"), F.col("at").alias("a"), F.col("line").alias("x")), "one")
            .join(texts.select(F.col("id").alias("two"), F.col("at").alias("b"), F.col("line").alias("y")), "two")
            .where(F.levenshtein("x", "y", edits) >= 0)
            .select(F.when(F.col("a") < F.col("b"), F.col("two")).otherwise(F.col("one")).alias("id"),
                    F.lit(True).alias("near")).distinct())
    verdicts = written(distinct.select("id", "h1", "h2", "first", "copies").join(written(near, "near-lines"), "id", "left")
                       .where("near OR copies > 1").select("h1", "h2", "first", "near"), "line-verdicts")
    return (lines.select("at", "h1", "h2").join(verdicts.hint("merge"), ["h1", "h2"])
            .where("near OR at != first")
            .groupBy(F.col("at.doc_id").alias("doc_id"))
            .agg(F.collect_set("at.place").alias("places"),
                 F.count_if(F.col("at") != F.col("first")).alias("n_copies"),
                 F.count_if(F.col("at") == F.col("first")).alias("n_near")))


#: What :func:`without_repeated_lines` adds: copies and near copies removed.
COUNTS = ("n_copies", "n_near")


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and their counts.

    A null text stays null, and a text that loses every line becomes empty.
    Every row is a document of its own, also if its id is null or repeated.
    Columns named n_copies and n_near are replaced.
    """
    kept = [name for name in docs.columns if name not in COUNTS]
    keyed = with_row_keys(docs.select(kept))
    gone = written(repeated_lines(keyed.select(F.col("key").alias("doc_id"), "doc.text"), edits)
                   .select(F.col("doc_id.row").alias("row"), "places", "n_copies", "n_near"), "repeated-lines")
    rest = F.array_join(F.filter(F.split("doc.text", "\n"),
                                 lambda line, place: ~F.array_contains("places", place)), "\n")
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(rest).alias("text")
    # Most documents lose a line, so the list of what goes grows as they do.
    return keyed.join(gone.hint("merge"), F.col("key.row") == F.col("row"), "left").select(
        *[text if name == "text" else F.col("doc")[name].alias(name) for name in kept],
        *[F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without repeated lines; n_chars follows the text."""
    cleaned = without_repeated_lines(docs.withColumnsRenamed({name: f"kept {name}" for name in COUNTS}))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.drop(*COUNTS).withColumnsRenamed({f"kept {name}": name for name in COUNTS})


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` without its repeated lines."""
    return without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
