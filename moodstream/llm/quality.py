"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  Its verdict is one bit of
``failed`` and its evidence stays beside it as measurements, so a policy (a
named set of rules) is a single bitwise test, and what each rule removes on
its own is an aggregation over the distinct bit patterns.

All expressions are built-in SQL functions over one row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import SPACES, text_of, words_of
from moodstream.sources.tables import read_table

#: Words in a window whose repetition within one text counts; a power of two.
WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Rule name -> condition that fails a document.  The position is the bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Policy version -> the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


# One-element arrays bind a value to a name.  Without that, a filter that
# Spark pushes down would compute the array again for every element.
def _window_hashes() -> str:
    """The hash of every window of the words, in order.

    Each word is hashed once.  Neighbours are then joined to pairs, pairs to
    fours, and so on up to ``WINDOW``; what would reach over the end is cut off.
    """
    hashes, width = "transform(array(_words), w -> transform(w, word -> xxhash64(word)))", 1
    while width < WINDOW:
        hashes = f"transform({hashes}, h -> transform(h, (x, i) -> xxhash64(x, get(h, i + {width}))))"
        width *= 2
    return f"transform({hashes}, h -> slice(h, 1, greatest(size(h) - {WINDOW - 1}, 0)))"


# Start positions (0-based) of windows that occur more than once, in order:
# equal hashes are neighbours once sorted.
_REPEATED_STARTS = """
transform(array(sort_array(transform(hashes, (h, i) -> struct(h, i)))), s ->
  sort_array(transform(
    filter(s, (e, k) -> coalesce(e.h = get(s, k - 1).h, false)
                     OR coalesce(e.h = get(s, k + 1).h, false)),
    e -> e.i)))[0]
"""

_REPEAT_WORDS = f"""
transform({_window_hashes()}, hashes ->
  CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0L
  ELSE transform(array({_REPEATED_STARTS}), p ->
    aggregate(transform(p, (x, k) -> least({WINDOW}, coalesce(get(p, k + 1) - x, {WINDOW}))),
              0L, (total, x) -> total + x))[0] END)[0]
"""


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and the ``failed`` bits of every rule.

    A null or blank text has no words and fails ``few_words``.  Columns of
    ``docs`` stay, except those that a measurement replaces by name.
    Repeated rows each keep their own verdict.
    """
    text = text_of()
    words = docs.withColumns({"_words": words_of(), "_text": text})
    lines = F.filter(F.split("_text", "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != "")
    counted = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"),
        "n_capitals": F.length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")).cast("long"),
        "n_repeat_words": F.expr(_REPEAT_WORDS),
        "_lines": lines,
    })
    measured = counted.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    bits = " + ".join(f"CASE WHEN {rule} THEN {1 << bit}L ELSE 0L END"
                      for bit, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits)).drop("_words", "_text", "_lines")


def passes(policy: str) -> F.Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents it fails, and those that it alone fails.

    The documents are first counted per bit pattern (at most 2 to the number
    of rules), so the comparison with each policy costs next to nothing.
    """
    spark = ledger.sparkSession
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    rules = spark.createDataFrame(
        [(policy, rule, rule_mask((rule,)), rule_mask(chosen))
         for policy, chosen in POLICIES.items() for rule in chosen],
        "policy string, rule string, bit long, mask long")
    met = F.col("failed").bitwiseAND(F.col("mask"))
    return (patterns.join(F.broadcast(rules), met.bitwiseAND(F.col("bit")) != 0)
            .groupBy("policy", "rule")
            .agg(F.sum("n").alias("n_failed"),
                 F.sum(F.when(met == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that pass the current policy, columns unchanged."""
    return quality_ledger(docs.withColumn("_row", F.struct(*docs.columns))) \
        .where(passes("v1")).select("_row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdicts of every document of ``documents``."""
    ledger = quality_ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"),
        "failed", "n_capitals", "n_lines")
