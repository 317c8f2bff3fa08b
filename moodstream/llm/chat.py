"""Conversations as training text, proved by parsing the text back.

A user turn is written ``[INST] text [/INST]``, an assistant turn
``text</s>`` and any other role ``[TURN]role[TEXT]text[/TURN]``.  These marks
make the grammar deterministic: every turn ends at the first end mark.

Each conversation is first written as it stands and parsed again.  Where the
recovered turns differ from the source, a text holds marks of its own; then
every such mark gets a backslash after its first character (one more, if it
has some already), which the parser takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = r"(/s>|/?INST\]|/?TURN\]|TEXT\])"
_PLAIN = rf"([<\[])(\\*){_MARK}"
_ESCAPED = rf"([<\[])\\(\\*){_MARK}"
_TURN = r"(?s)\[INST\] .*? \[/INST\]|\[TURN\].*?\[/TURN\]|.*?</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _parts(turn: Column, change) -> Column:
    """(before, text, after) of one written turn; ``change`` alters contents."""
    text = change(turn["text"])
    return (F.when(turn["role"] == "user", F.struct(
                F.lit("[INST] ").alias("before"), text.alias("text"), F.lit(" [/INST]").alias("after")))
            .when(turn["role"] == "assistant", F.struct(
                F.lit("").alias("before"), text.alias("text"), F.lit("</s>").alias("after")))
            .otherwise(F.struct(
                F.concat(F.lit("[TURN]"), change(turn["role"]), F.lit("[TEXT]")).alias("before"),
                text.alias("text"), F.lit("[/TURN]").alias("after"))))


def _written(parts: Column) -> Column:
    return F.array_join(F.transform(
        parts, lambda p: F.concat(p["before"], p["text"], p["after"])), "")


def parse_chat(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(raw: Column) -> Column:
        size = F.length(raw)
        other = F.substring(raw, F.lit(7), size - 13)
        return (F.when(raw.startswith("[INST] "), F.struct(
                    F.lit("user").alias("role"),
                    unescape(F.substring(raw, F.lit(8), size - 15)).alias("text")))
                .when(raw.startswith("[TURN]"), F.struct(
                    unescape(F.substring_index(other, "[TEXT]", 1)).alias("role"),
                    unescape(F.substring(other, F.instr(other, "[TEXT]") + 6, size)).alias("text")))
                .otherwise(F.struct(
                    F.lit("assistant").alias("role"),
                    unescape(F.substring(raw, F.lit(1), size - 4)).alias("text"))))
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def _loss_spans(parts: Column, turns: Column) -> Column:
    """[start, end) of each assistant text within the formatted text."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["part"]["before"])
        end = begin + F.length(item["part"]["text"])
        return F.struct(
            (end + F.length(item["part"]["after"])).alias("at"),
            F.when(item["learn"], F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end")))))
            .otherwise(state["spans"]).alias("spans"))
    items = F.zip_with(parts, turns, lambda p, t: F.struct(
        p.alias("part"), (t["role"] == "assistant").alias("learn")))
    return F.aggregate(items, start, step, lambda state: state["spans"])


def format_chats(rows: DataFrame) -> DataFrame:
    """One row per conversation: formatted text, loss spans, round-trip proof.

    ``rows`` holds conv_id, turn, role and text, one row per turn.  A null
    text or role is written as the empty string.  Rows with the same turn
    number all stay, ordered by role and text.  Rows without conv_id form one
    conversation.  Other columns are ignored; no rows give no conversations.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
             .select("conv_id", F.transform("rows", lambda r: F.struct(
                 r["role"].alias("role"), r["text"].alias("text"))).alias("turns")))
    plain = chats.withColumn("parts", F.transform("turns", lambda t: _parts(t, lambda c: c)))
    tried = plain.withColumn("same", parse_chat(_written(F.col("parts"))) == F.col("turns"))
    final = tried.withColumn("parts", F.when(F.col("same"), F.col("parts")).otherwise(
        F.transform("turns", lambda t: _parts(t, escape))))
    return (final.select("conv_id", "turns", _written(F.col("parts")).alias("formatted"),
                         _loss_spans(F.col("parts"), F.col("turns")).alias("loss_spans"),
                         (~F.col("same")).alias("escaped"))
            .withColumn("parsed", parse_chat(F.col("formatted")))
            .withColumn("round_trip", F.col("parsed") == F.col("turns")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the text itself."""
    told = F.array_join(F.transform("parsed", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return chats.withColumn("_learned", learned).select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escaped", "round_trip")
