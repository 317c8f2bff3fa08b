"""Strict JSON payload handling as column expressions.

Payloads are parsed into Spark's VARIANT type with ``try_parse_json``, which
follows RFC 8259: NaN, Infinity, single quotes, trailing commas and leading
zeros are rejected.  The parser stops after the first complete value, so the
text is parsed as the first element of an array whose second one is known: only
exactly one value fits there.  Field readers then check the JSON type of each
value, so a number never passes for a string or a boolean for a number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The four whitespace characters JSON allows between tokens.
JSON_WHITESPACE = " \t\n\r"

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def decode_utf8(value: Column) -> Column:
    """Binary message value as text; invalid byte runs become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_message(value: Column) -> Column:
    """VARIANT of a binary message value that is UTF-8 text holding one
    JSON object, or null (invalid UTF-8 included)."""
    raw = value.cast("string")
    return F.when(F.is_valid_utf8(raw), parse_object(raw))


def parse_object(text: Column) -> Column:
    """VARIANT of a JSON object, or null when the text is not one object."""
    # An object may repeat a name; the last one counts.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # No text holds its own hash, so the mark cannot come from the text.
    mark = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(both, "$[1]", "string") == mark
    shaped = F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")
    return F.when(shaped & alone, F.try_variant_get(both, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    """True when ``doc`` (from :func:`parse_object`) holds an object."""
    return doc.isNotNull()


def _field(doc: str, name: str) -> str:
    """SQL for member ``name`` of the VARIANT column ``doc``."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name) or not re.fullmatch(r"[A-Za-z0-9_]+", doc):
        raise ValueError(f"unsupported field or column name: {doc}.{name}")
    return f"try_variant_get(`{doc}`, '$[\"{name}\"]', 'variant')"


def _kind(field: str) -> str:
    return f"schema_of_variant({field})"


def _is_number(kind: str) -> str:
    names = ", ".join(f"'{t}'" for t in _NUMBER_TYPES)
    return f"({kind} IN ({names}) OR startswith({kind}, 'DECIMAL'))"


# Text that counts as a number where a double is expected: an optional sign,
# digits with an optional fraction (or a bare fraction), an optional exponent.
# Written without backslashes so it can sit in a SQL string literal unchanged;
# "$" also matches before a final line break, which the look-ahead rules out.
_NUMERIC_SQL = "^(?!.*[^0-9.eE+-])[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Each reader below is one SQL expression, so building it is a single call
# into the JVM however many parts it has.


def string_field(doc: str, name: str) -> Column:
    """A JSON string member as text; null when absent, null or not a string."""
    f = _field(doc, name)
    return F.expr(f"CASE WHEN {_kind(f)} = 'STRING' THEN CAST({f} AS STRING) END")


def double_field(doc: str, name: str) -> Column:
    """A JSON number, or text holding a decimal number, as a double."""
    f = _field(doc, name)
    kind = _kind(f)
    text = f"CAST({f} AS STRING)"
    return F.expr(
        f"CASE WHEN {_is_number(kind)} THEN CAST({f} AS DOUBLE) "
        f"WHEN {kind} = 'STRING' AND {text} RLIKE '{_NUMERIC_SQL}' "
        f"THEN CAST({text} AS DOUBLE) END")


def number_field(doc: str, name: str) -> Column:
    """A JSON number as a double; null for anything else, text included."""
    f = _field(doc, name)
    return F.expr(f"CASE WHEN {_is_number(_kind(f))} THEN CAST({f} AS DOUBLE) END")


def text_field(doc: str, name: str, source: str) -> Column:
    """A string member as is, any other as its JSON text; null when absent or null.

    A parsed number no longer tells 1.0 from 1, so its text is looked up in
    ``source``, the column that ``doc`` was parsed from: the last member of that
    name with the same value.
    """
    f = _field(doc, name)
    kind = _kind(f)
    # Inside a string a quote follows a backslash, so only names match.
    member = rf'(?<!\\\\)"{name}"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9][0-9.eE+-]*)'
    written = (f"try_element_at(filter(regexp_extract_all(`{source}`, '{member}', 1), "
               f"n -> try_cast(n AS DOUBLE) = CAST({f} AS DOUBLE)), -1)")
    return F.expr(f"CASE WHEN {kind} = 'STRING' THEN CAST({f} AS STRING) "
                  f"WHEN {_is_number(kind)} THEN coalesce({written}, CAST({f} AS STRING)) "
                  f"WHEN {kind} <> 'VOID' THEN to_json({f}) END")


def has_value(doc: str, name: str) -> Column:
    """True when the member is present and not JSON null."""
    f = _field(doc, name)
    return F.expr(f"{f} IS NOT NULL AND NOT is_variant_null({f})")


def with_member(doc: str, name: str, value: Column) -> Column:
    """JSON text of the object in ``doc`` with member ``name`` set to a number.

    Every other member keeps its value, nested ones included; members may change
    their order.  Where ``value`` is null the member is left out.
    """
    others = F.map_filter(F.col(doc).cast("map<string,variant>"), lambda key, _: key != name)
    return F.to_json(F.when(value.isNull(), others).otherwise(
        F.map_concat(others, F.create_map(F.lit(name), value.cast("variant")))))
