"""Text helpers: post text assembly and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or
# underscores, taken from lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def join_title_body(title: Column, body: Column) -> Column:
    """Title and body joined by one newline; a null part is left out."""
    both_null = title.isNull() & body.isNull()
    return F.when(~both_null, F.concat_ws("\n", title, body))


def tokens(text: Column, lowered: bool = False) -> Column:
    """Tokens of ``text`` in order, after Unicode lower-casing."""
    source = text if lowered else F.lower(text)
    return F.regexp_extract_all(source, F.lit(TOKEN_PATTERN), 0)
