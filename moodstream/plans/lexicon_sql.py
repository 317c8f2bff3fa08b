"""The lexicon polarity rule in SQL (DuckDB dialect), over any table of
(key, text) rows.  Used to state the expected results of the lexicon jobs."""

from __future__ import annotations

# Unicode default lower-casing maps U+0130 (capital I with dot above) to
# "i" followed by U+0307 (combining dot above); DuckDB's lower() maps it to
# a plain "i", so the SQL applies that one mapping first.
UNICODE_LOWER_SQL = "lower(replace({0}, chr(304), 'i' || chr(775)))"


def lexicon_scores_sql(rows: str) -> str:
    """SELECT key, text, polarity, hits over ``rows`` (a subquery giving
    ``key`` and ``text``).

    Tokens are numbered in order; each token sees the roles of the two
    before it through ``lag``; a word token is a hit, scaled by an
    intensifier just before it and multiplied by -0.5 when a negator
    precedes it or that intensifier, then clamped to [-1, 1].
    """
    return rf"""
WITH src AS ({rows}),
lex AS (
  SELECT term, polarity, intensity,
         CASE WHEN negation THEN 2 WHEN intensity <> 1 THEN 1 ELSE 0 END AS role
  FROM lexicon),
toks AS (
  SELECT key, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS pos
  FROM (SELECT key, regexp_extract_all({UNICODE_LOWER_SQL.format('text')}, '[\p{{L}}\p{{N}}_]{{2,}}') AS t
        FROM src WHERE text IS NOT NULL)),
tagged AS (
  SELECT toks.key, toks.pos, lex.role, lex.polarity, lex.intensity
  FROM toks LEFT JOIN lex ON toks.tok = lex.term),
ctx AS (
  SELECT *, lag(role) OVER w AS r1, lag(intensity) OVER w AS i1, lag(role, 2) OVER w AS r2
  FROM tagged WINDOW w AS (PARTITION BY key ORDER BY pos)),
hits AS (
  SELECT key,
         greatest(-1.0, least(1.0, polarity
           * CASE WHEN r1 = 1 THEN i1 ELSE 1.0 END
           * CASE WHEN r1 = 2 OR (r1 = 1 AND r2 = 2) THEN -0.5 ELSE 1.0 END)) AS v
  FROM ctx WHERE role = 0),
per_key AS (SELECT key, avg(v) AS polarity, count(*) AS hits FROM hits GROUP BY key)
SELECT src.key, src.text,
       CASE WHEN src.text IS NULL THEN NULL ELSE coalesce(per_key.polarity, 0.0) END AS polarity,
       CASE WHEN src.text IS NULL THEN NULL ELSE CAST(coalesce(per_key.hits, 0) AS INTEGER) END
         AS hits
FROM src LEFT JOIN per_key ON src.key = per_key.key
"""
