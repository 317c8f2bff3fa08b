"""A plain-Python statement of message validity and the post mapping, used
to check the Spark jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EPOCH = dt.datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse_object(text):
    """The JSON object in ``text`` (RFC 8259), or None."""
    if text is None:
        return None
    stripped = text.strip(" \t\n\r")
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def string_field(doc, name):
    v = doc.get(name)
    return v if isinstance(v, str) else None


def double_field(doc, name):
    v = doc.get(name)
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v)
    return None


def seconds_to_time(seconds):
    if seconds is None:
        return None
    micros = int(Decimal(seconds * 1e6).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return EPOCH + dt.timedelta(microseconds=micros)


def join_text(title, body):
    if title is None and body is None:
        return None
    return "\n".join(p for p in (title, body) if p is not None)


def classify(source, value):
    """(reason, post) of one message: reason None for a post."""
    if value is None:
        return "null", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    doc = parse_object(text)
    if doc is None:
        return "not_json", None
    post_id = string_field(doc, "id")
    if not post_id:
        return "no_id", None
    if source == "reddit":
        title, body = string_field(doc, "title"), string_field(doc, "selftext")
        post = dict(source=source, post_id=post_id, author=None, title=title, body=body,
                    url=string_field(doc, "url"), text=join_text(title, body),
                    event_time=seconds_to_time(double_field(doc, "created_utc")),
                    ingest_time=seconds_to_time(double_field(doc, "now_time")))
    else:
        body = string_field(doc, "comment")
        sent = seconds_to_time(double_field(doc, "time"))
        post = dict(source=source, post_id=post_id, author=string_field(doc, "username"),
                    title=None, body=body, url=None, text=join_text(None, body),
                    event_time=sent, ingest_time=sent)
    return None, post


def canonical_posts(messages_by_source):
    """One post per (source, post_id): the earliest delivery."""
    best = {}
    for source, messages in messages_by_source.items():
        for m in messages:
            reason, post = classify(source, m["value"])
            if post is None:
                continue
            key = (source, post["post_id"])
            order = (m["timestamp"], m["partition"], m["offset"])
            if key not in best or order < best[key][0]:
                best[key] = (order, post)
    return [p for _, p in best.values()]


def rejects(messages_by_source):
    out = []
    for source, messages in messages_by_source.items():
        for m in messages:
            reason, _ = classify(source, m["value"])
            if reason is not None:
                payload = None if m["value"] is None else bytes(m["value"]).decode(
                    "utf-8", errors="replace")
                out.append(dict(source=source, partition=m["partition"], offset=m["offset"],
                                payload=payload, reason=reason))
    return out
