"""Scoring texts through an external sentiment service.

The service is any callable ``text -> number``: an HTTP client, a model
server stub, or an in-process scorer.  :func:`service_scores` runs it with
``mapInPandas``: each task builds one client from a picklable factory,
calls it from a small thread pool (the calls are I/O bound), bounds every
call by a time limit and records failures instead of failing the task.
A failed, timed-out or non-numeric reply scores 0.0 with ``score_error``
set; a good reply has ``score_error`` null.
"""

from __future__ import annotations

import json
import math
import time
import urllib.parse
import urllib.request
from dataclasses import dataclass
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import TOKEN_PATTERN
from moodstream.operators.scoring import INTENSIFIER, NEGATOR, WORD

ScoringClient = Callable[[str], object]
FALLBACK_SCORE = 0.0

OUTPUT_SCHEMA = "sentiment double, score_error string"


@dataclass(frozen=True)
class HttpSentimentClient:
    """GET ``<url>?text=<percent-encoded text>`` and read ``sentiment``
    from the JSON reply.  The text is encoded as ``urllib.parse.quote``
    does by default (``/`` left as it is)."""

    url: str
    timeout_s: float = 5.0

    def __call__(self, text: str) -> object:
        query = "text=" + urllib.parse.quote(text)
        with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout_s) as reply:
            return json.loads(reply.read().decode("utf-8"))["sentiment"]


@dataclass(frozen=True)
class LexiconClient:
    """An in-process service applying the lexicon rule in Python.

    ``entries`` maps a term to (role, polarity, intensity), as in
    :class:`moodstream.operators.scoring.Lexicon`.
    """

    entries: dict

    def __call__(self, text: str) -> float:
        found = [self.entries.get(t) for t in regex.findall(TOKEN_PATTERN, text.lower())]
        total, hits = 0.0, 0
        prev: list = [None, None]
        for entry in found:
            if entry is not None and entry[0] == WORD:
                r1 = prev[0][0] if prev[0] is not None else -1
                r2 = prev[1][0] if prev[1] is not None else -1
                boosted = r1 == INTENSIFIER
                scale = prev[0][2] if boosted else 1.0
                negated = r1 == NEGATOR or (boosted and r2 == NEGATOR)
                value = entry[1] * scale * (-0.5 if negated else 1.0)
                total += max(-1.0, min(1.0, value))
                hits += 1
            prev = [entry, prev[0]]
        return total / hits if hits else 0.0


def _as_score(reply: object) -> float:
    if isinstance(reply, bool):
        raise TypeError("reply is not a number")
    value = float(reply)  # raises for text that is not a number
    if not math.isfinite(value):
        raise ValueError("reply is not a finite number")
    return value


def _caller(client: ScoringClient, done: SimpleQueue) -> SimpleQueue:
    """Start a thread that sends the texts put into the returned queue, one
    after the other, and reports (queue, place, score, error, seconds)."""
    inbox: SimpleQueue = SimpleQueue()

    def work() -> None:
        for place, text in iter(inbox.get, None):
            start = time.monotonic()
            try:
                score, error = _as_score(client(text)), None
            except Exception as exc:  # the reply or the call failed
                score, error = FALLBACK_SCORE, f"{type(exc).__name__}: {exc}"
            done.put((inbox, place, score, error, time.monotonic() - start))
    Thread(target=work, daemon=True).start()
    return inbox


def _score_frames(make_client: Callable[[], ScoringClient], text_col: str, timeout_s: float,
                  workers: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scores the texts of each frame, at most ``workers`` calls at a time.

    A call's time runs from its own start.  A thread whose call takes too long
    is replaced, so stuck calls do not hold up the texts behind them.
    """
    late = f"timeout after {timeout_s}s"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, done = make_client(), SimpleQueue()
        idle = [_caller(client, done) for _ in range(workers)]
        for frame in frames:
            results = [(FALLBACK_SCORE, late)] * len(frame)
            waiting = enumerate(frame[text_col].tolist())
            deadlines: dict[SimpleQueue, float] = {}  # earliest first
            while True:
                while idle and (job := next(waiting, None)):
                    inbox = idle.pop()
                    deadlines[inbox] = time.monotonic() + timeout_s
                    inbox.put(job)
                if not deadlines:
                    break
                oldest = next(iter(deadlines))
                try:
                    inbox, place, score, error, took = done.get(
                        timeout=max(0.0, deadlines[oldest] - time.monotonic()))
                except Empty:
                    del deadlines[oldest]
                    oldest.put(None)
                    idle.append(_caller(client, done))
                    continue
                if deadlines.pop(inbox, None) is not None:  # else given up before
                    idle.append(inbox)
                    if took <= timeout_s:
                        results[place] = score, error
            out = frame.drop(columns=[text_col])
            out["sentiment"] = [score for score, _ in results]
            out["score_error"] = [error for _, error in results]
            yield out
        for inbox in idle:
            inbox.put(None)
    return run


def service_scores(posts: DataFrame, make_client: Callable[[], ScoringClient],
                   keys: tuple[str, ...] = ("source", "post_id"), text: str = "text",
                   timeout_s: float = 5.0, workers: int = 8) -> DataFrame:
    """(keys..., sentiment, score_error) for every post with text.

    Each text is sent once, exactly as stored.  ``make_client`` runs once
    per task on the executors.
    """
    rows = posts.where(posts[text].isNotNull()).select(*keys, text)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in rows.schema.fields if f.name in keys)
    schema = f"{key_schema}, {OUTPUT_SCHEMA}"
    return rows.mapInPandas(_score_frames(make_client, text, timeout_s, workers), schema)


def service_scorer(make_client: Callable[[], ScoringClient], timeout_s: float = 5.0,
                   workers: int = 8) -> Callable[[DataFrame], DataFrame]:
    """A scorer for live jobs: adds ``sentiment`` from the service to posts
    (0 where the call failed, null for a null text)."""
    def score(posts: DataFrame) -> DataFrame:
        sent = posts.withColumn("_sent", posts["text"])
        scored = service_scores(sent, make_client, tuple(posts.columns), "_sent", timeout_s, workers)
        silent = posts.where(posts["text"].isNull()).withColumn("sentiment", F.lit(None).cast("double"))
        return scored.drop("score_error").unionByName(silent)
    return score
