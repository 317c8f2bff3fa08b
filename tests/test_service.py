"""Scoring through an external service: answers, failures and time limits."""

from __future__ import annotations

import time

from moodstream.operators.service import service_scorer, service_scores


class Scripted:
    """A stand-in service whose reply depends on the text (made up for tests)."""

    def __call__(self, text):
        if text == "boom":
            raise ConnectionError("refused")
        if text == "slow":
            time.sleep(5)
            return 0.9
        if text == "words":
            return "not a number"
        if text == "nan":
            return float("nan")
        return len(text) / 10.0


def make_scripted():
    return Scripted()


def test_service_answers_and_failures(spark):
    posts = spark.createDataFrame(
        [("reddit", "1", "abc"), ("reddit", "2", "boom"), ("twitter", "3", "slow"),
         ("twitter", "4", "words"), ("twitter", "5", "nan"), ("twitter", "6", None)],
        "source string, post_id string, text string")
    rows = {r.post_id: r for r in service_scores(posts, make_scripted, timeout_s=1.0).collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert rows["1"].sentiment == 0.3 and rows["1"].score_error is None
    for key in ("2", "3", "4", "5"):
        assert rows[key].sentiment == 0.0 and rows[key].score_error
    assert "timeout" in rows["3"].score_error


class Stuck:
    """A made-up service that hangs on some texts and answers others slowly."""

    def __call__(self, text):
        time.sleep({"stuck": 30.0, "late": 2.5}.get(text, 0.0))
        return 0.5


def test_each_call_has_its_own_time_limit(spark):
    def scores(texts):
        posts = spark.createDataFrame([("reddit", str(i), t) for i, t in enumerate(texts)],
                                      "source string, post_id string, text string").coalesce(1)
        found = {r.post_id: r for r in service_scores(posts, Stuck, timeout_s=1.0, workers=2).collect()}
        return [found[str(i)].score_error is None for i in range(len(texts))]
    assert scores(["late"] * 4) == [False] * 4
    assert scores(["stuck", "stuck", "a", "b", "c"]) == [False, False, True, True, True]


def test_service_scores_posts_of_a_live_job(spark):
    posts = spark.createDataFrame([("1", "abc", 7), ("2", None, 8)], "post_id string, text string, other int")
    found = {r.post_id: r for r in service_scorer(make_scripted)(posts).collect()}
    assert found["1"].sentiment == 0.3 and found["1"].text == "abc" and found["1"].other == 7
    assert found["2"].sentiment is None
