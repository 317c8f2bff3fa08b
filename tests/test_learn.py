"""Labels, split, TF-IDF, the classifier and its metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import tables
from moodstream.operators import learn as L
from moodstream.plans import learn as plans


def test_tfidf_small_example(spark):
    # Made-up texts for the test.
    rows = spark.createDataFrame([(1, "Good good day"), (2, "bad day"), (3, "a !")],
                                 "row_id long, text string")
    rows = rows.select("row_id", F.lower("text").alias("text"))
    counts = L.term_counts(rows)
    vocab = L.vocabulary_idf(counts, 3)
    weights = {(r.row_id, r.term): r.weight for r in L.tfidf_weights(counts, vocab).collect()}
    assert set(weights) == {(1, "good"), (1, "day"), (2, "bad"), (2, "day")}
    assert weights[(1, "good")] == pytest.approx(0.9347, abs=1e-4)
    assert weights[(1, "day")] == pytest.approx(0.3554, abs=1e-4)
    assert weights[(2, "bad")] == pytest.approx(0.7960, abs=1e-4)
    assert weights[(2, "day")] == pytest.approx(0.6053, abs=1e-4)


def test_metrics_example(spark):
    pairs = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    preds = spark.createDataFrame(pairs, "label int, prediction int")
    m = L.metrics(preds).first()
    assert (m.n, m.tp, m.fn, m.fp, m.tn) == (10, 3, 1, 2, 4)
    assert m.accuracy == pytest.approx(0.7)
    assert m.f1_score == pytest.approx(0.703030, abs=1e-6)


def test_metrics_when_a_class_is_never_predicted(spark):
    preds = spark.createDataFrame([(1, 0), (0, 0), (0, 0)], "label int, prediction int")
    m = L.metrics(preds).first()
    assert m.f1_score == pytest.approx(0.8 * 2 / 3)


def test_split_is_stable_disjoint_and_complete(spark):
    root = tables("sf0.01")
    a = plans.train_test_split(spark, root)
    b = plans.train_test_split(spark, root).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = plans.text_clean(spark, root).count()
    assert a.count() == n == a.select("row_id").distinct().count()
    assert {r.split for r in a.collect()} == {"train", "test"}


def test_vocabulary_comes_from_train_rows_only(spark):
    root = tables("sf0.01")
    split = plans.train_test_split(spark, root)
    counts = plans.term_counts(spark, root).join(split, "row_id")
    train_terms = {r.term for r in counts.where("split = 'train'").select("term").distinct()
                   .collect()}
    vocab = {r.term for r in plans.vocabulary_idf(spark, root).collect()}
    assert vocab == train_terms


def _numpy_optimum(x, y, c=1.0, steps=50):
    """Newton's method for 1/2 |w|^2 + C sum log(1 + exp(-y (b + x w)))."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.ones(d + 1)
    reg[-1] = 0.0
    for _ in range(steps):
        z = xa @ theta
        p = 1.0 / (1.0 + np.exp(-y * z))
        grad = reg * theta - c * xa.T @ (y * (1 - p))
        hess = np.diag(reg) + c * (xa.T * (p * (1 - p))) @ xa
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta[:-1], theta[-1]


def test_model_matches_the_objective_optimum(spark):
    # A small made-up corpus, not separable, so the optimum is finite.
    texts = ["good day", "good fun", "great fun day", "bad day", "bad mood", "awful mood",
             "good but bad", "fun day", "mood day", "awful bad", "great good", "day"]
    labels = [1, 1, 1, 0, 0, 0, 1, 0, 1, 0, 1, 0]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, labels)),
                                 "row_id long, text string, label int")
    model = L.fit_model(rows)
    coef = {r.term: r.coefficient for r in L.coefficients(model).collect()}
    counts = L.term_counts(rows)
    vocab = L.vocabulary_idf(counts, rows.count())
    weights = L.tfidf_weights(counts, vocab).collect()
    terms = sorted({r.term for r in weights})
    index = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(texts), len(terms)))
    for r in weights:
        x[r.row_id, index[r.term]] = r.weight
    y = np.array([1.0 if v else -1.0 for v in labels])
    w, b = _numpy_optimum(x, y)
    assert set(coef) == set(terms) | {None}
    for t in terms:
        assert coef[t] == pytest.approx(w[index[t]], rel=1e-3, abs=1e-6)
    assert coef[None] == pytest.approx(b, rel=1e-3, abs=1e-6)


def test_single_class_is_an_error(spark):
    rows = spark.createDataFrame([(1, "good", 1), (2, "fine", 1)],
                                 "row_id long, text string, label int")
    with pytest.raises(ValueError):
        L.fit_model(rows)


def test_saved_model_scores_identically(spark, work):
    # Made-up texts for the test.
    texts = ["good day", "bad day", "good fun", "bad mood", "fun", "mood"]
    rows = spark.createDataFrame([(i, t, int(i % 2 == 0)) for i, t in enumerate(texts)],
                                 "row_id long, text string, label int")
    model = L.fit_model(rows)
    model.write().overwrite().save(f"{work}/model")
    loaded = PipelineModel.load(f"{work}/model")
    probe = spark.createDataFrame([(1, "good mood"), (2, "unknown words"), (3, None)],
                                  "row_id long, text string")
    before = sorted(L.apply_model(model, probe).select("row_id", "probability", "prediction")
                    .collect())
    after = sorted(L.apply_model(loaded, probe).select("row_id", "probability", "prediction")
                   .collect())
    assert before == after
    assert after[2].probability is None
    intercept = model.stages[-1].intercept
    assert after[1].probability == pytest.approx(1 / (1 + math.exp(-intercept)))
