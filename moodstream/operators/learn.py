"""Weakly supervised sentiment classifier: labels, cleaning, split, TF-IDF,
logistic regression and hold-out metrics.

Rows are labelled by their lexicon polarity (1 when strictly positive, else
0), lower-cased, split 80/20 by a seeded hash of their id, turned into
unit-length TF-IDF vectors whose vocabulary and IDF come from the training
rows only, and fitted with L2-regularised logistic regression (C = 1, the
intercept unpenalised).

TF-IDF is available in two equivalent forms:

* long form (:func:`term_counts`, :func:`vocabulary_idf`,
  :func:`tfidf_weights`): one row per (row, term), built from joins and
  aggregates, for inspection and export;
* vector form (:func:`fit_model`): an MLlib ``PipelineModel`` of tokenizer,
  ``CountVectorizer``, IDF scaling, L2 normaliser and logistic regression,
  which can be saved, reloaded and applied to tables and streams.

IDF is ``ln((1 + n) / (1 + df)) + 1``.  MLlib's ``IDF`` leaves out the
``+ 1``, so the fitted IDF vector is shifted by one and applied with
``ElementwiseProduct``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IDF, Normalizer,
                                RegexTokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions.text import TOKEN_PATTERN, tokens
from moodstream.operators.scoring import JoinedLexicon, Lexicon, weak_label

SPLIT_SEED = 42
TEST_SHARE = 20  # percent of rows in the test split
C = 1.0          # inverse regularisation strength

# Rare terms make the optimum slow to reach on small tables.  With this tolerance
# no coefficient is further than 0.1% from it; a large table needs far fewer passes.
TOLERANCE = 1e-14
MAX_PASSES = 2_000


# ---- labels, cleaning and split ---------------------------------------------

def labelled(rows: DataFrame, lexicon: Lexicon | JoinedLexicon, key: str = "row_id",
             text: str = "text") -> DataFrame:
    """Rows with text, each with its polarity and weak label."""
    kept = rows.where(F.col(text).isNotNull())
    scored = lexicon.add_scores(kept, text)
    return scored.withColumn("label", weak_label(F.col("polarity")))


def cleaned(labelled_rows: DataFrame, key: str = "row_id", text: str = "text") -> DataFrame:
    """Training text lower-cased (nothing else changes), with its label."""
    return labelled_rows.select(key, F.lower(F.col(text)).alias("text"), "label")


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """0-99 from the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_name(bucket: Column, test: int = TEST_SHARE, validation: int = 0) -> Column:
    """'test' below ``test``, 'validation' in the next ``validation``
    buckets, else 'train'."""
    out = F.when(bucket < test, F.lit("test"))
    if validation:
        out = out.when(bucket < test + validation, F.lit("validation"))
    return out.otherwise(F.lit("train"))


def with_split(rows: DataFrame, key: str = "row_id", seed: int = SPLIT_SEED,
               test: int = TEST_SHARE, validation: int = 0) -> DataFrame:
    bucket = split_bucket(F.col(key), seed)
    return (rows.withColumn("bucket", bucket)
            .withColumn("split", split_name(F.col("bucket"), test, validation)))


# ---- TF-IDF in long form ----------------------------------------------------

def term_counts(rows: DataFrame, key: str = "row_id", text: str = "text") -> DataFrame:
    """(key, term, n): occurrences of each term in each row's text."""
    exploded = rows.select(key, F.explode(tokens(F.col(text), lowered=True)).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_idf(counts: DataFrame, n_rows: int | Column) -> DataFrame:
    """(term, df, idf) of the rows behind ``counts`` (one row per term)."""
    n = n_rows if isinstance(n_rows, Column) else F.lit(n_rows)
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return df.select("term", "df", idf.alias("idf"))


def tfidf_weights(counts: DataFrame, vocab: DataFrame, key: str = "row_id") -> DataFrame:
    """(key, term, weight): count x idf, scaled to unit length per row.

    Terms outside the vocabulary are dropped; the norm is summed per row
    with a window, so a row's terms stay in one task.
    """
    raw = (counts.join(vocab.select("term", "idf"), "term")
           .select(key, "term", (F.col("n") * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


# ---- vector form and the classifier ------------------------------------------

def _pipeline_stages(text: str, vocab_size: int) -> tuple[RegexTokenizer, CountVectorizer]:
    tokenizer = RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=TOKEN_PATTERN,
                               gaps=False, toLowercase=True, minTokenLength=1)
    counter = CountVectorizer(inputCol="_tokens", outputCol="_counts", vocabSize=vocab_size,
                              minDF=1.0, minTF=1.0)
    return tokenizer, counter


def fit_model(train: DataFrame, text: str = "text", label: str = "label",
              c: float = C, vocab_size: int = 1 << 30) -> PipelineModel:
    """Fit the TF-IDF + logistic regression pipeline on training rows.

    The vocabulary keeps every training term.  MLlib minimises the mean loss
    plus ``regParam / 2 * |w|^2``; with ``regParam = 1 / (C * n)`` that has
    the same optimum as ``|w|^2 / 2 + C * sum(loss)``.

    Raises ``ValueError`` when the training rows hold a single class or more
    terms than ``vocab_size``.
    """
    rows = train.select(F.col(text).alias("_text"), F.col(label).cast("double").alias("_label"))
    rows = rows.persist()
    try:
        stats = rows.agg(F.count(F.lit(1)).alias("n"),
                         F.countDistinct("_label").alias("classes")).first()
        if stats["n"] == 0 or stats["classes"] < 2:
            raise ValueError("the training rows must hold both classes")
        tokenizer, counter = _pipeline_stages("_text", vocab_size)
        features = Pipeline(stages=[tokenizer, counter]).fit(rows)
        n_terms = len(features.stages[1].vocabulary)
        if n_terms >= vocab_size:
            raise ValueError(f"the training rows hold {vocab_size} terms or more")
        counted = features.transform(rows).select("_counts", "_label").persist()
        idf = IDF(inputCol="_counts", outputCol="_idf0", minDocFreq=0).fit(counted)
        shifted = Vectors.dense([v + 1.0 for v in idf.idf.toArray()])
        scale = ElementwiseProduct(inputCol="_counts", outputCol="_raw", scalingVec=shifted)
        normalise = Normalizer(inputCol="_raw", outputCol="features", p=2.0)
        prepared = normalise.transform(scale.transform(counted))
        model = LogisticRegression(featuresCol="features", labelCol="_label", standardization=False,
                                   regParam=1.0 / (c * stats["n"]), maxIter=MAX_PASSES, tol=TOLERANCE).fit(prepared)
        counted.unpersist()
    finally:
        rows.unpersist()
    return PipelineModel(stages=[tokenizer, features.stages[1], scale, normalise, model])


def apply_model(model: PipelineModel, rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``probability`` (of class 1), ``prediction`` and ``margin``.

    Rows with null text get null outputs; their text is scored as empty.
    The pipeline reads its text from ``_text``.
    """
    safe = rows.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = model.transform(safe)
    prob = vector_to_array(F.col("probability"))[1]
    margin = vector_to_array(F.col("rawPrediction"))[1]
    missing = F.col(text).isNull()
    keep = [c for c in rows.columns]
    return out.select(
        *keep,
        F.when(~missing, prob).alias("probability"),
        F.when(~missing, F.when(margin > 0, F.lit(1)).otherwise(F.lit(0))).alias("prediction"),
        F.when(~missing, margin).alias("margin"))


def model_terms(model: PipelineModel) -> list[str]:
    return list(model.stages[1].vocabulary)


def coefficients(model: PipelineModel) -> DataFrame:
    """(term, coefficient) per vocabulary term, plus (null, intercept).

    MLlib keeps a fitted model's vocabulary and coefficients on the
    driver, so the table is built from them there.
    """
    spark = SparkSession.getActiveSession()
    lr = model.stages[-1]
    terms = model_terms(model)
    weights = lr.coefficients.toArray().tolist()
    rows = list(zip(terms, weights)) + [(None, float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def metrics(predictions: DataFrame, label: str = "label",
            prediction: str = "prediction") -> DataFrame:
    """One row: n, tp, fp, fn, tn, accuracy and support-weighted F1.

    A single aggregate over the predictions; no rows is an error.
    """
    y, p = F.col(label), F.col(prediction)
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"))

    def f1(correct: Column, predicted: Column, actual: Column) -> Column:
        precision = correct / predicted
        recall = correct / actual
        value = 2 * precision * recall / (precision + recall)
        return F.when((predicted > 0) & (actual > 0) & (correct > 0), value).otherwise(F.lit(0.0))

    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    f1_pos = f1(tp, tp + fp, tp + fn)
    f1_neg = f1(tn, tn + fn, tn + fp)
    weighted = (f1_pos * (tp + fn) + f1_neg * (tn + fp)) / n
    return counts.select(
        "n", "tp", "fp", "fn", "tn",
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        F.when(n > 0, weighted).alias("f1_score"))


def require_rows(metrics_row) -> None:
    if metrics_row["n"] == 0:
        raise ValueError("there are no test rows to evaluate")
