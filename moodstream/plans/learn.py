"""Training jobs: weak labels, cleaned text, split, TF-IDF, the fitted
classifier, its predictions and hold-out metrics, and the saved run.

The training input is the tweet file (``tweet_corpus``), labelled with the
lexicon.  Rows with null text are dropped before labelling.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import learn as L
from moodstream.plans.inputs import any_lexicon, table
from moodstream.plans.lexicon_sql import UNICODE_LOWER_SQL, lexicon_scores_sql
from moodstream.session import checkpoint_root, scratch_path
from moodstream.sources.tables import path_exists


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "tweet_corpus")


def weak_labels(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, polarity, label) of every corpus row with text."""
    return L.labelled(corpus(spark, root), any_lexicon(spark, root)).select(
        "row_id", "polarity", "label")


def text_clean(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, text, label): lower-cased training text with its label."""
    return L.cleaned(L.labelled(corpus(spark, root), any_lexicon(spark, root)))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, bucket, split) of every cleaned row."""
    return L.with_split(text_clean(spark, root)).select("row_id", "bucket", "split")


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    return L.with_split(text_clean(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, term, n) of every cleaned row."""
    return L.term_counts(text_clean(spark, root))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, so that it is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _train_vocabulary(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Vocabulary and IDF of the train rows, from the term counts of all ``rows``."""
    n_train = rows.where("split = 'train'").count()
    return L.vocabulary_idf(L.with_split(counts).where("split = 'train'"), n_train)


def vocabulary_idf(spark: SparkSession, root: str) -> DataFrame:
    """(term, df, idf) learnt from the training rows only."""
    rows = _split_rows(spark, root)
    return _train_vocabulary(rows, L.term_counts(rows.where("split = 'train'")))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, term, weight) of every cleaned row against the training
    vocabulary; texts are cut into terms once."""
    rows = _split_rows(spark, root)
    counts = _stored(L.term_counts(rows), "term_counts")
    return L.tfidf_weights(counts, _train_vocabulary(rows, counts))


@dataclass
class TrainedRun:
    """What one training run produced."""

    model: PipelineModel
    splits: DataFrame        # row_id, text, label, split
    predictions: DataFrame   # test rows: row_id, label, probability, prediction, margin
    metrics: DataFrame       # one row


def input_signature(spark: SparkSession, frames: list[DataFrame], extra: str = "") -> str:
    """A digest of the files behind ``frames`` (names, sizes, change times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [extra]
    for frame in frames:
        for name in sorted(frame.inputFiles()):
            path = jvm.org.apache.hadoop.fs.Path(name)
            status = path.getFileSystem(conf).getFileStatus(path)
            parts.append(f"{name}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def fitted_model(spark: SparkSession, root: str, train_rows: DataFrame) -> PipelineModel:
    """The classifier for the tables under ``root``, from the model store.

    Models are kept under the session's shared checkpoint folder, keyed by
    the input files and the fit settings, so jobs that score, evaluate or
    export the same run fit it once; changed inputs give a new key.
    """
    key = input_signature(spark, [corpus(spark, root), table(spark, root, "lexicon")],
                          f"C={L.C};seed={L.SPLIT_SEED};test={L.TEST_SHARE}")
    location = f"{checkpoint_root(spark)}/models/{key}"
    # The marker comes last, so a save that broke off is not taken for a model.
    if path_exists(spark, f"{location}-complete/_SUCCESS"):
        return PipelineModel.load(location)
    model = L.fit_model(train_rows)
    model.write().overwrite().save(location)
    spark.range(0).write.mode("overwrite").parquet(f"{location}-complete")
    return model


def train(spark: SparkSession, root: str) -> TrainedRun:
    """Label, clean, split, fit and evaluate on the tweet file."""
    rows = _stored(_split_rows(spark, root).select("row_id", "text", "label", "split"), "labelled_rows")
    train_rows = rows.where(F.col("split") == "train")
    model = fitted_model(spark, root, train_rows)
    test_rows = rows.where(F.col("split") == "test")
    predictions = L.apply_model(model, test_rows.select("row_id", "text", "label"))
    return TrainedRun(model, rows, predictions, L.metrics(predictions))


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """(term, coefficient) of the fitted model; the intercept has term null."""
    return L.coefficients(train(spark, root).model)


def model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, label, probability, prediction) of every test row."""
    return train(spark, root).predictions.select("row_id", "label", "probability",
                                                 "prediction")


def eval_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """(n, accuracy) on the test rows."""
    return _checked(train(spark, root).metrics).select("n", "accuracy")


def eval_weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts for class 1 and the support-weighted F1."""
    return _checked(train(spark, root).metrics).select("tp", "fp", "fn", "tn", "f1_score")


def _checked(metrics: DataFrame) -> DataFrame:
    row = metrics.first()
    L.require_rows(row)
    return metrics.sparkSession.createDataFrame([row.asDict()], metrics.schema)


def split_export(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Cleaned, labelled rows written as a table partitioned by split."""
    destination = destination or scratch_path(spark, "splits")
    (_split_rows(spark, root).select("row_id", "text", "label", "split")
     .write.mode("overwrite").partitionBy("split").parquet(destination))
    return spark.read.parquet(destination).select("row_id", "text", "label", "split")


@dataclass(frozen=True)
class RunLocations:
    """Where a training run keeps its outputs."""

    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def splits(self) -> str:
        return f"{self.root}/splits"


def training_workflow(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole run: fit, evaluate and save model, metrics and splits.

    Returns one row: n_train, n_test, n_terms, accuracy and f1_score.
    """
    where = RunLocations(out or scratch_path(spark, "training_run"))
    run = train(spark, root)
    run.model.write().overwrite().save(where.model)
    (run.splits.write.mode("overwrite").partitionBy("split").parquet(where.splits))
    saved = spark.read.parquet(where.splits)
    sizes = saved.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    m = run.metrics.first()
    L.require_rows(m)
    n_terms = len(L.model_terms(run.model))
    summary = sizes.select("n_train", "n_test", F.lit(n_terms).cast("long").alias("n_terms"),
                           F.lit(m["accuracy"]).cast("double").alias("accuracy"),
                           F.lit(m["f1_score"]).cast("double").alias("f1_score"))
    summary.write.mode("overwrite").parquet(where.metrics)
    return spark.read.parquet(where.metrics)


def model_reload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test-row scores of the saved model, loaded back in a new session."""
    where = RunLocations(out or scratch_path(spark, "model_reload"))
    run = train(spark, root)
    run.model.write().overwrite().save(where.model)
    fresh = spark.newSession()
    loaded = PipelineModel.load(where.model)
    test_rows = fresh.read.parquet(_save_test_rows(run, where)).select("row_id", "text", "label")
    return L.apply_model(loaded, test_rows).select("row_id", "probability", "prediction")


def _save_test_rows(run: TrainedRun, where: RunLocations) -> str:
    path = f"{where.root}/test_rows"
    run.splits.where(F.col("split") == "test").write.mode("overwrite").parquet(path)
    return path


# ---- the same results in SQL over the tables (DuckDB dialect) -------------

LEXICON_POLARITY_SQL = (
    "SELECT key AS row_id, polarity, hits FROM ("
    + lexicon_scores_sql("SELECT row_id AS key, text FROM tweet_corpus") + ")")

WEAK_LABELS_SQL = (
    "SELECT key AS row_id, polarity, CASE WHEN polarity > 0 THEN 1 ELSE 0 END AS label FROM ("
    + lexicon_scores_sql("SELECT row_id AS key, text FROM tweet_corpus WHERE text IS NOT NULL")
    + ")")

TEXT_CLEAN_SQL = (
    "SELECT key AS row_id, " + UNICODE_LOWER_SQL.format("text") + " AS text, "
    "CASE WHEN polarity > 0 THEN 1 ELSE 0 END AS label FROM ("
    + lexicon_scores_sql("SELECT row_id AS key, text FROM tweet_corpus WHERE text IS NOT NULL")
    + ")")

TRAIN_TEST_SPLIT_SQL = """
SELECT row_id, CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN bucket < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT row_id, ('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT % 100 AS bucket
      FROM tweet_corpus WHERE text IS NOT NULL)
"""

SPLIT_EXPORT_SQL = """
SELECT c.row_id, c.text, c.label, s.split
FROM (""" + TEXT_CLEAN_SQL + """) c JOIN (""" + TRAIN_TEST_SPLIT_SQL + """) s USING (row_id)
"""

TERM_COUNTS_SQL = r"""
SELECT row_id, term, count(*) AS n
FROM (SELECT row_id, unnest(regexp_extract_all(""" + UNICODE_LOWER_SQL.format("text") + r""",
                                               '[\p{L}\p{N}_]{2,}')) AS term
      FROM tweet_corpus WHERE text IS NOT NULL)
GROUP BY row_id, term
"""

VOCABULARY_IDF_SQL = """
WITH train AS (SELECT row_id FROM (""" + TRAIN_TEST_SPLIT_SQL + """) WHERE split = 'train'),
n AS (SELECT count(*) AS n FROM train),
df AS (SELECT term, count(*) AS df FROM (""" + TERM_COUNTS_SQL + """)
       WHERE row_id IN (SELECT row_id FROM train) GROUP BY term)
SELECT term, df, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM df, n
"""

TFIDF_WEIGHTS_SQL = """
WITH raw AS (
  SELECT c.row_id, c.term, c.n * v.idf AS raw
  FROM (""" + TERM_COUNTS_SQL + """) c JOIN (""" + VOCABULARY_IDF_SQL + """) v USING (term))
SELECT row_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight FROM raw
"""
