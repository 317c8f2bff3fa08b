"""moodstream: sentiment analytics over social-media posts on Apache Spark.

The package turns raw post topics (Reddit submissions, tweets) into one
canonical post table, scores posts with a sentiment lexicon or a trained
TF-IDF + logistic-regression model, archives and exports them, and derives
trends, histograms and dashboard feeds.  Every job is a DataFrame plan, so
the same transforms serve batch tables and Structured Streaming queries.

Layout:
    functions/  column expressions (JSON fields, times, text, labels)
    sources/    readers and writers: topics, table folders, archives, CSV
    operators/  DataFrame -> DataFrame building blocks
    streaming/  checkpointed streaming jobs built from the operators
    plans/      named jobs over a folder of input tables
"""

__version__ = "0.1.0"
