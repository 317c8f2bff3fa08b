"""Named jobs over a folder of input tables.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame``.  The folder
holds one Parquet dataset per input table (``reddit_topic``,
``twitter_topic``, ``scored_topic``, ``tweet_corpus``, ``submissions``,
``archive_objects``, ``mean_points``, ``seen_keys``, ``lexicon``).  Jobs that
write (archives, stores, models, checkpoints) put their output under the
session's checkpoint folder unless a location is passed in.
"""
