"""Each job against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import differences, duck
from conftest import tables
from moodstream.plans import intake, learn, points, posts

CASES = {
    "valid_points": (points.valid_points, points.VALID_POINTS_SQL),
    "points_by_prefix": (points.points_by_prefix, points.POINTS_BY_PREFIX_SQL),
    "points_by_source": (points.points_by_source, points.POINTS_BY_SOURCE_SQL),
    "unseen_points": (points.unseen_points, points.UNSEEN_POINTS_SQL),
    "recent_points": (points.recent_points, points.RECENT_POINTS_SQL),
    "latest_point": (points.latest_point, points.LATEST_POINT_SQL),
    "mean_history": (points.mean_history, points.MEAN_HISTORY_SQL),
    "points_newest_first": (points.points_newest_first, points.POINTS_NEWEST_FIRST_SQL),
    "series_union": (points.series_union, points.SERIES_UNION_SQL),
    "sentiment_histogram": (points.sentiment_histogram, points.SENTIMENT_HISTOGRAM_SQL),
    "combined_feed": (points.combined_feed, points.COMBINED_FEED_SQL),
    "point_key_time": (points.point_key_time, points.POINT_KEY_TIME_SQL),
    "lexicon_polarity": (posts.lexicon_polarity, learn.LEXICON_POLARITY_SQL),
    "weak_labels": (learn.weak_labels, learn.WEAK_LABELS_SQL),
    "text_clean": (learn.text_clean, learn.TEXT_CLEAN_SQL),
    "train_test_split": (learn.train_test_split, learn.TRAIN_TEST_SPLIT_SQL),
    "split_export": (learn.split_export, learn.SPLIT_EXPORT_SQL),
    "term_counts": (learn.term_counts, learn.TERM_COUNTS_SQL),
    "vocabulary_idf": (learn.vocabulary_idf, learn.VOCABULARY_IDF_SQL),
    "tfidf_weights": (learn.tfidf_weights, learn.TFIDF_WEIGHTS_SQL),
    "new_submissions": (intake.new_submissions, intake.NEW_SUBMISSIONS_SQL),
    "reddit_posts": (intake.reddit_posts, intake.REDDIT_POSTS_SQL),
    "twitter_posts": (intake.twitter_posts, intake.TWITTER_POSTS_SQL),
    "csv_scan": (intake.csv_scan, intake.CSV_SCAN_SQL),
    "twitter_post_backfill": (intake.twitter_post_backfill, intake.TWITTER_POST_BACKFILL_SQL),
    "reddit_post_backfill": (intake.reddit_post_backfill, intake.REDDIT_POST_BACKFILL_SQL),
    "batch_counts": (posts.batch_counts, posts.BATCH_COUNTS_SQL),
    "community_trend": (posts.community_trend, posts.COMMUNITY_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = tables(folder)
    assert differences(job(spark, root), duck(root), sql) == []
