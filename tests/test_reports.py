"""Reports and scores with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests import rows as R
from tests.test_classifier import _features
from typewise.operators import annotate, corpus_reports, features, timeline
from typewise.plans import experiments
from typewise.sources.profiles import current_profiles
from typewise.sources.statuses import post_table

DAY = dt.timedelta(days=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_where_statuses_and_authors_went(spark):
    requested = spark.createDataFrame([(i, "INFP") for i in (1, 2, 3, 4)], "user_id long, mbti string")
    profiles = current_profiles(R.profiles(spark, [R.profile(1), R.profile(2), R.profile(4, protected=True)]))
    # Status 6 is past the cutoff; of the three newest before it, 4 is a repost.
    posts = post_table(R.statuses(spark, [R.status(i, 1, text="Am Meer" if i < 3 else None, repost=i == 4) for i in range(1, 7)]))
    coverage = timeline.timeline_coverage(requested, profiles, posts, max_id=5, n=3)
    assert _rows(coverage) == [(1, 6, 1, 2, 1, 2), (2, 0, 0, 0, 0, 0), (4, 0, 0, 0, 0, 0)]
    kept = timeline.timeline(requested, profiles, posts, 5, 3)
    assert _rows(timeline.valid_authors(requested, kept)) == [(1, "INFP", 2)]
    assert _rows(timeline.dropped_authors(requested, profiles, kept)) == [
        (2, "INFP", "no_posts"), (3, "INFP", "no_profile"), (4, "INFP", "protected")]
    assert _rows(timeline.post_search(posts, "Meer")) == [(1, 1, 7), (2, 1, 7)] and timeline.post_search(posts, "meer").isEmpty()


def test_words_in_and_out_of_the_lexicon(spark):
    lexicon = R.lexicon(spark, [("meer", None, "NOUN", None)])
    words = annotate.token_annotations(R.timeline(spark, [(1, 1, "Meer und MEER 12"), (2, 2, "Und nun")]), lexicon)
    assert _rows(features.lexicon_coverage(words, lexicon)) == [(1, 3, 2, pytest.approx(2 / 3)), (2, 2, 0, 0.0)]
    assert [tuple(r) for r in features.oov_words(words, lexicon, k=1).collect()] == [("und", 2, 2)]


def test_corpus_reports(spark):
    listed = [("a", "1", "7", "INFP"), ("a", "2", " 7 ", "entj"), ("a", "3", "8", "INFP"), ("a", "4", "8", "?"), ("b", "5", "7", "INFP")]
    corpus = spark.createDataFrame(listed, "source_file string, entry_key string, user_id string, mbti string")
    assert _rows(corpus_reports.label_conflicts(corpus)) == [("a", 7, 2, ["ENTJ", "INFP"], True), ("a", 8, 2, ["INFP"], False)]
    requested = spark.createDataFrame([("a", 1, "INFP"), ("a", 2, "INFP"), ("a", 3, None), ("b", 1, "INFP"), ("b", 3, "ISTP")],
                                      "source_file string, user_id long, mbti string")
    valid = requested.select("user_id").where("user_id <> 2")
    assert _rows(corpus_reports.class_distribution(requested, valid)) == [
        ("a", "INFP", 2, 1), ("a", None, 1, 1), ("b", "INFP", 1, 1), ("b", "ISTP", 1, 1)]
    assert _rows(corpus_reports.corpus_overlap(requested)) == [(1, "a", "b", "INFP", "INFP", True), (3, "a", "b", None, "ISTP", False)]


def test_each_fold_is_scored_by_the_others(spark):
    labels = spark.createDataFrame([(1, "ENFP", 0), (2, "INTJ", 0), (3, "ENFP", 1), (4, "INTJ", 1)], "user_id long, mbti string, fold int")
    labelled = labels.drop("fold").join(_features(spark, [(1, 0, 0), (2, 10, 0), (3, 2, 0), (4, 4, 0)]), "user_id")
    # Fold 0 (0 and 10) meets the classes 2 and 4; fold 1 (2 and 4) meets 0 and 10, so its INTJ author is nearer to ENFP.
    assert _rows(experiments.score_folds(labelled, labels, 2)) == [(0, 2, 1.0, 4.0), (1, 2, 0.5, 3.0)]
