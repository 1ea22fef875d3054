"""Comparisons of periods, months and types of authors, on hand-worked rows."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.test_classifier import _features
from typewise.functions.numeric import utc_date
from typewise.operators import comparison
from typewise.plans import comparisons, models
from typewise.plans.inputs import ProfilingData
from typewise.schema import FEATURES


def test_drift_of_two_periods(spark):
    features = _features(spark, [(1, 1, 0), (2, 2, 0), (3, 2, 0), (4, 3, 0)])
    periods = spark.createDataFrame([(1, False), (2, False), (3, True), (4, True)], "user_id long, after boolean")
    rows = {r.feature: r for r in comparison.feature_drift(features, periods).collect()}
    assert len(rows) == len(FEATURES)
    assert tuple(rows["followers_friends_ratio"])[1:] == (2, 2, 1.5, 2.5, 0.5)
    assert tuple(rows["hashtags"])[1:] == (2, 2, 0.0, 0.0, 0.0)


def test_drift_without_a_second_period(spark):
    periods = spark.createDataFrame([(1, False)], "user_id long, after boolean")
    row = comparison.feature_drift(_features(spark, [(1, 1, 0)]), periods).where("feature = 'followers_friends_ratio'").first()
    assert tuple(row)[1:] == (1, 0, 1.0, None, None)
    nobody = comparison.feature_drift(_features(spark, [(1, 1, 0)]).limit(0), periods).collect()
    assert len(nobody) == len(FEATURES) and {(r.n_before, r.distance) for r in nobody} == {(0, None)}


def test_keywords_of_types(spark):
    authors = spark.createDataFrame([(1, "INFP"), (2, "INFP"), (3, "ENTJ"), (4, "ENTJ")], "user_id long, mbti string")
    words = [(1, "meer"), (1, "meer"), (2, "meer"), (1, "und"), (3, "und"), (4, "geld"), (5, "geld")]
    annotations = spark.createDataFrame([(u, "alpha", w) for u, w in words], "user_id long, class string, lemma string")
    rows = [tuple(r) for r in comparison.type_keywords(authors, annotations).collect()]
    # "meer": both INFP authors and no other, so 2 * (2 ln 2 + 2 ln 2); "und" is as common in both types.
    assert ("INFP", "meer", 1, 2, 0, round(8 * math.log(2), 5)) in rows
    assert {(r[0], r[1]) for r in rows} == {("INFP", "meer"), ("ENTJ", "geld")}
    assert comparison.type_keywords(authors.where("mbti = 'INFP'"), annotations).isEmpty()


def test_ablation_of_features(spark):
    zeros = {f: 0.0 for f in FEATURES}
    model = spark.createDataFrame([{"row_index": 0, "mbti": "ENFP", **zeros},
                                   {"row_index": 1, "mbti": "INTJ", **zeros, "followers_friends_ratio": 4.0, "hashtags": 1.0}])
    gold = spark.createDataFrame([(1, "INTJ"), (2, "ENFP")], "user_id long, mbti string")
    # Author 1 is 1 from INTJ and 4 from ENFP; without the ratio, 1 from INTJ and 0 from ENFP.
    rows = {r.feature: r for r in comparison.feature_ablation(_features(spark, [(1, 4, 0), (2, 1, 0)]), gold, model).collect()}
    assert tuple(rows["followers_friends_ratio"])[1:] == (1.0, 0.5, 0.5)
    assert tuple(rows["hashtags"])[1:] == (1.0, 1.0, 0.5)
    assert tuple(rows["numbers"])[1:] == (1.0, 1.0, 0.0)


def test_months_of_authors(spark, odd):
    months = comparisons.monthly_types(spark, odd)
    d = ProfilingData(spark, odd)
    posts = d.posts.where("not is_repost").join(months.select("user_id").distinct(), "user_id", "left_semi")
    expected = {(r.user_id, r.month): r.n for r in posts.groupBy(
        "user_id", F.trunc(utc_date(F.col("created_at")), "month").alias("month")).agg(F.count("*").alias("n")).collect() if r.month}
    rows = sorted(months.collect())
    assert {(r.user_id, r.month): r.n_posts for r in rows} == expected and len(rows) == len(expected)
    for before, row in zip([None, *rows], rows):
        same_author = before is not None and before.user_id == row.user_id
        assert row.changed == ((before.prediction != row.prediction) if same_author else None)


def test_corpus_files_and_loaded_tables_give_the_same_predictions(spark, odd, tmp_path):
    d = ProfilingData(spark, odd)
    gold, train = d.requested("gold_de.json").select("user_id", "mbti"), d.requested("train_de.json").select("user_id", "mbti")
    path = tmp_path / "gold.json"
    # Ids as JSON numbers, which must survive above 2^53.
    path.write_text(json.dumps({str(i): {"mbti": r.mbti, "user_id": r.user_id} for i, r in enumerate(gold.collect())}))
    loaded = d.with_frames(posts=d.posts)
    from_file = models.train_predict_files(spark, odd, {"train": train, "gold": str(path)}, "train", str(tmp_path / "out"))
    from_table = models.train_predict_files(spark, loaded, {"train": train, "gold": gold}, "train")
    assert sorted(from_file.collect(), key=str) == sorted(from_table.collect(), key=str) and not from_file.isEmpty()
    header = next((tmp_path / "out" / "model").glob("part-*")).read_text().splitlines()[0]
    assert header.startswith("\tmbti\t")
    with pytest.raises(ValueError):
        models.train_predict_files(spark, odd, {"train": train.limit(0), "gold": gold}, "train")
