"""Nearest-centroid training and scoring on hand-worked two-feature cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from typewise.operators import centroid
from typewise.plans import experiments
from typewise.schema import BOOLEAN_FEATURES, FEATURES


def _features(spark, rows):
    """Feature rows with followers_friends_ratio and hashtags from ``rows``; the rest 0."""
    data = []
    for user_id, x, y in rows:
        vals = {f: (False if f in BOOLEAN_FEATURES else 0.0) for f in FEATURES}
        vals["followers_friends_ratio"], vals["hashtags"] = float(x), float(y)
        data.append((user_id, "", *[vals[f] for f in FEATURES]))
    schema = "user_id long, description string, " + ", ".join(
        f"{f} {'boolean' if f in BOOLEAN_FEATURES else 'double'}" for f in FEATURES)
    return spark.createDataFrame(data, schema)


def _model(spark):
    train = _features(spark, [(1, 0, 0), (2, 2, 2), (3, 6, 3)])
    labels = spark.createDataFrame([(1, "ENFP"), (2, "ENFP"), (3, "INTJ")], "user_id long, mbti string")
    return centroid.train_model(centroid.labelled_features(labels, train))


def test_centroids(spark):
    m = {r.mbti: r for r in _model(spark).collect()}
    assert (m["ENFP"].row_index, m["ENFP"].followers_friends_ratio, m["ENFP"].hashtags) == (0, 1.0, 1.0)
    assert (m["INTJ"].row_index, m["INTJ"].followers_friends_ratio, m["INTJ"].hashtags) == (1, 6.0, 3.0)


def test_null_model_values_are_skipped(spark):
    rows = [(0, "A", *([None] + [0.0] * 21)), (1, "B", *([5.0] + [0.0] * 21))]
    model_df = spark.createDataFrame(rows, "row_index int, mbti string, " + ", ".join(f"{f} double" for f in FEATURES))
    pts = _features(spark, [(1, 4, 0)])
    best = centroid.nearest_class(centroid.feature_vectors(pts), centroid.model_constant(model_df)).first()
    assert (best.prediction, best.error) == ("A", 0.0)


def _many_rows(spark, n, *first):
    """``n`` model rows numbered i whose first feature is i; the others are 0."""
    zeros = [F.lit(0.0).alias(f) for f in FEATURES[1:]]
    return spark.range(n).select(*first, F.col("id").cast("double").alias(FEATURES[0]), *zeros)


def test_a_model_of_many_rows(spark):
    model = _many_rows(spark, 5000, F.col("id").cast("int").alias("row_index"), F.format_string("L%d", "id").alias("mbti"))
    preds = centroid.predict(_features(spark, [(1, 4321, 0), (2, 7.25, 0)]), centroid.model_constant(model))
    assert {r.user_id: (r.prediction, r.error) for r in preds.collect()} == {1: ("L4321", 0.0), 2: ("L7", 0.25)}


def test_ranks_of_many_models(spark):
    one = _many_rows(spark, 70, F.format_string("m%02d", "id").alias("model_name"), F.lit(0).alias("row_index"),
                     F.when(F.col("id") == 66, "INTJ").otherwise("ENFP").alias("mbti"))
    gold = spark.createDataFrame([(1, "INTJ"), (2, "INTJ")], "user_id long, mbti string")
    ranked = experiments.rank_models(one, _features(spark, [(1, 3, 0)]), gold).orderBy("rank").collect()
    assert len(ranked) == 70 and {r.n_scored for r in ranked} == {1}
    assert [(r.model_name, r.accuracy, r.mean_error) for r in ranked[:3]] == [("m66", 1.0, 63.0), ("m03", 0.0, 0.0), ("m02", 0.0, 1.0)]


def test_model_checks(spark):
    cols = "row_index int, mbti string, " + ", ".join(f"{f} double" for f in FEATURES)
    dup = spark.createDataFrame([(0, "A", *[0.0] * 22), (1, "A", *[0.0] * 22)], cols)
    with pytest.raises(ValueError):
        centroid.validate_model(dup)
    with pytest.raises(ValueError):
        centroid.validate_model(dup.drop("hashtags"))
    with pytest.raises(ValueError):
        centroid.feature_vectors(_features(spark, [(1, 0, 0)]), ["mbti", "hashtags"])


def test_centroid_means_are_exact_at_ties(spark):
    # Means of 0.00003 and 0.00002 is 0.000025 exactly: half to even gives 0.00002.
    train = _features(spark, [(1, 0.00003, 0), (2, 0.00002, 0)])
    labels = spark.createDataFrame([(1, "ENFP"), (2, "ENFP")], "user_id long, mbti string")
    row = centroid.train_model(centroid.labelled_features(labels, train)).first()
    assert row.followers_friends_ratio == 0.00002
