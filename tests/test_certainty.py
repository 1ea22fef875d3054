"""How sure predictions and comparisons of models are, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from typewise.plans import experiments, models
from typewise.plans.inputs import ProfilingData


# -- one model against another --------------------------------------------------------


def test_intervals_of_the_stored_models(spark, sf001):
    compared = {r.model_name: r for r in experiments.model_comparison(spark, sf001).collect()}
    rows = experiments.accuracy_interval(spark, sf001).collect()
    assert len(rows) == math.comb(len(compared), 2)
    for r in rows:
        assert r.model_a < r.model_b and r.low <= r.difference <= r.high
        assert r.n_scored == compared[r.model_a].n_scored
        assert r.difference == pytest.approx(compared[r.model_a].accuracy - compared[r.model_b].accuracy)


# -- types that can't be ruled out ----------------------------------------------------


def test_prediction_sets_equal_sorted_gaps(spark, sf001, scratch):
    d = ProfilingData(spark, sf001)
    found = {c: {(r.source_file, r.user_id): r for r in models.prediction_sets(spark, sf001, certainty=c, output=f"{scratch}/{c}").collect()}
             for c in (0.5, 0.9, 0.999)}
    ranked = {}
    for name in ("train_de.json", "gold_de.json", "batch_2020_09.json"):
        for r in models.class_distances(spark, sf001, name).collect():
            ranked.setdefault((name, r.user_id), []).append((round(r.distance * 1e5), r.mbti))
    order = {r.mbti: r.row_index for r in d.class_models.where("model_name = 'de_2020_full'").collect()}
    gold = {(r.source_file, r.user_id): r.mbti for r in d.requested(None).collect()}
    calibration = sorted(next((u for u, t in ranked[k] if t == gold[k]), math.inf) - min(ranked[k])[0]
                         for k in ranked if k[0] == "gold_de.json" and gold[k])
    for c, sets in found.items():
        place = math.ceil(round(c * (len(calibration) + 1), 9))
        limit = calibration[place - 1] if place <= len(calibration) else math.inf
        assert set(sets) == {k for k in ranked if k[0] != "gold_de.json"}
        for k, r in sets.items():
            near = sorted((u, order[t], t) for u, t in ranked[k])
            assert r.types == [t for u, _, t in near if u - near[0][0] <= limit]
            assert r.gold == gold[k]
        covered = {r.source_file: (r.labelled, r.covered) for r in spark.read.parquet(f"{scratch}/{c}/coverage").collect()}
        train = [r for k, r in sets.items() if k[0] == "train_de.json" and r.gold]
        assert covered["train_de.json"] == (len(train), sum(r.gold in r.types for r in train))


# -- length of timelines --------------------------------------------------------------

def test_posts_needed_equals_training_with_each_cap(spark, sf001):
    rows = {r.cap: r for r in experiments.posts_needed(spark, sf001, caps=(1, 10, 120, 120, 9000, 9999)).collect()}
    assert sorted(rows) == [1, 10, 120, 9000, 9999]
    for cap in (10, 120):
        whole = experiments.train_evaluate(spark, ProfilingData(spark, sf001, n=cap)).first()
        assert rows[cap][1:] == (whole.n_classes, whole.n_scored, pytest.approx(whole.accuracy), pytest.approx(whole.mean_error))
    assert rows[9000][1:] == rows[9999][1:]
    assert [rows[c].n_scored for c in sorted(rows)] == sorted(r.n_scored for r in rows.values())


# -- a new model ----------------------------------------------------------------------

def test_refreshed_model_competes_with_the_stored_ones(spark, sf001, scratch):
    d = ProfilingData(spark, sf001)
    found = {r.model_name: r for r in experiments.model_refresh(spark, d, output=scratch).collect()}
    stored = {r.model_name: r for r in experiments.model_comparison(spark, sf001).collect()}
    assert set(found) == {*stored, "refreshed"}
    assert all((found[m].accuracy, found[m].mean_error) == (r.accuracy, r.mean_error) for m, r in stored.items())
    assert [r.rank for r in found.values() if r.current] == [1]

    labels, gold = {}, set()
    for r in d.requested(None).collect():
        gold |= {r.user_id} if r.source_file == "gold_de.json" else set()
        labels.setdefault(r.user_id, set()).update({r.mbti} - {None} if r.source_file != "gold_de.json" else set())
    known = [(u, *types) for u, types in labels.items() if len(types) == 1 and u not in gold]
    training = spark.createDataFrame(known, "user_id long, mbti string")
    from typewise.operators import centroid
    expected = centroid.train_model(centroid.labelled_features(training, d.features_of(d.everyone())))
    models_now = spark.read.parquet(f"{scratch}/class_models.parquet")
    new = models_now.where("model_name = 'refreshed'").select(*expected.columns)
    assert sorted(new.collect()) == sorted(expected.collect())
    assert models_now.where("model_name <> 'refreshed'").exceptAll(d.class_models.select(*models_now.columns)).isEmpty()

    best = next(m for m, r in found.items() if r.current)
    predicted = {r.user_id: r.prediction for r in models.model_io.read_predictions(spark, f"{scratch}/predictions", has_gold=False).collect()}
    again = models.nearest_class(spark, d.with_frames(class_models=models_now), "batch_2020_09.json", best).collect()
    unlabelled = {u for u, in d.requested(None).groupBy("user_id").agg({"mbti": "max"}).where("`max(mbti)` is null").select("user_id").collect()}
    assert predicted and all(predicted[r.user_id] == r.prediction for r in again if r.user_id in unlabelled)

    with pytest.raises(ValueError, match="stored already"):
        experiments.model_refresh(spark, sf001, name=best if best != "refreshed" else next(iter(stored)))
