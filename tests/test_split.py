"""Exact stratified splits, folds, and their round trip through corpus files."""

from __future__ import annotations

import math

import pytest
from typewise.plans import experiments

BIG = 4_000_000_000


def _authors(spark, sizes: dict[str, int], offset: int = BIG):
    rows, uid = [], offset
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((uid, label))
            uid += 7919
    return spark.createDataFrame(rows, "user_id long, mbti string")


def test_split_jobs_on_tables(spark, sf01, scratch):
    out = experiments.split_export(spark, sf01, output=scratch)
    direct = experiments.split_corpus(spark, sf01, output=scratch + "-again")
    assert sorted(out.collect()) == sorted(direct.collect())
    row = experiments.split_train_evaluate(spark, sf01).first()
    assert row.n_classes == 16 and 0 < row.n_scored <= row.n_requested
    seeds = experiments.split_seed_stability(spark, sf01, seeds=[42, 2, 42]).collect()
    assert len(seeds) == 3 and (seeds[0].accuracy, seeds[0].n_scored) == (seeds[2].accuracy, seeds[2].n_scored)
    # All seeds in one job give what the single-seed job gives.
    assert (seeds[0].n_scored, seeds[0].accuracy) == (row.n_scored, row.accuracy)
    assert seeds[0].mean_error == pytest.approx(row.mean_error, abs=1e-9)


def test_cross_validation_covers_every_valid_labelled_author(spark, sf01):
    from typewise.plans import models
    folds = experiments.cross_validated_accuracy(spark, sf01).collect()
    assert sorted(f.fold for f in folds) == [0, 1, 2, 3, 4]
    assert sum(f.n_test for f in folds) == models.labelled_features(spark, sf01).count()
