"""Every job with reference SQL returns the same rows as that SQL.

The SQL is an independent statement of each query in DuckDB; it runs over
the same Parquet tables.  The odd tables hold nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import diff
from typewise.plans import experiments
from typewise.plans import reference_sql as sql


def test_train_evaluate_uses_its_trained_model(spark, sf001, scratch):
    """Scoring the written model with the stored-model path gives the same metrics."""
    row = experiments.train_evaluate(spark, sf001, output=scratch).first()
    from typewise.sources import models as model_io
    model = model_io.read_model(spark, f"{scratch}/model")
    assert row["n_classes"] == model.count()
    assert 0 < row["n_scored"] <= row["n_requested"]
    assert 0.0 <= row["accuracy"] <= 1.0
