"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from typewise.llm import hard_negatives as mining


def plain_negatives(rows, anchor_every, scale=256):
    usable = {i: (label, [math.floor(scale * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (label, v) in usable.items():
        if a % anchor_every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    return sorted(found)


def _rows():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=8) * 0.4).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[5][2]) for i in range(30)]  # copies under several labels: ties everywhere
    return rows + [(500, None, rows[0][2]), (505, 1, None), (510, 1, [1.0, None]), (515, 1, [math.nan] * 8), (520, 1, [math.inf] * 8),
                   (None, 1, rows[0][2]), (525, 2, [0.0] * 8), (530, 2, [0.5, 0.25]), (535, 1, []), rows[10]]


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rows = _rows()
    frame = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, label int, embedding array<double>, score double").repartition(4)
    expected = plain_negatives(rows, 5)
    assert len(expected) > 300
    assert sorted(map(tuple, mining.hard_negatives(frame, F.col("id") % 5 == 0).collect())) == expected
    for name, value in {"BLOCK_ANCHORS": 40, "WINDOW_ROWS": 7, "SAMPLE_ROWS": 20}.items():
        monkeypatch.setattr(mining, name, value)
    assert sorted(map(tuple, mining.hard_negatives(frame, F.col("id") % 5 == 0).collect())) == expected


def test_bounds_hold_for_every_row_of_a_window():
    rng = np.random.default_rng(3)
    references = mining.far_apart(rng.normal(size=(50, 5)), 6)
    asked, rows = rng.normal(size=(200, 5)) * 300, rng.normal(size=(2000, 5)) * rng.uniform(1, 900, (2000, 1))
    rows = rows[np.argsort(rows[:, 0])]
    own, angles, lengths = mining.angles_to(asked, references), mining.angles_to(rows, references), np.linalg.norm(rows, axis=1)
    for at in range(0, 2000, 20):
        w = slice(at, at + 20)
        low, high = mining.score_bounds(own, np.linalg.norm(asked, axis=1), angles[w].min(axis=0), angles[w].max(axis=0),
                                        lengths[w].min(), lengths[w].max())
        exact = asked @ rows[w].T
        assert (low <= exact.min(axis=1)).all() and (exact.max(axis=1) <= high).all()


def test_far_windows_are_not_scored():
    """Rows that point away from what is wanted are left out by their stored angles alone."""
    references = np.eye(4)
    near, far = np.tile([900, 10, 0, 0], (50, 1)), np.tile([-900, 10, 0, 0], (50, 1))
    low, high = mining.score_bounds(mining.angles_to(near[:1], references), np.array([900.0]), *(2 * [mining.angles_to(far, references)[0]]), 900, 900.1)
    assert low[0] <= high[0] < 0


def test_tables_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    one = spark.createDataFrame([(1, 1, [1.0])], none.schema)
    assert mining.hard_negatives(none, F.col("id") % 5 == 0).collect() == []
    assert mining.hard_negatives(one, F.col("id") % 5 == 0).collect() == []
