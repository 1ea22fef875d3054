"""The physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from typewise.plans import classifiers, comparisons, experiments, models
from typewise.plans.inputs import ProfilingData
from typewise.schema import MAX_STATUS_ID


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _features_plan(spark, folder):
    d = ProfilingData(spark, folder)
    return _plan(d.features_of(d.requested("train_de.json")))


def test_feature_plan_stays_in_the_jvm(spark, sf001):
    plan = _features_plan(spark, sf001)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_statuses_read_once_with_cutoff_pushed_and_columns_pruned(spark, sf001):
    plan = _features_plan(spark, sf001)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "statuses" in line]
    assert len(scans) == 1
    assert f"LessThanOrEqual(id,{MAX_STATUS_ID})" in scans[0]
    assert "lang" not in scans[0].split("ReadSchema")[1] and "truncated" not in scans[0].split("ReadSchema")[1]


def test_timeline_cap_trims_before_the_shuffle(spark, sf001):
    plan = _features_plan(spark, sf001)
    assert "WindowGroupLimit [user_id" in plan and "dense_rank(post_id" in plan and "120, Partial" in plan


def test_token_rows_are_not_sorted_and_tasks_stay_small(spark, sf001):
    from typewise.operators import features
    d = ProfilingData(spark, sf001)
    plan = _plan(features.one_pass_totals(d.timeline(d.requested("train_de.json")), d.lexicon))
    after_tokens = plan.split("Generate ")[0]
    assert "HashAggregate" in after_tokens and "Sort" not in after_tokens and "Window" not in after_tokens
    assert "REPARTITION_BY_NUM" in plan


def _archive_scans(spark, folder, job, monkeypatch):
    """Scans of the status table in everything that a job writes or returns."""
    from typewise import session
    plans, write = [], session.cut_lineage

    def noted(df, name="stage"):
        plans.append(_plan(df))
        return write(df, name)

    for module in ("typewise.plans.profiling", "typewise.plans.comparisons", "typewise.plans.models", "typewise.operators.timeline"):
        monkeypatch.setattr(f"{module}.cut_lineage", noted)
    plans.append(_plan(job(spark, folder)))
    return sum("FileScan parquet" in line and "statuses.parquet" in line for plan in plans for line in plan.splitlines())


def test_jobs_with_two_uses_of_a_timeline_read_the_archive_once(spark, sf001, monkeypatch):
    from typewise.plans import comparisons, models, profiling
    assert _archive_scans(spark, sf001, comparisons.feature_drift, monkeypatch) == 1
    assert _archive_scans(spark, sf001, models.feature_shift, monkeypatch) == 1
    assert _archive_scans(spark, sf001, profiling.custom_annotator, monkeypatch) == 1
    assert _archive_scans(spark, sf001, profiling.timeline_coverage, monkeypatch) == 1


def _between_tokens_and_sums(plan: str) -> list[str] | None:
    """The operators that token rows pass on their way into the first aggregation; None without token rows."""
    lines = [(re.match(r"[ :+-]*", line).end(), line) for line in plan.splitlines()]
    at = next((i for i, (_, line) in enumerate(lines) if "Generate posexplode" in line and "token#" in line), None)
    if at is None:
        return None
    depth, passed = lines[at][0], []
    for column, line in reversed(lines[:at]):
        if column < depth:
            depth, name = column, re.match(r"\w+", line[column:]).group()
            if name.endswith("Aggregate"):
                return passed
            passed.append(name)
    raise AssertionError("token rows are never summed")


class _Found(Exception):
    """Ends a job once the plan of its feature rows is known."""


def _train_predict_tables(spark, folder):
    corpus = ProfilingData(spark, folder).corpus
    return models.train_predict_files(spark, folder, {
        name: corpus.where(F.col("source_file") == name) for name in ("train_de.json", "gold_de.json")})


#: Jobs on feature rows, with the data folder that has enough labelled authors for them.
FEATURE_JOBS = [
    (classifiers.learned_types, "sf0.01"),
    (experiments.model_refresh, "sf0.01"),
    (_train_predict_tables, "sf0.01"),
    (models.prediction_sets, "sf0.01"),
    (comparisons.feature_ablation, "sf0.01"),
    (experiments.train_evaluate, "sf0.01"),
    (models.class_distances, "sf0.01"),
    (models.feature_quantiles, "sf0.01"),
    (models.feature_vectors, "sf0.01"),
    (models.nearest_class, "sf0.01"),
    (models.prediction_margin, "sf0.01"),
    (models.labelled_features, "sf0.01"),
    (experiments.cross_validated_accuracy, "sf0.01"),
    (experiments.split_seed_stability, "sf0.1"),
    (experiments.split_train_evaluate, "sf0.1"),
    (models.class_centroids, "sf0.01"),
    (models.feature_class_summary, "sf0.01"),
]


@pytest.mark.parametrize("job, size", FEATURE_JOBS, ids=lambda x: getattr(x, "__name__", x))
def test_job_sums_token_rows_without_sorting_them(spark, data_root, job, size, monkeypatch):
    from typewise import session
    write = session.cut_lineage

    def checked(df, name="stage"):
        passed = _between_tokens_and_sums(_plan(df))
        if passed is None:
            return write(df, name)
        assert "Sort" not in passed and "Window" not in passed
        raise _Found

    for module in (classifiers, comparisons, experiments, models):
        monkeypatch.setattr(module, "cut_lineage", checked)
    with pytest.raises(_Found):
        checked(job(spark, f"{data_root}/{size}"))
