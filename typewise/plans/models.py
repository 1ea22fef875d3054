"""Jobs that train, load, apply and score nearest-centroid models."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.operators import centroid, evaluation
from typewise.plans.inputs import ProfilingData
from typewise.schema import (DEFAULT_BATCH_FILE, DEFAULT_GOLD_FILE, DEFAULT_MODEL,
                             DEFAULT_TRAIN_FILE, FEATURES)
from typewise.session import cut_lineage, one_row, require_rows, scratch_path
from typewise.sources import corpus as corpus_src
from typewise.sources import models as model_io


def _features(d: ProfilingData, requested: DataFrame) -> DataFrame:
    return d.features_of(requested)


def train_from(labelled: DataFrame, model_path: str) -> DataFrame:
    """Train on labelled feature rows, write the model TSV, return it read back.

    Fails when there is no labelled valid author (the written model is empty).
    """
    model_io.write_model(centroid.train_model(labelled), model_path)
    model = model_io.read_model(labelled.sparkSession, model_path)
    return require_rows(model, "no labelled requested author is valid")


def train_model(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                output: str | None = None) -> DataFrame:
    """Mean feature vector per label over the valid labelled authors of one file."""
    d = ProfilingData.of(spark, folder)
    req = d.requested(source_file)
    labelled = centroid.labelled_features(req, _features(d, req.where(F.col("mbti").isNotNull())))
    return train_from(labelled, output or scratch_path(spark, "model"))


def model_load(spark: SparkSession, folder: str | ProfilingData, model_name: str = DEFAULT_MODEL,
               output: str | None = None) -> DataFrame:
    """Validate a stored model, round-trip it through a TSV file, return what was read."""
    d = ProfilingData.of(spark, folder)
    model = centroid.validate_model(centroid.select_model(d.class_models, model_name))
    path = output or scratch_path(spark, "model")
    model_io.write_model(model.withColumnRenamed("model_order", "row_index"), path)
    back = model_io.read_model(spark, path)
    return centroid.validate_model(back).select("model_order", "mbti", *FEATURES)


def stored_model(d: ProfilingData, model_name: str):
    return centroid.model_constant(centroid.select_model(d.class_models, model_name))


def _predictions(d: ProfilingData, source_file: str, model_name: str) -> DataFrame:
    req = d.requested(source_file)
    feats = _features(d, req)
    return centroid.predict(feats, stored_model(d, model_name), req)


def predict_authors(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_BATCH_FILE,
                    model_name: str = DEFAULT_MODEL, output: str | None = None) -> DataFrame:
    """Nearest class per valid requested author, written as TSV and returned."""
    d = ProfilingData.of(spark, folder)
    preds = _predictions(d, source_file, model_name)
    path = output or scratch_path(spark, "predictions")
    model_io.write_predictions(preds, path, with_gold=True)
    back = model_io.read_predictions(spark, path, has_gold=True)
    return require_rows(back, f"no valid author in {source_file!r}")


def predict_with_model_file(spark: SparkSession, folder: str | ProfilingData, source_file: str, model_path: str,
                            output: str) -> DataFrame:
    """Apply a model TSV file (as written by :func:`train_model`) to one source file."""
    d = ProfilingData.of(spark, folder)
    req = d.requested(source_file)
    model = centroid.model_constant(model_io.read_model(spark, model_path))
    model_io.write_predictions(centroid.predict(_features(d, req), model, req), output, with_gold=True)
    return require_rows(model_io.read_predictions(spark, output, has_gold=True), f"no valid author in {source_file!r}")


def train_predict_files(spark: SparkSession, folder: str | ProfilingData, corpora: dict[str, str | DataFrame],
                        train_on: str = DEFAULT_TRAIN_FILE, output: str | None = None) -> DataFrame:
    """Train on one corpus and predict the authors of all others, by way of a model file and prediction files.

    ``corpora`` maps names to keyed-JSON files or to loaded tables with user_id and mbti.
    Returns (source_file, user_id, prediction, gold, error).
    """
    listed = [(corpus_src.read_keyed_json(spark, c) if isinstance(c, str) else c)
              .select(F.lit(name).alias("source_file"), F.lit(None).cast("string").alias("entry_key"),
                      F.col("user_id").cast("string"), "mbti") for name, c in corpora.items()]
    d = ProfilingData.of(spark, folder).with_frames(corpus=reduce(DataFrame.unionByName, listed))
    feats = cut_lineage(_features(d, d.requested_in(list(corpora))))
    out = output or scratch_path(spark, "train_predict_files")
    train_from(centroid.labelled_features(d.requested(train_on), feats), f"{out}/model")
    model = centroid.model_constant(model_io.read_model(spark, f"{out}/model"))
    others = d.requested(None).where(F.col("source_file") != train_on).withColumnRenamed("mbti", "gold")
    preds = others.join(centroid.nearest_class(centroid.feature_vectors(feats), model), "user_id")
    model_io.write_predictions(preds, f"{out}/predictions", with_gold=True, by_file=True)
    return model_io.read_predictions(spark, f"{out}/predictions", has_gold=True, by_file=True)


def prediction_export(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_GOLD_FILE,
                      model_name: str = DEFAULT_MODEL, output: str | None = None) -> DataFrame:
    """Predictions with unrounded errors written as TSV and read back."""
    d = ProfilingData.of(spark, folder)
    req = d.requested(source_file)
    model = stored_model(d, model_name)
    best = centroid.predict_with_distance(_features(d, req), model)
    preds = best.join(req.select("user_id", F.col("mbti").alias("gold")), "user_id", "left").select(
        "user_id", "prediction", "gold", F.col("distance").alias("error"))
    labelled_file = not req.where(F.col("mbti").isNotNull()).isEmpty()
    path = output or scratch_path(spark, "predictions")
    computed = cut_lineage(preds, "predictions")
    model_io.write_predictions(computed, f"{path}/tsv", with_gold=labelled_file)
    back = model_io.read_predictions(spark, f"{path}/tsv", has_gold=labelled_file)
    if not back.exceptAll(computed).isEmpty() or not computed.exceptAll(back).isEmpty():
        raise ValueError("predictions read back from the TSV files differ from those written")
    return back


def _gold_predictions(d: ProfilingData, gold_file: str, model) -> tuple[DataFrame, DataFrame]:
    gold = d.requested(gold_file).where(F.col("mbti").isNotNull())
    preds = centroid.predict(_features(d, gold), model, gold)
    return gold, preds


def evaluate_model(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE,
                   model_name: str = DEFAULT_MODEL, output: str | None = None) -> DataFrame:
    """Accuracy and mean error of a stored model over the valid labelled authors of a file."""
    d = ProfilingData.of(spark, folder)
    gold, preds = _gold_predictions(d, gold_file, stored_model(d, model_name))
    if output is not None:
        model_io.write_predictions(preds, output, with_gold=True)
        preds = model_io.read_predictions(spark, output, has_gold=True)
    return require_scored(evaluation.evaluate(gold, preds))


def require_scored(result: DataFrame) -> DataFrame:
    """The one-row evaluation, computed once; no scored author is an error."""
    out = one_row(result, "no labelled requested author")
    if not out.first()["n_scored"]:
        raise ValueError("no labelled requested author is valid")
    return out


def feature_vectors(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                    model_name: str = DEFAULT_MODEL) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    model = centroid.select_model(d.class_models, model_name)
    return centroid.feature_vectors(_features(d, d.requested(source_file)), model.columns)


def labelled_features(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    req = d.requested(source_file)
    return centroid.labelled_features(req, _features(d, req.where(F.col("mbti").isNotNull())))


def class_centroids(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    return centroid.class_centroids(labelled_features(spark, folder, source_file))


def _vectors_and_model(spark, folder, source_file, model_name):
    d = ProfilingData.of(spark, folder)
    vectors = centroid.feature_vectors(_features(d, d.requested(source_file)))
    return vectors, stored_model(d, model_name)


def class_distances(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                    model_name: str = DEFAULT_MODEL) -> DataFrame:
    return centroid.class_distances(*_vectors_and_model(spark, folder, source_file, model_name))


def nearest_class(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                  model_name: str = DEFAULT_MODEL) -> DataFrame:
    return centroid.nearest_class(*_vectors_and_model(spark, folder, source_file, model_name))


def prediction_margin(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                      model_name: str = DEFAULT_MODEL) -> DataFrame:
    return centroid.prediction_margin(*_vectors_and_model(spark, folder, source_file, model_name))


def confusion_matrix(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE,
                     model_name: str = DEFAULT_MODEL) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    _, preds = _gold_predictions(d, gold_file, stored_model(d, model_name))
    return evaluation.confusion_matrix(preds)


def per_class_metrics(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE,
                      model_name: str = DEFAULT_MODEL) -> DataFrame:
    return evaluation.per_class_metrics(confusion_matrix(spark, folder, gold_file, model_name))


def dimension_accuracy(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE,
                       model_name: str = DEFAULT_MODEL) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    _, preds = _gold_predictions(d, gold_file, stored_model(d, model_name))
    return evaluation.dimension_accuracy(preds)


def feature_class_summary(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    return evaluation.feature_class_summary(labelled_features(spark, folder, source_file))


def feature_quantiles(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return evaluation.feature_quantiles(_features(d, d.requested(source_file)))


def model_diff(spark: SparkSession, folder: str | ProfilingData, model_a: str = "de_2020_full",
               model_b: str = "de_2020_small") -> DataFrame:
    d = ProfilingData.of(spark, folder)
    a = centroid.select_model(d.class_models, model_a)
    b = centroid.select_model(d.class_models, model_b)
    return evaluation.model_diff(a, b)


def feature_shift(spark: SparkSession, folder: str | ProfilingData, file_a: str = DEFAULT_TRAIN_FILE,
                  file_b: str = DEFAULT_GOLD_FILE) -> DataFrame:
    """How far the valid authors of ``file_b`` sit from those of ``file_a``, per feature.

    Feature rows are computed once for the authors of both files.
    """
    d = ProfilingData.of(spark, folder)
    feats = cut_lineage(_features(d, d.requested_in([file_a, file_b])))

    def of(source_file: str) -> DataFrame:
        return feats.join(d.requested(source_file).select("user_id"), "user_id", "left_semi")

    return evaluation.feature_shift(of(file_a), of(file_b))


#: The gap between an author and a label that the model lacks.
_INFINITE = (1 << 63) - 1


def prediction_sets(spark: SparkSession, folder: str | ProfilingData, model_name: str = DEFAULT_MODEL,
                    calibration_file: str = DEFAULT_GOLD_FILE, certainty: float = 0.9, output: str | None = None) -> DataFrame:
    """Which types can't be ruled out for each author, so that the true one is among them with ``certainty``?

    The labelled authors of the calibration file show how much farther the true
    type may be than the nearest one.  Returned are the authors of all other files,
    with their types nearest first.  How many labelled ones have their label among
    their types is written to ``output``/coverage, beside ``output``/sets.
    """
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "prediction_sets")
    gaps = cut_lineage(centroid.distance_gaps(_features(d, d.everyone()), stored_model(d, model_name)), "gaps")
    listed = d.requested(None).select("source_file", "user_id", F.col("mbti").alias("gold")).join(gaps, "user_id")
    own = F.filter("gaps", lambda g: g["mbti"] == F.col("gold"))
    true = cut_lineage(listed.where((F.col("source_file") == calibration_file) & F.col("gold").isNotNull())
                       .select(F.coalesce(F.get(own, F.lit(0))["gap"], F.lit(_INFINITE)).alias("gap")), "calibration")
    n = true.count()
    place = math.ceil(Fraction(str(certainty)) * (n + 1))
    limit = evaluation.nth_smallest(true, "gap", max(place, 1)) if place <= n else _INFINITE
    types = F.transform(F.filter("gaps", lambda g: g["gap"] <= limit), lambda g: g["mbti"])
    (listed.where(F.col("source_file") != calibration_file).select("source_file", "user_id", types.alias("types"), "gold")
     .write.mode("overwrite").parquet(f"{out}/sets"))
    sets = spark.read.parquet(f"{out}/sets")
    (sets.where("gold is not null").groupBy("source_file")
     .agg(F.count("*").alias("labelled"), F.count_if(F.array_contains("types", F.col("gold"))).alias("covered"))
     .write.mode("overwrite").parquet(f"{out}/coverage"))
    return sets
