"""Type letters learned one by one: a logistic regression over the 22 features for each position of a type."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.operators.centroid import feature_vectors
from typewise.schema import TYPE_LETTERS

MODEL_SCHEMA = "letter string, intercept double, weights array<double>"
REGULARIZATION = 0.001


def _inputs(features: DataFrame) -> DataFrame:
    """(user_id, x): the features on a logarithmic scale, since counts like favourites have long tails."""
    return feature_vectors(features).select("user_id", F.transform("vector", F.log1p).alias("x"))


def train_letters(features: DataFrame, labels: DataFrame) -> DataFrame:
    """(letter, intercept, weights): one row per position, for the first letter of its pair.

    ``labels`` holds (user_id, mbti).  A position in which all authors have the
    same letter gets an infinite intercept, so that this letter is always predicted.
    """
    rows = (_inputs(features).join(labels, "user_id")
            .select("mbti", array_to_vector("x").alias("features"), F.size("x").alias("width")))
    has = [F.substring("mbti", at, 1) == pair[0] for at, pair in enumerate(TYPE_LETTERS, 1)]
    n, width, *counts = rows.agg(F.count("*"), F.max("width"), *map(F.count_if, has)).first()
    if not n:
        raise ValueError("no labelled author to learn from")
    model = []
    for pair, is_first, count in zip(TYPE_LETTERS, has, counts):
        if count in (0, n):
            model.append((pair[0], math.inf if count else -math.inf, [0.0] * width))
            continue
        fitted = LogisticRegression(regParam=REGULARIZATION).fit(rows.withColumn("label", is_first.cast("double")))
        model.append((pair[0], float(fitted.intercept), fitted.coefficients.toArray().tolist()))
    return features.sparkSession.createDataFrame(model, MODEL_SCHEMA)


def _probability(letter: Column) -> Column:
    terms = F.zip_with("x", letter["weights"], lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(terms, letter["intercept"], lambda total, term: total + term)))


def predict_letters(features: DataFrame, model: DataFrame) -> DataFrame:
    """(user_id, prediction, p_e, p_n, p_f, p_p): the likelier letter of each position, the first one at 0.5."""
    by_letter = model.agg(F.map_from_entries(F.collect_list(
        F.struct("letter", F.struct("intercept", "weights"))))).scalar()
    chances = {pair: f"p_{pair[0].lower()}" for pair in TYPE_LETTERS}
    scored = _inputs(features).withColumn("model", by_letter).select(
        "user_id", *(_probability(F.col("model")[pair[0]]).alias(name) for pair, name in chances.items()))
    letters = (F.when(F.col(name) >= 0.5, pair[0]).otherwise(pair[1]) for pair, name in chances.items())
    return scored.select("user_id", F.concat(*letters).alias("prediction"), *chances.values())
