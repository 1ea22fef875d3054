"""Nearest-centroid classification on the 22 author features.

Training is a grouped mean per label, computed in fixed point (integer
units of 1e-5) so the rounded centroid does not depend on summation order.
A model has one row per label, so scoring reads it as a scalar subquery (one
array of classes) and computes each author's distances to all classes inside
one projection: no join, no shuffle, and no author x class rows unless they
are asked for.

Distances are unscaled L1 over the features matched by name, booleans as
1 and 0; a term whose model value is null is skipped.  The nearest class is
the smallest distance; ties (compared after snapping float noise at 1e-9) go
to the lowest model order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions.numeric import round5, to_units, units_mean
from typewise.schema import BOOLEAN_FEATURES, FEATURES

# Distances equal after rounding to this many decimals tie; the lower model order wins.
TIE_DECIMALS = 9


def numeric_feature(name: str) -> Column:
    c = F.col(name)
    return (c.cast("int") if name in BOOLEAN_FEATURES else c).cast("double")


def feature_vectors(features: DataFrame, model_columns: list[str] | None = None) -> DataFrame:
    """(user_id, vector): the 22 features as doubles in model order.

    ``model_columns`` are a model's column names; every feature must be among
    them, matched by name.
    """
    if model_columns is not None:
        missing = [f for f in FEATURES if f not in model_columns]
        if missing:
            raise ValueError(f"model lacks feature columns: {missing}")
    return features.select("user_id", F.array(*[numeric_feature(f) for f in FEATURES]).alias("vector"))


def labelled_features(requested: DataFrame, features: DataFrame) -> DataFrame:
    """Labelled requested authors joined with their feature rows, one row per author.

    ``requested`` holds the authors of one source file (one row per id).
    """
    labels = requested.where(F.col("mbti").isNotNull()).select("user_id", "mbti")
    return labels.join(features, "user_id")


def _unit_sums(labelled: DataFrame, by: list[str]) -> DataFrame:
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_authors"),
        *[F.sum(to_units(numeric_feature(f))).alias(f) for f in FEATURES])


def centroid_table(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Wide centroids: (by..., mbti, n_authors, 22 rounded means)."""
    keys = list(by or []) + ["mbti"]
    sums = _unit_sums(labelled, keys)
    return sums.select(*keys, "n_authors",
                       *[units_mean(F.col(f), F.col("n_authors")).alias(f) for f in FEATURES])


def class_centroids(labelled: DataFrame) -> DataFrame:
    """Long form: (mbti, feature, mean, n_authors)."""
    wide = centroid_table(labelled)
    stack = ", ".join(f"'{f}', `{f}`" for f in FEATURES)
    return wide.select("mbti", "n_authors", F.expr(f"stack({len(FEATURES)}, {stack}) AS (feature, mean)")
                       ).select("mbti", "feature", "mean", "n_authors")


def train_model(labelled: DataFrame) -> DataFrame:
    """The model table: (row_index, mbti, 22 means), labels numbered in code-point order.

    The numbering window runs over one row per label; those rows are first
    gathered into one partition without a shuffle.
    """
    wide = centroid_table(labelled).coalesce(1)
    order = Window.orderBy("mbti")
    return wide.select((F.row_number().over(order) - 1).cast("int").alias("row_index"), "mbti",
                       *[F.col(f) for f in FEATURES])


# -- stored models -------------------------------------------------------------

def validate_model(model: DataFrame) -> DataFrame:
    """Check a model's rows: every feature column present, mbti and row_index distinct.

    Returns (model_order, mbti, 22 values) with values unchanged, nulls included.
    """
    _checked_size(model)
    return model.select(F.col("row_index").cast("int").alias("model_order"), "mbti",
                        *[F.col(f).cast("double") for f in FEATURES])


def _checked_size(models: DataFrame, by: list[str] | None = None) -> int:
    """The number of rows; raises unless labels and row indexes are present and distinct (within ``by``)."""
    missing = [f for f in FEATURES if f not in models.columns]
    if missing:
        raise ValueError(f"model lacks feature columns: {missing}")
    rows = F.count(F.lit(1))
    sound = ((F.count_distinct("mbti") == rows) & (F.count_distinct("row_index") == rows))
    stats = (models.groupBy(*(by or [])).agg(rows.alias("rows"), sound.alias("sound"))
             .agg(F.sum("rows").alias("rows"), F.every("sound").alias("sound")).first())
    if not stats["rows"]:
        raise ValueError("model has no rows")
    if not stats["sound"]:
        raise ValueError("model labels and row indexes must be present and distinct")
    return stats["rows"]


def select_model(models: DataFrame, model_name: str) -> DataFrame:
    return models.where(F.col("model_name") == model_name).drop("model_name")


def model_constant(model: DataFrame) -> Column:
    """A model as one array<struct<model_order, mbti, centroid>>, checked like :func:`validate_model`."""
    return model_constant_and_size(model)[0]


def model_constant_and_size(model: DataFrame) -> tuple[Column, int]:
    """:func:`model_constant` and the number of model rows."""
    size = _checked_size(model)
    return model.agg(_classes("row_index").alias("model")).scalar(), size


def stored_models(models: DataFrame) -> DataFrame:
    """(model_name, model): every stored model, checked and packed into one row."""
    _checked_size(models, ["model_name"])
    return packed_models(models.withColumnRenamed("row_index", "model_order"), "model_name")


def packed_models(model_rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value holding that model as an array of classes.

    For scoring many small models at once (one per fold or seed); each packed
    row holds at most one entry per label.
    """
    return model_rows.groupBy(key).agg(_classes("model_order").alias("model"))


def _classes(order: str) -> Column:
    return F.collect_list(F.struct(
        F.col(order).cast("int").alias("model_order"), F.col("mbti"),
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("centroid")))


def _l1(vector: Column, centroid: Column) -> Column:
    terms = F.zip_with(vector, centroid,
                       lambda x, c: F.when(c.isNull(), F.lit(0.0)).otherwise(F.abs(x - c)))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def distances(vector: Column, model: Column) -> Column:
    """array<struct<key, model_order, mbti, distance>> sorted nearest first.

    ``key`` is the distance snapped at :data:`TIE_DECIMALS` so that equal
    distances compare equal and the lower model order wins.
    """
    raw = F.transform(model, lambda m: F.struct(
        _l1(vector, m["centroid"]).alias("distance"), m["model_order"].alias("model_order"),
        m["mbti"].alias("mbti")))
    ds = F.transform(raw, lambda d: F.struct(
        F.round(d["distance"], TIE_DECIMALS).alias("key"), d["model_order"].alias("model_order"),
        d["mbti"].alias("mbti"), d["distance"].alias("distance")))
    return F.array_sort(ds)


def _with_distances(vectors: DataFrame, model: Column) -> DataFrame:
    # The model is a column first: a subquery can't stand inside the array functions.
    return vectors.withColumn("model", model).withColumn("ranked", distances(F.col("vector"), F.col("model")))


def class_distances(vectors: DataFrame, model: Column) -> DataFrame:
    """(user_id, mbti, model_order, distance): one row per author and model class."""
    return _with_distances(vectors, model).select("user_id", F.inline("ranked")).select(
        "user_id", "mbti", "model_order", "distance")


def nearest_class(vectors: DataFrame, model: Column) -> DataFrame:
    """(user_id, prediction, error): nearest class and its distance rounded to 5 places."""
    best = F.col("ranked")[0]
    return _with_distances(vectors, model).select("user_id", best["mbti"].alias("prediction"),
                                                  round5(best["distance"]).alias("error"))


def prediction_margin(vectors: DataFrame, model: Column) -> DataFrame:
    """(user_id, first, second, margin): the two nearest classes and their distance gap."""
    ds = F.col("ranked")
    first, second = ds[0], F.get(ds, 1)
    margin = (F.when(second.isNull(), F.lit(None).cast("double"))
              .when(second["key"] == first["key"], F.lit(0.0))
              .otherwise(second["distance"] - first["distance"]))
    return _with_distances(vectors, model).select(
        "user_id", first["mbti"].alias("first"), second["mbti"].alias("second"), margin.alias("margin"))


def predict(features: DataFrame, model: Column, labels: DataFrame | None = None) -> DataFrame:
    """(user_id, prediction, gold, error) for every feature row.

    ``labels`` (user_id, mbti) supplies gold; without it gold is null.
    """
    preds = nearest_class(feature_vectors(features), model)
    if labels is None:
        return preds.select("user_id", "prediction", F.lit(None).cast("string").alias("gold"), "error")
    gold = labels.select("user_id", F.col("mbti").alias("gold"))
    return preds.join(gold, "user_id", "left").select("user_id", "prediction", "gold", "error")


def predict_with_distance(features: DataFrame, model: Column) -> DataFrame:
    """(user_id, prediction, distance): the nearest class with its unrounded distance."""
    best = F.col("ranked")[0]
    return _with_distances(feature_vectors(features), model).select(
        "user_id", best["mbti"].alias("prediction"), best["distance"].alias("distance"))


def distance_gaps(features: DataFrame, model: Column) -> DataFrame:
    """(user_id, gaps): every class with how much farther it is than the nearest one, nearest first.

    ``gaps`` holds (gap, mbti); a gap counts units of 1e-5, in which distances are whole numbers.
    """
    unit = lambda entry: to_units(entry["distance"])
    ranked = F.col("ranked")
    return _with_distances(feature_vectors(features), model).select(
        "user_id", F.transform(ranked, lambda m: F.struct((unit(m) - unit(ranked[0])).alias("gap"), m["mbti"].alias("mbti"))).alias("gaps"))
