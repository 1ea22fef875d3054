"""Splits and evaluations that train and score models in one job.

Feature rows are computed once per job and checkpointed in the shared work
folder; every split, fold or seed then reads that table.  Many small models
(one per fold or seed) are trained with one grouped aggregation and scored
with one join against their packed form, keyed by fold or seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typewise.functions.numeric import SCALE, round5, safe_ratio, to_units
from typewise.operators import centroid, evaluation, features, split, timeline
from typewise.plans.inputs import ProfilingData
from typewise.plans.models import require_scored, train_from
from typewise.schema import DEFAULT_GOLD_FILE, DEFAULT_SEED, DEFAULT_TRAIN_FILE, FEATURES
from typewise.session import cut_lineage, require_rows, scratch_path
from typewise.sources import corpus as corpus_src
from typewise.sources import models as model_io
from typewise.sources.tables import table_path

SPLITS = ("train", "validation", "test")


def _labelled_requested(d: ProfilingData, source_file: str) -> DataFrame:
    return d.requested(source_file).where(F.col("mbti").isNotNull()).select("user_id", "mbti")


def split_corpus(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                 seed: int = DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """(user_id, mbti, split); the three sets are written as corpus records, one folder each,
    with their shares (overall and per label) in ``_shares``."""
    d = ProfilingData.of(spark, folder)
    splits = cut_lineage(split.split_authors(_labelled_requested(d, source_file), seed), "splits")
    out = output or scratch_path(spark, "splits")
    write_split_sets(splits, out)
    split.split_shares(splits).write.mode("overwrite").parquet(f"{out}/_shares")
    return splits


def write_split_sets(splits: DataFrame, path: str) -> None:
    """Write each split set as corpus records in ``path/<split>``."""
    (splits.select(F.col("user_id").cast("string").alias("entry_key"),
                   F.col("user_id").cast("string").alias("user_id"), "mbti", "split")
     .write.mode("overwrite").partitionBy("split").json(path))


def read_split_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read the sets back through the corpus reader: (user_id, mbti, split)."""
    frames = [corpus_src.ingest_corpus(corpus_src.read_corpus_lines(spark, f"{path}/split={s}", s))
              for s in SPLITS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("user_id", "mbti", F.col("source_file").alias("split"))


def split_export(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                 seed: int = DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Write the three split sets and read them back through the corpus reader."""
    path = output or scratch_path(spark, "splits")
    split_corpus(spark, folder, source_file, seed, path)
    return read_split_sets(spark, path)


def split_shares(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return split.split_shares(split.split_authors(_labelled_requested(d, source_file), seed))


def _shared_features(d: ProfilingData, requested: DataFrame) -> DataFrame:
    """Feature rows of ``requested`` computed once and checkpointed."""
    return cut_lineage(d.features_of(requested))


def split_train_evaluate(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                         seed: int = DEFAULT_SEED, held_out: str = "test",
                         output: str | None = None) -> DataFrame:
    """Split a labelled file, train on the train set, score the held-out set.

    Writes the three sets, the model and the held-out predictions below
    ``output``.  Invalid authors are split like any other, then dropped.
    """
    if held_out not in ("test", "validation"):
        raise ValueError("held_out must be 'test' or 'validation'")
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "split_train_evaluate")
    labelled = _labelled_requested(d, source_file)
    sets = cut_lineage(split.split_authors(labelled, seed), "splits")
    write_split_sets(sets, f"{out}/sets")
    feats = _shared_features(d, labelled)
    train_set = sets.where(F.col("split") == "train").select("user_id", "mbti")
    train_rows = centroid.labelled_features(train_set, feats)
    model = train_from(train_rows, f"{out}/model")
    held = sets.where(F.col("split") == held_out).select("user_id", "mbti")
    constant, n_classes = centroid.model_constant_and_size(model)
    preds = centroid.predict(feats.join(held.select("user_id"), "user_id", "left_semi"), constant, held)
    model_io.write_predictions(preds, f"{out}/predictions", with_gold=True)
    result = evaluation.evaluate(held, model_io.read_predictions(spark, f"{out}/predictions", has_gold=True))
    return require_scored(result.select(train_rows.agg(F.count("*")).scalar().alias("n_train_scored"),
                                        F.lit(n_classes).cast("int").alias("n_classes"), "*"))


def train_evaluate(spark: SparkSession, folder: str | ProfilingData, train_file: str = DEFAULT_TRAIN_FILE,
                   gold_file: str = DEFAULT_GOLD_FILE, output: str | None = None) -> DataFrame:
    """Train on one labelled file, score on another; features are computed once for both."""
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "train_evaluate")
    train_req = _labelled_requested(d, train_file)
    gold_req = _labelled_requested(d, gold_file)
    feats = _shared_features(d, d.requested_in([train_file, gold_file]))
    model = train_from(centroid.labelled_features(train_req, feats), f"{out}/model")
    constant, n_classes = centroid.model_constant_and_size(model)
    preds = centroid.predict(feats.join(gold_req.select("user_id"), "user_id", "left_semi"), constant, gold_req)
    model_io.write_predictions(preds, f"{out}/predictions", with_gold=True)
    result = evaluation.evaluate(gold_req, model_io.read_predictions(spark, f"{out}/predictions", has_gold=True))
    return require_scored(result.select(F.lit(n_classes).cast("int").alias("n_classes"), "*"))


def _per_key_models(sums: DataFrame, key: str) -> DataFrame:
    """Model rows per key from unit sums: (key, model_order, mbti, 22 means)."""
    order = Window.partitionBy(key).orderBy("mbti")
    return sums.select(
        key, (F.row_number().over(order) - 1).cast("int").alias("model_order"), "mbti",
        *[(F.rint(F.col(f).cast("double") / F.col("n_authors").cast("double")) / F.lit(SCALE)).alias(f)
          for f in FEATURES])


def _score_by_key(authors: DataFrame, feats: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Per key: n_scored, accuracy and mean_error of the key's model on its authors.

    ``authors`` holds (key, user_id, mbti); authors without features are not scored.
    """
    packed = F.broadcast(centroid.packed_models(models, key))
    vectors = centroid.feature_vectors(feats)
    scored = authors.join(vectors, "user_id").join(packed, key)
    best = centroid.distances(F.col("vector"), F.col("model"))[0]
    preds = scored.select(key, "user_id", "mbti", best["mbti"].alias("prediction"),
                          round5(best["distance"]).alias("error"))
    return preds.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_scored"),
        safe_ratio(F.count_if(F.col("prediction") == F.col("mbti")), F.count(F.lit(1))).alias("accuracy"),
        (F.sum(to_units(F.col("error"))) / F.count(F.lit(1)) / F.lit(SCALE)).alias("mean_error"))


def split_seed_stability(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                         seeds: list[int] | None = None) -> DataFrame:
    """Split, train and evaluate on the test set for every seed, in one job.

    Authors are repeated once per seed (a bounded fan-out of len(seeds)); all
    seeds' models come from one grouped aggregation.
    """
    seeds = list(seeds or range(1, 11))
    d = ProfilingData.of(spark, folder)
    labelled = _labelled_requested(d, source_file)
    quotas = split.split_quotas(split.class_sizes(labelled))
    feats = _shared_features(d, labelled)
    # Each distinct seed is computed once; a seed listed twice gets the same row twice.
    per_seed = labelled.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in sorted(set(seeds))])))
    splits = split.assign_splits(per_seed, quotas, F.col("seed"), ["seed"])
    train = splits.where(F.col("split") == "train").join(feats, "user_id")
    sums = train.groupBy("seed", "mbti").agg(
        F.count(F.lit(1)).alias("n_authors"),
        *[F.sum(to_units(centroid.numeric_feature(f))).alias(f) for f in FEATURES])
    models = _per_key_models(sums, "seed")
    test = splits.where(F.col("split") == "test").select("seed", "user_id", "mbti")
    scores = _score_by_key(test, feats, models, "seed")
    seed_rows = spark.createDataFrame([(s,) for s in seeds], "seed int")
    return seed_rows.join(scores, "seed", "left").select(
        F.col("seed").cast("int"), F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        "accuracy", "mean_error")


def cross_validated_accuracy(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                             k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stratified k-fold accuracy of nearest-centroid models, one row per fold."""
    d = ProfilingData.of(spark, folder)
    gold = _labelled_requested(d, source_file)
    labelled = centroid.labelled_features(gold, _shared_features(d, gold))
    return score_folds(labelled, split.fold_assignment(labelled, k, seed), k)


def score_folds(labelled: DataFrame, folds: DataFrame, k: int) -> DataFrame:
    """(fold, n_test, accuracy, mean_error): each fold scored by a model of all others.

    A fold without authors has n_test 0 and no accuracy or error.  A label that
    occurs in one fold only is unknown to that fold's model, so it counts as wrong.

    The centroid of a class without fold f is (class sum - fold sum) /
    (class count - fold count), so all k models come from one aggregation
    per (fold, class) without copying the training rows k times.
    """
    rows = folds.join(labelled.drop("mbti"), "user_id")
    unit_cols = [F.sum(to_units(centroid.numeric_feature(f))).alias(f) for f in FEATURES]
    by_fold = rows.groupBy("fold", "mbti").agg(F.count(F.lit(1)).alias("n_authors"), *unit_cols)
    by_class = by_fold.groupBy("mbti").agg(F.sum("n_authors").alias("n_authors"),
                                            *[F.sum(f).alias(f) for f in FEATURES])
    grid = by_class.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    f = by_fold.select("fold", "mbti", *[F.col(c).alias(f"_f_{c}") for c in ["n_authors", *FEATURES]])
    loo = grid.join(f, ["fold", "mbti"], "left").na.fill(0)
    sums = loo.select("fold", "mbti", (F.col("n_authors") - F.col("_f_n_authors")).alias("n_authors"),
                      *[(F.col(c) - F.col(f"_f_{c}")).alias(c) for c in FEATURES]).where(
        F.col("n_authors") > 0)
    models = _per_key_models(sums, "fold")
    scores = _score_by_key(folds.select("fold", "user_id", "mbti"), labelled, models, "fold")
    every_fold = labelled.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    return every_fold.join(scores, "fold", "left").select(
        "fold", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_test"), "accuracy", "mean_error")


def model_comparison(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE) -> DataFrame:
    """Score every stored model on one gold file and rank them by accuracy."""
    d = ProfilingData.of(spark, folder)
    gold = _labelled_requested(d, gold_file)
    return rank_models(d.class_models, d.features_of(gold), gold)


def _all_predictions(models: DataFrame, features: DataFrame, gold: DataFrame) -> DataFrame:
    """(user_id, model_name, mbti, prediction, error): every labelled author under every packed model."""
    everyone = models.agg(F.collect_list(F.struct("model_name", "model"))).scalar()
    best = centroid.distances(F.col("vector"), F.col("model"))[0]
    return (centroid.feature_vectors(features).join(gold, "user_id").select("user_id", "mbti", "vector", F.inline(everyone))
            .select("user_id", "model_name", "mbti", best["mbti"].alias("prediction"), round5(best["distance"]).alias("error")))


def rank_models(class_models: DataFrame, features: DataFrame, gold: DataFrame) -> DataFrame:
    """One row per stored model: how well it predicts the labels of ``gold``, and its rank.

    The packed models, one row each, are read as one array, under which every
    author is scored.
    """
    models = centroid.stored_models(class_models)
    scores = models.select("model_name").join(_all_predictions(models, features, gold), "model_name", "left")
    agg = scores.groupBy("model_name").agg(
        F.count("prediction").alias("n_scored"),
        safe_ratio(F.count_if(F.col("prediction") == F.col("mbti")), F.count("prediction")).alias("accuracy"),
        (safe_ratio(F.sum(to_units(F.col("error"))), F.count("prediction")) / F.lit(SCALE)).alias("mean_error"))
    rank = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("mean_error").asc_nulls_last(),
                          F.col("model_name"))
    return agg.select("model_name", "n_scored", "accuracy", "mean_error",
                      F.row_number().over(rank).cast("int").alias("rank"))


def accuracy_interval(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE,
                      seed: int = 42) -> DataFrame:
    """Is one stored model really better than another, or only on these gold authors?

    One row per pair of models: on how many of the n_scored authors only one of
    them is right, the difference of their accuracies, and where it lies in 95% of
    resampled gold files (``low`` to ``high``).
    """
    d = ProfilingData.of(spark, folder)
    gold = _labelled_requested(d, gold_file)
    preds = _all_predictions(centroid.stored_models(d.class_models), d.features_of(gold), gold)
    right = cut_lineage(preds.select("user_id", "model_name", (F.col("prediction") == F.col("mbti")).alias("right")), "right")
    require_rows(right, "no labelled requested author is valid")
    return evaluation.resampled_difference(evaluation.paired_answers(right), seed)


def posts_needed(spark: SparkSession, folder: str | ProfilingData, caps: tuple[int, ...] = (10, 20, 40, 80, 120, 240),
                 train_file: str = DEFAULT_TRAIN_FILE, gold_file: str = DEFAULT_GOLD_FILE) -> DataFrame:
    """How good does the classifier get with shorter and longer timelines?

    One row per cap on an author's newest statuses: model classes, scored gold
    authors, accuracy and mean error.  An author with one cap takes the place of an
    author, so a single pass over the longest timelines computes all features.
    """
    d = ProfilingData.of(spark, folder)
    public = timeline.public_profiles(d.requested_in([train_file, gold_file]), d.profile_rows)
    fitting = F.explode(F.filter(F.array(*map(F.lit, sorted(set(caps)))), lambda cap: F.col("rank") <= cap))
    posts = (timeline.latest_posts(public, d.post_versions, d.max_id, max(caps)).where(~F.col("is_repost")).withColumn("cap", fitting)
             .withColumn("user_id", F.struct("user_id", "cap")).select(*timeline.TIMELINE_COLUMNS))
    posts = cut_lineage(posts, "capped_timelines")
    keys = posts.select(F.col("user_id").alias("key"), "user_id.user_id").distinct()
    profiles = d.profile_rows.join(keys, "user_id").drop("user_id").withColumnRenamed("key", "user_id")
    feats = cut_lineage(features.author_features(profiles, posts, lexicon=d.lexicon), "capped_features")

    def labelled(source_file: str) -> DataFrame:
        return feats.select(F.col("user_id").alias("key"), "user_id.*").join(_labelled_requested(d, source_file), "user_id").select(
            "cap", F.col("key").alias("user_id"), "mbti")

    sums = (labelled(train_file).join(feats, "user_id").groupBy("cap", "mbti")
            .agg(F.count("*").alias("n_authors"), *[F.sum(to_units(centroid.numeric_feature(f))).alias(f) for f in FEATURES]))
    models = cut_lineage(_per_key_models(sums, "cap"), "capped_models")
    scores = _score_by_key(labelled(gold_file), feats, models, "cap")
    return (spark.createDataFrame([(c,) for c in sorted(set(caps))], "cap int")
            .join(models.groupBy("cap").agg(F.count("*").cast("int").alias("n_classes")), "cap", "left").join(scores, "cap", "left")
            .na.fill(0, ["n_classes", "n_scored"]).select("cap", "n_classes", "n_scored", "accuracy", "mean_error"))


def model_refresh(spark: SparkSession, folder: str | ProfilingData, gold_file: str = DEFAULT_GOLD_FILE, name: str = "refreshed",
                  output: str | None = None) -> DataFrame:
    """Retrain on all labelled authors outside the gold file, and put the best of all models into use.

    Left out are authors whom the gold file requests too, and those labelled
    differently in other files.  Returns one row per model, ranked as in
    :func:`model_comparison`, with the best one marked as current.  Below
    ``output`` are that report, the class_models table with the new model in it, and
    the current model's predictions for all requested authors without a label.
    """
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "model_refresh")
    if not d.class_models.where(F.col("model_name") == name).isEmpty():
        raise ValueError(f"a model called {name!r} is stored already")
    listed = d.requested(None)
    other, labelled = F.col("source_file") != gold_file, F.col("mbti").isNotNull()
    training = (listed.where(other & labelled).join(listed.where(~other), "user_id", "left_anti").groupBy("user_id")
                .agg(F.min("mbti").alias("mbti"), F.max("mbti").alias("_last")).where("mbti = _last").drop("_last"))
    feats = _shared_features(d, d.everyone())
    new = train_from(centroid.labelled_features(training, feats), f"{out}/model")
    models = d.class_models.select("model_name", "row_index", "mbti", *FEATURES).unionByName(
        new.select(F.lit(name).alias("model_name"), "row_index", "mbti", *FEATURES))
    models.write.mode("overwrite").parquet(table_path(out, "class_models"))
    models = spark.read.parquet(table_path(out, "class_models"))
    sizes = models.groupBy("model_name").agg(F.count("*").cast("int").alias("n_classes"))
    ranked = rank_models(models, feats, _labelled_requested(d, gold_file)).join(sizes, "model_name").select(
        "model_name", "n_classes", "n_scored", "accuracy", "mean_error", "rank", (F.col("rank") == 1).alias("current"))
    ranked.write.mode("overwrite").parquet(f"{out}/ranking")
    ranked = spark.read.parquet(f"{out}/ranking")
    best = ranked.where("current").first()
    if not best.n_scored:
        raise ValueError("no labelled author of the gold file is valid")
    unlabelled = listed.groupBy("user_id").agg(F.max("mbti").alias("mbti")).where(~labelled)
    constant = centroid.model_constant(centroid.select_model(models, best.model_name))
    preds = centroid.predict(feats.join(unlabelled, "user_id", "left_semi"), constant)
    model_io.write_predictions(preds, f"{out}/predictions", with_gold=False)
    return ranked
