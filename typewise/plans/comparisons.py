"""Jobs that compare periods, months and types of authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typewise.functions.numeric import utc_date, utc_instant
from typewise.operators import centroid, comparison, features, timeline
from typewise.plans.inputs import ProfilingData
from typewise.plans.models import stored_model, train_from
from typewise.schema import DEFAULT_GOLD_FILE, DEFAULT_MODEL, DEFAULT_TRAIN_FILE
from typewise.session import cut_lineage, require_rows, scratch_path


def feature_drift(spark: SparkSession, folder: str | ProfilingData, since: str = "2020-09-21 00:00:00") -> DataFrame:
    """Do accounts first crawled from ``since`` (UTC) on differ from those crawled before?"""
    d = ProfilingData.of(spark, folder)
    first = d.accounts.groupBy(F.col("id").alias("user_id")).agg((F.min("fetched_at") >= utc_instant(since)).alias("after"))
    return comparison.feature_drift(cut_lineage(d.features_of(d.everyone())), first)


def type_keywords(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                  k: int = 50) -> DataFrame:
    """Which words set the authors of each type apart from all others?"""
    d = ProfilingData.of(spark, folder)
    labelled = d.requested(source_file).where(F.col("mbti").isNotNull())
    posts = cut_lineage(d.timeline(labelled), "timeline")
    valid = labelled.join(posts.select("user_id").distinct(), "user_id", "left_semi")
    return comparison.type_keywords(valid, d.annotations(posts), k)


def feature_ablation(spark: SparkSession, folder: str | ProfilingData, train_file: str = DEFAULT_TRAIN_FILE,
                     gold_file: str = DEFAULT_GOLD_FILE) -> DataFrame:
    """What does each feature do for the accuracy of a nearest-centroid model?"""
    d = ProfilingData.of(spark, folder)
    feats = cut_lineage(d.features_of(d.requested_in([train_file, gold_file])))
    model = train_from(centroid.labelled_features(d.requested(train_file), feats), scratch_path(spark, "model"))
    gold = d.requested(gold_file).where(F.col("mbti").isNotNull())
    require_rows(gold.join(feats, "user_id", "left_semi"), "no labelled author of the gold file is valid")
    return comparison.feature_ablation(feats, gold, model)


def monthly_types(spark: SparkSession, folder: str | ProfilingData, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """How does each author's predicted type change from month to month, over all their posts?

    An author's month takes the place of an author: its features are those of
    its posts, with the current profile.
    """
    d = ProfilingData.of(spark, folder)
    authors = timeline.public_profiles(d.everyone(), d.profiles)
    posts = (d.posts.where(~F.col("is_repost") & F.col("created_at").isNotNull()).join(authors, "user_id", "left_semi")
             .withColumn("user_id", F.struct("user_id", F.trunc(utc_date(F.col("created_at")), "month").alias("month"))))
    posts = cut_lineage(posts.select(*timeline.TIMELINE_COLUMNS), "months")
    months = posts.groupBy("user_id").agg(F.count("*").alias("n_posts"))
    profiles = (d.profile_rows.join(months.select(F.col("user_id").alias("key"), F.col("user_id.user_id").alias("user_id")), "user_id")
                .drop("user_id").withColumnRenamed("key", "user_id"))
    feats = features.author_features(profiles, posts, lexicon=d.lexicon)
    preds = centroid.nearest_class(centroid.feature_vectors(feats), stored_model(d, model_name))
    before = F.lag("prediction").over(Window.partitionBy("user_id").orderBy("month"))
    return (preds.join(months, "user_id").select("user_id.user_id", "user_id.month", "n_posts", "prediction", "error")
            .withColumn("changed", F.col("prediction") != before))
