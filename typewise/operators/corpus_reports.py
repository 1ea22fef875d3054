"""Reports on author corpora: repeated listings, label balance and overlap between files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.functions.identifiers import normalise_label, parse_user_id
from typewise.schema import TYPE_PATTERN


def label_conflicts(corpus: DataFrame) -> DataFrame:
    """(source_file, user_id, listings, labels, conflict) for ids listed twice or more in a file."""
    label = normalise_label(F.col("mbti"))
    rows = corpus.select("source_file", parse_user_id(F.col("user_id")).alias("user_id"),
                         F.when(label.rlike(TYPE_PATTERN), label).alias("label"))
    g = rows.where(F.col("user_id").isNotNull()).groupBy("source_file", "user_id").agg(
        F.count(F.lit(1)).alias("listings"), F.array_sort(F.collect_set("label")).alias("labels"))
    return g.where(F.col("listings") >= 2).select(
        "source_file", "user_id", "listings", "labels", (F.size("labels") >= 2).alias("conflict"))


def class_distribution(requested: DataFrame, valid: DataFrame) -> DataFrame:
    """(source_file, mbti, requested, valid) per file and label (null label = unlabelled)."""
    v = valid.select("user_id").distinct().withColumn("_valid", F.lit(1))
    return (requested.join(v, "user_id", "left").groupBy("source_file", "mbti")
            .agg(F.count(F.lit(1)).alias("requested"), F.count("_valid").alias("valid")))


def corpus_overlap(requested: DataFrame) -> DataFrame:
    """Authors requested by two files: one row per id and ordered pair of files.

    The self-join pairs files per author; an author appears in at most as many
    rows as there are corpus files, so the pairs are bounded by the file count.
    """
    a = requested.select("user_id", F.col("source_file").alias("file_a"), F.col("mbti").alias("label_a"))
    b = requested.select("user_id", F.col("source_file").alias("file_b"), F.col("mbti").alias("label_b"))
    return a.join(b, "user_id").where(F.col("file_a") < F.col("file_b")).select(
        "user_id", "file_a", "file_b", "label_a", "label_b",
        F.coalesce(F.col("label_a") == F.col("label_b"), F.lit(False)).alias("same_label"))
