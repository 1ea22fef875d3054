"""Jobs that learn types by other means than the nearest centroid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.operators import letters, word_model
from typewise.plans.inputs import ProfilingData
from typewise.schema import DEFAULT_GOLD_FILE, DEFAULT_TRAIN_FILE
from typewise.session import cut_lineage, require_rows, scratch_path


def learned_types(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                  output: str | None = None) -> DataFrame:
    """Learn each type letter from the features of one file's authors; predict the authors of all files.

    The model is written to ``output/model`` and read back for the predictions.
    """
    d = ProfilingData.of(spark, folder)
    requested = d.requested(None)
    feats = cut_lineage(d.features_of(d.everyone()))
    labels = requested.where((F.col("source_file") == source_file) & F.col("mbti").isNotNull()).select("user_id", "mbti")
    path = f"{output or scratch_path(spark, 'learned_types')}/model"
    letters.train_letters(feats, labels).write.mode("overwrite").parquet(path)
    preds = letters.predict_letters(feats, spark.read.parquet(path))
    return (requested.withColumnRenamed("mbti", "gold").join(preds, "user_id")
            .select("source_file", "user_id", "gold", "prediction", "p_e", "p_n", "p_f", "p_p"))


def text_classifier(spark: SparkSession, folder: str | ProfilingData, train_file: str = DEFAULT_TRAIN_FILE,
                    gold_file: str = DEFAULT_GOLD_FILE, output: str | None = None) -> DataFrame:
    """Learn types from the words in one file's posts and profile descriptions; predict the authors of another.

    Writes the model (``words`` and ``labels``), the ``predictions`` and their ``accuracy`` below ``output``.
    """
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "text_classifier")
    posts = cut_lineage(d.timeline(d.requested_in([train_file, gold_file])).select("user_id", "post_id", "text"), "timeline")
    valid = posts.select("user_id").distinct()
    descriptions = d.profiles.join(valid, "user_id", "left_semi").select(
        "user_id", F.lit(None).cast("long").alias("post_id"), F.col("description").alias("text"))
    words = cut_lineage(word_model.author_words(posts.unionByName(descriptions), d.lexicon), "words")

    def labelled(source_file: str) -> DataFrame:
        authors = d.requested(source_file).where(F.col("mbti").isNotNull()).select("user_id", "mbti")
        return authors.join(valid, "user_id", "left_semi")

    train = require_rows(labelled(train_file), "no labelled author of the training file is valid")
    word_model.word_counts(words, train).write.mode("overwrite").parquet(f"{out}/words")
    counts = spark.read.parquet(f"{out}/words")
    word_model.label_weights(counts, train).write.mode("overwrite").parquet(f"{out}/labels")
    preds = word_model.classify(words, labelled(gold_file), counts, spark.read.parquet(f"{out}/labels"))
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    (written.agg(F.count("*").alias("authors"), F.avg((F.col("prediction") == F.col("gold")).cast("int")).alias("accuracy"))
     .write.mode("overwrite").json(f"{out}/accuracy"))
    return written
