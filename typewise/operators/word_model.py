"""Naive Bayes over the words that authors write.

A text counts a word once, however often it occurs.  The model is a table of
words and labels, so neither the vocabulary nor the texts of an author have to
fit anywhere: training is a grouped count, scoring a join on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.functions.numeric import round5
from typewise.operators import annotate


def author_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(user_id, word, texts): in how many of an author's texts each word occurs.

    ``texts`` holds (user_id, post_id, text); words are the lemmas of alphabetic tokens.
    """
    tokens = annotate.with_token_class(annotate.tokens(texts)).where(F.col("class") == "alpha")
    lemmas = annotate.with_lexicon(tokens, lexicon).select("user_id", "post_id", F.col("lemma").alias("word"))
    return lemmas.distinct().groupBy("user_id", "word").agg(F.count("*").alias("texts"))


def word_counts(words: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, counts): for each training word, the labels whose authors use it and in how many texts."""
    by_label = words.join(labels, "user_id").groupBy("word", "mbti").agg(F.sum("texts").alias("texts"))
    return by_label.groupBy("word").agg(F.collect_list(F.struct("mbti", "texts")).alias("counts"))


def label_weights(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """(mbti, prior, unseen): log share of the training authors, and log weight that each known word costs a label."""
    totals = counts.select(F.inline("counts")).groupBy("mbti").agg(F.sum("texts").alias("texts"))
    sizes = labels.groupBy("mbti").agg(F.count("*").alias("authors"))
    everyone, vocabulary = sizes.agg(F.sum("authors")).scalar(), counts.agg(F.count("*")).scalar()
    # Without any training word nothing is ever looked up; 1 keeps the logarithm defined.
    return (sizes.join(totals, "mbti", "left").withColumn("everyone", everyone).withColumn("vocabulary", vocabulary)
            .select("mbti", F.ln(F.col("authors") / F.col("everyone")).alias("prior"),
                    F.ln(F.greatest(F.coalesce("texts", F.lit(0)) + F.col("vocabulary"), F.lit(1))).alias("unseen")))


def classify(words: DataFrame, gold: DataFrame, counts: DataFrame, weights: DataFrame) -> DataFrame:
    """(user_id, prediction, gold, score) of the authors in ``gold`` (user_id, mbti); ties go to the first label.

    Words that the model lacks are skipped; an author without known words gets the most common label.
    """
    # Beside the labels that know a word, one entry without a label counts the word itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("mbti"), F.lit(0).cast("long").alias("texts")))
    known = (words.join(gold, "user_id", "left_semi").withColumnRenamed("texts", "uses").join(counts, "word")
             .select("user_id", "uses", F.inline(F.concat("counts", itself))))
    sums = known.groupBy("user_id", "mbti").agg(
        F.sum("uses").alias("uses"), F.sum(F.col("uses") * F.ln(F.col("texts") + 1)).alias("gain"))
    authors = sums.groupBy("user_id").agg(
        F.max(F.when(F.col("mbti").isNull(), F.col("uses"))).alias("uses"),
        F.map_from_entries(F.collect_list(F.when(F.col("mbti").isNotNull(), F.struct("mbti", "gain")))).alias("gains"))
    labels = weights.agg(F.collect_list(F.struct("mbti", "prior", "unseen"))).scalar()

    def loss(label):
        gain = F.coalesce(F.try_element_at("gains", label["mbti"]), F.lit(0.0))
        return F.coalesce("uses", F.lit(0)) * label["unseen"] - gain - label["prior"]

    best = F.array_min(F.transform("labels", lambda c: F.struct(round5(loss(c)).alias("loss"), c["mbti"].alias("mbti"))))
    return (gold.select("user_id", F.col("mbti").alias("gold")).join(authors, "user_id", "left")
            .withColumn("labels", labels).withColumn("best", best)
            .select("user_id", F.col("best.mbti").alias("prediction"), "gold", (-F.col("best.loss")).alias("score")))
