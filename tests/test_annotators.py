"""The pluggable annotator path and the approximate vocabulary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from typewise.operators import annotate, features
from typewise.operators.plain_annotator import annotate_text, plain_annotator
from typewise.plans.inputs import ProfilingData

# Features that do not depend on the lexicon.
LEXICON_FREE = ["tokens_count", "word_length", "sent_length", "tweet_length", "question_marks",
                "exclamation_marks", "numbers", "emoticons", "special_characters"]


def test_python_rules_agree_with_spark_rules(spark, odd):
    d = ProfilingData(spark, odd)
    tl = d.timeline(d.requested("train_de.json"))
    spark_rules = features.linguistic_features(tl, lexicon=d.lexicon).select("user_id", *LEXICON_FREE)
    python_rules = features.linguistic_features(
        tl, annotations=annotate.custom_annotations(tl, plain_annotator)).select("user_id", *LEXICON_FREE)
    assert sorted(spark_rules.collect()) == sorted(python_rules.collect())


def test_plain_annotator_example():
    got = [(t, c, s) for _, t, c, s in annotate_text("Schöne Tage in Berlin! :)")]
    assert got == [("Schöne", "alpha", 0), ("Tage", "alpha", 0), ("in", "alpha", 0), ("Berlin", "alpha", 0),
                   ("!", "exclamation", 0), (":)", "emoticon", 1)]
    assert annotate_text(None) == [] and annotate_text("") == []


def test_custom_annotator_output_feeds_features(spark):
    tl = R.timeline(spark, [(1, 1, "Hallo Welt!"), (1, 2, None)])

    def shouting():
        import pandas as pd

        def run(batch):
            rows = [(u, p, 0, "HALLO", "alpha", 0, "hallo", "ADJ", None, False)
                    for u, p, t in zip(batch.user_id, batch.post_id, batch.text) if t]
            return pd.DataFrame(rows, columns=annotate.ANNOTATION_COLUMNS)
        return run

    row = features.linguistic_features(tl, annotations=annotate.custom_annotations(tl, shouting)).first()
    assert (row.tokens_count, row.adjectives, row.vocab_size, row.word_length) == (0.5, 0.5, 0.5, 2.5)


def test_approx_vocab_is_exact_below_sketch_size(spark, sf001):
    d = ProfilingData(spark, sf001)
    tl = d.timeline(d.requested("train_de.json"))
    approx = {r.user_id: r.approx_vocab_size for r in features.approx_vocab_size(tl, d.lexicon).collect()}
    exact = features.token_totals(d.annotations(tl)).join(
        tl.groupBy("user_id").agg(F.count("*").alias("n")), "user_id", "right")
    for r in exact.collect():
        assert approx[r.user_id] == pytest.approx((r.s_vocab or 0) / r.n, rel=1e-12)


def test_approx_vocab_error_bound_on_large_vocabularies(spark):
    # Made-up vocabulary: author k uses 3000 * (k + 1) distinct words over 10 posts.
    posts = [(k, k * 100 + p, " ".join(f"w{k}x{p}x{i}" for i in range(300 * (k + 1)))) for k in range(4)
             for p in range(10)]
    tl = R.timeline(spark, posts).withColumn("text", F.translate("text", "0123456789", "abcdefghij"))
    approx = {r.user_id: r.approx_vocab_size for r in features.approx_vocab_size(tl, R.lexicon(spark, [])).collect()}
    for k in range(4):
        exact = 300 * (k + 1)
        assert abs(approx[k] - exact) / exact < 0.05
