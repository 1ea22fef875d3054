"""Type letters and word models on hand-worked rows, and their jobs on tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from tests.test_classifier import _features
from typewise.operators import letters, word_model
from typewise.plans import classifiers
from typewise.plans.inputs import ProfilingData


def test_letters_follow_the_features_that_tell_them_apart(spark):
    feats = _features(spark, [(i, i % 2 * 9, i // 4) for i in range(8)])
    # The first letter follows the ratio, the last one nothing; all authors share N and F.
    types = ["INFP", "ENFP", "INFJ", "ENFJ"] * 2
    labels = spark.createDataFrame(list(enumerate(types)), "user_id long, mbti string")
    rows = letters.predict_letters(feats, letters.train_letters(feats, labels)).collect()
    assert {r.user_id: r.prediction[:3] for r in rows} == {i: t[:3] for i, t in enumerate(types)}
    assert {(r.p_n, r.p_f) for r in rows} == {(1.0, 1.0)}
    with pytest.raises(ValueError):
        letters.train_letters(feats, labels.limit(0))


def test_letter_never_seen_is_never_predicted(spark):
    feats = _features(spark, [(1, 1, 0), (2, 5, 3)])
    labels = spark.createDataFrame([(1, "ISTJ"), (2, "ISTJ")], "user_id long, mbti string")
    rows = letters.predict_letters(feats, letters.train_letters(feats, labels)).collect()
    assert {tuple(r)[1:] for r in rows} == {("ISTJ", 0.0, 0.0, 0.0, 0.0)}


def test_word_model(spark):
    # Made-up posts; a text counts a word once, and "Tage" has the lemma "tag".
    texts = spark.createDataFrame([(1, 1, "Meer Meer Tage"), (1, 2, "Meer 12 !"), (2, 3, "Geld Tag"), (2, None, None),
                                   (3, 4, "Meer neu"), (3, None, "geld"), (4, 5, "neu")], "user_id long, post_id long, text string")
    labels = spark.createDataFrame([(1, "ENFP"), (2, "INTJ")], "user_id long, mbti string")
    gold = spark.createDataFrame([(3, "INTJ"), (4, "ENFP"), (5, "ENFP")], "user_id long, mbti string")
    words = word_model.author_words(texts, R.lexicon(spark, [("tage", "tag", "NOUN", None)]))
    assert {(r.word, r.texts) for r in words.where("user_id = 1").collect()} == {("meer", 2), ("tag", 1)}
    counts = word_model.word_counts(words, labels)
    rows = {r.user_id: tuple(r)[1:] for r in word_model.classify(words, gold, counts, word_model.label_weights(counts, labels)).collect()}
    # ENFP: 1/2 * 3/6 * 1/6 = 1/24; INTJ: 1/2 * 1/5 * 2/5 = 1/25.  Without known words both have 1/2.
    assert rows == {3: ("ENFP", "INTJ", round(math.log(1 / 24), 5)), 4: ("ENFP", "ENFP", -0.69315), 5: ("ENFP", "ENFP", -0.69315)}


def test_learned_types_of_tables(spark, sf01):
    rows = classifiers.learned_types(spark, sf01)
    share = rows.where("source_file = 'gold_de.json' and gold is not null").agg(F.avg((F.col("gold") == F.col("prediction")).cast("int")))
    assert share.first()[0] >= 0.35
    assert {r[0] for r in rows.select("source_file").distinct().collect()} == {"train_de.json", "gold_de.json", "batch_2020_09.json"}
    train = rows.where("source_file = 'train_de.json' and gold is not null")
    for at, (letter, column) in enumerate((("E", "p_e"), ("N", "p_n"), ("F", "p_f"), ("P", "p_p")), 1):
        has = F.substring("gold", at, 1) == letter
        loss, share = train.agg(F.avg(-F.ln(F.when(has, F.col(column)).otherwise(1 - F.col(column)))), F.avg(has.cast("double"))).first()
        assert loss <= -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_text_classifier_of_tables(spark, odd, scratch):
    rows = classifiers.text_classifier(spark, odd, output=scratch).collect()
    d = ProfilingData(spark, odd)
    gold = d.requested("gold_de.json").where("mbti is not null").join(d.timeline(d.requested("gold_de.json")), "user_id", "left_semi")
    assert sorted((r.user_id, r.gold) for r in rows) == sorted((r.user_id, r.mbti) for r in gold.collect())
    written = spark.read.json(f"{scratch}/accuracy").first()
    assert (written.authors, written.accuracy) == (len(rows), pytest.approx(sum(r.prediction == r.gold for r in rows) / len(rows)))
    with pytest.raises(ValueError):
        classifiers.text_classifier(spark, odd, train_file="missing.json")
