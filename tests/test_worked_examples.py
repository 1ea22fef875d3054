"""Small cases with values worked out by hand from the feature definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from typewise.functions.text import token_array, token_class
from typewise.operators import annotate, features, timeline
from typewise.schema import FEATURES, LINGUISTIC_FEATURES
from typewise.sources.profiles import current_profiles
from typewise.sources.statuses import flatten_statuses, post_table, record_defaults

BIG = 3_000_000_001  # an id beyond the 32-bit range


def test_profile_features(spark):
    snaps = R.profiles(spark, [
        R.profile(1, followers=200, friends=50, url="https://x"),
        R.profile(2, followers=0, friends=7, description=None, url=""),
        R.profile(BIG, followers=None, friends=None, verified=None, protected=None, url=None),
    ])
    got = {r.user_id: r for r in features.profile_features(current_profiles(snaps)).collect()}
    assert got[1].followers_friends_ratio == 0.25 and got[1].has_profile_url
    assert got[2].followers_friends_ratio == 7.0 and got[2].description == "" and not got[2].has_profile_url
    assert got[BIG].followers_friends_ratio == 0.0
    assert got[BIG].is_verified is False and got[BIG].protected is False


def test_latest_snapshot_wins(spark):
    import datetime as dt
    later = R.T0 + dt.timedelta(days=3)
    snaps = R.profiles(spark, [R.profile(1, description="old"), R.profile(1, description="new", fetched=later),
                               R.profile(1, description="new", fetched=later)])
    rows = current_profiles(snaps).collect()
    assert [(r.user_id, r.description) for r in rows] == [(1, "new")]


def test_flatten_defaults_each_field(spark):
    raw = R.statuses(spark, [
        R.status(1, 9, media=0, urls=0, reply=None),
        R.status(2, 9, reply=0, hashtags=2, mentions=1, urls=1),
        R.status(3, 9, reply=5, text=None, fav=None, rt=None),
        R.status(4, 9, entities=False, repost=True),
    ])
    got = {r.post_id: r for r in flatten_statuses(raw).collect()}
    assert got[1].has_media and not got[1].has_url and not got[1].is_reply
    assert not got[2].has_media and got[2].has_url and not got[2].is_reply
    assert (got[2].hashtags_count, got[2].mentions_count) == (2, 1)
    assert got[3].is_reply and got[3].text is None and (got[3].fav_count, got[3].rt_count) == (0, 0)
    assert (got[4].hashtags_count, got[4].mentions_count, got[4].has_media, got[4].has_url) == (0, 0, False, False)
    assert got[4].is_repost
    missing = {r.field: r.missing for r in record_defaults(raw).collect()}
    assert missing == {"text": 1, "favorite_count": 1, "retweet_count": 1, "entities": 1, "lang": 0}


def test_refetch_keeps_latest_version(spark):
    import datetime as dt
    later = R.T0 + dt.timedelta(days=40)
    raw = R.statuses(spark, [R.status(7, 1, fav=1), R.status(7, 1, fav=5, fetched=later), R.status(7, 1, fav=1)])
    assert [(r.post_id, r.fav_count) for r in post_table(raw).collect()] == [(7, 5)]


def test_cap_applies_before_reposts_are_removed(spark):
    posts = flatten_statuses(R.statuses(spark, [R.status(i, 1, repost=(i == 4)) for i in range(1, 6)]))
    authors = spark.createDataFrame([(1, None)], "user_id long, mbti string")
    kept = timeline.original_posts(authors, posts, max_id=4, n=2).collect()
    assert [r.post_id for r in kept] == [3]


def test_rounding_ties_go_to_even(spark):
    tl = R.timeline(spark, [(1, i, "a") for i in range(64)]).withColumn(
        "hashtags_count", F.when(F.col("post_id") == 0, 1).otherwise(0))
    row = features.engagement_rates(tl).first()
    assert row.hashtags == 0.01562


@pytest.mark.parametrize("token,cls", [
    ("Grüße", "alpha"), ("zwei", "alpha"), (":)", "emoticon"), (":-(", "emoticon"), (";)", "punct"),
    (":", "punct"), ("„", "punct"), ("?", "question"), ("!", "exclamation"), ("3,5", "number"),
    ("1/2", "number"), ("-4", "number"), ("😀", "special"), ("€", "special"), ("Tür2", "special"),
    ("@max", "other"), ("D", "alpha"), ("+", "other"), ("...", "punct"),
])
def test_token_classes(spark, token, cls):
    got = spark.createDataFrame([(token,)], "t string").select(token_class(F.col("t"))).first()[0]
    assert got == cls


def test_tokenizer(spark):
    text = "Zwei Tage, 3,5 Grad? 😀"
    got = spark.createDataFrame([(text,)], "t string").select(token_array(F.col("t"))).first()[0]
    assert got == ["Zwei", "Tage", ",", "3,5", "Grad", "?", "😀"]
    # Made-up text: a no-break space, a link, a mention, an emoticon, dots and a decomposed accent.
    odd = "a\u00a0b https://t.example/x?y=1 @max_1 :-( ... e\u0301\tz"
    got = spark.createDataFrame([(odd,)], "t string").select(token_array(F.col("t"))).first()[0]
    assert got == ["a", "\u00a0", "b", "https://t.example/x?y=1", "@max_1", ":-(", "...", "e", "\u0301", "z"]


def _example(spark):
    tl = R.timeline(spark, [(1, 1, "Schöne Tage in Berlin! :)"), (1, 2, "Zwei Tage, 3,5 Grad? 😀")])
    lex = R.lexicon(spark, [("schöne", "schön", "ADJ", None), ("tage", "tag", "NOUN", None),
                            ("berlin", None, "PROPN", "LOC")])
    return tl, lex


def test_linguistic_example(spark):
    tl, lex = _example(spark)
    row = features.linguistic_features(tl, lexicon=lex).first()
    expected = [6.5, 15.0, 3.25, 3.0, 23.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5]
    assert [row[f] for f in LINGUISTIC_FEATURES] == expected
    # The same through a separately built token table.
    row2 = features.linguistic_features(tl, annotations=annotate.token_annotations(tl, lex)).first()
    assert [row2[f] for f in LINGUISTIC_FEATURES] == expected


def test_sentences_and_entities(spark):
    tl, lex = _example(spark)
    ann = {(r.post_id, r.idx): r for r in annotate.token_annotations(tl, lex).collect()}
    assert [ann[(1, i)].sent_id for i in range(6)] == [0, 0, 0, 0, 0, 1]
    assert ann[(1, 0)].lemma == "schön" and ann[(1, 3)].lemma == "berlin" and ann[(1, 3)].ent_start
    assert ann[(2, 0)].lemma == "zwei" and ann[(2, 0)].pos == "X"


def test_entity_spans_merge_adjacent_tokens(spark):
    tl = R.timeline(spark, [(1, 1, "Neue Bad Homburg Bad x Bad")])
    lex = R.lexicon(spark, [("bad", None, "PROPN", "LOC"), ("homburg", None, "PROPN", "LOC")])
    spans = annotate.entity_spans(annotate.token_annotations(tl, lex)).orderBy("start_idx").collect()
    assert [(s.start_idx, s.n_tokens) for s in spans] == [(1, 3), (5, 1)]


def test_lookup_is_case_blind_but_not_normalised(spark):
    # Made-up text: a precomposed and a decomposed umlaut.
    tl = R.timeline(spark, [(1, 1, "GR\u00dcN Gru\u0308n")])
    lex = R.lexicon(spark, [("grün", "grün", "ADJ", None)])
    ann = annotate.token_annotations(tl, lex).orderBy("idx").collect()
    assert ann[0].pos == "ADJ" and ann[0].lemma == "grün"
    assert ann[1].token == "Gru" and ann[1].pos == "X"


def test_empty_and_null_texts_count_as_posts(spark):
    tl = R.timeline(spark, [(1, 1, "Hallo!"), (1, 2, ""), (1, 3, None)])
    row = features.linguistic_features(tl, lexicon=R.lexicon(spark, [])).first()
    assert row.tokens_count == round(2 / 3, 5) and row.sent_length == round(2 / 3, 5)
    assert row.tweet_length == 2.0


def test_one_pass_equals_separate_aggregations(spark, odd):
    from typewise.plans.inputs import ProfilingData
    d = ProfilingData(spark, odd)
    tl = d.timeline(d.requested("train_de.json"))
    a = features.linguistic_features(tl, lexicon=d.lexicon)
    b = features.linguistic_features(tl, annotations=d.annotations(tl))
    assert sorted(a.collect()) == sorted(b.collect())


def test_feature_columns_in_model_order(spark, odd):
    from typewise.plans import profiling
    df = profiling.author_features(spark, odd)
    assert df.columns == ["user_id", "description", *FEATURES]


def test_author_activity(spark):
    import datetime as dt
    from typewise.operators.activity import author_activity
    rows = [(1, dt.datetime(2020, 8, 17, 3, 0)), (1, dt.datetime(2020, 8, 22, 12, 0)),
            (1, dt.datetime(2020, 8, 22, 23, 59)), (2, None)]
    posts = spark.createDataFrame(rows, "user_id long, created_at timestamp")
    got = {r.user_id: r for r in author_activity(posts).collect()}
    assert (got[1].n_posts, got[1].active_days, got[1].posts_per_active_day) == (3, 2, 1.5)
    assert (got[1].night_share, got[1].weekend_share) == (0.33333, 0.66667)
    assert (got[2].n_posts, got[2].active_days, got[2].posts_per_active_day) == (1, 0, None)
