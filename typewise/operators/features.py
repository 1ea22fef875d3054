"""Per-author features: profile, engagement and linguistic.

All per-post rates divide by ``n``, the author's number of timeline posts,
and are rounded to five decimals with ties to even.  With the rule-based
annotation every feature of an author comes from one aggregation over the
token rows of the timeline, carrying each post's own columns on its first
row; the timeline is partitioned by ``user_id``, so the aggregation after it
adds no shuffle.  A caller's token table is aggregated
on its own and joined to the post sums by ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions.numeric import per_post, round5, round5_snapped, safe_ratio
from typewise.functions.text import token_array
from typewise.operators import annotate
from typewise.schema import FEATURES, LINGUISTIC_FEATURES

ENGAGEMENT = ["hashtags", "mentions", "favs", "rts"]


def profile_features(profiles: DataFrame) -> DataFrame:
    """description ('' when null), friends/followers ratio, verified, has URL, protected."""
    followers = F.coalesce(F.col("followers_count"), F.lit(0))
    friends = F.coalesce(F.col("friends_count"), F.lit(0))
    ratio = F.when(followers == 0, friends.cast("double")).otherwise(
        F.try_divide(friends.cast("double"), followers.cast("double")))
    return profiles.select(
        "user_id",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        round5(ratio).alias("followers_friends_ratio"),
        F.coalesce(F.col("verified"), F.lit(False)).alias("is_verified"),
        F.coalesce((F.col("url").isNotNull()) & (F.col("url") != ""), F.lit(False)).alias("has_profile_url"),
        F.coalesce(F.col("protected"), F.lit(False)).alias("protected"))


def post_totals(timeline_posts: DataFrame) -> DataFrame:
    """Per author: n and the sums that post-level features divide by n."""
    return timeline_posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("hashtags_count").alias("s_hashtags"),
        F.sum("mentions_count").alias("s_mentions"),
        F.sum("fav_count").alias("s_favs"),
        F.sum("rt_count").alias("s_rts"),
        F.count_if("has_media").alias("s_media"),
        F.count_if("has_url").alias("s_url"),
        F.count_if("is_reply").alias("s_reply"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("s_chars"),
    )


def engagement_rates(timeline_posts: DataFrame) -> DataFrame:
    t = post_totals(timeline_posts)
    return t.select("user_id", *[per_post(F.col(f"s_{c}"), F.col("n")).alias(c) for c in ENGAGEMENT])


def post_type_shares(timeline_posts: DataFrame) -> DataFrame:
    t = post_totals(timeline_posts)
    return t.select("user_id",
                    per_post(F.col("s_media"), F.col("n")).alias("media_ll"),
                    per_post(F.col("s_url"), F.col("n")).alias("url_ll"),
                    per_post(F.col("s_reply"), F.col("n")).alias("reply_ll"))


def _token_sums() -> list[Column]:
    """Aggregates over token rows; rows whose token is null add nothing."""
    alpha = F.col("class") == "alpha"
    return [
        F.count("token").alias("s_tokens"),
        F.sum(F.when(alpha, F.length("token")).otherwise(0)).alias("s_letters"),
        F.count_distinct(F.when(alpha, F.col("lemma"))).alias("s_vocab"),
        F.count_if("ent_start").alias("s_entities"),
        F.count_if(F.col("class") == "question").alias("s_question"),
        F.count_if(F.col("class") == "exclamation").alias("s_exclamation"),
        F.count_if(F.col("class") == "number").alias("s_number"),
        F.count_if(alpha & (F.col("pos") == "ADJ")).alias("s_adjective"),
        F.count_if(F.col("class") == "emoticon").alias("s_emoticon"),
        F.count_if(F.col("class") == "special").alias("s_special"),
    ]


def _with_inverse_sentences(annotations: DataFrame) -> DataFrame:
    """Add 1 / (sentences of the token's post) to every token row.

    Summed over a post's tokens it gives tokens / sentences; summed over an
    author's tokens, the sum of the per-post ratios.
    """
    sentences = F.max("sent_id").over(Window.partitionBy("user_id", "post_id")) + 1
    return annotations.withColumn(
        "_inv_sents", F.when(F.col("token").isNotNull(), F.lit(1.0) / sentences))


def token_totals(annotations: DataFrame) -> DataFrame:
    """Per author: sums over a token table that linguistic features divide by n.

    The distinct lemma count is exact; its grouping by (user_id, lemma) runs
    inside the author's partition.
    """
    return _with_inverse_sentences(annotations).groupBy("user_id").agg(
        F.sum("_inv_sents").alias("s_sent"), *_token_sums())


_POST_CARRY = ["hashtags_count", "mentions_count", "fav_count", "rt_count", "has_media", "has_url",
               "is_reply", "_chars", "_sent"]


def one_pass_totals(timeline_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Post and token sums per author from a single pass over the timeline.

    Posts are exploded to tokens with the post columns carried along (posts
    without tokens keep one row), and one aggregation adds the post columns
    on each post's first row and the token columns on every token row.  The
    timeline is read once, so its shuffles run once.  Sentences are counted
    before the explosion and an entity's start is told from the token before,
    so token rows are never sorted: they go straight into the sums.

    A post becomes many token rows, so tasks sized by their posts would be too
    large: the posts are dealt out anew, over twice the usual shuffle partitions,
    which Spark doesn't merge.
    """
    n_tokens = F.size("_tokens")
    tasks = 2 * int(timeline_posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posts = (timeline_posts.repartition(tasks, "user_id").withColumn("_chars", F.coalesce(F.length("text"), F.lit(0)))
             .withColumn("_tokens", token_array(F.col("text")))
             .withColumn("_sent", F.when(n_tokens > 0, n_tokens / annotate.sentence_count(F.col("_tokens")))))
    rows = annotate.token_lookups(posts, lexicon, _POST_CARRY)
    first = F.col("idx").isNull() | (F.col("idx") == 0)

    def on_first(c: str) -> Column:
        return F.sum(F.when(first, F.col(c)))

    return rows.groupBy("user_id").agg(
        F.count_if(first).alias("n"),
        on_first("hashtags_count").alias("s_hashtags"),
        on_first("mentions_count").alias("s_mentions"),
        on_first("fav_count").alias("s_favs"),
        on_first("rt_count").alias("s_rts"),
        F.count_if(first & F.col("has_media")).alias("s_media"),
        F.count_if(first & F.col("has_url")).alias("s_url"),
        F.count_if(first & F.col("is_reply")).alias("s_reply"),
        on_first("_chars").alias("s_chars"),
        on_first("_sent").alias("s_sent"),
        *_token_sums())


def _linguistic_columns(n: Column) -> list[Column]:
    return [
        per_post(F.col("s_tokens"), n).alias("tokens_count"),
        per_post(F.col("s_letters"), n).alias("word_length"),
        round5_snapped(F.coalesce(F.col("s_sent"), F.lit(0.0)) / n.cast("double")).alias("sent_length"),
        per_post(F.col("s_vocab"), n).alias("vocab_size"),
        per_post(F.col("s_chars"), n).alias("tweet_length"),
        per_post(F.col("s_entities"), n).alias("named_entities"),
        per_post(F.col("s_question"), n).alias("question_marks"),
        per_post(F.col("s_exclamation"), n).alias("exclamation_marks"),
        per_post(F.col("s_number"), n).alias("numbers"),
        per_post(F.col("s_adjective"), n).alias("adjectives"),
        per_post(F.col("s_emoticon"), n).alias("emoticons"),
        per_post(F.col("s_special"), n).alias("special_characters"),
    ]


def timeline_totals(timeline_posts: DataFrame, annotations: DataFrame | None = None,
                    lexicon: DataFrame | None = None) -> DataFrame:
    """Per-author post and token sums.

    With ``lexicon`` the rule-based annotation runs in the same pass as the
    post sums; with ``annotations`` (any annotator's token table) the post
    sums are joined with the token sums, authors without tokens keeping zeros.
    """
    if lexicon is not None:
        return one_pass_totals(timeline_posts, lexicon)
    return post_totals(timeline_posts).join(token_totals(annotations), "user_id", "left")


def linguistic_features(timeline_posts: DataFrame, annotations: DataFrame | None = None,
                        lexicon: DataFrame | None = None) -> DataFrame:
    """The twelve text-derived features per author, in model order."""
    t = timeline_totals(timeline_posts, annotations, lexicon)
    return t.select("user_id", *_linguistic_columns(F.col("n"))).select("user_id", *LINGUISTIC_FEATURES)


def author_features(profiles: DataFrame, timeline_posts: DataFrame, annotations: DataFrame | None = None,
                    lexicon: DataFrame | None = None) -> DataFrame:
    """The 24-column feature row of every author with a timeline and a current profile.

    ``profiles`` are current profiles or their :func:`profile_features`;
    ``timeline_posts`` must already be restricted to public requested authors
    (see :func:`typewise.operators.timeline.timeline`).  Give either the token
    table or the lexicon (rule-based annotation in the same pass).
    """
    n = F.col("n")
    t = timeline_totals(timeline_posts, annotations, lexicon)
    feats = t.select(
        "user_id",
        per_post(F.col("s_hashtags"), n).alias("hashtags"),
        per_post(F.col("s_mentions"), n).alias("mentions"),
        per_post(F.col("s_favs"), n).alias("favs"),
        per_post(F.col("s_rts"), n).alias("rts"),
        per_post(F.col("s_media"), n).alias("media_ll"),
        per_post(F.col("s_url"), n).alias("url_ll"),
        per_post(F.col("s_reply"), n).alias("reply_ll"),
        *_linguistic_columns(n))
    prof = profiles if "is_verified" in profiles.columns else profile_features(profiles)
    return prof.drop("protected").join(feats, "user_id").select("user_id", "description", *FEATURES)


def approx_vocab_size(timeline_posts: DataFrame, lexicon: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Distinct alphabetic lemmas per post, estimated with a Theta sketch.

    The sketch keeps up to 2**lg_nom_entries hashes per author; below that it
    is exact, above it the relative standard error is about
    1 / sqrt(2**lg_nom_entries) (1.6% at the default 12).  Only token classes
    and lemmas are needed, so no window runs; posts and lemmas are counted in
    one pass (posts without tokens keep one row), and sketches merge
    map-side: an author with an unbounded timeline never gathers its lemmas
    or posts in one task.  The estimate is not rounded.
    """
    toks = annotate.with_lexicon(annotate.with_token_class(annotate.tokens(timeline_posts, outer=True)), lexicon)
    first = F.col("idx").isNull() | (F.col("idx") == 0)
    lemmas = F.when(F.col("class") == "alpha", F.col("lemma"))
    agg = toks.groupBy("user_id").agg(F.count_if(first).alias("n"),
                                      F.theta_sketch_agg(lemmas, lg_nom_entries).alias("_sk"))
    est = F.coalesce(F.theta_sketch_estimate("_sk").cast("double"), F.lit(0.0))
    return agg.select("user_id", (est / F.col("n").cast("double")).alias("approx_vocab_size"))


def lexicon_coverage(annotations: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per author: alphabetic tokens, how many the lexicon knows, and the share."""
    words = lexicon.where(F.col("word").isNotNull()).select(F.col("word").alias("_key")).distinct()
    alpha = annotations.where(F.col("class") == "alpha").withColumn("_key", F.lower("token"))
    known = alpha.join(words.withColumn("_known", F.lit(1)), "_key", "left")
    agg = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("alpha_tokens"),
                                       F.count("_known").alias("known"))
    return agg.select("user_id", "alpha_tokens", "known",
                      safe_ratio(F.col("known"), F.col("alpha_tokens")).alias("coverage"))


def oov_words(annotations: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent alphabetic words missing from the lexicon.

    Ties at the boundary go to the word first in code-point order.  Counting
    is a partial aggregation per word; only the top ``k`` reach one task.
    """
    words = lexicon.where(F.col("word").isNotNull()).select(F.col("word").alias("word")).distinct()
    alpha = annotations.where(F.col("class") == "alpha").select(
        "user_id", F.lower("token").alias("word"))
    missing = alpha.join(words, "word", "left_anti")
    counts = missing.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                         F.count_distinct("user_id").alias("authors"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
