"""From requested authors and flattened statuses to author timelines.

The timeline of an author is the ``n`` newest statuses at or below the
snapshot cutoff, with reposts removed *after* the cap: an author can keep
fewer than ``n`` posts even though older originals exist.  Everything keyed
by author is partitioned on ``user_id`` once; the window that takes the
newest statuses trims each map partition to ``n`` rows per author before the
shuffle, so an author owning a large share of all statuses costs at most
``n`` rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.schema import MAX_STATUS_ID, TIMELINE_SIZE
from typewise.session import cut_lineage
from typewise.sources.statuses import latest_versions

TIMELINE_COLUMNS = ["user_id", "post_id", "text", "hashtags_count", "mentions_count", "fav_count",
                    "rt_count", "has_media", "has_url", "is_reply"]


def public_profiles(requested: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requested authors whose current profile exists and is not protected."""
    public = profiles.where(~F.coalesce(F.col("protected"), F.lit(False))).select("user_id")
    return requested.join(public, "user_id", "left_semi").select("user_id", "mbti")


def snapshot_cutoff(posts: DataFrame, max_id: int = MAX_STATUS_ID) -> DataFrame:
    """Flattened statuses with post_id at most ``max_id``, reposts included."""
    return posts.where(F.col("post_id") <= F.lit(max_id))


def latest_posts(authors: DataFrame, posts: DataFrame, max_id: int = MAX_STATUS_ID,
                 n: int | None = TIMELINE_SIZE) -> DataFrame:
    """Each author's ``n`` newest statuses at or below the cutoff, with ``rank`` (1 = newest).

    Returns every flattened column plus ``rank``.  ``posts`` may hold several
    fetched versions of a status, told apart by ``fetched_at``; the latest counts.
    A status never changes its author, so one shuffle by author serves both
    choices, and the cap trims each partition before it.  With ``n`` None every
    status at or below the cutoff is kept and no rank is computed, so no
    author's statuses are gathered in one task.
    """
    if n is not None and "fetched_at" in posts.columns:
        newest = Window.partitionBy("user_id").orderBy(F.col("post_id").desc())
        version = Window.partitionBy("user_id", "post_id").orderBy(F.col("fetched_at").desc())
        return (snapshot_cutoff(posts, max_id)
                .withColumn("rank", F.dense_rank().over(newest)).where(F.col("rank") <= F.lit(n))
                .withColumn("_version", F.row_number().over(version)).where(F.col("_version") == 1)
                .drop("_version", "fetched_at").join(authors.select("user_id"), "user_id", "left_semi"))
    if "fetched_at" in posts.columns:
        posts = latest_versions(posts, "post_id").drop("fetched_at")
    candidates = snapshot_cutoff(posts, max_id).join(authors.select("user_id"), "user_id", "left_semi")
    if n is None:
        return candidates.withColumn("rank", F.lit(None).cast("int"))
    w = Window.partitionBy("user_id").orderBy(F.col("post_id").desc())
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(n)))


def original_posts(authors: DataFrame, posts: DataFrame, max_id: int = MAX_STATUS_ID,
                   n: int | None = TIMELINE_SIZE) -> DataFrame:
    """The timeline: latest posts with reposts removed after the cap."""
    return latest_posts(authors, posts, max_id, n).where(~F.col("is_repost")).select(*TIMELINE_COLUMNS)


def timeline(requested: DataFrame, profiles: DataFrame, posts: DataFrame,
             max_id: int = MAX_STATUS_ID, n: int | None = TIMELINE_SIZE) -> DataFrame:
    """Timeline of the public requested authors."""
    return original_posts(public_profiles(requested, profiles), posts, max_id, n)


def valid_authors(requested: DataFrame, timeline_posts: DataFrame) -> DataFrame:
    """Requested authors with at least one timeline post, and their post count."""
    counts = timeline_posts.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_posts"))
    return requested.join(counts, "user_id").select("user_id", "mbti", "n_posts")


def dropped_authors(requested: DataFrame, profiles: DataFrame, timeline_posts: DataFrame) -> DataFrame:
    """Requested authors without a feature row, with the first reason that holds.

    reason: 'no_profile', 'protected' or 'no_posts'.
    """
    prof = profiles.select("user_id", F.coalesce(F.col("protected"), F.lit(False)).alias("prot"),
                           F.lit(True).alias("has_profile"))
    posted = timeline_posts.select("user_id").distinct().withColumn("has_posts", F.lit(True))
    joined = requested.join(prof, "user_id", "left").join(posted, "user_id", "left")
    reason = (F.when(F.col("has_profile").isNull(), F.lit("no_profile"))
              .when(F.col("prot"), F.lit("protected"))
              .when(F.col("has_posts").isNull(), F.lit("no_posts")))
    return joined.select("user_id", "mbti", reason.alias("reason")).where(F.col("reason").isNotNull())


def timeline_coverage(requested: DataFrame, profiles: DataFrame, posts: DataFrame,
                      max_id: int = MAX_STATUS_ID, n: int = TIMELINE_SIZE) -> DataFrame:
    """Where each profiled requested author's statuses went.

    fetched = after_cutoff + capped + reposts_removed + kept.
    """
    authors = requested.join(profiles.select("user_id"), "user_id", "left_semi").select("user_id")
    mine = cut_lineage(posts.join(authors, "user_id", "left_semi").select("user_id", "post_id", "is_repost"), "coverage")
    totals = mine.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("post_id") > F.lit(max_id)).alias("after_cutoff"))
    newest = latest_posts(authors, mine, max_id, n).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("in_cap"),
        F.count_if(F.col("is_repost")).alias("reposts_removed"))
    out = authors.join(totals, "user_id", "left").join(newest, "user_id", "left").na.fill(
        0, ["fetched", "after_cutoff", "in_cap", "reposts_removed"])
    return out.select(
        "user_id", "fetched", "after_cutoff",
        (F.col("fetched") - F.col("after_cutoff") - F.col("in_cap")).alias("capped"),
        "reposts_removed",
        (F.col("in_cap") - F.col("reposts_removed")).alias("kept"))


def post_search(posts: DataFrame, query: str) -> DataFrame:
    """Statuses whose text contains ``query`` (case- and accent-exact), with text length."""
    if not query:
        raise ValueError("query must be a non-empty string")
    return posts.where(F.coalesce(F.col("text").contains(query), F.lit(False))).select(
        "post_id", "user_id", F.coalesce(F.length("text"), F.lit(0)).cast("int").alias("text_length"))
