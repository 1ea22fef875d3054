"""Accounts that may no longer be kept, and the stored rows that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.sources.profiles import current_profiles
from typewise.sources.statuses import latest_versions


def withdrawn(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """(user_id, reason): accounts that are 'protected' now, or 'gone'.

    An account is gone if its latest profile lookup was refused (403, 404) and
    no snapshot of it was fetched after that.
    """
    closed = current_profiles(accounts).select("user_id", F.coalesce("protected", F.lit(False)).alias("protected"), "fetched_at")
    lookups = attempts.where(F.col("endpoint") == "users/show").groupBy("user_id").agg(
        F.max(F.struct("requested_at", "attempt_id", "http_status")).alias("last"))
    refused = F.col("last.http_status").isin(403, 404)
    seen_since = F.coalesce(F.col("fetched_at") > F.col("last.requested_at"), F.lit(False))
    reason = F.when(F.col("protected"), "protected").when(refused & ~seen_since, "gone")
    return closed.join(lookups, "user_id", "full").select("user_id", reason.alias("reason")).dropna()


def statuses_of(raw: DataFrame, authors: DataFrame) -> DataFrame:
    """(id, user_id, own): statuses that ``authors`` wrote, and reposts of theirs by other accounts.

    Author and repost are those of a status's latest version.  A repost among
    ``authors`` belongs to both.
    """
    latest = latest_versions(raw.select("id", F.col("user.id").alias("author"), F.col("retweeted_status.user_id").alias("source"),
                                        "fetched_at"), "id")
    own = F.struct(F.col("author").alias("user_id"), F.lit(True).alias("own"))
    repost = F.when(~F.col("author").eqNullSafe(F.col("source")), F.struct(F.col("source").alias("user_id"), F.lit(False).alias("own")))
    return latest.select("id", F.inline(F.array_compact(F.array(own, repost)))).join(authors.select("user_id"), "user_id")


def removal_report(authors: DataFrame, accounts: DataFrame, statuses: DataFrame) -> DataFrame:
    """(user_id, reason, profiles, posts, reposts): what there is to remove; accounts without anything are left out.

    ``statuses`` are those of :func:`statuses_of`.
    """
    profiles = accounts.groupBy(F.col("id").alias("user_id")).agg(F.count("*").alias("profiles"))
    posts = statuses.groupBy("user_id").agg(F.count_if("own").alias("posts"), F.count_if(~F.col("own")).alias("reposts"))
    found = authors.join(profiles, "user_id", "left").join(posts, "user_id", "left").na.fill(0, ["profiles", "posts", "reposts"])
    return found.where("profiles + posts + reposts > 0").select("user_id", "reason", "profiles", "posts", "reposts")
