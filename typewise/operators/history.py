"""Profiles over time: how long each value held, and which one held when a status was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.operators.sweep import as_of, with_neighbour, with_position
from typewise.session import cut_lineage

FIELDS = ["screen_name", "description", "followers_count", "friends_count", "verified", "url", "protected"]


def profile_history(accounts: DataFrame) -> DataFrame:
    """(user_id, field, value, valid_from, valid_to, snapshots): the periods in which a profile field kept its value.

    A period is a longest run of successive snapshots with one value, null
    included; it lasts until the next one starts, the last period has no end.
    Repeated snapshots count once.
    """
    values = F.struct(*(F.col(f).cast("string").alias(f) for f in FIELDS))
    snapshots = cut_lineage(accounts.dropDuplicates(["id", "fetched_at"])
                            .select(F.col("id").alias("user_id"), F.col("fetched_at").alias("valid_from"), values.alias("now")), "snapshots")
    placed = with_neighbour(with_position(snapshots, ["user_id"], ["valid_from"]), ["user_id"], ["valid_from"], F.col("now"), "before")
    # Only fields that differ from the snapshot before start a period; all of them do in an account's first one.
    started = F.array(*(F.when(F.isnull("before") | ~F.col(f"now.{f}").eqNullSafe(F.col(f"before.{f}")),
                               F.struct(F.lit(f).alias("field"), F.col(f"now.{f}").alias("value"))) for f in FIELDS))
    periods = cut_lineage(placed.select("user_id", "valid_from", "position", "total", F.inline(F.array_compact(started))), "periods")
    following = with_neighbour(periods, ["user_id", "field"], ["valid_from"], F.struct("valid_from", "position"), "next", later=True)
    return following.select("user_id", "field", "value", "valid_from", F.col("next.valid_from").alias("valid_to"),
                            (F.coalesce("next.position", F.col("total") + 1) - F.col("position")).alias("snapshots"))


def profile_at_post(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each post with its author's profile as of created_at: the latest snapshot until then, else the first one after it.

    is_later tells the second case.  All profile columns are null for authors without snapshots.
    """
    asked = cut_lineage(posts.select("post_id", "user_id", F.col("created_at").alias("at")), "posts")
    profile = F.struct(F.col("at").alias("snapshot_at"), "description", "followers_count", "friends_count", "verified")
    known = accounts.withColumnsRenamed({"id": "user_id", "fetched_at": "at"})
    return (as_of(asked, known, "user_id", "at", profile, "profile")
            .select("post_id", "user_id", "profile.snapshot_at", (F.col("profile.snapshot_at") > F.col("at")).alias("is_later"),
                    "profile.description", "profile.followers_count", "profile.friends_count", "profile.verified"))
