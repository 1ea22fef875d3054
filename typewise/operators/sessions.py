"""Sessions: statuses of an author without a longer pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.operators.sweep import with_neighbour, with_position
from typewise.session import cut_lineage


def posting_sessions(posts: DataFrame, pause_minutes: float = 30) -> DataFrame:
    """(user_id, started_at, ended_at, posts): runs of statuses by created_at with no gap above ``pause_minutes``.

    ``posts`` has one row per status.  An author's history is swept in stretches
    of time, so no task holds all statuses of a busy author.
    """
    order = ["at", "post_id"]
    stored = cut_lineage(posts.select("user_id", F.col("created_at").alias("at"), "post_id"), "posts")
    placed = with_neighbour(with_position(stored, ["user_id"], order), ["user_id"], order, F.col("at"), "before")
    paused = F.unix_micros("at") - F.unix_micros("before") > int(pause_minutes * 60_000_000)
    # Every session is known from its first status and from the first one of the next session.
    first = cut_lineage(placed.where(F.isnull("before") | paused), "first_posts")
    last = stored.groupBy("user_id").agg(F.max("at").alias("last"))
    return (with_neighbour(first, ["user_id"], order, F.struct("before", "position"), "next", later=True).join(last, "user_id")
            .select("user_id", F.col("at").alias("started_at"), F.coalesce("next.before", "last").alias("ended_at"),
                    (F.coalesce("next.position", F.col("total") + 1) - F.col("position")).alias("posts")))
