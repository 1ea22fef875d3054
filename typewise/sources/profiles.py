"""Profile snapshots and the current-profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from typewise.sources.statuses import latest_versions

PROFILE_COLUMNS = ["user_id", "screen_name", "description", "followers_count", "friends_count",
                   "verified", "url", "protected", "fetched_at"]


def current_profiles(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot of each account (greatest fetched_at), values as stored."""
    latest = latest_versions(snapshots.withColumnRenamed("id", "user_id"), "user_id")
    return latest.select(*PROFILE_COLUMNS)
