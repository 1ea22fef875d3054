"""Archived raw statuses: flattening, de-duplication and missing-field counts.

A raw status is nested as fetched.  The flattened post row keeps what the
features need; every field gets its own default so a malformed record is
kept.  Entity counts come from the entity lists, never from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POST_COLUMNS = ["post_id", "user_id", "created_at", "text", "hashtags_count", "mentions_count",
                "fav_count", "rt_count", "has_media", "has_url", "is_reply", "is_repost"]


def _count(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def flatten_statuses(raw: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One flat post row per raw status row (no de-duplication)."""
    cols = [
        F.col("id").alias("post_id"),
        F.col("user.id").alias("user_id"),
        F.col("created_at"),
        F.col("text"),
        _count(F.col("entities.hashtags")).alias("hashtags_count"),
        _count(F.col("entities.user_mentions")).alias("mentions_count"),
        F.coalesce(F.col("favorite_count"), F.lit(0)).cast("long").alias("fav_count"),
        F.coalesce(F.col("retweet_count"), F.lit(0)).cast("long").alias("rt_count"),
        F.col("entities.media").isNotNull().alias("has_media"),
        F.coalesce(F.size(F.col("entities.urls")) > 0, F.lit(False)).alias("has_url"),
        F.coalesce(F.col("in_reply_to_status_id") != 0, F.lit(False)).alias("is_reply"),
        F.col("retweeted_status").isNotNull().alias("is_repost"),
    ]
    if keep_fetched_at:
        cols.append(F.col("fetched_at"))
    return raw.select(*cols)


def latest_versions(df: DataFrame, key: str | list[str], order: str = "fetched_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``.

    Rows equal in key and order are identical by contract of the archive, so
    whichever is kept is the same row.  The ``row_number() = 1`` filter lets
    Spark trim each map partition before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def post_table(raw: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Flattened statuses: the latest fetched version of each status id."""
    latest = latest_versions(raw.withColumnRenamed("id", "post_id"), "post_id")
    return flatten_statuses(latest.withColumnRenamed("post_id", "id"), keep_fetched_at)


def write_post_table(raw: DataFrame, path: str) -> DataFrame:
    """Write the flattened post table and return it read back from ``path``."""
    post_table(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


# Raw fields whose absence forces a default in the flattened row.
DEFAULTED_FIELDS = ["text", "favorite_count", "retweet_count", "entities", "lang"]


def record_defaults(raw: DataFrame) -> DataFrame:
    """Per raw field, the number of raw rows (repeats included) where it is null."""
    counts = raw.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in DEFAULTED_FIELDS])
    stack = ", ".join(f"'{f}', `{f}`" for f in DEFAULTED_FIELDS)
    return counts.select(F.expr(f"stack({len(DEFAULTED_FIELDS)}, {stack}) AS (field, missing)"))
