"""Hashtag use as daily figures that add up to any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions.numeric import utc_date
from typewise.sources.statuses import latest_versions


def daily_counts(raw: DataFrame) -> DataFrame:
    """(day, hashtag, posts): how many statuses of each UTC day have each hashtag, in lower case.

    The latest version of a status counts, and several uses in one status count
    once.  Counts are formed before the shuffle, so a hashtag that everyone uses is
    no load.
    """
    tags = raw.select("id", "created_at", "fetched_at", F.transform("entities.hashtags", lambda h: F.lower(h["text"])).alias("tags"))
    used = latest_versions(tags, "id").select(utc_date(F.col("created_at")).alias("day"), F.explode(F.array_distinct("tags")).alias("hashtag"))
    return used.where("hashtag <> ''").groupBy("day", "hashtag").agg(F.count("*").alias("posts"))


def most_used(daily: DataFrame, first_day: str, last_day: str, k: int) -> DataFrame:
    """(hashtag, posts, rank): the ``k`` hashtags with most statuses from ``first_day`` to ``last_day``, ties by code point."""
    days = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    top = daily.where(days).groupBy("hashtag").agg(F.sum("posts").alias("posts")).orderBy(F.desc("posts"), "hashtag").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("posts"), "hashtag")).cast("int"))
