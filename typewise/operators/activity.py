"""Posting rhythm of each author: candidate features beyond the 22 of the model.

All calendar arithmetic is done on UTC epoch micro-seconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.functions.numeric import per_post, utc_date

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
# Night: posts made from 00:00 up to 06:00 UTC.
NIGHT_END_HOUR = 6


def utc_hour(ts) -> F.Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("int")


def utc_weekday(ts) -> F.Column:
    """0 for Monday to 6 for Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(_DAY_US))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def author_activity(timeline_posts: DataFrame) -> DataFrame:
    """(user_id, n_posts, active_days, posts_per_active_day, night_share, weekend_share).

    ``timeline_posts`` need user_id and created_at.  Rates are rounded to 5
    decimals, halves to even; posts without a creation time count in
    n_posts but in no day, night or weekend.
    """
    ts = F.col("created_at")
    agg = timeline_posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct(utc_date(ts)).alias("active_days"),
        F.count_if(utc_hour(ts) < NIGHT_END_HOUR).alias("_night"),
        F.count_if(utc_weekday(ts) >= 5).alias("_weekend"))
    return agg.select(
        "user_id", "n_posts", "active_days",
        F.when(F.col("active_days") > 0, per_post(F.col("n_posts"), F.col("active_days")))
        .alias("posts_per_active_day"),
        per_post(F.col("_night"), F.col("n_posts")).alias("night_share"),
        per_post(F.col("_weekend"), F.col("n_posts")).alias("weekend_share"))
