"""Builders for small made-up input rows."""

from __future__ import annotations

import datetime as dt

from typewise.schema import RAW_PROFILE_SCHEMA, RAW_STATUS_SCHEMA

T0 = dt.datetime(2020, 8, 24, 12, 0, 0)


def status(id, user, text="x", fav=0, rt=0, reply=None, repost=False, hashtags=0, mentions=0,
           urls=0, media=None, entities=True, fetched=T0, created=T0):
    ents = None
    if entities:
        ents = ([{"text": "h"}] * hashtags, [{"id": 1, "screen_name": "m"}] * mentions,
                [{"url": "u"}] * urls, None if media is None else [{"id": 1}] * media)
    return (id, created, (user, f"u{user}"), text, False, "de", fav, rt, reply,
            (1, 2) if repost else None, ents, fetched)


def statuses(spark, rows):
    return spark.createDataFrame(rows, RAW_STATUS_SCHEMA)


def profile(id, followers=10, friends=10, verified=False, url=None, protected=False, description="d",
            fetched=T0):
    return (id, f"u{id}", description, followers, friends, verified, url, protected, fetched)


def profiles(spark, rows):
    return spark.createDataFrame(rows, RAW_PROFILE_SCHEMA)


def timeline(spark, posts):
    """Timeline rows from (user_id, post_id, text) with zero counts."""
    return spark.createDataFrame(
        [(u, p, t, 0, 0, 0, 0, False, False, False) for u, p, t in posts],
        "user_id long, post_id long, text string, hashtags_count int, mentions_count int, fav_count long, "
        "rt_count long, has_media boolean, has_url boolean, is_reply boolean")


def lexicon(spark, rows):
    return spark.createDataFrame(rows, "word string, lemma string, pos string, ent_type string")
