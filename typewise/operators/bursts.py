"""Bursts of posts: the cheapest way to call every gap between an author's statuses calm or busy.

With g gaps of mean length m, a calm gap of length x costs x/m.  A busy one costs
2x/m - ln 2, and ln g more if it starts a burst.  What matters is by how much busy
is dearer than calm after each gap.  A gap first cuts this difference to the
range from 0 to ln g and then adds x/m - ln 2.  Chains of such steps are steps of
the same kind (cut, then add), so the history of an author is first summed up
stretch by stretch, and then every stretch is worked through on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.operators.sweep import stretch, with_neighbour, with_next_known, with_position
from typewise.session import cut_lineage

#: Differences below this are rounding: equal costs count as equal.
_EQUAL = 1e-9
_ORDER = ["at", "post_id"]


def _in_order(gaps: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run ``work`` over the gaps of whole stretches, one after another and in order; only a batch is in memory at once."""
    parts = ["user_id", "_stretch"]
    return gaps.repartition(*parts).sortWithinPartitions(*parts, *_ORDER).mapInPandas(work, schema)


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(user_id, _stretch, low, high, added): what a stretch does to the difference, as cut to low..high and then added."""
    key, low, high, added = None, 0.0, 0.0, 0.0
    for frame in frames:
        done = []
        for user, part, step, switch in zip(frame["user_id"], frame["_stretch"], frame["step"], frame["switch"]):
            if (user, part) != key:
                if key:
                    done.append((*key, low, high, added))
                key, low, high, added = (user, part), 0.0, switch, step
            else:
                low, high = (min(max(bound, -added), switch - added) for bound in (low, high))
                added += step
        yield pd.DataFrame(done, columns=["user_id", "_stretch", "low", "high", "added"])
    if key:
        yield pd.DataFrame([(*key, low, high, added)], columns=["user_id", "_stretch", "low", "high", "added"])


def _differences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each gap's step by the difference between busy and calm after it."""
    key, now = None, 0.0
    for frame in frames:
        found = []
        for user, part, step, switch, start in zip(frame["user_id"], frame["_stretch"], frame["step"], frame["switch"], frame["start"]):
            if (user, part) != key:
                key, now = (user, part), start
            now = min(max(now, 0.0), switch) + step
            found.append(now)
        yield frame.assign(step=found).drop(columns=["start", "_stretch"])


def _gaps(posts: DataFrame) -> DataFrame:
    """(user_id, at, post_id, previous, step, switch): the gap before every status of an author but the first."""
    stored = cut_lineage(posts.select("user_id", F.col("created_at").alias("at"), "post_id"), "posts")
    between = F.unix_micros(F.max("at")) - F.unix_micros(F.min("at"))
    habits = stored.groupBy("user_id").agg((F.count("*") - 1).alias("gaps"), between.alias("all")).where("all > 0")
    length = (F.unix_micros("at") - F.unix_micros("previous")) * F.col("gaps") / F.col("all")
    return (with_neighbour(stored, ["user_id"], _ORDER, F.col("at"), "previous").where("previous is not null").join(habits, "user_id")
            .select("user_id", *_ORDER, "previous", (length - math.log(2)).alias("step"), F.log("gaps").alias("switch"), stretch("at").alias("_stretch")))


def posting_bursts(posts: DataFrame) -> DataFrame:
    """(user_id, started_at, ended_at, posts): every longest run of busy gaps.

    Of equally cheap choices, the one with fewer busy gaps counts.  Authors with
    fewer than two statuses, or with all of them at one moment, have no bursts.
    """
    gaps = cut_lineage(_gaps(posts), "gaps")
    summaries = _in_order(gaps, _summaries, "user_id long, _stretch int, low double, high double, added double")
    # One entry per stretch: what the difference is where each of them starts.  The first gap can only start a burst.
    follow = lambda made, s: F.concat(made, F.array(F.greatest(s["low"], F.least(s["high"], F.element_at(made, -1))) + s["added"]))
    starts = (summaries.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("_stretch", "low", "high", "added"))).alias("parts"))
              .withColumn("starts", F.aggregate("parts", F.array(F.lit(float("inf"))), follow))
              .select("user_id", F.inline(F.arrays_zip(F.col("parts._stretch").alias("_stretch"), F.slice("starts", 1, F.size("parts")).alias("start")))))
    after = cut_lineage(_in_order(gaps.join(starts, ["user_id", "_stretch"]), _differences,
                                  "user_id long, at timestamp, post_id long, previous timestamp, step double, switch double"), "differences")
    # A gap is what the next clear case says: below 0 busy is cheaper whatever follows, from ln g on calm is.
    clear = F.when(F.col("step") < -_EQUAL, True).when(F.col("step") >= F.col("switch") - _EQUAL, False)
    busy = F.coalesce("busy", F.lit(False))
    states = cut_lineage(with_next_known(after, ["user_id"], _ORDER, clear, "busy").select("user_id", *_ORDER, "previous", busy.alias("busy")), "states")
    placed = cut_lineage(with_position(states, ["user_id"], _ORDER).drop("total"), "places")
    around = with_neighbour(with_neighbour(placed, ["user_id"], _ORDER, F.col("busy"), "before"), ["user_id"], _ORDER, F.col("busy"), "next", later=True)
    first, last = ~F.coalesce("before", F.lit(False)), ~F.coalesce("next", F.lit(False))
    edges = cut_lineage(around.where("busy").where(first | last).select("user_id", *_ORDER, "previous", "position", first.alias("first"), last.alias("last")), "edges")
    end = F.struct("at", "position")
    closed = with_neighbour(edges, ["user_id"], _ORDER, end, "end", later=True).where("first").withColumn("end", F.when(F.col("last"), end).otherwise(F.col("end")))
    return closed.select("user_id", F.col("previous").alias("started_at"), F.col("end.at").alias("ended_at"),
                         (F.col("end.position") - F.col("position") + 2).alias("posts"))
