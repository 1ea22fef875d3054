"""Sorted sweeps over the history of each key, cut into stretches of time.

A window over all rows of one key runs in one task, however many rows it has.
Here rows are swept within (key, stretch) instead.  What a stretch must know of
the others comes from a summary with one row per key and stretch, whose size
depends on the length of the history and not on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_DAYS = 14
_DAY = 86_400_000_000


def stretch(at: str, days: int = STRETCH_DAYS) -> Column:
    """Number of the stretch of time that holds the timestamp column ``at``."""
    return F.floor(F.unix_micros(at) / (_DAY * days)).cast("int")


def with_neighbour(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str, later: bool = False,
                   days: int = STRETCH_DAYS) -> DataFrame:
    """Add ``value`` of the previous row of the same key (or of the next one, if ``later``) as column ``name``.

    Rows are ordered by ``order``, which starts with a timestamp.  ``value`` must
    not be null; the first row (or the last) of a key gets null.  ``rows`` is read
    twice, so it should be a stored table.
    """
    parts = [*keys, "_stretch"]
    cut = rows.withColumn("_stretch", stretch(order[0], days)).withColumn("_value", value)
    step, pick = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    edges = (cut.groupBy(*parts).agg(pick("_value", F.struct(*order)).alias("_edge"))
             .withColumn("_edge", step("_edge").over(Window.partitionBy(*keys).orderBy("_stretch"))))
    return (cut.withColumn("_inside", step("_value").over(Window.partitionBy(*parts).orderBy(*order)))
            .join(edges, parts).withColumn(name, F.coalesce("_inside", "_edge")).select(*rows.columns, name))


def with_position(rows: DataFrame, keys: list[str], order: list[str], days: int = STRETCH_DAYS) -> DataFrame:
    """Add position, from 1 for the first row of a key, and the key's number of rows as total; ``rows`` is read twice."""
    parts = [*keys, "_stretch"]
    cut = rows.withColumn("_stretch", stretch(order[0], days))
    every = Window.partitionBy(*keys)
    sizes = (cut.groupBy(*parts).agg(F.count("*").alias("_rows"))
             .withColumn("_before", F.sum("_rows").over(every.orderBy("_stretch")) - F.col("_rows"))
             .withColumn("total", F.sum("_rows").over(every)).drop("_rows"))
    return (cut.withColumn("_place", F.row_number().over(Window.partitionBy(*parts).orderBy(*order)))
            .join(sizes, parts).withColumn("position", F.col("_before") + F.col("_place")).select(*rows.columns, "position", "total"))


def as_of(events: DataFrame, states: DataFrame, key: str, at: str, state: Column, name: str, days: int = STRETCH_DAYS) -> DataFrame:
    """Add to each event the state of its key that held at the time: the last one at or before ``at``.

    An event before the first state gets that one, and one of a key without
    states gets null.  Both frames have the columns ``key`` and ``at``; ``events``
    is read twice, so it should be a stored table.
    """
    parts = [key, "_stretch"]
    known = states.select(key, at, stretch(at, days).alias("_stretch"), state.alias(name))
    asked = events.withColumn("_stretch", stretch(at, days))
    latest = known.groupBy(*parts).agg(F.max_by(name, at).alias("_latest"), F.min_by(name, at).alias("_first"))
    history = Window.partitionBy(key).orderBy("_stretch")
    earlier = F.last("_latest", True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("_first", True).over(history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carried = (asked.select(*parts).distinct().join(latest, parts, "full")
               .select(*parts, F.coalesce(earlier, first).alias("_carried")))
    # States come before the events of the same moment, and hold from then on.
    both = (asked.withColumn("_event", F.lit(True)).withColumn(name, F.lit(None).cast(known.schema[name].dataType))
            .unionByName(known.withColumn("_event", F.lit(False)), allowMissingColumns=True))
    sweep = Window.partitionBy(*parts).orderBy(at, "_event").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn(name, F.last(name, True).over(sweep)).where("_event").join(carried, parts)
            .withColumn(name, F.coalesce(name, "_carried")).select(*events.columns, name))


def with_next_known(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str, days: int = STRETCH_DAYS) -> DataFrame:
    """Add the first ``value`` that is not null from each row on, in the order of its key; ``rows`` is read twice."""
    parts = [*keys, "_stretch"]
    cut = rows.withColumn("_stretch", stretch(order[0], days)).withColumn("_value", value)
    onwards = lambda window, start: window.rowsBetween(start, Window.unboundedFollowing)
    edges = (cut.groupBy(*parts).agg(F.min_by("_value", F.when(F.isnotnull("_value"), F.struct(*order))).alias("_edge"))
             .withColumn("_edge", F.first("_edge", True).over(onwards(Window.partitionBy(*keys).orderBy("_stretch"), 1))))
    inside = F.first("_value", True).over(onwards(Window.partitionBy(*parts).orderBy(*order), 0))
    return cut.withColumn("_inside", inside).join(edges, parts).withColumn(name, F.coalesce("_inside", "_edge")).select(*rows.columns, name)
