"""Numeric column expressions.

Features are rounded to five decimal places with ties to even, the rule of
NumPy and pandas.  ``round`` in Spark rounds ties away from zero, so these
helpers use ``rint`` on a scaled value instead.  Means of rounded features
are taken in fixed point (integer units of 1e-5) so that the result does not
depend on the order in which partial sums are combined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 100000.0


def round5(col: Column) -> Column:
    """Round to 5 decimal places, halves to even."""
    return F.rint(col * F.lit(SCALE)) / F.lit(SCALE)


def round5_snapped(col: Column) -> Column:
    """Round to 5 places after snapping float noise left by summing in any order.

    Used for sums of inexact terms (sentence lengths): a value that is a tie
    in exact arithmetic stays a tie instead of moving by one unit in the last
    place depending on how partial sums were combined.
    """
    return round5(F.round(col, 9))


def to_units(col: Column) -> Column:
    """A 5-decimal value as a whole number of 1e-5 units."""
    return F.rint(col.cast("double") * F.lit(SCALE)).cast("long")


def units_mean(units_sum: Column, count: Column) -> Column:
    """Mean of unit values, rounded half to even, back in natural units."""
    return F.rint(units_sum.cast("double") / count.cast("double")) / F.lit(SCALE)


def per_post(total: Column, n: Column) -> Column:
    """A per-author total divided by the author's post count, rounded."""
    return round5(F.coalesce(total, F.lit(0)).cast("double") / n.cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. '2020-10-01 00:00:00'."""
    return F.lit(f"{text}+00:00").cast("timestamp")
