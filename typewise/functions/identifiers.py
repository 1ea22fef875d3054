"""Parsing of account ids and personality labels as written in corpus files."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Java regex white space at either end of a value.
_EDGE_SPACE = r"^\s+|\s+$"
# A plain decimal integer of 1 to 19 digits; the range check is the cast.
_DECIMAL_ID = r"^-?[0-9]{1,19}$"


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_user_id(col: Column) -> Column:
    """Account id as bigint, or null when the text is not a valid 64-bit id.

    '12.0', words, empty strings and out-of-range numbers are all invalid.
    """
    s = trimmed(col)
    return F.when(s.rlike(_DECIMAL_ID), s.try_cast("long"))


def normalise_label(col: Column) -> Column:
    """Label trimmed and upper-cased (null stays null)."""
    return F.upper(trimmed(col))
