"""Text helpers with the semantics of the JVM string calls the jobs rely on."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a JVM String.trim() removes from both
# ends.  Spark's own trim() only removes spaces.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_control(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends of a string."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def split_dropping_trailing_empty(col: Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` and drop trailing empty pieces.

    A line made only of delimiters (or an empty line) gives ``[""]``, which no
    caller accepts, so the difference from dropping every piece is moot.
    """
    d = re.escape(delimiter)
    return F.split(F.regexp_replace(col, rf"(?:{d})+\z", ""), d, -1)


def is_int_text(col: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return col.rlike(_INT_PATTERN)


def int64_text(col: Column) -> Column:
    """Parse strict integer text into a long; null when not strict or out of range."""
    return F.when(is_int_text(col), col.try_cast("bigint"))


def int32_text(col: Column) -> Column:
    """Parse strict integer text into an int; null when not strict or out of range."""
    return F.when(is_int_text(col), col.try_cast("int"))
