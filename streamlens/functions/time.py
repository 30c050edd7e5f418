"""Event times given as epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years 1 to 9999, the range that timestamps are defined for.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_timestamp(ms: str | Column) -> Column:
    """The timestamp of ``ms``; null outside the range, as for a time sent in nanoseconds."""
    value = F.col(ms) if isinstance(ms, str) else ms
    return F.when(value.between(FIRST_MS, LAST_MS), F.timestamp_millis(value))


LEAST_LONG, LARGEST_LONG = -(1 << 63), (1 << 63) - 1


def shifted(ms: str | Column, by: int) -> Column:
    """``ms + by``, held at the ends of the 64-bit range: no time value that a message carries ends a job."""
    value = F.col(ms) if isinstance(ms, str) else ms
    end = F.when(value.isNotNull(), F.lit(LARGEST_LONG if by > 0 else LEAST_LONG))
    return F.coalesce(F.try_add(value, F.lit(by).cast("bigint")), end)
