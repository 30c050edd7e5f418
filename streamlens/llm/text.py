"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space other than the plain space: the controls from tab to carriage return.
SPACE_CONTROLS = "\t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Inside array lambdas Spark would otherwise repeat an inlined expression
    for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The text's words: maximal runs without ASCII white space; null text has none.

    Splitting at one plain character is several times faster than at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for control in SPACE_CONTROLS:
        spaced = F.replace(spaced, F.lit(control), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def total(values: Column) -> Column:
    """Sum of an array of longs; 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)
