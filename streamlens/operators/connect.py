"""Two differently typed streams carried as one tagged frame.

Each side keeps its own typed value column; the other side's column is
null.  Nothing is combined or converted, so taking a side back out returns
its input unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ("ints", "texts")


def connect(ints: DataFrame, texts: DataFrame) -> DataFrame:
    """``ints`` has (src_id, int_value); ``texts`` has (src_id, text_value)."""
    left = ints.select(F.lit("ints").alias("side"), "src_id", "int_value")
    right = texts.select(F.lit("texts").alias("side"), "src_id", "text_value")
    return (left.unionByName(right, allowMissingColumns=True)
            .select("side", "src_id", "int_value", "text_value"))


def take_side(connected: DataFrame, side: str = "texts") -> DataFrame:
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}")
    return connected.where(F.col("side") == side).select("src_id", "int_value", "text_value")
