"""Connected streams: behavior line numbers (ints) beside text lines (texts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import connect as C
from streamlens.sources.topics import read_table


def connect_streams(spark: SparkSession, folder: str) -> DataFrame:
    ints = read_table(spark, folder, "behavior_lines", spread=False).select(
        F.col("line_id").alias("src_id"), F.col("line_no").alias("int_value"))
    texts = read_table(spark, folder, "text_lines", spread=False).select(
        F.col("line_id").alias("src_id"), F.col("value").alias("text_value"))
    return C.connect(ints, texts)


def connect_side(spark: SparkSession, folder: str, side: str = "texts") -> DataFrame:
    return C.take_side(connect_streams(spark, folder), side)
