"""Gapless numbers within groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, key: Column, out: str, buckets: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``out``.

    A group is dealt over ``buckets`` by a hash of ``key``; rows are counted
    per bucket, the counts give each bucket its first number, and only a
    bucket's own rows are sorted together.  Choose ``buckets`` in proportion
    to the number of rows.  ``rows`` must give the same rows when read again.
    """
    dealt = rows.withColumn("_key", key).withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_part"),
        F.coalesce(F.sum("_n").over(before.partitionBy(group)), F.lit(0)).alias("_first"))
    within = Window.partitionBy(group, "_bucket").orderBy("_key")
    numbered = dealt.withColumn("_at", F.row_number().over(within) - 1)
    return numbered.join(starts, (F.col(group) == F.col("_group")) & (
        F.col("_bucket") == F.col("_part"))).withColumn(
        out, (F.col("_first") + F.col("_at")).cast("long")).drop(
        "_key", "_bucket", "_group", "_part", "_first", "_at")
