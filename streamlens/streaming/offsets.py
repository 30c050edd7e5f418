"""Which messages of a topic a job has already taken, kept as offset ranges.

A consumer that restarts may deliver old messages again, hours or months
later.  Offsets arrive nearly without gaps, so the taken ones of a partition
are a few ranges however long the job runs, and no copy ever counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TAKEN_SCHEMA = "kafka_partition int, first_offset bigint, last_offset bigint"
BLOCK = 1 << 20


def not_taken(messages: DataFrame, taken: DataFrame) -> DataFrame:
    """Messages whose offset lies in none of the ranges."""
    ranges = taken.select(F.col("kafka_partition").alias("_partition"), "first_offset", "last_offset")
    return messages.join(ranges, (F.col("kafka_partition") == F.col("_partition")) & F.col("kafka_offset").between(
        F.col("first_offset"), F.col("last_offset")), "left_anti")


def taken_with(taken: DataFrame, messages: DataFrame) -> DataFrame:
    """The ranges with the offsets of ``messages`` added.

    Offsets are joined into ranges within blocks first, so a busy partition is
    never sorted in one task; only the few ranges are.
    """
    offsets = messages.select("kafka_partition", "kafka_offset").withColumn(
        "_block", F.floor(F.col("kafka_offset") / F.lit(BLOCK)))
    run = F.col("kafka_offset") - F.dense_rank().over(
        Window.partitionBy("kafka_partition", "_block").orderBy("kafka_offset"))
    ranges = offsets.withColumn("_run", run).groupBy("kafka_partition", "_block", "_run").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
    both = taken.unionByName(ranges.drop("_block", "_run"))
    order = Window.partitionBy("kafka_partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_reached").isNull() | (F.col("first_offset") - 1 > F.col("_reached")), 1).otherwise(0)
    return (both.withColumn("_reached", reached).withColumn("_opens", opens)
            .withColumn("_range", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("kafka_partition", "_range")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
            .select("kafka_partition", "first_offset", "last_offset"))
