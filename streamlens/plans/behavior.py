"""User-behavior CSV jobs: decoding, quarantine, page views and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import behavior as B
from streamlens.sources.topics import read_table

BEHAVIOR_TABLE = "behavior_lines"


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return B.decode_behavior_lines(read_table(spark, folder, BEHAVIOR_TABLE))


def behavior_parse(spark: SparkSession, folder: str) -> DataFrame:
    return B.accepted_behavior(_decoded(spark, folder))


def behavior_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return B.rejected_behavior(_decoded(spark, folder))


def behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    return B.behavior_counts(behavior_parse(spark, folder))


def page_view_count(spark: SparkSession, folder: str) -> DataFrame:
    return B.page_view_count(behavior_parse(spark, folder))


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    decoded = _decoded(spark, folder)
    return B.page_views_running(decoded.where("reason IS NULL"))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return B.distinct_users(behavior_parse(spark, folder))


def behavior_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed items of every hour, moving on by five minutes."""
    return B.hot_items(behavior_parse(spark, folder))


def behavior_item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: viewers, and how many of them carted or bought it afterwards."""
    return B.item_funnel(behavior_parse(spark, folder))
