"""Free-text jobs: tokens, word counts, running counts, top and heavy words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import words as Wd
from streamlens.sources.topics import read_table

TEXT_TABLE = "text_lines"


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.tokenize(read_table(spark, folder, TEXT_TABLE))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.word_counts(word_tokens(spark, folder))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.running_word_counts(word_tokens(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.top_words(word_count(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.distinct_words(word_tokens(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.heavy_hitters(word_tokens(spark, folder))
