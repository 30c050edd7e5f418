"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of landed tables.  Its result is written as Parquet to the shared
checkpoint folder and read again, so a lost executor costs one stage's work
at most, and its shuffle files are dropped as its queries end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import decontamination, line_dedup, packing, quality, simhash
from streamlens.llm.jobs import SEQUENCE_TOKENS, table, word_tokenizer
from streamlens.session import scratch_path, shuffles_freed


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the text now stands."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rejected documents and cut failing lines from the others."""
    return _recounted(quality.clean_documents(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that match an earlier line."""
    return _recounted(line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return packing.packed_documents(docs, word_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    rows = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        with shuffles_freed(spark):
            stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
