"""The corpus operators applied to the landed tables with production parameters.

Every job takes the session and the folder that holds the tables as
``<name>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import (
    collocations, decontamination, html_text, line_dedup, packing, personal_data, quality, ranked_search,
    secrets, sharding, simhash, substring_dedup, toxicity)
from streamlens.llm.spans import count_kind, spans_text

SHARDS = 24
SEQUENCE_TOKENS = 4096
SHARD_DIMENSIONS = ["lang", "source", "n_chars"]
TOXIC_FROM = 0.7


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and the keep-or-reject verdict of every document."""
    report = quality.quality_report(table(spark, folder, "documents").select("doc_id", "text"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate class."""
    classes = simhash.near_duplicate_classes(table(spark, folder, "documents"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                          "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines that match an earlier line of the corpus."""
    return line_dedup.line_report(table(spark, folder, "documents"))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind of the patterns' spans, their digest, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail or IP addresses, card or phone numbers."""
    return _span_report(personal_data.find_personal_data(table(spark, folder, "documents")), personal_data.KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys or other secrets."""
    return _span_report(secrets.find_secrets(table(spark, folder, "documents")), ("assign", "access", "hex"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), SHARD_DIMENSIONS, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.packed_documents(table(spark, folder, "documents"), word_tokenizer(), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one holds, and a digest of the rest."""
    kept = substring_dedup.without_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontamination.contaminated_documents(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt without the labels of the third that is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
