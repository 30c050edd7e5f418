"""Word tokens and counts over free text lines.

A line is lower-cased by Unicode rules, then split at every run of
characters other than ASCII letters, digits and underscore; empty tokens are
dropped.  Accented letters, apostrophes, hyphens, CJK and emoji therefore
all separate words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.ordered import block_of, running_count

_SEPARATORS = "[^a-z0-9_]+"


def tokenize(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per token: line_id, pos (0-based among non-empty tokens), word."""
    words = F.filter(F.split(F.lower(F.col(value_col)), _SEPARATORS, -1), lambda w: w != F.lit(""))
    return (lines.select(F.col(id_col).alias("line_id"), F.posexplode(words).alias("pos", "word"))
            .select("line_id", F.col("pos").cast("int").alias("pos"), "word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word.  The limit runs as a
    distributed top-k (per-partition candidates, then one merge of at most
    k rows per partition); ranks are assigned over those k rows only."""
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def running_word_counts(tokens: DataFrame, block_lines: int = 1 << 14) -> DataFrame:
    """Running count of each word in arrival order (line_id, pos).

    Frequent words are split into blocks of ``block_lines`` line ids with a
    carry-in per block, so no word's occurrences meet in one task."""
    staged = tokens.withColumn("_block", block_of("line_id", block_lines))
    return (running_count(staged, order=["line_id", "pos"], bucket=["_block"], keys=["word"], out="n")
            .select("line_id", "pos", "word", "n"))


def distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    return tokens.agg(F.approx_count_distinct("word", rsd).alias("n_words"),
                      F.count(F.lit(1)).alias("n_tokens"))


def heavy_hitters(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts.

    Counting is a partially aggregated hash aggregate, so each partition
    ships one row per distinct word; the total comes from the same counts."""
    counts = word_counts(tokens).persist()
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one-row table
            .where(F.col("n") >= F.col("_total") * F.lit(share))
            .select("word", F.col("n").alias("n_est")))
