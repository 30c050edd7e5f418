"""Line-oriented text inputs: files and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.ordered import running_count


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line with ``file_name`` and a 1-based ``line_no`` per file.
    No header handling, quoting or trimming happens.  A stream has the place of
    the line's split instead; :func:`number_lines` numbers each micro-batch.

    A large file is read as several splits in parallel.  Each split's byte
    offset orders the splits of a file and the row id orders lines inside a
    split, so line numbers are a running count per file with the splits as
    buckets: no file is ever numbered by a single task."""
    lines = (spark.readStream if streaming else spark.read).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"), "value")
    return lines if streaming else number_lines(lines).drop("line_id")


def number_lines(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, line_no, value) of lines with their split's place.

    A micro-batch of a file stream holds whole files, so numbers and ids,
    which depend on the file's name and the line's number only, are the same
    on every rerun."""
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    numbered = running_count(rows, order=["split_start", "_row"], bucket=["split_start"], keys=["file_name"],
                             out="line_no")
    return numbered.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name",
                           F.col("line_no").cast("int").alias("line_no"), "value")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A socket text stream (one row per line, not replayable)."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())
