"""Running counts as streams: words from text lines, page views from
behavior CSV lines.  Both use Spark's incremental aggregation state, so a
restarted query resumes from its checkpoint without double counting, and
``update`` mode emits the changed counts of every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import behavior as B
from streamlens.operators import words as Wd


def word_count_stream(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Counts per word; lines without an id column get a placeholder id."""
    if id_col not in lines.columns:
        lines = lines.withColumn(id_col, F.lit(None).cast("bigint"))
    return Wd.word_counts(Wd.tokenize(lines, id_col, value_col))


def page_view_stream(lines: DataFrame) -> DataFrame:
    """Page-view count under the single key 'pv' (no row until the first
    page view).  Needs ``line_id``, ``file_name``, ``line_no`` and ``value``."""
    decoded = B.decode_behavior_lines(lines)
    return B.page_view_count(B.accepted_behavior(decoded))


def start_counts(counts: DataFrame, checkpoint: str, sink: str = "console", trigger: dict | None = None,
                 **options: str):
    """Start an update-mode query writing changed counts to ``sink``."""
    writer = counts.writeStream.outputMode("update").format(sink).option("checkpointLocation", checkpoint)
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
