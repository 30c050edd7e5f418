"""Console output for inspection: each row prefixed with a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    return df if label is None else df.select(F.lit(label).alias("label"), "*")


def print_stream(df: DataFrame, label: str | None = None, checkpoint: str | None = None,
                 output_mode: str = "append", trigger: dict | None = None):
    """Start a console sink (for a live tail of a topic or a result)."""
    writer = labelled(df, label).writeStream.format("console").outputMode(output_mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def alert_count_lines(alerts: DataFrame, batch_id: int, label: str = "alert") -> DataFrame:
    """One report line per alert: batch, application, window start, log count."""
    return alerts.select(F.format_string(
        f"{label} batch=%d app=%s window_start=%s logs=%d", F.lit(batch_id), F.col("app_name"),
        F.col("window_start").cast("string"), F.col("n_logs")).alias("line"))


def alert_count_reporter(label: str = "alert"):
    """A callback for alert batches printing one line per alert with its
    log count.  Lines are printed by the executors holding the alerts (into
    their logs), so nothing is gathered on the driver."""
    def report(alerts: DataFrame, batch_id: int) -> None:
        alert_count_lines(alerts, batch_id, label).foreach(lambda row: print(row["line"]))
    return report
