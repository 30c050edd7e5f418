"""File outputs: quarantine folders and per-batch result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rejects: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rejected rows (with ``reason``) partitioned by reason; with a
    ``batch_id`` the batch gets its own folder, replaced when retried."""
    target = path if batch_id is None else f"{path}/batch_id={batch_id}"
    rejects.write.mode("overwrite").partitionBy("reason").parquet(target)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch (idempotent on retry)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
