"""Streaming window alerts.

Two forms:

* :class:`ExactWindowAlertJob`, a ``foreachBatch`` job that applies the
  per-row lateness rule exactly (a row is left out of a window once an
  error at or past the window end plus the delay arrived before it), keeps
  its state in versioned folders and emits each window once, when no later
  row can change it.  A stop and resume gives the same alerts as an
  uninterrupted run.
* :func:`watermark_window_alerts`, Spark's built-in event-time aggregation
  with a watermark that advances between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import millis_timestamp, shifted
from streamlens.operators import logs as L
from streamlens.operators import windows as W
from streamlens.operators.ordered import frames_released, prior_max, with_order_buckets
from streamlens.sinks.files import write_quarantine
from streamlens.sources.topics import ARRIVAL_ORDER
from streamlens.streaming.offsets import TAKEN_SCHEMA, not_taken, taken_with
from streamlens.streaming.state import Snapshots, write_batch

_ENTRY = "struct<ingest_time: timestamp, kafka_partition: int, kafka_offset: bigint, raw: string>"
OPEN_SCHEMA = (f"app_name string, window_start_ms bigint, window_end_ms bigint, n_logs bigint, "
               f"entries array<{_ENTRY}>")
META_SCHEMA = "max_ts bigint"
ALERT_SCHEMA = ("app_name string, window_start timestamp, window_end timestamp, n_logs bigint, "
                "logs array<string>")


class ExactWindowAlertJob:
    """Exact, restartable window alerts as a ``foreachBatch`` function.

    State lives under ``state_path`` (open windows, the largest error time
    seen, and the offsets taken so far, so that a replayed copy of a message
    is counted once, however late it comes).  Alerts of batch ``n`` are written
    to ``alerts_path/batch_id=n`` and handed to each ``on_alerts`` callback
    (for example a JDBC writer).  Rejected envelopes go to ``reject_path``.
    """

    def __init__(self, state_path: str, alerts_path: str, reject_path: str | None = None,
                 on_alerts: list[Callable[[DataFrame, int], None]] | None = None,
                 with_logs: bool = True, size_ms: int = W.WINDOW_MS, slide_ms: int = W.SLIDE_MS,
                 delay_ms: int = W.DELAY_MS, min_logs: int = W.MIN_ALERT_LOGS):
        self.state = Snapshots(state_path, {"open": OPEN_SCHEMA, "taken": TAKEN_SCHEMA, "meta": META_SCHEMA})
        self.alerts_path, self.reject_path = alerts_path, reject_path
        self.on_alerts = on_alerts or []
        self.with_logs = with_logs
        self.size_ms, self.slide_ms, self.delay_ms, self.min_logs = size_ms, slide_ms, delay_ms, min_logs

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch."""
        with frames_released():
            self._process(batch, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.state.read(spark, self.state.latest(spark, before=batch_id))
        decoded = L.decode_envelopes(batch).persist()
        if self.reject_path:
            write_quarantine(L.rejected_logs(decoded).distinct(), self.reject_path, batch_id)
        meta = before["meta"].first()
        carry_ts = meta["max_ts"] if meta else None
        errors = not_taken(
            L.accepted_logs(decoded)
            .where(L.error_by_message(F.col("level"), F.col("message")))
            .select("kafka_partition", "kafka_offset", "ingest_time", "app_name", "ts_ms", "raw")
            .distinct(), before["taken"])
        staged = with_order_buckets(errors, ARRIVAL_ORDER, out="_b")
        rows = prior_max(staged, "ts_ms", order=list(ARRIVAL_ORDER), bucket=["_b"], out="_within")
        carry = F.lit(carry_ts).cast("bigint")
        rows = rows.withColumn("prior_max_ts", F.greatest(F.col("_within"), carry)).drop("_within", "_b")
        counted = (W.assign_windows(rows, size_ms=self.size_ms, slide_ms=self.slide_ms)
                   .where(W.counted_in_window(self.delay_ms)))
        entry = F.struct(*[F.col(c) for c in ARRIVAL_ORDER],
                         (F.col("raw") if self.with_logs else F.lit(None).cast("string")).alias("raw"))
        fresh = (counted.groupBy("app_name", "window_start_ms", "window_end_ms")
                 .agg(F.count(F.lit(1)).alias("n_logs"), F.collect_list(entry).alias("entries")))
        merged = (before["open"].unionByName(fresh)
                  .groupBy("app_name", "window_start_ms", "window_end_ms")
                  .agg(F.sum("n_logs").alias("n_logs"),
                       F.array_sort(F.flatten(F.collect_list("entries"))).alias("entries"))
                  .persist())
        newest = errors.agg(F.max("ts_ms")).first()[0]
        max_ts = max([v for v in (carry_ts, newest) if v is not None], default=None)
        final = F.lit(False) if max_ts is None else shifted("window_end_ms", self.delay_ms) <= F.lit(max_ts)
        self._emit(merged.where(final), batch_id)
        self.state.save(spark, batch_id, {
            "open": merged.where(~final), "taken": taken_with(before["taken"], batch),
            "meta": spark.createDataFrame([(max_ts,)], META_SCHEMA)})
        merged.unpersist()
        decoded.unpersist()

    def _emit(self, windows: DataFrame, batch_id: int) -> None:
        alerts = (windows.where(F.col("n_logs") >= self.min_logs)
                  .select("app_name", millis_timestamp("window_start_ms").alias("window_start"),
                          millis_timestamp("window_end_ms").alias("window_end"), "n_logs",
                          F.transform("entries", lambda e: e["raw"]).alias("logs")))
        if not self.with_logs:
            alerts = alerts.withColumn("logs", F.lit(None).cast("array<string>"))
        write_batch(alerts, self.alerts_path, batch_id)
        written = alerts.sparkSession.read.schema(ALERT_SCHEMA).parquet(f"{self.alerts_path}/batch_id={batch_id}")
        for callback in self.on_alerts:
            callback(written, batch_id)

    def flush(self, spark: SparkSession) -> None:
        """End of input: every open window is final."""
        last = self.state.latest(spark)
        if last is None:
            return
        tables = self.state.read(spark, last)
        self._emit(tables["open"], last + 1)
        self.state.save(spark, last + 1, {**tables, "open": tables["open"].limit(0)})

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts emitted so far."""
        out = spark.read.schema(ALERT_SCHEMA + ", batch_id bigint").parquet(self.alerts_path)
        cols = ["app_name", "window_start", "window_end", "n_logs"] + (["logs"] if self.with_logs else [])
        return out.select(*cols)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the streaming query over raw topic rows (``messages``)."""
        writer = (messages.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "60 seconds"})))
        return writer.start()


def watermark_window_alerts(messages: DataFrame, size: str = "30 seconds", slide: str = "10 seconds",
                            delay: str = "5 seconds", min_logs: int = W.MIN_ALERT_LOGS) -> DataFrame:
    """Spark's built-in streaming form: the watermark (largest event time
    minus ``delay``) advances between micro-batches, a window is emitted once
    (append mode) when the watermark passes its end, and a row behind the
    watermark still counts in its windows that are open.

    Each window holds a set of its messages, so replayed copies count once."""
    logs = (L.accepted_logs(L.decode_envelopes(messages))
            .where(L.error_by_message(F.col("level"), F.col("message")))
            .withWatermark("event_time", delay))
    entry = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("raw"))
    agg = (logs.groupBy("app_name", F.window("event_time", size, slide).alias("w"))
           .agg(F.collect_set(entry).alias("entries"))
           .withColumn("n_logs", F.size("entries").cast("long")))
    return (agg.where(F.col("n_logs") >= min_logs)
            .select("app_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_logs", F.transform(F.array_sort("entries"), lambda e: e["raw"]).alias("logs")))
