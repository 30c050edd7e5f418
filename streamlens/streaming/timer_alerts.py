"""Streaming timer alerts, in two forms.

:class:`ExactTimerAlertJob` replays each micro-batch in arrival order and
carries buffers and pending timers to the next one.  Late rows are buffered
like others, and a stopped and resumed stream gives the same alerts as one
pass over all of its messages.

:func:`timer_alert_stream` uses keyed list state and event-time timers.  Per application the processor buffers error rows and registers a timer at
``ts + 15 s`` for each; when the watermark (largest event time minus 5 s)
passes a timer, the whole buffer is emptied and released if it holds more
than three rows.  Spark fires a timer once the watermark reaches it, while
the rule fires only once the largest time minus 5001 ms reaches it, so
timers are registered one millisecond later and reported without it.
Rows behind the watermark are dropped by the stream before they reach the
state, and each micro-batch's rows are handled before its timers.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import logs as L
from streamlens.operators import timers as T
from streamlens.operators.ordered import frames_released
from streamlens.streaming.keyed import KeyState, process_by_key
from streamlens.streaming.offsets import TAKEN_SCHEMA, not_taken, taken_with
from streamlens.streaming.state import Snapshots, write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "kafka_partition int, kafka_offset bigint, ts_ms bigint, level string, line string"
OUTPUT_SCHEMA = ("kafka_partition int, kafka_offset bigint, ts_ms bigint, app_name string, "
                 "level string, line string, fire_ms bigint")


STATE = {"buffer": "kafka_partition int, kafka_offset bigint, ts_ms bigint, app_name string, level string, "
                   "line string, ingest_time timestamp",
         "timers": "app_name string, timer_ms bigint", "taken": TAKEN_SCHEMA, "meta": "max_ts bigint"}


class ExactTimerAlertJob:
    """Drain-everything timer alerts as a ``foreachBatch`` function.

    Released rows of batch ``n`` are written to ``alerts_path/batch_id=n`` and
    handed to each ``on_alerts`` callback.  State lives under ``state_path``:
    buffered rows, pending timers, the largest error time and the offsets
    taken so far, which keeps replayed copies of a message from counting again.
    """

    def __init__(self, state_path: str, alerts_path: str,
                 on_alerts: list[Callable[[DataFrame, int], None]] | None = None, timer_ms: int = T.TIMER_MS,
                 delay_ms: int = T.WATERMARK_DELAY_MS, min_rows: int = T.MIN_RELEASE):
        self.state, self.alerts_path = Snapshots(state_path, STATE), alerts_path
        self.on_alerts = on_alerts or []
        self.rule = {"timer_ms": timer_ms, "delay_ms": delay_ms, "min_rows": min_rows}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: its messages follow all earlier ones in arrival order."""
        spark = batch.sparkSession
        with frames_released():
            before = self.state.read(spark, self.state.latest(spark, before=batch_id))
            errors = L.accepted_logs(L.decode_envelopes(batch)).where(L.error_by_line(F.col("level"), F.col("line")))
            fresh = not_taken(errors.select(*T.SLIM_COLUMNS, "ingest_time").distinct(), before["taken"])
            self._advance(spark, batch_id, fresh, before, taken_with(before["taken"], batch), end_of_input=False)

    def flush(self, spark: SparkSession) -> None:
        """End of input: all pending timers fire."""
        last = self.state.latest(spark)
        if last is not None:
            with frames_released():
                before = self.state.read(spark, last)
                self._advance(spark, last + 1, before["buffer"].limit(0), before, before["taken"], end_of_input=True)

    def _advance(self, spark: SparkSession, batch_id: int, errors: DataFrame, before: dict[str, DataFrame],
                 taken: DataFrame, end_of_input: bool) -> None:
        meta = before["meta"].first()
        released, after = T.replay_stretch(errors, T.ReplayState(
            before["buffer"], before["timers"], meta["max_ts"] if meta else None), end_of_input, **self.rule)
        write_batch(released, self.alerts_path, batch_id)
        written = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{self.alerts_path}/batch_id={batch_id}")
        for callback in self.on_alerts:
            callback(written, batch_id)
        self.state.save(spark, batch_id, {"buffer": after.buffer, "timers": after.timers, "taken": taken,
                                          "meta": spark.createDataFrame([(after.max_ts,)], STATE["meta"])})

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All rows released so far."""
        return spark.read.schema(OUTPUT_SCHEMA + ", batch_id bigint").parquet(self.alerts_path).drop("batch_id")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the streaming query over raw topic rows."""
        return (messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def _buffer_rows(timer_ms: int) -> Callable:
    def on_rows(key: tuple, rows: pd.DataFrame, state: KeyState) -> None:
        columns = ["kafka_partition", "kafka_offset", "ts_ms", "level", "line"]
        state.append([(int(p), int(o), int(t), level, line) for p, o, t, level, line in zip(*(rows[c] for c in columns))])
        state.wake_at(int(t) + timer_ms + 1 for t in rows["ts_ms"])
    return on_rows


def _release_buffer(min_rows: int) -> Callable:
    def on_timer(key: tuple, time_ms: int, state: KeyState) -> pd.DataFrame | None:
        rows = state.rows()
        state.replace([])
        if len(rows) < min_rows:
            return None
        out = pd.DataFrame(rows, columns=["kafka_partition", "kafka_offset", "ts_ms", "level", "line"])
        out.insert(3, "app_name", key[0])
        return out.assign(fire_ms=time_ms - 1)
    return on_timer


def timer_alert_stream(messages: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Released rows from a stream of raw log-topic rows (errors by line)."""
    errors = (L.accepted_logs(L.decode_envelopes(messages))
              .where(L.error_by_line(F.col("level"), F.col("line")))
              .select("kafka_partition", "kafka_offset", "ts_ms", "event_time", "app_name", "level", "line")
              .withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]))
    return process_by_key(errors, ["app_name"], ROW_SCHEMA, OUTPUT_SCHEMA, _buffer_rows(T.TIMER_MS),
                          _release_buffer(T.MIN_RELEASE))
