"""Assembled streaming jobs over message topics.

Each job decodes raw topic rows (from :func:`streamlens.sources.read_topic_stream`
or a file stream of landed topic rows), sends undecodable messages with
their reason to a quarantine folder, and writes results idempotently per
micro-batch, so a retried or resumed batch never adds duplicates.  The
checkpoint keeps source offsets and state; ``trigger`` defaults to one
micro-batch per minute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import behavior as B
from streamlens.operators import metrics as M
from streamlens.operators import records as R
from streamlens.operators.connect import SIDES, take_side
from streamlens.operators.ordered import frames_released, persist_shared
from streamlens.operators.timers import sink_lines
from streamlens.sinks.console import print_stream
from streamlens.sinks.files import write_quarantine
from streamlens.sinks.jdbc import config_table_writer
from streamlens.sinks.search import index_documents
from streamlens.sources.text import number_lines
from streamlens.sources.topics import ARRIVAL_ORDER, distinct_messages
from streamlens.streaming.offsets import TAKEN_SCHEMA, not_taken, taken_with
from streamlens.streaming.records import decoded_record_stream, record_fold_stream
from streamlens.streaming.state import Snapshots
from streamlens.streaming.timer_alerts import ExactTimerAlertJob

_MINUTE = {"processingTime": "60 seconds"}
CURRENT_METRICS = {"current": "name string, host_ip string, field string, ts_ms bigint, value double, "
                              "ingest_time timestamp, kafka_partition int, kafka_offset bigint"}


def _start(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None):
    return (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or _MINUTE)).start())


def config_load_job(messages: DataFrame, jdbc_url: str, properties: dict[str, str], checkpoint: str,
                    quarantine_path: str, state_path: str, trigger: dict | None = None, table: str = "t_config"):
    """Config topic -> ``t_config(label, remark, VALUE, voice_value)``.

    Offsets loaded so far are kept under ``state_path``: a copy of a message
    is not loaded again, however late it arrives."""
    write_rows = config_table_writer(jdbc_url, checkpoint, properties, table)
    loaded = Snapshots(state_path, {"taken": TAKEN_SCHEMA})

    def batch(raw: DataFrame, batch_id: int) -> None:
        taken = loaded.read(raw.sparkSession, loaded.latest(raw.sparkSession, before=batch_id))["taken"]
        decoded = R.decode_records(not_taken(raw, taken)).persist()
        write_quarantine(distinct_messages(R.record_rejects(decoded).where("reason = 'bad_json'")),
                         quarantine_path, batch_id)
        write_rows(distinct_messages(R.accepted_records(decoded)), batch_id)
        loaded.save(raw.sparkSession, batch_id, {"taken": taken_with(taken, raw)})
        decoded.unpersist()
    return _start(messages, batch, checkpoint, trigger)


def metric_index_job(messages: DataFrame, hosts: list[str], checkpoint: str, quarantine_path: str,
                     prefix: str = "metrics", bulk_size: int = 40, writers: int = 5,
                     trigger: dict | None = None, transport=None):
    """Metric topic -> one search index per metric name, in bulk requests
    of at most ``bulk_size`` actions with stable document ids."""
    def batch(raw: DataFrame, batch_id: int) -> None:
        decoded = M.decode_metrics(raw).persist()
        write_quarantine(M.rejected_metrics(decoded), quarantine_path, batch_id)
        actions = M.bulk_actions(M.index_routes(M.accepted_metrics(decoded), prefix), bulk_size)
        index_documents(actions, hosts, bulk_size, writers, transport)
        decoded.unpersist()
    return _start(messages, batch, checkpoint, trigger)


def topic_tail_job(messages: DataFrame, checkpoint: str | None = None, trigger: dict | None = None):
    """Print every message of a topic as read (partition, offset, arrival, value)."""
    cols = messages.select("kafka_partition", "kafka_offset", "ingest_time", "value")
    return print_stream(cols, checkpoint=checkpoint, trigger=trigger)


def word_count_job(lines: DataFrame, checkpoint: str, sink: str = "console", trigger: dict | None = None,
                   **options: str):
    """Lines (socket or text stream) -> updated word counts per micro-batch."""
    from streamlens.streaming.counts import start_counts, word_count_stream
    return start_counts(word_count_stream(lines), checkpoint, sink, trigger, **options)


def page_view_job(lines: DataFrame, checkpoint: str, state_path: str, quarantine_path: str,
                  on_count: Callable[[DataFrame, int], None] | None = None, trigger: dict | None = None):
    """A stream of behavior CSV files (``read_text_lines(..., streaming=True)``)
    -> the running page-view count under the key ``pv``.

    Each micro-batch is numbered and decoded, undecodable lines go to
    quarantine with their file and number, and the new count goes to
    ``on_count`` (printed by default).  There is no count before the first
    page view."""
    counts = Snapshots(state_path, {"counts": "behavior string, n bigint"})

    def batch(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        with frames_released():
            decoded = persist_shared(B.decode_behavior_lines(number_lines(raw)))
            write_quarantine(B.rejected_behavior(decoded), quarantine_path, batch_id)
            before = counts.read(spark, counts.latest(spark, before=batch_id))["counts"]
            total = before.unionByName(B.page_view_count(B.accepted_behavior(decoded))).groupBy(
                "behavior").agg(F.sum("n").alias("n"))
            counts.save(spark, batch_id, {"counts": total})
            (on_count or (lambda rows, _: rows.show()))(counts.read(spark, batch_id)["counts"], batch_id)
    return _start(lines, batch, checkpoint, trigger)


def current_metrics(spark: SparkSession, state_path: str) -> DataFrame:
    """The table that :func:`metric_latest_job` keeps."""
    table = Snapshots(state_path, CURRENT_METRICS)
    return table.read(spark, table.latest(spark))["current"].drop(*ARRIVAL_ORDER)


def metric_latest_job(messages: DataFrame, checkpoint: str, state_path: str, quarantine_path: str,
                      trigger: dict | None = None):
    """Metric topic -> current value of each metric field per host.

    Every micro-batch is merged into the table.  The value with the latest
    event time (then arrival) wins, so neither late messages nor copies nor
    the order of batches change what the table holds in the end."""
    table = Snapshots(state_path, CURRENT_METRICS)

    def batch(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        decoded = M.decode_metrics(raw).persist()
        write_quarantine(M.rejected_metrics(decoded), quarantine_path, batch_id)
        fresh = M.field_values(M.accepted_metrics(decoded, "ingest_time"), *ARRIVAL_ORDER)
        before = table.read(spark, table.latest(spark, before=batch_id))["current"]
        table.save(spark, batch_id, {"current": M.latest_values(before.unionByName(fresh), with_arrival=True)})
        decoded.unpersist()
    return _start(messages, batch, checkpoint, trigger)


def timer_alert_job(messages: DataFrame, checkpoint: str, state_path: str, lines_path: str,
                    trigger: dict | None = None):
    """Log topic -> exact timer alerts, one ``sink value = (...)`` line per
    released row, in one folder of text files per micro-batch."""
    def write_lines(released: DataFrame, batch_id: int) -> None:
        sink_lines(released).write.mode("overwrite").text(f"{lines_path}/batch_id={batch_id}")
    return ExactTimerAlertJob(state_path, f"{state_path}/alerts", [write_lines]).start(messages, checkpoint, trigger)


def record_fold_job(messages: DataFrame, checkpoint: str, quarantine_path: str, folds_path: str,
                    trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Config topic -> the running fold of each age after every record, as
    Parquet files.  Messages that cannot be decoded or have no age go to
    quarantine in a query of their own."""
    def reject(raw: DataFrame, batch_id: int) -> None:
        write_quarantine(distinct_messages(R.record_rejects(R.decode_records(raw))), quarantine_path, batch_id)
    folds = record_fold_stream(decoded_record_stream(messages).dropDuplicates(["kafka_partition", "kafka_offset"]))
    return _start(messages, reject, f"{checkpoint}/quarantine", trigger), (
        folds.writeStream.format("parquet").option("path", folds_path)
        .option("checkpointLocation", f"{checkpoint}/folds").trigger(**(trigger or _MINUTE)).start())


def print_sides_job(connected: DataFrame, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Print each side of a connected stream on its own, labelled with its name."""
    return [print_stream(take_side(connected, side), side, f"{checkpoint}/{side}", trigger=trigger or _MINUTE)
            for side in SIDES]
