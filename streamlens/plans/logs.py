"""Log-topic jobs: decoding, quarantine, reshaping, window alerts, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators import logs as L
from streamlens.operators import timers as T
from streamlens.operators import windows as W
from streamlens.sources.topics import distinct_messages, read_table

LOG_TABLE = "log_records"

# Columns the window-alert jobs need from each error row.
_ALERT_COLUMNS = ["app_name", "ts_ms", "ingest_time", "raw"]


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return L.decode_envelopes(read_table(spark, folder, LOG_TABLE))


def _narrow(df: DataFrame, columns) -> DataFrame:
    """Keep the message key plus ``columns`` (all when empty).  Narrowing
    happens before de-duplication, whose whole-row grouping would otherwise
    carry every column through the shuffle."""
    if not columns:
        return df
    key = ["kafka_partition", "kafka_offset"]
    return df.select(*key, *[c for c in columns if c not in key])


def parsed_logs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Accepted log messages, one row per distinct message, with the message
    key and ``columns`` (the log_parse columns when none are named)."""
    logs = L.accepted_logs(_decoded(spark, folder))
    return distinct_messages(_narrow(logs, columns or L.PARSED_COLUMNS))


def errors_by_message(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Accepted messages that are errors by level or message text, one row
    per distinct message with the key and ``columns`` (all when none);
    filtered and narrowed before de-duplication so the shuffle is small."""
    logs = L.accepted_logs(_decoded(spark, folder))
    errs = logs.where(L.error_by_message(F.col("level"), F.col("message")))
    return distinct_messages(_narrow(errs, columns))


def errors_by_line(spark: SparkSession, folder: str) -> DataFrame:
    logs = L.accepted_logs(_decoded(spark, folder))
    return distinct_messages(logs.where(L.error_by_line(F.col("level"), F.col("line"))))


def log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Decode envelopes into event time and the ten trimmed log fields."""
    return parsed_logs(spark, folder)


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every undecodable message with the first failing reason."""
    return distinct_messages(L.rejected_logs(_decoded(spark, folder))
                             ).select("kafka_partition", "kafka_offset", "reason", "raw")


def dated_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages with their reason and the date they arrived."""
    rows = _decoded(spark, folder).where(F.col("reason").isNotNull())
    return distinct_messages(rows.select(
        "kafka_partition", "kafka_offset", F.to_date("ingest_time").alias("ingest_date"), "reason", "raw"))


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    return L.log_events(parsed_logs(spark, folder))


def log_slim_events(spark: SparkSession, folder: str) -> DataFrame:
    logs = L.accepted_logs(_decoded(spark, folder))
    return distinct_messages(L.slim_events(logs))


def log_errors_by_message(spark: SparkSession, folder: str) -> DataFrame:
    return errors_by_message(spark, folder, *L.PARSED_COLUMNS).select(*L.PARSED_COLUMNS)


def log_errors_by_line(spark: SparkSession, folder: str) -> DataFrame:
    logs = L.accepted_logs(_decoded(spark, folder))
    return distinct_messages(L.slim_events(logs.where(L.error_by_line(F.col("level"), F.col("line")))))


def log_envelope_encode(spark: SparkSession, folder: str) -> DataFrame:
    return L.encode_envelopes(parsed_logs(spark, folder, "ts_ms", *L.LOG_FIELDS))


def log_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Error logs per application in every 30 s window sliding by 10 s."""
    return W.window_counts(errors_by_message(spark, folder, "app_name", "ts_ms"))


def log_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with at least three errors, late rows left out of closed windows."""
    return W.window_alerts(errors_by_message(spark, folder, *_ALERT_COLUMNS))


def window_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_alerts(errors_by_message(spark, folder, *_ALERT_COLUMNS[:-1]), with_logs=False)


def window_alerts_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_alerts(errors_by_message(spark, folder, *_ALERT_COLUMNS), late_rows_excluded=False)


def late_error_rows(spark: SparkSession, folder: str) -> DataFrame:
    return W.late_rows(errors_by_message(spark, folder, *_ALERT_COLUMNS[:-1]))


def log_alert_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Alert-table rows: app_name and the logs as one JSON array text."""
    return (log_window_alerts(spark, folder)
            .select("app_name", "window_start", F.to_json("logs").alias("logs_json")))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    errors = errors_by_message(spark, folder, *_ALERT_COLUMNS[:-1]).select(
        "kafka_partition", "kafka_offset", "ingest_time", "app_name", "ts_ms").cache()
    members = W.counted_memberships(errors)
    alerts = (members.groupBy("app_name", "window_start_ms", "window_end_ms")
              .agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= W.MIN_ALERT_LOGS))
    return W.merge_incidents(alerts, members)


def app_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: messages, errors by both rules, alerts, first and last error."""
    logs = distinct_messages(L.accepted_logs(_decoded(spark, folder)).select(
        "kafka_partition", "kafka_offset", "ingest_time", "app_name", "ts_ms", "event_time",
        L.error_by_message(F.col("level"), F.col("message")).alias("is_err_msg"),
        L.error_by_line(F.col("level"), F.col("line")).alias("is_err_line"))).cache()
    per_app = (logs.groupBy("app_name")
               .agg(F.count(F.lit(1)).alias("n_messages"),
                    F.count(F.when(F.col("is_err_msg"), 1)).alias("n_errors_message"),
                    F.count(F.when(F.col("is_err_line"), 1)).alias("n_errors_line"),
                    F.min(F.when(F.col("is_err_msg"), F.col("event_time"))).alias("first_error"),
                    F.max(F.when(F.col("is_err_msg"), F.col("event_time"))).alias("last_error")))
    alerts = (W.window_alerts(logs.where("is_err_msg"), with_logs=False)
              .groupBy("app_name").agg(F.count(F.lit(1)).alias("n_alerts")))
    return (per_app.join(alerts, on="app_name", how="left")
            .select("app_name", "n_messages", "n_errors_message", "n_errors_line",
                    F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
                    "first_error", "last_error"))


def error_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    logs = distinct_messages(L.accepted_logs(_decoded(spark, folder)).select(
        "kafka_partition", "kafka_offset", "app_name", "event_time",
        L.error_by_message(F.col("level"), F.col("message")).alias("is_err")))
    return (logs.groupBy("app_name", F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("is_err"), 1)).alias("n_errors"))
            .withColumn("error_ratio", F.col("n_errors").cast("double") / F.col("n_messages")))


def errors_by_host(spark: SparkSession, folder: str) -> DataFrame:
    errs = errors_by_message(spark, folder, "app_name", "host_name", "event_time")
    return (errs.groupBy("app_name", "host_name")
            .agg(F.count(F.lit(1)).alias("n_errors"),
                 F.min("event_time").alias("first_error"), F.max("event_time").alias("last_error")))


def top_error_messages(spark: SparkSession, folder: str, k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """Per application the ``k`` most frequent error messages.

    Counts are aggregated per (app, message) first.  Ranking then happens in
    two steps so that an application with very many distinct messages is not
    ranked in one task: the top ``k`` within each hash slice of messages,
    then the top ``k`` among those candidates (exact, since the overall top
    ``k`` are each in their slice's top ``k``)."""
    errs = errors_by_message(spark, folder, "app_name", "message").select("app_name", "message")
    counts = errs.groupBy("app_name", "message").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("message").asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("message"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("app_name", "_slice").orderBy(*order)
    cand = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("app_name").orderBy(*order)
    return (cand.withColumn("rank", F.row_number().over(w2).cast("int"))
            .where(F.col("rank") <= k)
            .select("app_name", "rank", "message", "n"))


def log_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset) keys stored more than once, with their copy count."""
    return (read_table(spark, folder, LOG_TABLE, spread=False)
            .groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def log_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope texts sent as more than one distinct message."""
    msgs = distinct_messages(read_table(spark, folder, LOG_TABLE, spread=False)
                             .select("kafka_partition", "kafka_offset", "ingest_time", "value")
                             .where(F.col("value").isNotNull()))
    return (msgs.groupBy("value")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("ingest_time").alias("first_ingest"))
            .where(F.col("n_messages") > 1))


def ingest_lag_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per application: exact count and max lag, approximate percentiles.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a busy
    application is summarised without sorting its rows; ``accuracy`` 10,000
    bounds the rank error at 0.0001 n."""
    logs = parsed_logs(spark, folder, "app_name", "ts_ms", "ingest_time")
    # An event time too far back for the difference to fit has no lag.
    lag = F.try_subtract(F.unix_millis("ingest_time"), F.col("ts_ms"))
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (logs.groupBy("app_name")
            .agg(F.count(F.lit(1)).alias("n"), F.max(lag).alias("max_lag"), pct.alias("_p"))
            .select("app_name", "n", "max_lag", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


def topic_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message as stored, nothing parsed or filtered."""
    return distinct_messages(read_table(spark, folder, LOG_TABLE, spread=False)
                             .select("kafka_partition", "kafka_offset", "ingest_time", "value"))


# ------------------------------------------------------------ timer alerts --

def _slim_errors(spark: SparkSession, folder: str) -> DataFrame:
    logs = L.accepted_logs(_decoded(spark, folder))
    errs = logs.where(L.error_by_line(F.col("level"), F.col("line")))
    return distinct_messages(errs.select("kafka_partition", "kafka_offset", "ingest_time",
                                         "ts_ms", "app_name", "level", "line"))


def log_timer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Drain-everything timer job replayed in arrival order."""
    return T.replay_alerts(_slim_errors(spark, folder))


def timer_alerts_sorted_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Drain-everything timer job replayed in event-time order."""
    return T.replay_alerts(_slim_errors(spark, folder), sort_by_event_time=True)


def timer_alerts_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return T.event_time_alerts(_slim_errors(spark, folder))


def timer_alerts_anchored(spark: SparkSession, folder: str) -> DataFrame:
    return T.anchored_alerts(_slim_errors(spark, folder))


def rolling_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return T.rolling_alerts(_slim_errors(spark, folder))


def timer_alert_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.sink_lines(log_timer_alerts(spark, folder))


# --------------------------------------------------------- archive, analytics --

def archive_logs(logs: DataFrame, rejects: DataFrame, path: str, reject_path: str) -> None:
    """Write accepted logs as Parquet partitioned by app_name and event_date,
    and rejects (with reason), partitioned by ingest_date, beside them.

    Partitions are replaced dynamically: rerunning a date rewrites only that
    date's folders, so a rerun never duplicates rows and leaves the rejects
    of other days alone.  The rebalance hint
    lets AQE size the write tasks from runtime statistics: a busy
    application's folder is split over several writers and small folders
    are merged, so file sizes stay reasonable at any scale."""
    (logs.hint("rebalance", "app_name", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("app_name", "event_date").parquet(path))
    (rejects.hint("rebalance", "ingest_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(reject_path))


ARCHIVE_SCHEMA = ("kafka_partition int, kafka_offset bigint, ts_ms bigint, event_time timestamp, "
                  "log_time string, path string, request_id string, level string, host_name string, "
                  "thread_name string, class_name string, tx_id string, message string, raw string, "
                  "app_name string, event_date date")


def log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive accepted messages under the shared checkpoint folder and
    return the rows as read back from the archive."""
    from streamlens.session import scratch_path
    logs = parsed_logs(spark, folder).withColumn("event_date", F.to_date("event_time"))
    base = scratch_path(spark, "log-archive")
    archive_logs(logs, dated_rejects(spark, folder), f"{base}/logs", f"{base}/rejects")
    # Partition values are read with the declared types; an empty app name is
    # stored as the default partition and read back as null.
    back = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{base}/logs")
    return back.select(*L.PARSED_COLUMNS[:8], F.coalesce("app_name", F.lit("")).alias("app_name"),
                       *L.PARSED_COLUMNS[9:], "event_date")


def log_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per application and masked template."""
    from streamlens.operators.analytics import template_counts
    logs = parsed_logs(spark, folder, "app_name", "level", "message", "event_time").withColumn(
        "is_error", L.error_by_message(F.col("level"), F.col("message")))
    return template_counts(logs)


def log_anomaly_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Application minutes whose error count is unusual against the
    application's previous hour."""
    from streamlens.operators.analytics import anomalous_minutes
    per_minute = error_rate_by_minute(spark, folder).select("app_name", "minute", "n_messages", "n_errors")
    return anomalous_minutes(per_minute).select(
        "app_name", "minute", "n_messages", "n_errors", "baseline_mean", "baseline_std", "z_score", "is_anomaly")


def error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, error bursts separated by more than 30 s of silence."""
    return W.error_bursts(errors_by_message(spark, folder, "app_name", "host_name", "ts_ms"))


def request_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each request through the applications that logged it."""
    return L.request_traces(parsed_logs(spark, folder, "ingest_time", "ts_ms", "request_id", "app_name", "level", "message"))
