"""Application-log envelopes: decode, reject, reshape, filter and encode.

An envelope is a JSON object ``{"@timestamp": <epoch ms>, "log": "<line>"}``.
The line holds ten fields separated by ``|``: log_time, path, request_id,
level, app_name, host_name, thread_name, class_name, tx_id, message.  The
envelope schema is fixed; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import millis_timestamp
from streamlens.functions.json import json_objects, only_object
from streamlens.functions import (
    int64_text,
    json_kind,
    split_dropping_trailing_empty,
    strip_control,
)

LOG_FIELDS = ["log_time", "path", "request_id", "level", "app_name", "host_name",
              "thread_name", "class_name", "tx_id", "message"]

# Fixed envelope schema.  Both keys are read as VARIANT so that the JSON kind
# (number or string) stays visible.
ENVELOPE_FIELDS = "`@timestamp`: variant, log: variant"

REJECT_REASONS = ["bad_json", "no_log", "no_timestamp", "field_count"]

PARSED_COLUMNS = (["kafka_partition", "kafka_offset", "ts_ms", "event_time"]
                  + LOG_FIELDS + ["raw"])


def _timestamp_ms(ts: Column) -> Column:
    kind = json_kind(ts)
    as_number = F.try_variant_get(ts, "$", "decimal(38,18)").try_cast("bigint")
    as_text = int64_text(F.try_variant_get(ts, "$", "string"))
    return (F.when(kind == "integer", F.try_variant_get(ts, "$", "bigint"))
            .when(kind == "number", as_number)
            .when(kind == "string", as_text))


def _materialize(df: DataFrame, *cols: Column) -> DataFrame:
    """Evaluate ``cols`` once per row behind a generator.

    The optimizer inlines projected expressions into pushed-down filters; for
    JSON parsing and splitting that would repeat the work for each use.
    Columns produced by a generator cannot be inlined, so each is computed
    exactly once."""
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def decode_envelopes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode every row's envelope.

    Adds ``reason`` (null when accepted, else the first failing check among
    bad_json, no_log, no_timestamp, field_count), ``ts_ms``, ``line`` (the
    untrimmed log string), ``raw`` and ``parts`` (the trimmed pieces).  No rows
    are removed, so accepted rows and rejects come from one parse.
    """
    value = F.col(value_col)
    staged = _materialize(df, json_objects(value, ENVELOPE_FIELDS).alias("_env")).withColumn(
        "_env", only_object(F.col("_env"), value))
    log_v = F.col("_env.log")
    line = F.when(json_kind(log_v) == "string", F.try_variant_get(log_v, "$", "string"))
    staged = _materialize(staged, line.alias("line"),
                          _timestamp_ms(F.col("_env.`@timestamp`")).alias("ts_ms"),
                          F.col("_env").isNull().alias("_bad_json"))
    parts = F.transform(split_dropping_trailing_empty(F.col("line"), "|"), strip_control)
    staged = _materialize(staged, parts.alias("parts"))
    reason = (F.when(F.col("_bad_json"), F.lit("bad_json"))
              .when(F.col("line").isNull(), F.lit("no_log"))
              .when(F.col("ts_ms").isNull(), F.lit("no_timestamp"))
              .when(F.size("parts") != 10, F.lit("field_count")))
    return (staged.withColumn("reason", reason).withColumn("raw", value)
            .drop("_env", "_bad_json"))


def accepted_logs(decoded: DataFrame) -> DataFrame:
    """Accepted envelopes as flat columns: kafka key, ts_ms, event_time, the ten
    trimmed fields, raw; plus ingest_time and line for downstream operators."""
    fields = [F.col("parts")[i].alias(name) for i, name in enumerate(LOG_FIELDS)]
    keep = [c for c in ("kafka_partition", "kafka_offset", "ingest_time") if c in decoded.columns]
    return (decoded.where(F.col("reason").isNull())
            .select(*keep, "ts_ms", millis_timestamp("ts_ms").alias("event_time"),
                    *fields, "raw", "line"))


def rejected_logs(decoded: DataFrame) -> DataFrame:
    """Envelopes that fail to decode, with the first failing reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "reason", "raw"))


def error_by_message(level: Column, message: Column) -> Column:
    """Level is exactly ERROR, or the trimmed message contains 'error'."""
    return (level == F.lit("ERROR")) | message.contains("error")


def error_by_line(level: Column, line: Column) -> Column:
    """Level is exactly ERROR, or anywhere in the untrimmed line is 'error'."""
    return (level == F.lit("ERROR")) | line.contains("error")


def log_events(logs: DataFrame) -> DataFrame:
    """Nested events: app, time, the ten fields as one struct, raw, count 1."""
    return logs.select("kafka_partition", "kafka_offset", "app_name", "ts_ms",
                       F.struct(*LOG_FIELDS).alias("log"), "raw",
                       F.lit(1).alias("count"))


def slim_events(logs: DataFrame) -> DataFrame:
    """Slim events: time, app, level and the whole untrimmed line."""
    return logs.select("kafka_partition", "kafka_offset", "ts_ms", "app_name", "level", "line")


def encode_envelopes(logs: DataFrame) -> DataFrame:
    """Inverse of decoding: ``{"@timestamp": ts_ms, "log": "f1 | f2 | ..."}``."""
    body = F.struct(F.col("ts_ms").alias("@timestamp"),
                    F.concat_ws(" | ", *[F.col(c) for c in LOG_FIELDS]).alias("log"))
    return logs.select("kafka_partition", "kafka_offset", F.to_json(body).alias("value"))


def request_traces(logs: DataFrame) -> DataFrame:
    """Each request's span, messages and errors, its applications in the
    order of their first message, and the application of its first error.

    ``logs`` needs request_id, app_name, level, message, ts_ms and the arrival
    columns.  Messages are first reduced per request and application, so a
    request with very many messages is never sorted: only its applications are."""
    order = F.struct("ts_ms", "ingest_time", "kafka_partition", "kafka_offset")
    error = error_by_message(F.col("level"), F.col("message"))
    apps = (logs.where(F.col("request_id") != "").groupBy("request_id", "app_name")
            .agg(F.min(order).alias("_first"), F.max("ts_ms").alias("_last"), F.count(F.lit(1)).alias("_n"),
                 F.count_if(error).alias("_errors"), F.min(F.when(error, order)).alias("_first_error")))
    return apps.groupBy("request_id").agg(
        F.min("_first.ts_ms").alias("first_ms"), F.max("_last").alias("last_ms"), F.sum("_n").alias("n_messages"),
        F.sum("_errors").alias("n_errors"),
        F.transform(F.array_sort(F.collect_list(F.struct("_first", "app_name"))), lambda a: a["app_name"]).alias("apps"),
        F.min_by("app_name", "_first_error").alias("first_error_app"))
