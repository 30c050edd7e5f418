"""Sliding event-time windows over error logs, and the alerts built on them.

Windows are ``[s, s + size)`` on ``ts_ms`` with ``s`` a multiple of ``slide``
since the epoch, so with the defaults (30 s size, 10 s slide) each row lies
in three windows.

The streaming alert job closes a window once the watermark (largest event
time seen minus the allowed delay) passes its end; a row that arrives after
that no longer counts in the closed window but still counts in its open
ones.  :func:`with_arrival_watermark` reproduces that rule exactly for a
batch of rows in arrival order, so batch backfills and the stream agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import FIRST_MS, LAST_MS, millis_timestamp
from streamlens.operators.ordered import prior_max, seconds_bucket, with_order_buckets
from streamlens.sources.topics import ARRIVAL_ORDER

WINDOW_MS = 30_000
SLIDE_MS = 10_000
DELAY_MS = 5_000
MIN_ALERT_LOGS = 3


def assign_windows(df: DataFrame, ts_col: str = "ts_ms", size_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS) -> DataFrame:
    """One row per (input row, window holding it): adds window_start_ms and
    window_end_ms.  Integer arithmetic keeps the plan inside codegen.

    Rows with a time outside the years that timestamps are defined for (one
    sent in nanoseconds, say) lie in no window."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    n = size_ms // slide_ms
    last_start = F.col(ts_col) - F.pmod(F.col(ts_col), F.lit(slide_ms))
    starts = F.array(*[last_start - F.lit(i * slide_ms) for i in range(n)])
    representable = F.col(ts_col).between(FIRST_MS + size_ms, LAST_MS - size_ms)
    return (df.withColumn("window_start_ms", F.explode(F.when(representable, starts)))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


def pane_windows(rows: DataFrame, keys: Sequence[str], time: str, size: int, slide: int,
                 partial: dict[str, Column], merge: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Aggregates per ``keys`` and sliding window, added up from panes of one slide each.

    Rows are reduced to one partial result per pane first, so the shuffle
    carries a row per slide instead of a copy of each row per window.
    ``partial`` names the aggregates over rows and ``merge`` combines their
    values from several panes.  Adds ``window_start``, in the unit of
    ``time``, ``size`` and ``slide``; windows that begin before the 64-bit
    range are left out."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    pane = F.try_subtract(F.col(time), F.pmod(F.col(time), F.lit(slide).cast("bigint")))
    panes = rows.groupBy(*keys, pane.alias("_pane")).agg(*[c.alias(name) for name, c in partial.items()])
    starts = F.array(*[F.try_subtract(F.col("_pane"), F.lit(i * slide).cast("bigint")) for i in range(size // slide)])
    return (panes.withColumn("window_start", F.explode(starts)).where(F.col("window_start").isNotNull())
            .groupBy(*keys, "window_start").agg(*[merge(F.col(name)).alias(name) for name in partial]))


def with_arrival_watermark(errors: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Add ``prior_max_ts``: the largest ts_ms among error rows that arrived
    strictly earlier (by ingest_time, kafka_partition, kafka_offset).

    The global running max is computed per arrival bucket plus a carry-in
    from earlier buckets, so no single task sees all rows.  Buckets are
    ranges of the arrival order holding equal row counts (a burst of
    arrivals is split like any other stretch); with ``bucket_seconds`` they
    are fixed spans of arrival time instead."""
    if bucket_seconds:
        staged = errors.withColumn("_arrival_bucket", seconds_bucket("ingest_time", bucket_seconds))
    else:
        staged = with_order_buckets(errors, ARRIVAL_ORDER, out="_arrival_bucket")
    return (prior_max(staged, "ts_ms", order=list(ARRIVAL_ORDER), bucket=["_arrival_bucket"],
                      out="prior_max_ts")
            .drop("_arrival_bucket"))


def counted_in_window(delay_ms: int = DELAY_MS):
    """True when the row still counts in its window: no earlier-arrived error
    has reached the window end plus the delay."""
    return (F.col("prior_max_ts").isNull()
            | (F.col("prior_max_ts") < F.col("window_end_ms") + F.lit(delay_ms)))


def _as_window_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", millis_timestamp("window_start_ms"))
            .withColumn("window_end", millis_timestamp("window_end_ms")))


def window_counts(errors: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Error count per (app_name, window), every row counted."""
    inside = errors.where(F.col("ts_ms").between(FIRST_MS + size_ms, LAST_MS - size_ms))
    return (pane_windows(inside, ["app_name"], "ts_ms", size_ms, slide_ms, {"n_logs": F.count(F.lit(1))})
            .select("app_name", "n_logs", F.col("window_start").alias("window_start_ms"),
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end_ms"))
            .transform(_as_window_columns)
            .select("app_name", "window_start", "window_end", "n_logs"))


def window_alerts(errors: DataFrame, with_logs: bool = True, late_rows_excluded: bool = True,
                  min_logs: int = MIN_ALERT_LOGS, size_ms: int = WINDOW_MS,
                  slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Per (app_name, window) with at least ``min_logs`` counted error rows:
    window bounds, n_logs and (optionally) the raw envelopes in arrival order.

    ``errors`` needs app_name, ts_ms, ingest_time, kafka_partition,
    kafka_offset and, with logs, raw.  With ``late_rows_excluded`` a row does
    not count in windows that the stream had already closed when it arrived."""
    rows = errors.select("app_name", "ts_ms", *ARRIVAL_ORDER)
    if late_rows_excluded:
        rows = with_arrival_watermark(rows, bucket_seconds)
    windowed = assign_windows(rows, size_ms=size_ms, slide_ms=slide_ms)
    if late_rows_excluded:
        windowed = windowed.where(counted_in_window(delay_ms))
    key = ["app_name", "window_start_ms", "window_end_ms"]
    aggs = [F.count(F.lit(1)).alias("n_logs")]
    if with_logs:
        aggs.append(F.collect_list(F.struct(*ARRIVAL_ORDER)).alias("_entries"))
    alerts = windowed.groupBy(*key).agg(*aggs).where(F.col("n_logs") >= min_logs)
    if with_logs:
        # Texts join the rows of alerting windows only.
        texts = errors.select("kafka_partition", "kafka_offset", "raw")
        alerts = (alerts.select(*key, "n_logs", F.explode("_entries").alias("_e")).select(*key, "n_logs", "_e.*")
                  .join(texts, ["kafka_partition", "kafka_offset"]).groupBy(*key, "n_logs")
                  .agg(F.array_sort(F.collect_list(F.struct(*ARRIVAL_ORDER, "raw"))).alias("_entries"))
                  .withColumn("logs", F.transform("_entries", lambda e: e["raw"])))
    return alerts.transform(_as_window_columns).select(
        "app_name", "window_start", "window_end", "n_logs", *(["logs"] if with_logs else []))


def late_rows(errors: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
              delay_ms: int = DELAY_MS, bucket_seconds: int | None = None) -> DataFrame:
    """Error rows left out of at least one window because it had closed:
    missed (windows lost) and lag_ms (largest earlier-arrived ts_ms minus own)."""
    rows = with_arrival_watermark(
        errors.select("kafka_partition", "kafka_offset", "ingest_time", "app_name", "ts_ms"),
        bucket_seconds)
    n = size_ms // slide_ms
    rows = rows.where(F.col("ts_ms").between(FIRST_MS + size_ms, LAST_MS - size_ms))
    last_end = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slide_ms)) + F.lit(size_ms)
    ends = [last_end - F.lit(i * slide_ms) for i in range(n)]
    missed = sum((F.when(F.col("prior_max_ts") >= e + F.lit(delay_ms), 1).otherwise(0) for e in ends),
                 F.lit(0))
    return (rows.withColumn("missed", missed.cast("int"))
            .where(F.col("missed") > 0)
            .select("kafka_partition", "kafka_offset", "app_name", "ts_ms", "missed",
                    (F.col("prior_max_ts") - F.col("ts_ms")).alias("lag_ms")))


def counted_memberships(errors: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                        delay_ms: int = DELAY_MS, bucket_seconds: int | None = None) -> DataFrame:
    """(app_name, window_start_ms, kafka_partition, kafka_offset) for every
    window a row is counted in under the streaming lateness rule."""
    rows = with_arrival_watermark(
        errors.select("kafka_partition", "kafka_offset", "ingest_time", "app_name", "ts_ms"),
        bucket_seconds)
    return (assign_windows(rows, size_ms=size_ms, slide_ms=slide_ms)
            .where(counted_in_window(delay_ms))
            .select("app_name", "window_start_ms", "window_end_ms", "kafka_partition", "kafka_offset"))


def merge_incidents(alerts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Merge each application's overlapping or touching alert windows.

    Windows share one length, so sorted by start their ends are sorted too,
    and an alert opens a new incident exactly when it starts after the end
    of the previous one.  ``alerts`` is already aggregated (at most one row
    per application and slide), so the per-application window runs over a
    small table."""
    from pyspark.sql import Window
    w = Window.partitionBy("app_name").orderBy("window_start_ms")
    a = (alerts.select("app_name", "window_start_ms", "window_end_ms")
         .withColumn("_prev_end", F.lag("window_end_ms").over(w))
         .withColumn("_new", F.when(F.col("_prev_end").isNull()
                                    | (F.col("window_start_ms") > F.col("_prev_end")), 1).otherwise(0))
         .withColumn("incident_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    spans = (a.groupBy("app_name", "incident_no")
             .agg(F.min("window_start_ms").alias("start_ms"), F.max("window_end_ms").alias("end_ms"),
                  F.count(F.lit(1)).alias("n_windows")))
    errors = (memberships.join(a.select("app_name", "window_start_ms", "incident_no"),
                               on=["app_name", "window_start_ms"], how="inner")
              .select("app_name", "incident_no", "kafka_partition", "kafka_offset").distinct()
              .groupBy("app_name", "incident_no").agg(F.count(F.lit(1)).alias("n_errors")))
    return (spans.join(errors, on=["app_name", "incident_no"], how="left")
            .select("app_name",
                    millis_timestamp("start_ms").alias("incident_start"),
                    millis_timestamp("end_ms").alias("incident_end"),
                    "n_windows", F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors")))


def error_bursts(errors: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Per application, runs of errors with no silence longer than
    ``gap_ms``: start, end, error count and distinct hosts.

    A row starts a burst when no error of its application lies in the
    ``gap_ms`` before it (a bounded look-back frame); each row's burst is the
    latest start at or before it (a bucketed running max).  Neither step
    puts a busy application into one task."""
    from streamlens.operators.ordered import lookback_frame
    rows = errors.select("app_name", "host_name", "ts_ms")
    framed = lookback_frame(rows, "ts_ms", gap_ms, {"_before": lambda c: F.count(F.lit(1))},
                            keys=["app_name"], exclude_current_peers=True)
    starts = (framed.withColumn("_start", F.when(F.col("_before") == 0, F.col("ts_ms")))
              .withColumn("_tb", F.floor(F.col("ts_ms") / F.lit(3_600_000)).cast("bigint")))
    tagged = prior_max(starts, "_start", order=["ts_ms"], bucket=["_tb"], keys=["app_name"],
                       out="_burst", inclusive=True)
    return (tagged.groupBy("app_name", "_burst")
            .agg(F.max("ts_ms").alias("_end"), F.count(F.lit(1)).alias("n_errors"),
                 F.countDistinct("host_name").alias("n_hosts"))
            .select("app_name", millis_timestamp("_burst").alias("burst_start"),
                    millis_timestamp("_end").alias("burst_end"), "n_errors", "n_hosts"))
