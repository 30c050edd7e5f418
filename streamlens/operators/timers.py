"""Timer alerts: per application, error rows buffered until a 15 s
event-time timer fires, released when more than three are buffered.

Four rules are offered:

* ``event_time``: a timer takes only rows at or before its own time, so the
  result does not depend on arrival order; each row fires with the earliest
  error of its application in the 15 s before it.
* ``anchored``: one timer per burst, anchored at the burst's first error.
* ``replay``: the drain-everything job replayed row by row (in arrival order,
  or sorted by event time for a reproducible backfill).  Every row sets a
  timer at ts + 15 s; the watermark is the largest time seen minus 5001 ms;
  a firing timer empties the application's whole buffer.
* ``rolling``: rows that complete three errors within 5 s.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.time import LARGEST_LONG, LEAST_LONG, shifted
from streamlens.operators.grouped import map_sorted_groups
from streamlens.operators.ordered import (
    lookback_frame,
    persist_shared,
    prior_max,
    with_order_buckets,
)
from streamlens.sources.topics import ARRIVAL_ORDER

TIMER_MS = 15_000
WATERMARK_DELAY_MS = 5_001
MIN_RELEASE = 4  # more than three rows
HOUR_MS = 3_600_000
POSITION_BLOCK = 1 << 16
SLIM_COLUMNS = ["kafka_partition", "kafka_offset", "ts_ms", "app_name", "level", "line"]

# The per-group functions below run in Python workers; shipping them by value
# means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rolling_alerts(errors: DataFrame, span_ms: int = 5_000, min_count: int = 3) -> DataFrame:
    """Rows with at least ``min_count`` rows of their application in
    ``[ts - span, ts]`` (itself and equal times included)."""
    framed = lookback_frame(errors.select(*SLIM_COLUMNS), "ts_ms", span_ms,
                            {"n_recent": lambda c: F.count(F.lit(1))}, keys=["app_name"])
    return framed.where(F.col("n_recent") >= min_count).select(*SLIM_COLUMNS, "n_recent")


def _keep_groups_over(df: DataFrame, group: list[str], min_rows: int) -> DataFrame:
    w = Window.partitionBy(*group)
    return df.withColumn("_g", F.count(F.lit(1)).over(w)).where(F.col("_g") >= min_rows).drop("_g")


def event_time_alerts(errors: DataFrame, timer_ms: int = TIMER_MS, min_rows: int = MIN_RELEASE) -> DataFrame:
    """fire_ms = timer + the earliest ts of the application within the
    ``timer_ms`` before the row; groups (app, fire_ms) over three rows."""
    framed = lookback_frame(errors.select(*SLIM_COLUMNS), "ts_ms", timer_ms,
                            {"_first": lambda c: F.min(c)}, keys=["app_name"])
    fired = framed.withColumn("fire_ms", shifted("_first", timer_ms)).drop("_first")
    return _keep_groups_over(fired, ["app_name", "fire_ms"], min_rows).select(*SLIM_COLUMNS, "fire_ms")


# ---------------------------------------------------------------- anchored --
#
# A burst depends on its application's different times only, of which an hour
# has at most 3.6 million however many rows there are.  Each hour is summed up
# on its own: for every time that can open its first new burst, the last burst
# it leads to.  A walk over these summaries tells which burst each hour
# inherits, and the hours are then cut into bursts independently.

def _next_bursts(times: np.ndarray, timer_ms: int) -> np.ndarray:
    """For a burst opened at each of the sorted times, the place of the next one."""
    return np.searchsorted(times, np.minimum(times, LARGEST_LONG - timer_ms) + timer_ms, side="right")


def _hour_summary(hour: pd.DataFrame, timer_ms: int) -> pd.DataFrame:
    """(opening, last): runs of times that can open the first burst, by the last burst they lead to."""
    times = hour["ts_ms"].to_numpy(np.int64)
    following = _next_bursts(times, timer_ms)
    # A burst from an earlier hour lasts timer_ms into this one at most.
    at = np.arange(min(following[0] + 1, len(times)))
    while True:
        step = following[at]
        if (step == len(times)).all():
            break
        at = np.where(step < len(times), step, at)
    last = times[at]
    new = np.flatnonzero(np.diff(at, append=-1))  # the latest opening time of each run
    return pd.DataFrame({"app_name": hour["app_name"].iloc[:1], "_hour": hour["_hour"].iloc[:1],
                         "_openings": [times[new]], "_last": [last[new]], "_final": [times[-1]]})


def _inherited(hours: pd.DataFrame, timer_ms: int) -> pd.DataFrame:
    """The burst that is open as each hour begins (null for none)."""
    open_burst, found = None, []
    for openings, last, final in zip(hours["_openings"], hours["_last"], hours["_final"]):
        found.append(open_burst)
        if open_burst is None:
            open_burst = int(last[0])
        elif int(final) - open_burst > timer_ms:
            # The first time after the open burst opens the next one.
            open_burst = int(last[np.searchsorted(openings, open_burst + timer_ms, side="right")])
    return hours[["app_name", "_hour"]].assign(_open=pd.array(found, "Int64"))


def _burst_of_each_time(hour: pd.DataFrame, timer_ms: int) -> pd.DataFrame:
    times, given = hour["ts_ms"].to_numpy(np.int64), hour["_open"].iloc[0]
    burst, at = np.empty(len(times), np.int64), 0
    if not pd.isna(given):
        at = int(np.searchsorted(times, min(int(given), LARGEST_LONG - timer_ms) + timer_ms, side="right"))
        burst[:at] = int(given)
    following = _next_bursts(times, timer_ms)
    while at < len(times):
        burst[at:following[at]] = times[at]
        at = following[at]
    return hour[["app_name", "ts_ms", "n"]].assign(_burst=burst)


def anchored_alerts(errors: DataFrame, timer_ms: int = TIMER_MS, min_rows: int = MIN_RELEASE) -> DataFrame:
    """Bursts anchored at their first error; a row more than ``timer_ms``
    (an hour at most) after the anchor opens the next burst."""
    times = persist_shared(errors.groupBy("app_name", "ts_ms").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "_hour", F.floor(F.col("ts_ms") / F.lit(HOUR_MS)).cast("bigint")))
    hours = map_sorted_groups(times, ["app_name", "_hour"], ["ts_ms"], lambda h: _hour_summary(h, timer_ms),
                              "app_name string, _hour bigint, _openings array<bigint>, _last array<bigint>, "
                              "_final bigint")
    inherited = map_sorted_groups(hours, ["app_name"], ["_hour"], lambda h: _inherited(h, timer_ms),
                                  "app_name string, _hour bigint, _open bigint")
    bursts = map_sorted_groups(times.join(inherited, ["app_name", "_hour"]), ["app_name", "_hour"], ["ts_ms"],
                               lambda h: _burst_of_each_time(h, timer_ms),
                               "app_name string, ts_ms bigint, n bigint, _burst bigint")
    size = F.sum("n").over(Window.partitionBy("app_name", "_burst"))
    large = bursts.withColumn("_size", size).where(F.col("_size") >= min_rows)
    return errors.join(large.select("app_name", "ts_ms", shifted("_burst", timer_ms).alias("fire_ms")),
                       ["app_name", "ts_ms"]).select(*SLIM_COLUMNS, "fire_ms")


# ------------------------------------------------------------------ replay --

class ReplayState(NamedTuple):
    """What the drain-everything rule remembers between two stretches of input."""

    buffer: DataFrame      # rows not drained yet: SLIM_COLUMNS and ingest_time
    timers: DataFrame      # (app_name, timer_ms) still to fire
    max_ts: int | None     # largest ts_ms seen


def replay_alerts(errors: DataFrame, sort_by_event_time: bool = False, timer_ms: int = TIMER_MS,
                  delay_ms: int = WATERMARK_DELAY_MS, min_rows: int = MIN_RELEASE) -> DataFrame:
    """The drain-everything timer job replayed over all of ``errors`` (slim
    error rows with ingest_time), in arrival order or sorted by event time."""
    return replay_stretch(errors, None, True, sort_by_event_time, timer_ms, delay_ms, min_rows)[0]


def replay_stretch(errors: DataFrame, before: ReplayState | None, end_of_input: bool,
                   sort_by_event_time: bool = False, timer_ms: int = TIMER_MS,
                   delay_ms: int = WATERMARK_DELAY_MS, min_rows: int = MIN_RELEASE) -> tuple[DataFrame, ReplayState]:
    """Replay one stretch of input that follows ``before``; returns the rows it
    releases and what it leaves behind.  At the end of input all timers fire.

    A row's position is a number that grows in processing order; what was
    carried in stands at position 0.  Each step is a running maximum over
    buckets, so no application's rows meet in one task:

    1. the largest time seen before each row, over all applications;
    2. a timer fires once the largest time reaches its own time plus the
       delay: right after the application's last row that had seen less, or
       right after the row that set it, whichever is later;
    3. the first firing after a row empties the buffer and takes the row
       along; rows taken by the same firing are counted and released together.
    """
    columns = [*SLIM_COLUMNS, "ingest_time"]
    order = ["ts_ms", *ARRIVAL_ORDER] if sort_by_event_time else list(ARRIVAL_ORDER)
    staged = with_order_buckets(errors.select(*columns), order, out="_b")
    seen = prior_max(staged, "ts_ms", order=order, bucket=["_b"], out="_seen")
    number = F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    last = before.max_ts if before else None
    rows = persist_shared(seen.select(
        *columns, (F.col("_b") * F.lit(1 << 40) + number).alias("_pos"),
        F.coalesce(F.greatest("_seen", F.lit(last).cast("bigint")), F.lit(LEAST_LONG)).alias("_seen")))
    if not end_of_input:
        newest = rows.agg(F.max("ts_ms")).first()[0]
        last = max((t for t in (newest, last) if t is not None), default=None)
    timers = rows.select("app_name", "_pos", shifted("ts_ms", timer_ms).alias("timer_ms"))
    waiting = rows.drop("_seen")
    if before:
        start = F.lit(0).cast("bigint").alias("_pos")
        timers = timers.unionByName(before.timers.select("app_name", start, "timer_ms"))
        waiting = waiting.unionByName(before.buffer.select(*columns, start))
    pending = F.lit(False) if end_of_input else shifted("timer_ms", delay_ms) > F.lit(
        LEAST_LONG if last is None else last)
    marks = rows.select("app_name", F.col("_seen").alias("_at"), F.lit(1).alias("_kind"), F.col("_pos").alias("_row"),
                        F.lit(None).cast("bigint").alias("_pos"), F.lit(None).cast("bigint").alias("timer_ms")).union(
        timers.where(~pending).select("app_name", shifted("timer_ms", delay_ms), F.lit(0), F.lit(None).cast("bigint"),
                                      "_pos", "timer_ms"))
    marks = marks.withColumn("_b", F.floor(F.col("_at") / F.lit(HOUR_MS)).cast("bigint"))
    fired = (prior_max(marks, "_row", order=["_at", "_kind"], bucket=["_b"], keys=["app_name"], out="_after")
             .where(F.col("_kind") == 0)
             .groupBy("app_name", F.greatest("_pos", "_after").alias("_pos")).agg(F.min("timer_ms").alias("_fire")))
    # Walked backwards, the latest firing met is the first one after the row.
    back = (waiting.join(fired, ["app_name", "_pos"], "left").withColumn("_back", -F.col("_pos"))
            .withColumn("_firing", F.when(F.col("_fire").isNotNull(), F.col("_back")))
            .withColumn("_b", F.floor(F.col("_back") / F.lit(POSITION_BLOCK)).cast("bigint")))
    taken = persist_shared(prior_max(back, "_firing", order=["_back"], bucket=["_b"], keys=["app_name"],
                                     out="_by", inclusive=True).drop("_b"))
    together = Window.partitionBy("app_name", "_by")
    released = (taken.where(F.col("_by").isNotNull())
                .withColumn("_size", F.count(F.lit(1)).over(together))
                .withColumn("fire_ms", F.max("_fire").over(together))
                .where(F.col("_size") >= min_rows).select(*SLIM_COLUMNS, "fire_ms"))
    return released, ReplayState(taken.where(F.col("_by").isNull()).select(*columns),
                                 timers.where(pending).select("app_name", "timer_ms").distinct(), last)


def sink_lines(released: DataFrame) -> DataFrame:
    """The log line written per released row: ``sink value = (ts,app,level,line)``."""
    text = F.concat(F.lit("sink value = ("), F.col("ts_ms").cast("string"), F.lit(","), F.col("app_name"),
                    F.lit(","), F.col("level"), F.lit(","), F.col("line"), F.lit(")"))
    return released.select(text.alias("text"))
