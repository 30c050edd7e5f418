"""Running aggregates over a total order, without one task per key.

A running value ("everything before this row") over a whole key would put
all rows of the key into one window partition, and one key may hold a large
share of the data (a busy application, the single page-view key, a frequent
word).  These helpers split each key's order into *buckets*: consecutive
ranges of the order (a minute of arrival time, a block of line ids).  The
running value is computed inside each (key, bucket) partition, and a small
table with one row per (key, bucket) supplies the carry-in from all earlier
buckets.  The small table grows with the time span or the number of blocks,
not with the row count, and AQE broadcasts it when its measured size allows.

Bucket columns must be monotone in the order: a row in an earlier bucket
always comes earlier in the order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


_held: ContextVar[list[DataFrame] | None] = ContextVar("held_frames", default=None)


@contextmanager
def frames_released() -> Iterator[None]:
    """Release every frame persisted through :func:`persist_shared` inside the block at its end.

    For jobs that run one micro-batch after another: without it each batch
    would leave its frames behind."""
    frames: list[DataFrame] = []
    token = _held.set(frames)
    try:
        yield
    finally:
        _held.reset(token)
        for frame in frames:
            frame.unpersist()


def persist_shared(df: DataFrame) -> DataFrame:
    """Persist the (already narrowed) input: it feeds both the per-row window
    and the per-bucket table, and would otherwise be read and derived twice.
    MEMORY_AND_DISK spills instead of failing; lost blocks are recomputed
    from lineage."""
    frame, held = df.persist(StorageLevel.MEMORY_AND_DISK), _held.get()
    if held is not None:
        held.append(frame)
    return frame


def prior_max(df: DataFrame, value: str, order: Sequence[str], bucket: Sequence[str],
              keys: Sequence[str] = (), out: str = "prior_max",
              inclusive: bool = False) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows of the same keys
    (this row included when ``inclusive``); null when there is none."""
    keys, bucket, order = _names(keys), _names(bucket), _names(order)
    df = persist_shared(df)
    per_bucket = df.groupBy(*keys, *bucket).agg(F.max(value).alias("_bucket_max"))
    wb = Window.partitionBy(*keys).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, *bucket, F.max("_bucket_max").over(wb).alias("_carry_max"))
    end = 0 if inclusive else -1
    w = Window.partitionBy(*keys, *bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = df.withColumn("_within_max", F.max(value).over(w))
    return (within.join(carry, on=keys + bucket, how="inner")
            .withColumn(out, F.greatest("_carry_max", "_within_max"))
            .drop("_carry_max", "_within_max"))


def running_count(df: DataFrame, order: Sequence[str], bucket: Sequence[str],
                  keys: Sequence[str] = (), out: str = "n") -> DataFrame:
    """Add ``out``: 1-based position of the row among rows of the same keys."""
    keys, bucket, order = _names(keys), _names(bucket), _names(order)
    df = persist_shared(df)
    per_bucket = df.groupBy(*keys, *bucket).agg(F.count(F.lit(1)).alias("_bucket_n"))
    wb = Window.partitionBy(*keys).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, *bucket,
                              F.coalesce(F.sum("_bucket_n").over(wb), F.lit(0)).alias("_carry_n"))
    w = Window.partitionBy(*keys, *bucket).orderBy(*order)
    within = df.withColumn("_within_n", F.row_number().over(w))
    return (within.join(carry, on=keys + bucket, how="inner")
            .withColumn(out, (F.col("_carry_n") + F.col("_within_n")).cast("bigint"))
            .drop("_carry_n", "_within_n"))


def with_order_buckets(df: DataFrame, order: Sequence[str], out: str = "_ob",
                       buckets: int | None = None) -> DataFrame:
    """Add ``out``: a bucket number that is monotone in ``order`` and holds
    about the same number of rows in every bucket, whatever the skew of the
    order's leading column (a burst of arrivals in one second, or many rows
    with one timestamp).  The rows are range-partitioned on the full order
    (Spark samples the keys to choose even bounds) and the range partition
    number becomes the bucket.  ``buckets`` defaults to the session's
    shuffle partition count."""
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *_names(order)).withColumn(out, F.spark_partition_id().cast("bigint"))


def block_of(col: str | Column, size: int) -> Column:
    """Bucket for an integer order column: consecutive blocks of ``size`` values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size)).cast("bigint")


def seconds_bucket(ts_col: str | Column, seconds: int) -> Column:
    """Bucket for a timestamp order column: consecutive spans of ``seconds``."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def lookback_frame(df: DataFrame, ts: str, lookback: int, aggs: dict,
                   keys: Sequence[str] = (), bucket_size: int | None = None,
                   exclude_current_peers: bool = False) -> DataFrame:
    """Aggregates over rows of the same keys with ``ts`` in
    ``[ts - lookback, ts]`` (peers with equal ``ts`` included), or in
    ``[ts - lookback, ts - 1]`` with ``exclude_current_peers``.

    ``aggs`` maps output names to functions ``(column_name) -> Column``
    applied over the frame, e.g. ``{"n": lambda c: F.count(F.lit(1))}``.
    Rows are split into (keys, ts bucket) partitions; a row near the start of
    the next bucket is also copied there as read-only context, so each frame
    is complete while no key's rows meet in one task."""
    keys = _names(keys)
    size = bucket_size or max(lookback * 4, 60_000)
    if size < lookback:
        raise ValueError("bucket_size must be at least the lookback")
    b = F.floor(F.col(ts) / F.lit(size)).cast("bigint")
    # Frames are ordered by the place within the bucket: no sum can leave the 64-bit range.
    place = F.pmod(F.col(ts), F.lit(size).cast("bigint"))
    home = df.withColumn("_lb_bucket", b).withColumn("_lb_place", place).withColumn("_lb_home", F.lit(True))
    context = (df.withColumn("_lb_bucket", b + F.lit(1)).withColumn("_lb_place", place - F.lit(size))
               .withColumn("_lb_home", F.lit(False)).where(F.col("_lb_place") >= F.lit(-lookback)))
    end = -1 if exclude_current_peers else 0
    w = Window.partitionBy(*keys, "_lb_bucket").orderBy("_lb_place").rangeBetween(-lookback, end)
    framed = home.unionByName(context).select(
        "*", *[fn(ts).over(w).alias(name) for name, fn in aggs.items()])
    return framed.where(F.col("_lb_home")).drop("_lb_bucket", "_lb_place", "_lb_home")


def asof_at_or_after(probes: DataFrame, entries: DataFrame, keys: Sequence[str], probe_value: str,
                     entry_value: str, payload: str, out: str, width: int,
                     probe_id: Sequence[str]) -> DataFrame:
    """For every probe row, the ``payload`` of the entry (same keys) with
    the smallest ``entry_value`` at or after ``probe_value``; ties between
    equal entry values go to the smallest payload.  Null when none.

    ``probe_id`` names columns that identify a probe row uniquely; results
    are joined back on them (a deterministic key, so recomputing a lost
    partition cannot mismatch rows).

    Probes and entries are bucketed by value (``width`` per bucket).  Inside
    a (keys, bucket) partition, walking values downwards, the last entry
    seen is the nearest one at or above each probe: a running
    ``last(ignorenulls)``, which Spark evaluates incrementally.  Probes whose
    bucket holds no entry at or above them take the first entry of the next
    non-empty bucket from a table with one row per (keys, bucket)."""
    keys, ids = _names(keys), _names(probe_id)
    extra_ids = [c for c in ids if c not in keys]
    ptype = entries.schema[payload].dataType.simpleString()
    p = persist_shared(probes.select("*", F.col(probe_value).alias("_av")))
    probe_cols = [c for c in p.columns if c != "_av"]
    e = entries.select(*keys, F.col(entry_value).alias("_av"), F.col(payload).alias("_ap"))
    bucket = F.floor(F.col("_av") / F.lit(width)).cast("bigint")
    probe_side = p.select(*keys, "_av", F.lit(1).alias("_kind"), F.lit(None).cast(ptype).alias("_ap"),
                          *[F.col(c) for c in extra_ids])
    entry_side = e.select(*keys, "_av", F.lit(0).alias("_kind"), "_ap",
                          *[F.lit(None).cast(p.schema[c].dataType.simpleString()).alias(c) for c in extra_ids])
    both = probe_side.unionByName(entry_side).withColumn("_ab", bucket)
    w = (Window.partitionBy(*keys, "_ab")
         .orderBy(F.col("_av").desc(), F.col("_kind").asc(), F.col("_ap").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    hits = (both.withColumn("_hit", F.last("_ap", ignorenulls=True).over(w))
            .where(F.col("_kind") == 1).select(*keys, *extra_ids, "_ab", "_hit"))
    firsts = (e.withColumn("_ab", bucket).groupBy(*keys, "_ab")
              .agg(F.min(F.struct("_av", "_ap"))["_ap"].alias("_first")))
    missing = hits.where(F.col("_hit").isNull()).select(*keys, "_ab").distinct()
    wb = (Window.partitionBy(*keys).orderBy(F.col("_ab").desc(), F.col("_k").desc())
          .rowsBetween(Window.unboundedPreceding, 0))
    nxt = (missing.select(*keys, "_ab", F.lit(1).alias("_k"), F.lit(None).cast(ptype).alias("_first"))
           .unionByName(firsts.select(*keys, "_ab", F.lit(0).alias("_k"), "_first"))
           .withColumn("_next", F.last("_first", ignorenulls=True).over(wb))
           .where(F.col("_k") == 1).select(*keys, "_ab", "_next"))
    resolved = (hits.join(nxt, on=[*keys, "_ab"], how="left")
                .select(*keys, *extra_ids, F.coalesce("_hit", "_next").alias(out)))
    return p.select(*probe_cols).join(resolved, on=[*keys, *extra_ids], how="inner")
