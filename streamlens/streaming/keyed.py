"""A keyed stream process from two functions of the caller.

:func:`process_by_key` groups a stream by any columns and calls ``on_rows``
with each key's new rows and ``on_timer`` when a timer of the key fires.  Both
get the key's :class:`KeyState`, which survives restarts with the checkpoint,
and return the rows to emit, if any.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Shipped by value: executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyState:
    """What one key remembers: a list of rows, and times to wake at in event time.

    Every call to Spark's state is a message to another process.  Rows are
    therefore read once per callback, and the times are stored as packed
    lists, with a timer of Spark's for the earliest of each list only.
    """

    def __init__(self, handle: StatefulProcessorHandle, schema: str):
        self._handle, self._rows = handle, handle.getListState("rows", schema)
        self._times = handle.getListState("times", "packed binary")
        self.start_callback()

    def start_callback(self) -> None:
        """Forget what was read for another key."""
        self._read: list[tuple] | None = None

    def rows(self) -> list[tuple]:
        if self._read is None:
            self._read = list(self._rows.get()) if self._rows.exists() else []
        return list(self._read)

    def append(self, rows: list[tuple]) -> None:
        if rows:
            self._rows.appendList(rows)
            if self._read is not None:
                self._read += rows

    def replace(self, rows: list[tuple]) -> None:
        if rows:
            self._rows.put(rows)
        elif self._read != []:
            self._rows.clear()
        self._read = list(rows)

    def wake_at(self, times_ms: Iterable[int]) -> None:
        """Call ``on_timer`` once the watermark reaches each time; equal times are one timer."""
        times = np.unique(np.fromiter(times_ms, np.int64))
        if len(times):
            self._times.appendValue((times.tobytes(),))
            self._handle.registerTimer(int(times[0]))

    def take_due(self, watermark_ms: int) -> list[int]:
        """The times that the watermark has reached, in order; they are forgotten."""
        packed = [np.frombuffer(p, np.int64) for p, in self._times.get()] if self._times.exists() else []
        times = np.unique(np.concatenate(packed)) if packed else np.zeros(0, np.int64)
        due = int(np.searchsorted(times, watermark_ms, side="right"))
        if due:
            self._times.clear()
            self.wake_at(times[due:])
        return times[:due].tolist()


class _Processor(StatefulProcessor):
    def __init__(self, schema: str, on_rows: Callable, on_timer: Callable | None):
        self.schema, self.on_rows, self.on_timer = schema, on_rows, on_timer

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = KeyState(handle, self.schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        self.state.start_callback()
        out = self.on_rows(key, pd.concat(list(rows), ignore_index=True), self.state)
        return iter([] if out is None else [out])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.state.start_callback()
        for time_ms in self.state.take_due(timerValues.getCurrentWatermarkInMs()):
            out = self.on_timer(key, time_ms, self.state)
            if out is not None:
                yield out

    def close(self) -> None:
        pass


def process_by_key(rows: DataFrame, keys: Sequence[str], state_schema: str, output_schema: str,
                   on_rows: Callable[[tuple, pd.DataFrame, KeyState], pd.DataFrame | None],
                   on_timer: Callable[[tuple, int, KeyState], pd.DataFrame | None] | None = None) -> DataFrame:
    """The rows that the two functions emit, as a stream in append mode.

    With ``on_timer`` the stream needs a watermark.  One key's new rows of a
    micro-batch are handled together, before its timers."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return rows.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=_Processor(state_schema, on_rows, on_timer), outputStructType=output_schema,
        outputMode="Append", timeMode="EventTime" if on_timer else "None")
