"""Both timer streams resume from their checkpoints."""

import pytest

from streamlens.plans import logs as P
from streamlens.streaming.keyed import KeyState
from streamlens.streaming.timer_alerts import OUTPUT_SCHEMA, ExactTimerAlertJob, timer_alert_stream
from tests.compare import assert_same, to_pandas
from tests.conftest import data_dir
from tests.streams import topic_stream, write_chunks


def _run(spark, src, out, ckpt):
    q = (timer_alert_stream(topic_stream(spark, src)).writeStream.outputMode("append").format("parquet")
         .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination(600)


def test_stop_and_resume_releases_the_same_rows(spark, tmp_path):
    d = data_dir("sf0.01")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
        write_chunks(spark, d, "log_records", whole, 8, 0, 8)
        _run(spark, whole, str(tmp_path / "out1"), str(tmp_path / "ck1"))
        write_chunks(spark, d, "log_records", parts, 8, 0, 2)
        _run(spark, parts, str(tmp_path / "out2"), str(tmp_path / "ck2"))
        write_chunks(spark, d, "log_records", parts, 8, 2, 8)
        _run(spark, parts, str(tmp_path / "out2"), str(tmp_path / "ck2"))
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    a = spark.read.schema(OUTPUT_SCHEMA).parquet(str(tmp_path / "out1"))
    b = spark.read.schema(OUTPUT_SCHEMA).parquet(str(tmp_path / "out2"))
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_timer_alert_job_writes_one_line_per_released_row(spark, tmp_path):
    from streamlens.streaming.jobs import timer_alert_job
    d = data_dir("sf0.001")
    src = str(tmp_path / "src")
    write_chunks(spark, d, "log_records", src, 4, 0, 4)
    q = timer_alert_job(topic_stream(spark, src), str(tmp_path / "ck"), str(tmp_path / "state"), str(tmp_path / "lines"),
                        trigger={"availableNow": True})
    q.awaitTermination(600)
    # Lines are written unescaped, so a multi-line log message spans several
    # physical lines; every file still starts with a record.
    files = [r["value"] for r in spark.read.text(str(tmp_path / "lines"), wholetext=True).collect()]
    files = [f for f in files if f]
    assert files and all(f.startswith("sink value = (") for f in files)
    assert sum(f.count("\nsink value = (") + 1 for f in files) > 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_timer_job_stopped_and_resumed_equals_one_pass(spark, tmp_path, folder):
    """Late rows are buffered like others, and buffers and timers outlive the stop."""
    d, src = data_dir(folder), str(tmp_path / "src")
    paths = str(tmp_path / "state"), str(tmp_path / "alerts")

    def run(first, last):
        write_chunks(spark, d, "log_records", src, 4, first, last)
        job = ExactTimerAlertJob(*paths)
        job.start(topic_stream(spark, src), str(tmp_path / "ck"), trigger={"availableNow": True}).awaitTermination(900)
        return job
    run(0, 2)
    job = run(2, 4)
    job.flush(spark)
    assert_same(job.alerts(spark), to_pandas(P.log_timer_alerts(spark, d)))
    # Old snapshots are deleted: two of each run stay.
    assert len(list((tmp_path / "state" / "buffer").glob("batch_id=*"))) <= 4


class _Handle:
    """A key's state in memory, which counts the calls it gets."""

    def __init__(self):
        self.lists, self.timers, self.calls = {}, [], 0

    def getListState(self, name, schema):
        handle, rows = self, self.lists.setdefault(name, [])

        class Rows:
            def __getattr__(self, call):
                handle.calls += 1
                return {"exists": lambda: bool(rows), "get": lambda: iter(list(rows)), "clear": rows.clear,
                        "appendValue": rows.append, "appendList": rows.extend}[call]
        return Rows()

    def registerTimer(self, time_ms):
        self.calls += 1
        self.timers.append(time_ms)


def test_many_wake_times_of_a_key_take_few_calls():
    handle = _Handle()
    state = KeyState(handle, "n int")
    state.append([(1,), (2,)])
    state.wake_at(range(5000, 0, -1))
    state.wake_at([7, 7, 9000])
    released = []
    state.start_callback()
    for time_ms in state.take_due(4000):
        released.append((time_ms, state.rows()))
        state.replace([])
    assert released == [(1, [(1,), (2,)])] + [(t, []) for t in range(2, 4001)]
    assert handle.timers == [1, 7, 4001] and handle.calls < 20
    assert state.take_due(4000) == []
    assert state.take_due(9000) == [*range(4001, 5001), 9000]
