"""Odd messages, one clause each; all of them made up for the test."""

from datetime import datetime

from streamlens.operators import behavior, logs
from streamlens.plans import logs as plans
from streamlens.sources.topics import TOPIC_SCHEMA

LINE = " | ".join(["2026-03-02 08:00:00.000", "/a", "r", "INFO", "app", "h", "[t]", "c", "-", "m"])


def decoded(spark, values):
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string")
    return {r.kafka_offset: r for r in logs.decode_envelopes(rows).collect()}


def test_log_envelopes(spark):
    ok = '{"@timestamp": 1772409600000, "log": "%s"}' % LINE
    got = decoded(spark, [ok, ok.replace('"', "'"), "NaN", ok.replace("| m", "| \\n"),
                          ok + " x", ok + ok, ok + "," + ok, "[" + ok + "]", "5", "", None, " " + ok + "\n",
                          ok + "] trailing", ok + "],[1", ok + ',{"_end_of_text": true}]'])
    assert [got[i].reason for i in range(4)] == [None, "bad_json", "bad_json", None]
    assert [got[i].reason for i in range(4, 12)] == ["bad_json"] * 7 + [None]
    assert [got[i].reason for i in range(12, 15)] == ["bad_json"] * 3


def test_a_time_in_nanoseconds_gives_no_event_time(spark):
    rows = spark.createDataFrame([(0, 0, '{"@timestamp": 1772409600000000000, "log": "%s"}' % LINE)],
                                 "kafka_partition int, kafka_offset long, value string")
    row = logs.accepted_logs(logs.decode_envelopes(rows)).first()
    assert row.ts_ms == 1772409600000000000 and row.event_time is None


def test_short_behavior_lines_and_carriage_returns(spark):
    rows = spark.createDataFrame([(1, "1,2,3,pv"), (2, "1,2,3,pv,5,\r"), (3, "1,2,3,pv,\r")], "line_id long, value string")
    got = {r.line_id: (r.reason, r.ts) for r in behavior.decode_behavior_lines(rows).collect()}
    assert got == {1: ("too_few_fields", None), 2: (None, 5), 3: ("bad_number", None)}


def test_no_time_value_ends_a_job(spark, tmp_path):
    """Errors at both ends of the 64-bit range: jobs go on, and such rows lie in no window."""
    start = 1772409600000
    times = [start, start + 1000, start + 2000, start + 3000, 2 ** 63 - 1, -2 ** 63, 1772409600000000000]
    line = LINE.replace("INFO", "ERROR")
    spark.createDataFrame(
        [(0, i, datetime(2026, 3, 2, 0, 0, i), "app-logs", '{"@timestamp": %d, "log": "%s"}' % (t, line))
         for i, t in enumerate(times)], TOPIC_SCHEMA).write.parquet(str(tmp_path / "log_records.parquet"))
    rows = {job.__name__: job(spark, str(tmp_path)).collect() for job in (
        plans.log_parse, plans.log_window_alerts, plans.log_window_counts, plans.late_error_rows, plans.rolling_alerts,
        plans.timer_alerts_event_time, plans.timer_alerts_anchored, plans.log_timer_alerts,
        plans.timer_alerts_sorted_replay, plans.app_error_summary, plans.error_bursts, plans.ingest_lag_percentiles)}
    assert len(rows["log_parse"]) == 7
    assert {r.n_logs for r in rows["log_window_counts"]} == {4} and len(rows["log_window_alerts"]) == 3
    assert {r.ts_ms for r in rows["timer_alerts_anchored"]} == set(times[:4])
