"""Timer alerts against a literal row-by-row model of each rule."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from streamlens.operators import timers as T
from streamlens.plans import logs as P
from tests.conftest import data_dir

COLS = "kafka_partition int, kafka_offset bigint, ingest_time timestamp, ts_ms bigint, app_name string, level string, line string"


def replay_model(rows, sort_by_event_time=False):
    """Buffer per app, timer at ts + 15000, watermark = max ts - 5001."""
    key = (lambda r: (r["ts_ms"], r["ingest_time"], r["kafka_partition"], r["kafka_offset"])) \
        if sort_by_event_time else (lambda r: (r["ingest_time"], r["kafka_partition"], r["kafka_offset"]))
    buffers, timers, out = defaultdict(list), set(), {}
    max_ts = None

    def fire(t, app):
        timers.discard((t, app))
        buf, buffers[app] = buffers[app], []
        if len(buf) > 3:
            for r in buf:
                out[(r["kafka_partition"], r["kafka_offset"])] = t

    for r in sorted(rows, key=key):
        buffers[r["app_name"]].append(r)
        timers.add((r["ts_ms"] + 15000, r["app_name"]))
        max_ts = r["ts_ms"] if max_ts is None else max(max_ts, r["ts_ms"])
        for t, app in sorted(timers):
            if t <= max_ts - 5001:
                fire(t, app)
    for t, app in sorted(timers):
        fire(t, app)
    return out


def anchored_model(rows):
    out = {}
    by_app = defaultdict(list)
    for r in rows:
        by_app[r["app_name"]].append(r)
    for app_rows in by_app.values():
        app_rows.sort(key=lambda r: (r["ts_ms"], r["ingest_time"], r["kafka_partition"], r["kafka_offset"]))
        i = 0
        while i < len(app_rows):
            anchor = app_rows[i]["ts_ms"]
            j = i
            while j < len(app_rows) and app_rows[j]["ts_ms"] <= anchor + 15000:
                j += 1
            if j - i > 3:
                for r in app_rows[i:j]:
                    out[(r["kafka_partition"], r["kafka_offset"])] = anchor + 15000
            i = j
    return out


def _result(df):
    return {(r["kafka_partition"], r["kafka_offset"]): r["fire_ms"] for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def slim_errors(request, spark):
    df = P._slim_errors(spark, data_dir(request.param)).cache()
    return df, [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("sort_by_event_time", [False, True])
def test_replay(slim_errors, sort_by_event_time):
    df, rows = slim_errors
    assert _result(T.replay_alerts(df, sort_by_event_time)) == replay_model(rows, sort_by_event_time)


def test_anchored(slim_errors):
    df, rows = slim_errors
    assert _result(T.anchored_alerts(df)) == anchored_model(rows)


def _made_up(spark, seconds, app="a"):
    # Made-up error rows for one application, arriving in the listed order.
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    data = [(0, i, t0 + timedelta(seconds=i), int(s * 1000), app, "ERROR", f"line {i}")
            for i, s in enumerate(seconds)]
    return spark.createDataFrame(data, COLS)


def _released_seconds(df):
    return sorted((r["ts_ms"] / 1000, r["fire_ms"] / 1000) for r in df.collect())


@pytest.mark.parametrize("seconds,event_time,anchored,replay", [
    ([0, 1, 2], [], [], []),
    ([0, 1, 2, 3], [(0, 15), (1, 15), (2, 15), (3, 15)], [(0, 15), (1, 15), (2, 15), (3, 15)],
     [(0, 15), (1, 15), (2, 15), (3, 15)]),
    ([5, 5, 5, 5], [(5, 20)] * 4, [(5, 20)] * 4, [(5, 20)] * 4),
    ([0, 1, 2, 15.001], [], [], [(0, 15), (1, 15), (2, 15), (15.001, 15)]),
    ([0, 1, 2, 100], [], [], [(0, 15), (1, 15), (2, 15), (100, 15)]),
    ([0, 10, 16, 24, 26, 27], [], [(16, 31), (24, 31), (26, 31), (27, 31)],
     [(0, 15), (10, 15), (16, 15), (24, 15)]),
])
def test_worked_examples(spark, seconds, event_time, anchored, replay):
    rows = _made_up(spark, seconds)
    assert _released_seconds(T.event_time_alerts(rows)) == sorted(event_time)
    assert _released_seconds(T.anchored_alerts(rows)) == sorted(anchored)
    assert _released_seconds(T.replay_alerts(rows, sort_by_event_time=True)) == sorted(replay)


def test_other_application_blocks_release(spark):
    a = _made_up(spark, [0, 1, 2, 100])
    b = _made_up(spark, [50], app="b").selectExpr(
        "kafka_partition + 1 AS kafka_partition", "kafka_offset", "ingest_time", "ts_ms", "app_name", "level", "line")
    rows = a.unionByName(b)
    assert _released_seconds(T.replay_alerts(rows, sort_by_event_time=True)) == []


def test_anchored_hours_join_up(monkeypatch, spark):
    """Bursts that cross many short "hours", and times at both ends of the 64-bit range."""
    monkeypatch.setattr(T, "HOUR_MS", 100)
    r = random.Random(1)
    longest = T.LARGEST_LONG
    times = {a: [r.randint(0, span) for _ in range(150)] for a, span in (("a", 700), ("b", 3000), ("c", 9000))}
    times["d"] = [longest] * 4 + [longest - 3, -longest - 1, 5, 6, 7, 8]
    rows = [(0, i, datetime(2026, 3, 2), t, app, "ERROR", "x") for i, (app, t) in enumerate(
        (app, t) for app, ts in times.items() for t in ts)]
    got = _result(T.anchored_alerts(spark.createDataFrame(rows, COLS), timer_ms=40))
    want = {}
    for app in times:
        own, at = sorted((t, o) for _, o, _, t, a, _, _ in rows if a == app), 0
        while at < len(own):
            burst = [x for x in own[at:] if x[0] <= own[at][0] + 40]
            want |= {(0, o): min(own[at][0] + 40, longest) for _, o in burst if len(burst) > 3}
            at += len(burst)
    assert got == want
