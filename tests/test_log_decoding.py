"""Envelope decoding and error predicates on made-up envelopes."""

import json

import pytest
from pyspark.sql import functions as F

from streamlens.operators import logs as L

# Made-up log line: ten fields separated by ' | '.
BASE = ("2026-03-02 13:56:09.482 | /api/v1/pay | 0f37a544bfd120c9b84d09eb1f2f592d | ERROR | checkout "
        "| checkout-1 | [worker-3] | shop.Payments | trace=1;span=2 | payment timed out")


def _decode(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string")
    return {r["kafka_offset"]: r for r in L.decode_envelopes(df).collect()}


def _env(log, ts=1772430970080):
    return json.dumps({"@timestamp": ts, "log": log})


@pytest.mark.parametrize("log,reason,message", [
    (BASE, None, "payment timed out"),
    (BASE.rsplit(" | ", 1)[0], "field_count", None),
    (BASE + " | b", "field_count", None),
    (BASE.replace("timed out", "timed|out"), "field_count", None),
    (BASE + "||", None, "payment timed out"),
    (BASE + "| ", "field_count", None),
    (BASE.rsplit(" | ", 1)[0] + " |", "field_count", None),
    (BASE.rsplit(" | ", 1)[0] + " | ", None, ""),
    (BASE + "\t\n", None, "payment timed out"),
])
def test_line_shapes(spark, log, reason, message):
    got = _decode(spark, [_env(log)])[0]
    assert got["reason"] == reason
    if reason is None:
        assert got["parts"][9] == message
        assert got["parts"][4] == "checkout"


@pytest.mark.parametrize("value,reason,ts", [
    ('{"@timestamp": 1772409600.75, "log": "%s"}' % BASE, None, 1772409600),
    ('{"@timestamp": "1772409600123", "log": "%s"}' % BASE, None, 1772409600123),
    ('{"@timestamp": "-5", "log": "%s"}' % BASE, None, -5),
    ('{"@timestamp": "1.5", "log": "%s"}' % BASE, "no_timestamp", None),
    ('{"@timestamp": " 7", "log": "%s"}' % BASE, "no_timestamp", None),
    ('{"log": "%s"}' % BASE, "no_timestamp", None),
    ('{"@timestamp": 1, "message": "%s"}' % BASE, "no_log", None),
    ('{"@timestamp": 1, "log": null}', "no_log", None),
    ('{"@timestamp": 1, "log": 5}', "no_log", None),
    ('{"@timestamp": 17724096', "bad_json", None),
    ('[1, 2]', "bad_json", None),
    (None, "bad_json", None),
    ('{"agent": "x", "log": "%s", "stream": "s", "@timestamp": 9}' % BASE, None, 9),
])
def test_envelope_shapes(spark, value, reason, ts):
    got = _decode(spark, [value])[0]
    assert got["reason"] == reason
    if reason is None:
        assert got["ts_ms"] == ts


@pytest.mark.parametrize("level,path,message,by_message,by_line", [
    ("ERROR", "/api", "ok", True, True),
    ("INFO", "/api", "0 errors", True, True),
    ("INFO", "/api", "Error", False, False),
    ("INFO", "/error", "ok", False, True),
    ("error", "/api", "ok", False, True),
])
def test_error_predicates(spark, level, path, message, by_message, by_line):
    line = f"t | {path} | r | {level} | app | h | [t] | c | x | {message}"
    df = spark.createDataFrame([(0, 0, _env(line))], "kafka_partition int, kafka_offset bigint, value string")
    logs = L.accepted_logs(L.decode_envelopes(df))
    r = logs.select(L.error_by_message(F.col("level"), F.col("message")).alias("m"),
                    L.error_by_line(F.col("level"), F.col("line")).alias("l")).first()
    assert (r["m"], r["l"]) == (by_message, by_line)
