"""Spark's built-in watermark form of the window alerts, batch by batch."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from streamlens.sources.topics import TOPIC_SCHEMA
from streamlens.streaming.window_alerts import watermark_window_alerts

BASE_MS = 1700000010000


def _batch(spark, path, rows, first_offset):
    # Made-up error envelopes: (app, seconds after BASE_MS).
    t0 = datetime(2023, 11, 14, tzinfo=timezone.utc)
    data = []
    for i, (app, sec) in enumerate(rows):
        line = f"t | /api | r | ERROR | {app} | h | [w] | c | x | failed"
        value = json.dumps({"@timestamp": BASE_MS + int(sec * 1000), "log": line})
        data.append((0, first_offset + i, t0 + timedelta(seconds=first_offset + i), "app-logs", value))
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.parquet(path)


def _alerts(spark, stream, path):
    q = (watermark_window_alerts(stream).writeStream.outputMode("append").format("parquet")
         .option("path", str(path / "out")).option("checkpointLocation", str(path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination(600)
    return sorted((r["app_name"], int(r["window_start"].timestamp() * 1000) - BASE_MS, r["n_logs"])
                  for r in spark.read.parquet(str(path / "out")).collect())


@pytest.mark.parametrize("later,expected", [
    ([[("z", 15)]], [("a", -20000, 3)]),
    ([[("z", 15)], [("y", 15)], [("a", 4)], [("z", 99)]], [("a", -20000, 3), ("a", -10000, 4), ("a", 0, 4)]),
])
def test_window_closes_when_watermark_passes_its_end(spark, tmp_path, later, expected):
    src = str(tmp_path / "src")
    _batch(spark, f"{src}/00000", [("a", 1), ("a", 2), ("a", 3)], 0)
    for i, rows in enumerate(later, start=1):
        _batch(spark, f"{src}/{i:05d}", rows, 10 * i)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    assert _alerts(spark, stream, tmp_path) == expected


def test_copies_count_once_and_late_rows_in_open_windows(spark, tmp_path):
    src = str(tmp_path / "src")
    _batch(spark, f"{src}/00000", [("a", 1), ("a", 2)], 0)
    _batch(spark, f"{src}/00001", [("a", 1), ("a", 2)], 0)  # the same messages again
    _batch(spark, f"{src}/00002", [("z", 15)], 10)
    _batch(spark, f"{src}/00003", [("y", 15)], 20)
    _batch(spark, f"{src}/00004", [("a", 4)], 30)  # behind the watermark
    _batch(spark, f"{src}/00005", [("z", 99)], 40)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    assert _alerts(spark, stream, tmp_path) == [("a", -10000, 3), ("a", 0, 3)]
