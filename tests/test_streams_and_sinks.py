"""Streaming folds and counts, and the JDBC and bulk-index sinks."""

import json
import os

from pyspark.sql import functions as F

from streamlens.operators import words as Wd
from streamlens.sinks import jdbc, search
from streamlens.streaming.counts import word_count_stream
from tests.conftest import data_dir


def _link(src_file, folder):
    os.makedirs(folder, exist_ok=True)
    os.symlink(src_file, os.path.join(folder, os.path.basename(src_file)))


def test_word_count_stream_resumes_without_double_counting(spark, tmp_path):
    d = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(d, "text_lines.parquet"))
    src = str(tmp_path / "src")
    lines.where("line_id % 2 = 0").write.parquet(f"{src}/a")
    schema = "line_id bigint, received_time timestamp, value string"

    seen = {}

    def keep(batch, batch_id):
        seen.update({r["word"]: r["n"] for r in batch.collect()})

    def start():
        stream = spark.readStream.schema(schema).parquet(f"{src}/*")
        return (word_count_stream(stream).writeStream.outputMode("update").foreachBatch(keep)
                .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    start().awaitTermination(600)
    lines.where("line_id % 2 = 1").write.parquet(f"{src}/b")
    start().awaitTermination(600)
    expected = {r["word"]: r["n"] for r in Wd.word_counts(Wd.tokenize(lines)).collect()}
    assert seen == expected


def test_alert_count_lines(spark):
    from streamlens.sinks.console import alert_count_lines, alert_count_reporter
    # Made-up alerts.
    alerts = spark.createDataFrame([("a", "2026-03-02 00:00:00", 3), ("b", "2026-03-02 00:00:10", 5)],
                                   "app_name string, window_start string, n_logs bigint")
    alerts = alerts.withColumn("window_start", F.to_timestamp("window_start"))
    lines = sorted(r["line"] for r in alert_count_lines(alerts, 4).collect())
    assert lines == ["alert batch=4 app=a window_start=2026-03-02 00:00:00 logs=3",
                     "alert batch=4 app=b window_start=2026-03-02 00:00:10 logs=5"]
    alert_count_reporter()(alerts, 4)
