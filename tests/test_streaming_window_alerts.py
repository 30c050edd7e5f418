"""The exact streaming alert job, stopped and resumed, equals the batch job."""

import pytest

from streamlens.plans import logs as P
from streamlens.streaming.window_alerts import ExactWindowAlertJob
from tests.compare import assert_same, to_pandas
from tests.conftest import data_dir
from tests.streams import topic_stream, write_chunks


def _write_chunks(spark, folder, out, n_chunks, first, last):
    write_chunks(spark, folder, "log_records", out, n_chunks, first, last)


def _run(spark, job, source, checkpoint):
    q = job.start(topic_stream(spark, source), checkpoint, trigger={"availableNow": True})
    q.awaitTermination(600)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stop_and_resume_equals_batch(spark, tmp_path, folder):
    d = data_dir(folder)
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    job = ExactWindowAlertJob(str(tmp_path / "state"), str(tmp_path / "alerts"), str(tmp_path / "rejects"))
    _write_chunks(spark, d, src, 6, 0, 2)
    _run(spark, job, src, ckpt)
    _write_chunks(spark, d, src, 6, 2, 6)
    _run(spark, job, src, ckpt)
    job.flush(spark)
    got = job.alerts(spark)
    expected = P.log_window_alerts(spark, d)
    assert_same(got, to_pandas(expected))
    quarantined = spark.read.parquet(str(tmp_path / "rejects")).select("kafka_partition", "kafka_offset").distinct()
    assert quarantined.count() == P.log_rejects(spark, d).count()


def test_count_only_form(spark, tmp_path):
    d = data_dir("sf0.01")
    src = str(tmp_path / "src")
    _write_chunks(spark, d, src, 3, 0, 3)
    job = ExactWindowAlertJob(str(tmp_path / "state"), str(tmp_path / "alerts"), with_logs=False)
    _run(spark, job, src, str(tmp_path / "ckpt"))
    job.flush(spark)
    assert_same(job.alerts(spark), to_pandas(P.window_alert_counts(spark, d)))
