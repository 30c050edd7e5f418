"""Log archive: partitioned landing, reruns without duplicates, side folder."""

import os

from pyspark.sql import functions as F

from streamlens.plans import logs as P
from tests.conftest import data_dir


def test_archive_rerun_replaces_partitions(spark, tmp_path):
    d = data_dir("odd")
    logs = P.parsed_logs(spark, d).withColumn("event_date", F.to_date("event_time"))
    rejects = P.dated_rejects(spark, d)
    out, side = str(tmp_path / "logs"), str(tmp_path / "rejects")
    P.archive_logs(logs, rejects, out, side)
    first_date = logs.agg(F.min("event_date")).first()[0]
    first_day = rejects.agg(F.min("ingest_date")).first()[0]
    P.archive_logs(logs.where(F.col("event_date") == first_date),
                   rejects.where(F.col("ingest_date") == first_day), out, side)
    back = spark.read.schema(P.ARCHIVE_SCHEMA).parquet(out)
    assert back.count() == logs.count()
    assert back.select("kafka_partition", "kafka_offset").distinct().count() == logs.count()
    assert any(name.startswith("app_name=") for name in os.listdir(out))
    assert spark.read.parquet(side).count() == rejects.count()


def test_archive_query_returns_written_rows(spark):
    d = data_dir("sf0.001")
    got = P.log_archive(spark, d)
    expected = P.log_parse(spark, d).withColumn("event_date", F.to_date("event_time"))
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0
