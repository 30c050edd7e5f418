"""Physical plans: decoding, filtering and aggregating jobs stay in the JVM
and never funnel rows through a single partition."""

import pytest

from streamlens.plans import connect, logs, words
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_window_alerts_read_only_needed_columns(spark):
    plan = logs.log_window_alerts(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    reads = {line.split("ReadSchema:")[1].strip() for line in plan.split("\n") if "ReadSchema:" in line}
    assert reads == {"struct<kafka_partition:int,kafka_offset:bigint,ingest_time:timestamp,value:string>"}
