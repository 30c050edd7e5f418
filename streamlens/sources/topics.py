"""Message-topic inputs.

A topic is consumed either live (Kafka, through Structured Streaming) or as a
landed table with the columns ``kafka_partition, kafka_offset, ingest_time,
topic, value``.  Replays after a consumer restart store the same message
(same partition and offset) more than once; :func:`distinct_messages` keeps
one copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

# Total arrival order of messages: broker time, then partition and offset.
ARRIVAL_ORDER = ("ingest_time", "kafka_partition", "kafka_offset")

MESSAGE_KEY = ("kafka_partition", "kafka_offset")

TOPIC_SCHEMA = ("kafka_partition int, kafka_offset bigint, ingest_time timestamp, "
                "topic string, value string")


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet``.

    With ``spread``, a table stored in fewer splits than the session's
    default parallelism (a small file or a single row group) is spread
    round-robin over that many partitions, so that CPU-heavy decoding uses
    every core.  Large tables already have enough splits and are left as
    read."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def distinct_messages(df: DataFrame, key=MESSAGE_KEY) -> DataFrame:
    """One row per message key.

    Stored copies of a message are identical in every column, and every
    derived column is a function of the row, so de-duplicating whole rows is
    exact.  Whole-row ``distinct`` runs as a hash aggregate with map-side
    combining; de-duplicating on the key alone would need a sort-based
    aggregate to keep the string columns.  Map columns cannot be grouped, so
    frames holding them fall back to the key.  Apply row-wise filters and
    projections first: the shuffle then carries only what is still needed."""
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.dropDuplicates(list(key))
    return df.distinct()


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Read a Kafka topic as a stream shaped like a landed topic table.

    Offsets are tracked in the query checkpoint, so a restarted query resumes
    where it stopped.  Extra ``options`` are passed to the Kafka source (for
    example ``kafka.security.protocol``)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return (reader.load()
            .select(F.col("partition").cast("int").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    F.col("timestamp").alias("ingest_time"),
                    F.col("topic"),
                    F.col("value").cast("string").alias("value")))


def topic_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       schema: str = TOPIC_SCHEMA) -> DataFrame:
    """Stream landed topic files (Parquet) as they appear in ``path``.

    The schema is fixed, never inferred.  ``max_files_per_trigger`` bounds the
    size of each micro-batch."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
