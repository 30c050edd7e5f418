"""Publishing JSON values to a Kafka topic (null message keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def kafka_frame(values: DataFrame, value_col: str = "value") -> DataFrame:
    """The frame the Kafka writer expects: only ``value`` (no key column,
    so every message key is null)."""
    return values.select(values[value_col].cast("string").alias("value"))


def publish(values: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value",
            **options: str) -> None:
    """Batch-publish ``values`` to ``topic``.  Producer settings such as
    ``kafka.linger.ms`` or ``kafka.acks`` are passed through ``options``."""
    writer = (kafka_frame(values, value_col).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(values: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   value_col: str = "value", **options: str):
    """Start a streaming query publishing ``values`` to ``topic``."""
    writer = (kafka_frame(values, value_col).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start()
