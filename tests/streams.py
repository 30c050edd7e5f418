"""Helpers for stream tests: a landed topic cut into arrival-ordered files."""

from pyspark.sql import functions as F

from streamlens.operators.ordered import running_count, seconds_bucket
from streamlens.sources.topics import ARRIVAL_ORDER, TOPIC_SCHEMA, read_table


def write_chunks(spark, folder, table, out, n_chunks, first, last):
    """Test input: the table's rows cut into files by arrival order."""
    raw = read_table(spark, folder, table, spread=False).withColumn("_b", seconds_bucket("ingest_time", 3600))
    ranked = running_count(raw, order=list(ARRIVAL_ORDER), bucket=["_b"], out="_rank").cache()
    total = ranked.count()
    for i in range(first, last):
        lo, hi = i * total // n_chunks, (i + 1) * total // n_chunks
        (ranked.where((F.col("_rank") > lo) & (F.col("_rank") <= hi)).drop("_rank", "_b")
         .coalesce(1).write.parquet(f"{out}/{i:05d}"))


def topic_stream(spark, src):
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
