"""State tables that ``foreachBatch`` jobs carry from one micro-batch to the next.

Each micro-batch saves its tables to ``<path>/<table>/batch_id=<n>`` and reads
those of the latest earlier batch.  Spark replays an unfinished batch with the
same id and the same input after a restart, so re-running it reads the same
previous state and overwrites the same folders: the job is exactly-once
without any transaction support in the storage.

Only the newest snapshots are needed.  A running job deletes the older ones
that it wrote itself; of an earlier run the last few stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARK = "saved"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class Snapshots:
    """The tables of one job, saved together; ``schemas`` names them with their columns."""

    def __init__(self, path: str, schemas: dict[str, str], keep: int = 2):
        self.path, self.schemas, self.keep = path, schemas, keep
        self._written: list[int] = []

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest complete snapshot, or the newest one before a batch."""
        p, fs = _fs(spark, f"{self.path}/{MARK}")
        if not fs.exists(p):
            return None
        ids = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
               if s.getPath().getName().startswith("batch_id=") and fs.exists(s.getPath().suffix("/_SUCCESS"))]
        return max((i for i in ids if before is None or i < before), default=None)

    def read(self, spark: SparkSession, batch_id: int | None) -> dict[str, DataFrame]:
        """The tables as saved with a batch; empty ones for none."""
        if batch_id is None:
            return {name: spark.createDataFrame([], schema) for name, schema in self.schemas.items()}
        return {name: spark.read.schema(schema).parquet(f"{self.path}/{name}/batch_id={batch_id}")
                for name, schema in self.schemas.items()}

    def save(self, spark: SparkSession, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Save all tables, then mark the snapshot complete and delete what is no longer needed."""
        for name in self.schemas:
            write_batch(tables[name], f"{self.path}/{name}", batch_id)
        write_batch(spark.range(1), f"{self.path}/{MARK}", batch_id)
        self._written = [i for i in self._written if i != batch_id] + [batch_id]
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            for name in (MARK, *self.schemas):
                p, fs = _fs(spark, f"{self.path}/{name}/batch_id={old}")
                fs.delete(p, True)
