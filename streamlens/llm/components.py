"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root, scratch_path, shuffles_freed


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and go on from there."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, as compressed columns: for wide rows, whose partitioning does not matter later."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def interim_storage(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A function like :func:`stored` for rows that only the steps inside the block need.

    Their files are removed when the block ends, and each query inside it
    drops its shuffle files, so that a job takes the disk of its largest step.
    """
    root, number = scratch_path(spark, "interim"), count()

    def keep(rows: DataFrame, compression: str = "zstd") -> DataFrame:
        path = f"{root}/{next(number)}"
        rows.write.option("compression", compression).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        with shuffles_freed(spark):
            yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node next to it.

    ``links`` holds (node, other) rows; with ``only_larger`` just the
    neighbours above the node are relinked.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    joined = links.join(least, "node")
    if only_larger:
        joined = joined.where("other > node")
    return joined.select(F.col("other").alias("node"), F.col("least").alias("other"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it can reach.

    Only nodes with a link to another node occur.  Each round turns every
    neighbourhood into a star around its smallest member, first towards
    larger neighbours and then towards smaller ones, until nothing changes;
    the number of rounds grows with the logarithm of the longest chain.
    Links never outnumber those given, and no node's neighbours meet in one
    task: minima are pre-aggregated and the joins can be split.
    """
    stars = cut_lineage(links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
    ).where("node <> other").distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("component")).union(
                stars.select("other", "other").distinct())
        before = state
        both = stars.union(stars.select("other", "node"))
        large = _towards_smallest(both, only_larger=True).where("node <> other").distinct()
        down = large.select(F.greatest("node", "other").alias("node"),
                            F.least("node", "other").alias("other"))
        lowest = down.groupBy("node").agg(F.min("other").alias("least"))
        small = down.join(lowest, "node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other")
        stars = cut_lineage(small.union(
            lowest.select("node", F.col("least").alias("other"))).select(
                F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
        ).distinct())
