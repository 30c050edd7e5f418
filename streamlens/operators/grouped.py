"""Per-group Python logic over sorted partitions.

``groupBy().applyInPandas`` calls Python once per group, which costs
milliseconds per call; with many small groups that overhead dominates.
:func:`map_sorted_groups` instead hash-partitions rows by the group key,
sorts each partition by (key, order) and streams it through ``mapInPandas``:
one Python call per partition, and each group's rows arrive contiguous and
in order.  A group cut by an Arrow batch boundary is carried over to the
next batch, so ``fn`` always sees whole groups.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Shipped by value: executors need pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _whole_groups(batches, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame]):
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf.iloc[-1]
        tail = pd.Series(True, index=pdf.index)
        for k in keys:
            tail &= pdf[k].eq(last[k]) | (pdf[k].isna() & pd.isna(last[k]))
        done, carry = pdf[~tail], pdf[tail]
        if len(done):
            for _, group in done.groupby(keys, sort=False, dropna=False):
                yield fn(group)
    if carry is not None and len(carry):
        for _, group in carry.groupby(keys, sort=False, dropna=False):
            yield fn(group)


def map_sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                      partitions: int | None = None) -> DataFrame:
    """Apply ``fn`` to every group of ``keys`` with rows sorted by ``order``."""
    keys, order = list(keys), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartition(n, *keys).sortWithinPartitions(*keys, *order)
    return staged.mapInPandas(lambda it: _whole_groups(it, keys, fn), schema=schema)
