"""Sharding of documents by a k-d tree over their metadata.

A node is split along the dimension in which its documents spread widest, at
the weighted median of that dimension, until each leaf holds its share of the
bytes.  Medians are exact and distributed: a few grouped sums per level narrow
the cut down bit by bit, and only those sums reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import cut_lineage
from streamlens.llm.numbering import number_within

COORDINATE_BITS = 31
STEP_BITS = 12
ROWS_PER_BUCKET = 50_000


def _as_number(docs: DataFrame, dimension: str) -> Column:
    """A double that sorts as the column does; texts by their first six bytes."""
    if docs.schema[dimension].dataType.typeName() == "string":
        padded = F.rpad(F.hex(F.col(dimension)), 12, "0")
        return F.conv(F.substring(padded, 1, 12), 16, 10).cast("double")
    return F.col(dimension).cast("double")


def _medians(rows: DataFrame, targets: dict[int, float]) -> dict[int, int]:
    """Per node, the ``key`` up to which the sizes sum most nearly to the target.

    Rounds of ``STEP_BITS`` bits each: sums per prefix of the key say in which
    prefix the target lies, and the next round looks only there.
    """
    bits = 2 * COORDINATE_BITS
    found, below = {n: 0 for n in targets}, {n: 0 for n in targets}
    while bits:
        step = min(STEP_BITS, bits)
        bits -= step
        inside = reduce(lambda a, b: a | b, [
            (F.col("node") == n) & (F.shiftright("key", bits + step) == prefix) for n, prefix in found.items()])
        sums: dict[int, list[tuple[int, int]]] = {n: [] for n in targets}
        for n, prefix, size in rows.where(inside).groupBy(
                "node", F.shiftright("key", bits).alias("prefix")).agg(F.sum("size")).collect():
            sums[n].append((prefix, size))
        for n, parts in sums.items():
            for prefix, size in sorted(parts):
                found[n] = prefix
                if below[n] + size >= targets[n]:
                    break
                below[n] += size
            else:  # rounding: the last prefix stays
                below[n] -= size
        # The last prefix reaches the target; leave it out where that is nearer.
        if not bits:
            for n, parts in sums.items():
                own = dict(parts)[found[n]]
                if targets[n] - below[n] < below[n] + own - targets[n] and below[n]:
                    found[n] -= 1
    return found


def shard_documents(docs: DataFrame, dimensions: list[str], shards: int | None = None,
                    target_bytes: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the text's UTF-8 bytes plus 8.  Give the number of shards or
    the bytes that one should hold.  Sizes come out equal up to about one
    document; ``slot`` numbers a shard's documents from 0.  Null texts have no
    bytes and no checksum other than that of an empty text; nulls in a
    dimension sort first.  Equal texts may be split over shards, so a large
    group of copies does not swell one.  An empty table gives no rows.
    """
    text_or_none = F.coalesce(F.col(text), F.lit(""))
    numbers = [_as_number(docs, d) for d in dimensions]
    rows = cut_lineage(docs.select(
        F.col(doc_id).alias("id"), (F.octet_length(text_or_none) + 8).cast("long").alias("size"),
        F.crc32(text_or_none).alias("text_crc32"),
        *[n.alias(f"d{i}") for i, n in enumerate(numbers)]))
    names = [f"d{i}" for i in range(len(dimensions))]
    total, count, *ends = rows.agg(F.sum("size"), F.count(F.lit(1)), *[
        f(n) for n in names for f in (F.min, F.max)]).first()
    total = total or 0
    shards = shards or max(1, math.ceil(total / (target_bytes or total or 1)))

    # Each dimension becomes a whole number over the table's range, and the
    # document's hash breaks ties, so that a median can cut anywhere.
    top = (1 << COORDINATE_BITS) - 1
    tie = F.xxhash64("id").bitwiseAND(top)
    def scaled(i: int) -> Column:
        low, high = ends[2 * i], ends[2 * i + 1]
        if low is None or high == low:
            return tie
        place = F.floor((F.coalesce(F.col(names[i]), F.lit(low)) - low) / F.lit(high - low) * top)
        return place.cast("long") * (top + 1) + tie
    placed = rows.select("id", "size", "text_crc32", F.lit(1).alias("node"),
                         *[scaled(i).alias(n) for i, n in enumerate(names)])

    leaves = {1: shards}  # by node number, the shards it is to become; children are 2n and 2n + 1
    while count and any(k > 1 for k in leaves.values()):
        open_nodes = [n for n, k in leaves.items() if k > 1]
        extents = placed.where(F.col("node").isin(open_nodes)).groupBy("node").agg(
            F.sum("size"), *[F.max(n) - F.min(n) for n in names]).collect()
        widest = {n: names[spreads.index(max(spreads))] for n, _, *spreads in extents}
        key = reduce(lambda c, n: c.when(F.col("node") == n, F.col(widest[n])), widest, F)
        targets = {n: size * (leaves[n] // 2) / leaves[n] for n, size, *_ in extents}
        cuts = _medians(placed.select("node", "size", key.alias("key")), targets)
        upper = reduce(lambda c, n: c.when(F.col("node") == n, F.col(widest[n]) > cuts[n]), cuts, F)
        placed = cut_lineage(placed.withColumn("node", F.coalesce(
            2 * F.col("node") + upper.cast("int"), F.col("node"))))
        for n in open_nodes:
            k = leaves.pop(n)
            if n in cuts:  # a node without documents has no children
                leaves |= {2 * n: k // 2, 2 * n + 1: k - k // 2}
    numbers_of = {n: i for i, n in enumerate(sorted(leaves, key=lambda n: bin(n)[3:]))}
    shard = reduce(lambda c, n: c.when(F.col("node") == n, F.lit(numbers_of[n])), numbers_of, F)
    placed = placed.select(
        F.col("id").alias(doc_id), "size", "text_crc32", shard.cast("int").alias("shard"))
    return number_within(placed, "shard", F.col(doc_id), "slot", 1 + count // ROWS_PER_BUCKET)
