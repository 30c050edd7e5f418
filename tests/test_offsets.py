"""Offset ranges against a plain set of offsets."""

import random

from streamlens.streaming import offsets


def test_ranges_hold_exactly_the_taken_offsets(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 16)
    r, seen = random.Random(2), set()
    taken = spark.createDataFrame([], offsets.TAKEN_SCHEMA)
    for step in range(4):
        batch = [(r.randint(0, 2), r.randint(step * 20, step * 20 + 60)) for _ in range(80)]
        messages = spark.createDataFrame(batch, "kafka_partition int, kafka_offset bigint")
        fresh = {tuple(x) for x in offsets.not_taken(messages, taken).collect()}
        assert fresh == set(batch) - seen
        seen |= set(batch)
        rows = offsets.taken_with(taken, messages).collect()
        assert {(p, o) for p, a, b in rows for o in range(a, b + 1)} == seen
        assert not {(p, b + 1) for p, _, b in rows} & seen and not {(p, a - 1) for p, a, _ in rows} & seen
        taken = spark.createDataFrame(rows, offsets.TAKEN_SCHEMA)
