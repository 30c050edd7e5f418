"""Packing tokenised documents into training sequences of a fixed length.

Few-document length patterns that fill a sequence are enumerated, their
repeat counts are fitted to the histogram of lengths by non-negative least
squares, rounded down, and what is left over is packed best fit first.  All
of that works on the histogram, whose size is bounded by the sequence length;
Spark then gives each piece its rank among pieces of its length, and the
rank's place in the plan.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import cut_lineage
from streamlens.llm.numbering import number_within
from streamlens.llm.tokens import SPACE, split_texts, text_slices

END_OF_DOCUMENT = 1
CACHED_WORDS = 1_000_000  # per worker; about 150 MB
ROWS_PER_BUCKET = 50_000
_WHITE_SPACE = np.arange(256, dtype=np.uint8)
_WHITE_SPACE[list(b"\t\n\r")] = SPACE


class WordTokenizer:
    """Token ids of texts whose vocabulary never crosses white space, cached by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._index.update(zip(words, range(len(self._index), len(self._index) + len(words))))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, np.array([i for ids in found for i in ids], np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end.

        Each different word is looked up once.
        """
        if len(self._index) > CACHED_WORDS:
            self._forget()
        words = split_texts(texts, _WHITE_SPACE)
        names = words.names.to_pylist()
        unseen = [word for word in names if word not in self._index]
        if unseen:
            self._learn(unseen)
        at = np.fromiter(map(self._index.__getitem__, names), np.int64, len(names))[words.codes]
        sizes = self._sizes[at]
        ends = np.cumsum(sizes)
        shift = np.repeat(self._starts[at] - ends + sizes, sizes)
        shift += np.arange(len(shift))
        return self._ids[shift], np.append(0, ends)[words.ends]


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a worker process, so that its cache outlives a task."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens, cut only where too long.

    A document is its token ids and an end mark; null text is empty.
    ``tokenizer`` is a tokenizer file that every worker can read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_tokenizer(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, ends = encoder.encode(part.column("text"))
                ids = np.insert(ids, ends, END_OF_DOCUMENT).astype("<u4", copy=False)
                ends = ends + np.arange(1, len(ends) + 1)
                lengths = np.diff(ends, prepend=0)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(ends)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                first = (ends - lengths)[row] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def _patterns(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Patterns of at most four documents whose last one is the longest that still fits."""
    present = lengths.tolist()
    middles = sorted({present[int(q * (len(present) - 1))] for q in np.linspace(0, 1, 12)})
    found = set()

    def close(pattern: tuple[int, ...]) -> None:
        room = capacity - sum(pattern)
        at = bisect.bisect_right(present, room)
        if at:
            found.add(tuple(sorted((*pattern, present[at - 1]), reverse=True)))
        elif room >= 0:
            found.add(tuple(sorted(pattern, reverse=True)))

    for length in present:
        close((length,))
        for middle in middles:
            if length + middle <= capacity:
                close((length, middle))
                if length + 2 * middle <= capacity:
                    close((length, middle, middle))
    return sorted(found)


def _repeat_counts(patterns: list[tuple[int, ...]], wanted: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients.

    ``wanted`` is the number of documents of each length.
    """
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.array([n for p in patterns for n in p])

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(length, x[owner], len(wanted))

    def back(r: np.ndarray) -> np.ndarray:
        return np.bincount(owner, r[length], len(patterns))

    v = np.ones(len(patterns))
    for _ in range(30):
        v = back(used(v))
        norm = np.linalg.norm(v)
        v /= norm
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(used(y) - wanted) / (1.05 * norm))
        t, old = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y = new + (old - 1) / t * (new - x)
        x = new
    return x


def packing_plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs.

    A row says that the pieces ranked ``rank`` to ``rank + count - 1`` among
    those of ``length`` go to the sequences from ``sequence`` on, one each, at
    ``offset``.  The number of rows depends on the capacity, not on the
    number of pieces.
    """
    left = Counter({n: c for n, c in histogram.items() if c})
    placed: Counter = Counter()
    runs: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def place(pattern: tuple[int, ...], count: int) -> None:
        nonlocal sequence
        offset = 0
        for length in pattern:
            runs.append((length, placed[length], count, sequence, offset))
            placed[length] += count
            left[length] -= count
            offset += length
        sequence += count

    if left:
        patterns = _patterns(np.array(sorted(left)), capacity)
        wanted = np.zeros(capacity + 1)
        wanted[list(left)] = list(left.values())
        repeats = np.floor(_repeat_counts(patterns, wanted)).astype(int)
        for at in np.argsort(-repeats, kind="stable"):
            pattern = patterns[at]
            if sum(pattern) == capacity:  # a pattern with a gap may fill better below
                count = min(repeats[at], *(left[n] // k for n, k in Counter(pattern).items()))
                if count > 0:
                    place(pattern, int(count))
    present = sorted(n for n, c in left.items() if c)
    while present:
        pattern: list[int] = []
        room, below = capacity, len(present)
        while below := bisect.bisect_right(present, room, 0, below):
            length = present[below - 1]
            times = min(left[length], room // length)
            pattern += [length] * times
            room -= length * times
            below -= 1
        place(tuple(pattern), min(left[n] // k for n, k in Counter(pattern).items()))
        present = [n for n in present if left[n]]
    return pd.DataFrame(runs, columns=["length", "rank", "count", "sequence", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their order within a sequence has no gaps."""
    pieces = cut_lineage(pieces)
    histogram = {n: c for n, c in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, capacity)
    buckets = 1 + sum(histogram.values()) // ROWS_PER_BUCKET
    ranked = number_within(pieces, "length", F.struct("id", "piece"), "rank", buckets)
    starts = (plan["length"].to_numpy(np.int64) << 45) + plan["rank"].to_numpy(np.int64)
    rank, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (lengths.to_numpy() << 45) + ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + ranks.to_numpy() - rank[at], "offset": offset[at]})

    return ranked.withColumn("place", place("length", "rank")).select("*", "place.*").drop("rank", "place")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Null and empty texts are one end mark.  Repeated rows are packed each.
    """
    packed = pack_pieces(tokenized_pieces(docs, tokenizer, capacity, doc_id, text), capacity)
    return packed.withColumnRenamed("id", doc_id)
