"""Whole Arrow batches of texts cut into numbered words, in numpy.

A table of 256 entries says what each UTF-8 byte becomes: a space ends a
word, a line feed ends a word and the phrase it is in, anything else belongs
to a word.  Bytes of characters beyond ASCII stand for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, BREAK = 32, 10


def byte_table(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """A byte table that lower-cases A to Z and ends words at the given bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(spaces)] = SPACE
    table[list(breaks)] = BREAK
    return table


# Words of ASCII letters and digits and of any other character beyond ASCII.
LETTERS_AND_DIGITS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of text, which bounds the memory that its words take.

    A single longer text makes a slice of its own.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=0))
    for low, high in zip([0, *edges], [*edges, len(batch)]):
        if low < high:
            yield batch.slice(low, high - low)


class Words(NamedTuple):
    """The words of several texts one after another."""

    names: pa.Array      # each different word
    codes: np.ndarray    # per word, its place in ``names``
    ends: np.ndarray     # per text, where its words end
    phrase: np.ndarray   # per word, a number that changes with each break and text


def split_texts(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of each text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    raw, bounds = table[raw], bounds - bounds[0]
    inside = (raw != SPACE) & (raw != BREAK)
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    edge[bounds[:-1][bounds[:-1] < len(raw)]] = inside[bounds[:-1][bounds[:-1] < len(raw)]]
    starts = np.flatnonzero(edge)
    letters = np.cumsum(inside, dtype=np.int64)
    offsets = np.append(letters[starts] - 1, letters[-1] if len(raw) else 0)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    coded = words.dictionary_encode()
    ends = np.searchsorted(starts, bounds[1:])
    breaks = np.searchsorted(np.flatnonzero(raw == BREAK), starts) + np.repeat(
        np.arange(len(ends)), np.diff(ends, prepend=0))
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, breaks)
