"""A two-way FM-index over word numbers that lists all short phrases with their counts.

The text is kept as two Burrows-Wheeler transforms, one of the text and one
of its reverse.  A phrase is an interval in both.  The words found before the
rows of its first interval are its extensions to the left, those found before
the rows of the second its extensions to the right; each extension yields
both intervals of the longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def stable_order(keys: np.ndarray, bound: int) -> np.ndarray:
    """The stable sorting order of non-negative ``keys`` below ``bound``.

    Where key and place fit into one 64-bit number together they are sorted
    as such, which is several times faster.
    """
    bits = max(1, len(keys) - 1).bit_length()
    if bits + int(bound).bit_length() > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


class _Side(NamedTuple):
    before: np.ndarray  # the word before each row's suffix
    step: np.ndarray    # the row of the suffix that starts with that word


def _side(text: np.ndarray, depth: int) -> _Side:
    """Transform ``text``; rows are in the order of their first ``depth`` words."""
    n, rank, known = len(text), text, 1
    while known < depth:
        more = min(known, depth - known)
        key = rank * (n + 1)
        key[:n - more] += rank[more:] + 1
        order = stable_order(key, (n + 1) ** 2)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) > 0)
        known += more
    before = text[stable_order(rank, n + 1) - 1]
    step = np.empty(n, np.int64)
    step[stable_order(before, n + 1)] = np.arange(n)
    return _Side(before, step)


class Phrases(NamedTuple):
    """Different phrases of one length."""

    words: np.ndarray  # one row of word numbers per phrase
    count: np.ndarray
    left: np.ndarray   # first row of each phrase's interval in the text's transform
    right: np.ndarray  # and in that of the reversed text


class PhraseIndex:
    """``text`` holds word numbers from 1, smaller than its length; 0 ends a phrase and comes last."""

    def __init__(self, text: np.ndarray, max_words: int):
        assert len(text) and text[-1] == 0
        # The reversed text ends with 0 too.
        turned = np.append(text[-2::-1], 0)
        depth = max(1, max_words - 1)
        self.text, self.max_words = text, max_words
        self.sides = _side(text, depth), _side(turned, depth)

    def _extend(self, found: Phrases, leftwards: bool) -> Phrases:
        """All phrases with one more word on the given side."""
        side = self.sides[0 if leftwards else 1]
        low, other = (found.left, found.right) if leftwards else (found.right, found.left)
        owner = np.repeat(np.arange(len(low)), found.count)
        begin = np.cumsum(found.count) - found.count
        rows = np.arange(len(owner)) + (low - begin)[owner]
        many = len(self.text) + 1
        key = owner * many + side.before[rows]
        order = stable_order(key, len(low) * many)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        count = np.diff(np.append(first, len(key)))
        word, source = key[first] % many, key[first] // many
        # Words that sort lower come first inside the other interval.
        near, far = side.step[rows[order[first]]], other[source] + first - begin[source]
        keep = word > 0
        words = found.words[source[keep]]
        grown = np.column_stack([word[keep], words] if leftwards else [words, word[keep]])
        near, far = near[keep], far[keep]
        return Phrases(grown, count[keep], near if leftwards else far, far if leftwards else near)

    def phrases(self) -> Iterator[Phrases]:
        """The different phrases of 1, 2 ... ``max_words`` words, grown to the left and right in turn."""
        size = np.bincount(self.text)
        low = np.cumsum(size) - size
        word = np.flatnonzero(size[1:]) + 1
        found = Phrases(word[:, None], size[word], low[word], low[word])
        yield found
        for grown in range(1, self.max_words):
            found = self._extend(found, leftwards=grown % 2 == 1)
            yield found
