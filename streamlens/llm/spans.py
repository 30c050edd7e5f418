"""Helpers for operators that find spans of text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans of ``kind`` the fixed patterns gave."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def best_disjoint(found: Iterable[tuple[float, int, int, str]]) -> list[tuple[int, int, str]]:
    """Of scored (score, start, end, kind) spans, the disjoint ones with the highest total score."""
    spans = sorted(set(found), key=lambda s: (s[2], s[1]))
    best: list[tuple[float, int]] = [(0.0, -1)]  # total of the first i spans; the last one taken
    before = []
    for i, (score, start, _, _) in enumerate(spans):
        low, high = 0, i
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if spans[middle][2] <= start else (low, middle)
        before.append(low)
        with_it = best[low][0] + score
        best.append((with_it, i) if with_it > best[i][0] else (best[i][0], -1))
    chosen, i = [], len(spans)
    while i:
        if best[i][1] >= 0:
            chosen.append(spans[i - 1][1:])
            i = before[i - 1]
        else:
            i -= 1
    return chosen[::-1]


def merged(base: list[tuple[int, int, str]], more: list[tuple[int, int, str]],
           order: dict[str, int]) -> list[tuple[str, int, int, bool]]:
    """Base spans and those of ``more`` that touch none of them, by start and kind."""
    free = []
    taken = sorted((s, e) for s, e, _ in base)
    at, reach = 0, -1
    for start, end, kind in sorted(more):
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            free.append((kind, start, end, False))
    rows = [(kind, start, end, True) for start, end, kind in base] + free
    return sorted(rows, key=lambda r: (r[1], order[r[0]], r[2]))
