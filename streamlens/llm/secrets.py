"""Secrets in texts: fixed patterns and a trained character network.

The patterns find assignments, access keys and long hex strings.  A
convolutional network judges every other candidate, a long run of key
characters, together with the text around it.  It reads the whole run in
overlapping windows, and the highest score counts.
Its scores are calibrated on held-out findings, and the threshold is the
highest one that keeps the wanted recall.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.spans import SPANS, merged
from streamlens.llm.tagger import CLASSES, character_classes

KINDS = ("assign", "access", "hex", "key")  # "key" is what the network adds
ORDER = {kind: i for i, kind in enumerate(KINDS)}
CONTEXT, BODY = 24, 48   # characters read before and after a window, and in it
TRAINING_TEXTS = 400     # bound of the sample that contexts for training are cut from
TRAINING_CHARACTERS = 4_000  # read of each of them
TRAINING_FINDINGS = 6_000

_ASSIGN = re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed patterns find, leftmost and disjoint per kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Long runs of key characters."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def _parts(start: int, end: int) -> list[tuple[int, int]]:
    """Windows that overlap by half and cover a candidate; the last one ends with it."""
    last = max(start, end - BODY)
    return [(s, min(end, s + BODY)) for s in [*range(start, last, BODY // 2), last]]


def _windows(found: Iterable[tuple[str, int, int]]) -> np.ndarray:
    """Character classes of context, a part of a candidate and context, at fixed places."""
    found = list(found)
    x = np.zeros((len(found), 2 * CONTEXT + BODY), np.uint8)
    for row, (text, start, end) in zip(x, found):
        before, body, after = text[max(0, start - CONTEXT):start], text[start:end], text[end:end + CONTEXT]
        if before:
            row[CONTEXT - len(before):CONTEXT] = character_classes(before)
        row[CONTEXT:CONTEXT + len(body)] = character_classes(body)
        row[CONTEXT + BODY:CONTEXT + BODY + len(after)] = character_classes(after)
    return x


class KeyNetwork:
    """Character convolution, maximum per part, one hidden layer, one score."""

    def __init__(self, filters: int = 24, width: int = 5, hidden: int = 16, seed: int = 3):
        r = np.random.default_rng(seed)
        self.width = width
        self.p = {"conv": r.normal(0, 0.3, (width, CLASSES, filters)), "cb": np.zeros(filters),
                  "mix": r.normal(0, 0.2, (6 * filters, hidden)), "mb": np.zeros(hidden),
                  "out": r.normal(0, 0.3, hidden), "ob": np.zeros(1)}
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        long = x.shape[1] - self.width + 1
        z = self.p["cb"] + sum(self.p["conv"][k][x[:, k:k + long]] for k in range(self.width))
        a = np.maximum(z, 0)
        parts = [(0, CONTEXT), (CONTEXT, CONTEXT + BODY), (CONTEXT + BODY - self.width, long)]
        tops = [s + a[:, s:e].argmax(1) for s, e in parts]
        pooled = [np.take_along_axis(a, t[:, None], 1)[:, 0] for t in tops]
        means = [a[:, s:e].mean(1) for s, e in parts]
        flat = np.concatenate(pooled + means, 1)
        h = np.maximum(flat @ self.p["mix"] + self.p["mb"], 0)
        return h @ self.p["out"] + self.p["ob"][0], (a, parts, tops, flat, h)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        if not len(x):
            return np.zeros(0)
        scores = np.concatenate([self._forward(x[i:i + 512])[0] for i in range(0, len(x), 512)])
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -50, 50)))

    def fit(self, x: np.ndarray, y: np.ndarray, recall: float = 0.98, steps: int = 250, batch: int = 64,
            rate: float = 0.01) -> KeyNetwork:
        """Train on four fifths; calibrate and set the threshold on the rest."""
        r = np.random.default_rng(9)
        order = r.permutation(len(x))
        held, own = order[:len(x) // 5], order[len(x) // 5:]
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(1, steps + 1):
            pick = r.choice(own, batch)
            score, (a, parts, tops, flat, h) = self._forward(x[pick])
            ds = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y[pick]) / batch
            dh = np.outer(ds, self.p["out"]) * (h > 0)
            g = {"out": h.T @ ds, "ob": np.array([ds.sum()]), "mix": flat.T @ dh, "mb": dh.sum(0)}
            dflat = np.split(dh @ self.p["mix"].T, 6, axis=1)
            da = np.zeros_like(a)
            rows, columns = np.arange(batch)[:, None], np.arange(a.shape[2])[None]
            for (s, e), top, dmax, dmean in zip(parts, tops, dflat[:3], dflat[3:]):
                da[:, s:e] += dmean[:, None] / (e - s)
                da[rows, top, columns] += dmax
            dz = da * (a > 0)
            g["cb"], g["conv"] = dz.sum((0, 1)), np.zeros_like(self.p["conv"])
            for k in range(self.width):
                np.add.at(g["conv"][k], x[pick][:, k:k + a.shape[1]], dz)
            for k, v in g.items():
                first[k] = 0.9 * first[k] + 0.1 * v
                second[k] = 0.99 * second[k] + 0.01 * v * v
                self.p[k] -= rate * (first[k] / (1 - 0.9 ** i)) / (np.sqrt(second[k] / (1 - 0.99 ** i)) + 1e-8)
        score = np.concatenate([self._forward(x[held[i:i + 512]])[0] for i in range(0, len(held), 512)])
        truth = y[held]
        for _ in range(300):  # two-parameter calibration by gradient descent
            miss = 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50))) - truth
            self.slope -= 0.05 * float((miss * score).mean())
            self.shift -= 0.05 * float(miss.mean())
        positive = np.sort(self.probability(x[held])[truth > 0])
        if len(positive):
            self.threshold = float(positive[int((1 - recall) * len(positive))])
        return self


def _made_up(r: random.Random) -> tuple[str, int | None]:
    """An invented candidate and where in it a secret begins, if any; none of them is a real credential."""
    def of(letters: str, n: int) -> str:
        return "".join(r.choice(letters) for _ in range(n))

    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    word = lambda: of("aeiou", 1) + of("rstln", 1) + of(small, r.randint(1, 6))
    if r.random() < 0.5:
        body = r.choice([of(small + large + digits, r.randint(20, 44)), of(small + large + digits + "+/", 40) + "=",
                         of(large + digits, r.randint(20, 32)), of(small + digits, r.randint(20, 40)),
                         of(small + large, r.randint(20, 44))])
        mark = r.choice("/_-=")
        lead = mark.join(word() for _ in range(r.randint(1, 16))) + mark if r.random() < 0.3 else ""
        return lead + r.choice(["", "", "sk_live_", "ghp_", "xoxb-", "key-"]) + body, len(lead)
    if r.random() < 0.4:  # without digits, or nothing else
        mark = r.choice("/_-")
        return r.choice([
            mark.join(word() for _ in range(r.randint(4, 20))), "".join(word().capitalize() for _ in range(r.randint(4, 7))),
            mark.join(word() for _ in range(r.randint(4, 8))).upper(), "".join(word() for _ in range(r.randint(4, 6))),
            r.choice("-=_/+") * r.randint(16, 80), of(digits, r.randint(16, 24))]), None
    return r.choice([
        "-".join(word() for _ in range(r.randint(3, 6))) + "-" + of(digits, r.randint(1, 4)),
        "_".join(word() for _ in range(r.randint(3, 5))) + of(digits, 2), "/".join(word() for _ in range(4)) + "/" + of(digits, 4),
        word() + word() + word() + word() + of(digits, r.randint(1, 4)), f"20{of(digits, 2)}-{of(digits, 2)}-{of(digits, 2)}T{of(digits, 6)}Z",
        "=" * 16 + word() + of(digits, 1), (word() + word() + word() + word()).upper() + of(digits, 2)]), None


def train(texts: Iterable[str], findings: int = TRAINING_FINDINGS, recall: float = 0.98) -> KeyNetwork:
    """A network trained on labelled findings set into contexts from ``texts``."""
    x, y = labelled_findings(texts, findings)
    return KeyNetwork().fit(x, y, recall)


def labelled_findings(texts: Iterable[str], count: int, seed: int = 21) -> tuple[np.ndarray, np.ndarray]:
    r, texts = random.Random(seed), [t for t in texts if t] or ["no text at hand "]
    found, labels = [], []
    for _ in range(count):
        text, (value, begin) = r.choice(texts), _made_up(r)
        secret = begin is not None
        place = text.find(" ", r.randint(0, len(text))) + 1
        before, after = text[max(0, place - CONTEXT):place], text[place:place + CONTEXT]
        lead = r.choice(["", "", "key ", "auth: ", 'credential="', "Bearer "]) if secret else r.choice(["", "", "", "see ", "id: ", 'href="'])
        before += lead
        parts = _parts(len(before), len(before) + len(value))
        # Of a secret's windows, the one that shows most of it.
        part = max(parts, key=lambda p: p[1] - max(p[0], len(before) + begin)) if secret else r.choice(parts)
        found.append((before + value + " " + after, *part))
        labels.append(float(secret))
    return _windows(found), np.array(labels)


def judged_spans(texts: list[str], network: KeyNetwork) -> list[list[tuple[int, int, str]]]:
    """Per text, the candidates that the network takes for secrets."""
    places = [(i, s, e, p) for i, t in enumerate(texts) for s, e in candidates(t) for p in _parts(s, e)]
    found: list[dict[tuple[int, int, str], None]] = [{} for _ in texts]
    for first in range(0, len(places), 4096):
        part = places[first:first + 4096]
        sure = network.probability(_windows((texts[i], *p) for i, _, _, p in part)) >= network.threshold
        for (i, s, e, _), yes in zip(part, sure):
            if yes:
                found[i][s, e, "key"] = None
    return [list(spans) for spans in found]


@dataclass(frozen=True)
class ScanRules:
    recall: float = 0.98  # share of held-out secrets that the threshold must keep


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 network: KeyNetwork | None = None, rules: ScanRules = ScanRules()) -> DataFrame:
    """(doc_id, spans): all spans of each whole text, by start and kind.

    ``base`` tells the patterns' spans from the network's, which never
    overlap them.  Positions are code points.  Null texts are empty and have
    no spans; repeated rows give repeated rows.  Without a network one is
    trained with contexts from at most ``TRAINING_TEXTS`` texts.
    """
    if network is None:
        sample = docs.select(F.substring(text, 1, TRAINING_CHARACTERS)).limit(TRAINING_TEXTS).collect()
        network = train((t for t, in sample), recall=rules.recall)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.Series([merged(pattern_spans(t), more, ORDER)
                             for t, more in zip(texts, judged_spans(texts, network))], dtype=object)

    return docs.select(F.col(doc_id), find(F.col(text)).alias("spans"))
