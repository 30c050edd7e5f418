"""Personal data in texts: fixed patterns and a trained character tagger.

The patterns find the usual notations of e-mail addresses, IP addresses, card
and phone numbers.  A bidirectional LSTM with CRF transitions adds spans in
other notations.  It reads every overlapping window of the whole text.  The
parts of a span that neighbouring windows tag are joined, and the spans of a
text are reconciled by the highest total score.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.spans import SPANS, best_disjoint, merged
from streamlens.llm.tagger import CLASSES, Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
ORDER = {kind: i for i, kind in enumerate(KINDS)}
WINDOW, OVERLAP = 240, 48
TRAINED_WINDOW = 144
SPELLED = "atdo"  # letters of "at" and "dot", which the tagger tells from others
TRAINING_TEXTS = 400     # bound of the sample that training windows are cut from
TRAINING_CHARACTERS = 4_000  # read of each of them
TRAINING_WINDOWS = 12_000

_LOCAL = r"[A-Za-z0-9._%+-]"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# A run that fails from its start fails from everywhere inside, so only starts count.
_EMAIL = re.compile(rf"(?<!{_LOCAL}){_LOCAL}++{_DOMAIN}")
_EMAIL_HERE = re.compile(rf"{_LOCAL}++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WRITTEN_EMAIL = re.compile(r"\w ?(@|[(\[] ?at ?[)\]]) ?\w.*(\.|dot).*\w|^[\w.%+-]+ at [\w-]+( dot [\w-]+)+$")
_ANCHOR = re.compile(r"[0-9@]|[(\[] ?at ?[)\]]")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn_valid(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while text.find("@", at) >= 0:
        found = _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed patterns find, leftmost and disjoint per kind."""
    found = [(*span, "email") for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _made_up(r: random.Random) -> tuple[str, str | None]:
    """An invented value and its kind; None for look-alikes that are no personal data."""
    def number(n: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(n))

    def name(longest: int = 9) -> str:
        return "".join(r.choice("abcdefghiklmnoprstuvwz") for _ in range(r.randint(2, longest)))

    kind = r.choice([*KINDS, None, None])
    if kind == "email":
        who, host, end = r.choice([name(), name() + "." + name(), name() + number(2)]), name(), r.choice(["com", "org", "net", "de"])
        at, dot = r.choice([("@", "."), ("@", "."), ("@", "."), (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("[at]", "[dot]"),
                            ("(at)", "."), (" @ ", "."), (" @ ", "."), (" [at] ", "."), (" at ", " dot "), (" at ", " dot "), (" at ", " dot ")])
        if r.random() < 0.4:  # long ones, with several parts on both sides
            who = ".".join(name(14) for _ in range(r.randint(2, 4)))
            host = r.choice([".", dot]).join(name(14) for _ in range(r.randint(1, 4)))
        return who + at + host + dot + end, kind
    if kind == "ip":
        parts = [str(r.randint(0, 255)) for _ in range(4)]
        return r.choice([".", ".", "[.]"]).join(parts), kind
    if kind == "card":
        return r.choice([" ", "-", "", ".", "  "]).join(number(4) for _ in range(4)), kind
    if kind == "phone":
        a, b, c = number(3), number(3), number(4)
        return r.choice([f"+{r.randint(1, 99)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}",
                         f"+{r.randint(1, 99)} {a} {b} {c}", f"00{r.randint(10, 99)} {a} {b}{c}"]), kind
    return r.choice([number(r.randint(1, 6)), f"{r.randint(1, 9)}.{r.randint(0, 9)}", f"20{number(2)}-{number(2)}-{number(2)}",
                     f"{number(2)}.{number(2)}.20{number(2)}", f"{number(2)}:{number(2)}", f"{number(1)},{number(3)}.{number(2)}",
                     f"{r.randint(1, 9)}.{r.randint(0, 20)}.{r.randint(0, 9)}", "$" + number(3), number(8), "#" + number(4), "@" + name(),
                     f'"{r.getrandbits(160):040x}"', f"{r.getrandbits(64):016x}"]), None


def training_windows(labelled: Iterable[tuple[str, list[tuple[int, int, str]]]],
                     count: int = TRAINING_WINDOWS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of windows cut from labelled texts.

    Every other window gets invented values, in many notations, between its words.
    """
    r, texts = random.Random(seed), [(t, s) for t, s in labelled if t] or [("no text at hand ", [])]
    x, y = np.zeros((count, TRAINED_WINDOW), np.uint8), np.zeros((count, TRAINED_WINDOW), np.int64)
    for i in range(count):
        text, spans = r.choice(texts)
        if spans and i % 2:
            start = max(0, r.choice(spans)[0] - r.randint(0, TRAINED_WINDOW // 2))
            text = text[start:start + TRAINED_WINDOW]
            spans = [(s - start, e - start, k) for s, e, k in spans]
        else:
            start = r.randint(0, max(0, len(text) - TRAINED_WINDOW))
            text, spans = _ANCHOR.sub("e", text[start:start + TRAINED_WINDOW]), []
            place = text.find(" ", r.randint(0, TRAINED_WINDOW)) + 1
            value, kind = _made_up(r)
            text = text[:place] + value + r.choice([" ", ". ", ", "]) + text[place:]
            if kind:
                spans = [(place, place + len(value), kind)]
            if kind == "email" and r.random() < 0.4:  # a window that begins inside the value
                shift = place + r.randint(1, len(value) - 1)
                text, spans = text[shift:], [(place - shift, place + len(value) - shift, kind)]
            text = text[:TRAINED_WINDOW]
        x[i, :len(text)] = character_classes(text, SPELLED)
        for s, e, k in spans:
            if e > 0 and s < len(text):
                y[i, max(0, s):min(e, len(text))] = 1 + ORDER[k]
    return x, y


def train(labelled: Iterable[tuple[str, list[tuple[int, int, str]]]]) -> Tagger:
    """A tagger trained on texts with labelled (start, end, kind) spans."""
    return Tagger(1 + len(KINDS), classes=CLASSES + len(SPELLED)).fit(*training_windows(labelled))


def _plausible(value: str, kind: str) -> bool:
    n = len(_digits(value))
    if kind == "email":
        return bool(_WRITTEN_EMAIL.search(value)) and "\n" not in value
    if kind == "ip":
        parts = re.findall(r"[0-9]+", value)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if re.search(r"[A-Za-z]", value):
        return False
    return luhn_valid(_digits(value)) and 12 <= n <= 19 if kind == "card" else 9 <= n <= 15


def _joined(parts: list[tuple[int, int, int, np.ndarray, bool, bool]]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(tag, start, end, lead) of the spans whose (tag, start, end, lead, cut before, cut after) parts are given.

    A part that a window's edge cuts off goes on in what the next window tags there.
    """
    whole = None
    for part in sorted(parts, key=lambda p: p[:3]):
        if whole and whole[0] == part[0] and part[1] <= whole[2] and (whole[5] or part[4]):
            if part[2] > whole[2] or part[2] == whole[2] and not part[5]:
                whole = (*whole[:2], part[2], np.concatenate([whole[3][:part[1] - whole[1]], part[3]]), whole[4], part[5])
            continue
        if whole:
            yield whole[:4]
        whole = part
    if whole:
        yield whole[:4]


def tagged_spans(texts: list[str], model: Tagger, batch: int = 512) -> list[list[tuple[int, int, str]]]:
    """Per text, the disjoint spans that the tagger finds in its windows."""
    classes = [character_classes(text, SPELLED) for text in texts]
    places = [(i, s) for i, text in enumerate(classes) for s in range(0, max(len(text) - OVERLAP, 1), WINDOW - OVERLAP)]
    places.sort(key=lambda place: len(classes[place[0]]) - place[1])  # windows of one length go together
    parts: list[list] = [[] for _ in texts]
    for first in range(0, len(places), batch):
        windows = [classes[i][s:s + WINDOW] for i, s in places[first:first + batch]]
        x = np.zeros((len(windows), max(map(len, windows))), np.uint8)
        for row, window in enumerate(windows):
            x[row, :len(window)] = window
        tags, lead = model.decode(x)
        for row in np.flatnonzero(tags.any(1)):
            (i, s), end = places[first + row], len(windows[row])
            edges = np.flatnonzero(np.diff(tags[row, :end], prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                if tags[row, a]:
                    parts[i].append((int(tags[row, a]), int(s + a), int(s + b), lead[row, a:b],
                                     bool(a == 0 and s > 0), bool(b == end and s + end < len(texts[i]))))
    found: list[list] = [[] for _ in texts]
    for i, text in enumerate(texts):
        for tag, start, end, lead in _joined(parts[i]):
            value = text[start:end]
            a, b = len(value) - len(value.lstrip(" .,;:")), len(value.rstrip(" .,;:"))
            if a < b and _plausible(value[a:b], KINDS[tag - 1]):
                found[i].append((round(float(lead[a:b].sum()), 3), start + a, start + b, KINDS[tag - 1]))
    return [best_disjoint(f for f in spans if f[0] > 0) for spans in found]


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       model: Tagger | None = None) -> DataFrame:
    """(doc_id, spans): all spans of each whole text, by start and kind.

    ``base`` tells the patterns' spans from the tagger's, which never overlap
    them.  Positions are code points.  Null texts are empty and have no
    spans; repeated rows give repeated rows.  Without a model one is trained
    on at most ``TRAINING_TEXTS`` texts, labelled by the patterns.
    """
    if model is None:
        sample = [t for t, in docs.select(F.substring(text, 1, TRAINING_CHARACTERS)).limit(TRAINING_TEXTS).collect() if t]
        model = train((t, pattern_spans(t)) for t in sample)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.Series([merged(pattern_spans(t), more, ORDER)
                             for t, more in zip(texts, tagged_spans(texts, model))], dtype=object)

    return docs.select(F.col(doc_id), find(F.col(text)).alias("spans"))
