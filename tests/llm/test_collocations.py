"""Phrase mining against a plain count of made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamlens.llm import collocations
from streamlens.llm.phrase_index import PhraseIndex

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, max_words, min_count, covered, top):
    found, sizes, ranked = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                found.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    chosen = {p: a for p, a in found.items() if len(p) > 2 and a >= min_count}
    dropped = {(p[0], *p[i:i + size]) for p, a in chosen.items() for size in range(2, len(p) - 1)
               for i in range(1, len(p) - size + 1) if 100 * a >= covered * chosen[(p[0], *p[i:i + size])]}
    for phrase, a in chosen.items():
        if phrase not in dropped:
            lang, words = phrase[0], phrase[1:]
            cuts = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, sizes[lang], -score) for lang, all_ in ranked.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(all_)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two languages and none, with copies and odd texts."""
    r = random.Random(7)
    words = ["New", "york", "city", "the", "of", "é中", "x-1", "a", "b\x1f", "THE"]
    texts = [(r.choice(["en", "fr", None]), "".join(
        r.choice(words[:r.choice([3, 10])]) + r.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "  "])
        for _ in range(r.randint(0, 90)))) for _ in range(60)]
    return [*texts, *texts[:9], ("en", None), ("en", ""), ("fr", " .,\n"), ("en", "go " * 500), ("odd", "x")]


@pytest.mark.parametrize("max_words, covered, top", [(3, 50, 2000), (3, 90, 7), (4, 30, 2000), (2, 50, 3)])
def test_collocations_match_a_plain_count(spark, rows, max_words, covered, top):
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows],
                                 "lang string, text string, n int, phrase string").repartition(3)
    got = collocations.collocations(docs, max_words, 10, covered, top)
    assert got.columns == COLUMNS
    assert {tuple(r) for r in got.collect()} == plain_collocations(rows, max_words, 10, covered, top)


def test_shards_share_their_counts(spark, rows, monkeypatch):
    """Phrases that are rare in every shard but not in the corpus are found."""
    monkeypatch.setattr(collocations, "SHARD_BYTES", 300)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert {tuple(r) for r in collocations.collocations(docs).collect()} == plain_collocations(rows, 3, 10, 50, 2000)


def test_no_documents_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_index_lists_every_short_phrase():
    r = np.random.default_rng(3)
    for _ in range(100):
        size, depth = int(r.integers(0, 40)), int(r.integers(1, 6))
        text = np.append(r.integers(0, min(int(r.integers(1, 6)), size) + 1, size), 0)
        got = [(tuple(w), c) for p in PhraseIndex(text, depth).phrases()
               for w, c in zip(p.words.tolist(), p.count.tolist())]
        want = Counter(tuple(text[i:i + d].tolist()) for d in range(1, depth + 1)
                       for i in range(size - d + 1) if text[i:i + d].all())
        assert len(got) == len(want) and dict(got) == want
