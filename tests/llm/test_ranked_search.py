"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamlens.llm import ball_tree, ranked_search
from streamlens.llm.ball_tree import BallTree, Rows

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(docs, queries, top):
    counts, asked = [(i, Counter(terms(t))) for i, t in docs], defaultdict(set)
    for i, t in queries:
        asked[i] |= set(terms(t))
    texts, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    ranking = set()
    for query, words in asked.items():
        scored = []
        for i, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * texts) // max(1, total)
            scored.append((-sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w]), i))
        ranking |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:top], 1)}
    return ranking


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, ties, one long text and odd texts; queries, one of them in two rows."""
    r = random.Random(5)
    words = [a + b for a in ("Ba", "ke", "é", "中", "7x") for b in ("n", "rd", "_st", "-m", "lo ka", "")]
    texts = [" ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(150)]
    docs = list(enumerate([*texts, *texts[:20], *["same text here"] * 30, "ba " * 5000, None, "", " .\0 "]))
    r.shuffle(docs)
    queries = [(i, " ".join(r.choices(words, k=r.randint(1, 12)))) for i in range(20)]
    return docs, [*queries, (3, "same Text"), (40, None), (41, "?"), (42, "nowhere"), (43, "same")]


@pytest.mark.parametrize("top, leaf, shard, block", [(50, 64, 1 << 14, 512), (5, 4, 40, 512), (7, 8, 30, 6)])
def test_search_ranks_as_scoring_every_document_does(spark, rows, monkeypatch, top, leaf, shard, block):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block)
    docs = spark.createDataFrame([(*x, 1, "clash") for x in rows[0]],
                                 "doc_id long, text string, score int, terms string").repartition(3)
    queries = spark.createDataFrame(rows[1], "item_id int, text string")
    got = ranked_search.rank_documents(docs, queries, top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_ranking(*rows, top)


def test_empty_tables(spark, rows):
    docs, queries = spark.createDataFrame(rows[0], "doc_id long, text string"), spark.createDataFrame(
        rows[1], "item_id int, text string")
    assert ranked_search.rank_documents(docs.where("false"), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.where("false")).count() == 0


def test_tree_leaves_out_documents_but_never_a_best_one(monkeypatch):
    """Groups of similar vectors: most are ruled out by their ball, none wrongly."""
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 8)
    r = np.random.default_rng(2)
    group = r.integers(0, 40, 2000)
    dense = np.zeros((2000, 200), np.int64)
    for k in range(5):
        dense[np.arange(2000), group * 5 + k] = 10 ** 9 + r.integers(0, 1000, 2000)
    row, term = np.nonzero(dense)
    queries = (r.random((200, 6)) < 0.03).astype(np.uint8)
    tree = BallTree(Rows(np.cumsum(np.bincount(row)), term, dense[row, term]), queries)
    scored, plain = [], tree._scores
    monkeypatch.setattr(tree, "_scores", lambda rows, asked: scored.append(len(rows)) or plain(rows, asked))
    query, found, score = tree.search(10, np.ones(6, np.int64))
    exact = dense @ queries.astype(np.int64)
    for q in range(6):
        best = np.sort(exact[:, q][exact[:, q] > 0])[::-1][:10]
        assert (np.sort(score[query == q])[::-1][:10] == best).all()
    assert (exact[found, query] == score).all() and sum(scored) < 1500
