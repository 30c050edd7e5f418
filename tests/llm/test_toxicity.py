"""Toxicity on made-up texts: held-out accuracy, odd texts and labels."""

import random

import numpy as np
import pytest

from streamlens.llm import toxicity

PLAIN = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "rd", "st", "m", "lo", "ka")]
# Made-up insults; the last one only counts as a pair, as both of its words are harmless alone.
INSULTS = ["Zorg", "blarf", "grumk", "ban kelo"]


@pytest.fixture(scope="module")
def rows():
    r, made = random.Random(9), []
    for i in range(2400):
        words, toxic = r.choices(PLAIN, k=r.randint(5, 200)), i % 4 == 0
        for _ in range(r.randint(1, 4) if toxic else 0):
            words.insert(r.randint(0, len(words)), r.choice(INSULTS))
        # One label in 20 wrongly says toxic.
        made.append((i, " ".join(words), int(toxic or i % 20 == 7), toxic))
    return made


def test_unseen_texts_are_told_apart(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t, _, _ in rows], "doc_id long, text string, label int").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows[:2000]], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels)
    scored = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, weights).collect()}
    toxic = np.array([scored[i] for i, _, _, bad in rows[2000:] if bad])
    clean = np.array([scored[i] for i, _, _, bad in rows[2000:] if not bad])
    assert np.mean(toxic[:, None] > clean) >= 0.95
    assert np.mean(toxic >= 0.7) >= 0.85 and np.mean(clean >= 0.7) <= 0.05
    assert len(weights.feature) < 1000


def test_odd_rows(spark, rows):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "blarf", "y"), (3, "blarf", "y"),
                                  (None, "é中 \U0001f600", "z"), (5, "ban " * 100_000, "z")],
                                 "doc_id long, text string, score string")
    untrained = toxicity.train(docs, spark.createDataFrame([(1, None), (None, 1), (77, 1)], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.with_toxicity(docs, untrained).collect()] == [0.5] * 6
    some = toxicity.train(docs, spark.createDataFrame([(1, 0), (3, 1), (3, 0), (5, 0)], "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.with_toxicity(docs, some).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[2] == scores[3]
    assert toxicity.with_toxicity(docs.where("false"), some).count() == 0


def test_a_feature_is_a_word_or_a_pair_within_one_text():
    found, many = toxicity.hashed_features(toxicity.pa.array(["a b c", "b c", None, "A, b"]))
    own = [set(found.feature[found.text == i].tolist()) for i in range(many)]
    assert [len(x) for x in own] == [6, 3, 0, 3] and own[1] < own[0] and own[3] < own[0]
