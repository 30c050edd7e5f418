"""Toxicity of texts by a sparse linear model over hashed words, word pairs and skipped pairs.

The model is a logistic regression trained with follow-the-regularised-leader
(FTRL-proximal): every weight has its own learning rate, and weights that the
labels do not support stay exactly zero.  What remains is a few thousand
numbers, which every task scores its texts with.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tokens import LETTERS_AND_DIGITS, split_texts, text_slices

HASH_BITS = 22
# At most so many labelled texts are learnt from: those whose ids hash lowest.
TRAINING_TEXTS = 6000
PASSES = 5


class Features(NamedTuple):
    """Hashed features of several texts, repeats included."""

    text: np.ndarray
    feature: np.ndarray


def hashed_features(texts: pa.Array) -> tuple[Features, int]:
    """Words, neighbouring pairs and pairs with one word between, as numbers below 2 ** HASH_BITS."""
    words = split_texts(texts, LETTERS_AND_DIGITS)
    names = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words.names.to_pylist()),
                        np.uint64, len(words.names))
    word, text = names[words.codes], np.repeat(np.arange(len(words.ends)), np.diff(words.ends, prepend=0))
    hashes, owners = [word], [text]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        pair = (word[:-gap] ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9) + word[gap:]
        hashes.append((pair ^ pair >> np.uint64(29))[same])
        owners.append(text[gap:][same])
    mixed = np.concatenate(hashes) * np.uint64(0x94D049BB133111EB)
    return Features(np.concatenate(owners), (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)), len(words.ends)


class Weights(NamedTuple):
    bias: float
    feature: np.ndarray  # those with a weight, in ascending order
    weight: np.ndarray


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 10.0, l2: float = 0.0, passes: int = PASSES) -> Weights:
    """Learn from the different features of each text; the bias is feature 2 ** HASH_BITS, free of l1."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        limit = np.where(at == 1 << HASH_BITS, 0.0, l1)
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - limit, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    turn = np.random.default_rng(0)
    for _ in range(passes):
        for i in turn.permutation(len(texts)):
            at = np.append(texts[i], 1 << HASH_BITS)
            w = weight(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    used = np.flatnonzero(np.abs(z[:-1]) > l1)
    return Weights(float(weight(np.array([1 << HASH_BITS]))[0]), used.astype(np.int32), weight(used).astype(np.float32))


def score_texts(texts: pa.Array, weights: Weights) -> np.ndarray:
    """The probability that each text is toxic; a feature counts once per text."""
    found, many = hashed_features(texts)
    at = np.searchsorted(weights.feature, found.feature)
    known = np.flatnonzero(np.append(weights.feature, -1)[at] == found.feature)
    pairs = np.unique(found.text[known] * (len(weights.feature) + 1) + at[known])
    text, feature = np.divmod(pairs, len(weights.feature) + 1)
    total = weights.bias + np.bincount(text, weights.weight[feature], minlength=many)
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", limit: int = TRAINING_TEXTS) -> Weights:
    """Learn from up to ``limit`` labelled texts, read whole.

    Rows without a label or id are passed over; a document that is labelled
    more than once is toxic if any label says so.  Without labelled texts all
    weights are zero.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(limit)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in (part for whole in batches for part in text_slices(whole)):
            found, many = hashed_features(batch.column("text"))
            pairs = np.unique(found.text << HASH_BITS | found.feature)
            texts += [x.astype(np.int32) for x in np.split(
                pairs & ((1 << HASH_BITS) - 1), np.searchsorted(pairs >> HASH_BITS, np.arange(1, many)))]
            marks.append(batch.column("label").to_numpy())
        if texts:
            model = fit_ftrl(texts, np.concatenate(marks))
            yield pa.RecordBatch.from_pydict({
                "bias": pa.array([model.bias]), "feature": pa.array([model.feature], pa.list_(pa.int32())),
                "weight": pa.array([model.weight], pa.list_(pa.float32()))})

    # One task learns; the limit bounds what it reads.
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id").select(
        "text", "label", "id").repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text")
    model = sample.select("text", "label").mapInArrow(
        learn, "bias double, feature array<int>, weight array<float>").first()
    if model is None:
        return Weights(0.0, np.zeros(0, np.int32), np.zeros(0, np.float32))
    return Weights(model.bias, np.array(model.feature, np.int32), np.array(model.weight, np.float32))


def with_toxicity(docs: DataFrame, weights: Weights, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic, read whole, in column ``out``.

    Null and empty texts have no features and get the score of the bias alone.
    Repeated rows each get their score.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(
            score_texts(part.column("text"), weights) for part in text_slices(whole))]))

    return docs.withColumn(out, score(text))
