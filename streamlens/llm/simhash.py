"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components, cut_lineage

HASH_SEED = 42


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half the hashes; 0 for none."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):  # bounded memory for texts of any length
        part = hashes[start:start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes))
    return int(bits.view(">u8")[0])


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, with ASCII letters in lower case.

    A text of fewer words has one shingle, all of them; one without words has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    return majority_bits(np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a long with the same 64 bits."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts],
                                     np.uint64).view(np.int64))
    return of(text)


def similar_fingerprints(prints: DataFrame, value: str, name: str, max_distance: int) -> DataFrame:
    """Links (``left``, ``right``) of names whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` holds distinct fingerprints.  Each is cut into two halves; of
    two fingerprints within the distance, one half differs in at most
    ``max_distance // 2`` bits.  Every half is entered in a table once and
    looked up under every smaller value of its small Hamming ball, so either
    side of a pair finds the other exactly once per half.  The complete
    distance is checked inside the join: only links leave it, and their
    number per fingerprint is bounded by the ball's volume.
    """
    masks = [0] + [1 << i for i in range(32)]
    for _ in range(max_distance // 2 - 1):
        masks = sorted({m ^ (1 << i) for m in masks for i in range(32)} | set(masks))
    if max_distance < 2:
        masks = [0]
    halves = prints.select(
        F.col(value).alias("print"), F.col(name).alias("name"),
        F.posexplode(F.array(F.col(value).bitwiseAND(0xFFFFFFFF),
                             F.shiftrightunsigned(value, 32))).alias("half", "bits"))
    flipped = F.transform(F.array(*[F.lit(m).cast("long") for m in masks]),
                          lambda m: F.col("bits").bitwiseXOR(m))
    asked = halves.select(F.col("print").alias("asked"), F.col("name").alias("left"), "half",
                          F.explode(F.filter(flipped, lambda b: b <= F.col("bits"))).alias("bits"))
    entered = halves.select(F.col("print").alias("found"), F.col("name").alias("right"), "half", "bits")
    distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("found")))
    return asked.join(entered, (asked["half"] == entered["half"]) & (asked["bits"] == entered["bits"]) & (
        F.col("asked") != F.col("found")) & (distance <= max_distance)).select("left", "right")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    at most ``max_distance`` bits apart, the document's own included.  Null
    and blank texts share fingerprint 0 and link like any other.  Repeated
    rows give repeated rows.  A document without an id takes the class of its
    fingerprint.  Copies are collapsed first, so a group of equal texts costs
    one fingerprint however large it is.
    """
    prints = cut_lineage(docs.select(F.col(doc_id).alias("id"),
                                     fingerprint(F.col(text), shingle_words).alias("print")))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("first")))
    links = similar_fingerprints(distinct, "print", "first", max_distance)
    found = connected_components(links, "left", "right")
    classes = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "print").select(
        F.col("id").alias(doc_id), F.col("print").alias("fingerprint"), "component_id")


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate class.

    Rows that share an id are one document and stay or go together; rows
    without an id stay.
    """
    packed = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    dropped = near_duplicate_classes(packed, "id", "text", shingle_words, max_distance).where(
        "id > component_id").select(F.col("id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id] == dropped["_dropped"], "left_anti")
