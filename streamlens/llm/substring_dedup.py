"""Removal of long word passages that an earlier document already holds.

Windows of consecutive words are dealt to shards by content: each window is
named by the smallest hash among its short word groups, its anchor, so equal
windows always meet.  Only stretches whose anchor occurs in several documents
travel.  Each shard indexes its different stretches in a compressed FM-index
and searches it backwards for every window; the interval found tells the
earliest document with that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.components import interim_storage, stored
from streamlens.llm.fm_index import FmIndex
from streamlens.llm.text import let, words

ANCHOR_WORDS = 6
SHARDS_PER_PARTITION = 4


def anchor_runs(hashes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, text number, start, windows) of the runs of windows that share an anchor.

    ``hashes`` holds the word hashes of several texts one after another,
    ``ends`` where each text ends.
    """
    n, starts = len(hashes), np.concatenate([[0], ends[:-1]])
    if n < window:
        return (np.zeros(0, np.int64),) * 4
    h = hashes.view(np.uint64)
    groups = np.zeros(n - ANCHOR_WORDS + 1, np.uint64)
    for k in range(ANCHOR_WORDS):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + h[k:k + len(groups)]
    groups = (groups ^ (groups >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    groups ^= groups >> np.uint64(29)
    many = n - window + 1
    best, place = groups[:many].copy(), np.arange(many)
    for k in range(1, window - ANCHOR_WORDS + 1):
        lower = groups[k:k + many] < best
        best[lower] = groups[k:k + many][lower]
        place[lower] = np.flatnonzero(lower) + k
    text = np.repeat(np.arange(len(ends)), ends - starts)[:many]
    whole = np.flatnonzero(np.arange(many) + window <= ends[text])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 4
    new = np.flatnonzero(np.diff(place[whole], prepend=-1) | np.diff(text[whole], prepend=-1))
    at = whole[new]
    return best[at].view(np.int64), text[at], at - starts[text[at]], np.diff(np.append(new, len(whole)))


def _stretches(hashed: DataFrame, window: int) -> DataFrame:
    """(anchor, id, start, windows) of every run of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            offsets = lists.offsets.to_numpy()
            flat = lists.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
            anchor, text, start, count = anchor_runs(flat, offsets[1:] - offsets[0], window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), batch.column("id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32))], ["anchor", "id", "start", "windows"])

    return hashed.mapInArrow(cut, "anchor long, id long, start int, windows int")


def earliest_documents(stretches: pd.DataFrame, window: int) -> pd.DataFrame:
    """(content, earliest): per stretch, the smallest document id that holds each of its windows.

    ``stretches`` has columns content, anchor, id (the smallest document with
    that stretch) and codes (32 bits for each of its words).  The anchor is
    mixed into the symbols: equal windows share it, and windows of one word
    over and over would else be told apart by one code alone.
    """
    codes = [(np.asarray(c, np.int64) ^ (a << 32)) | 1 << 62
             for a, c in zip(stretches["anchor"].to_numpy(np.int64), stretches["codes"])]
    sizes = np.array([len(c) for c in codes])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    for at, code in zip(begins, codes):
        text[at:at + len(code)] = code
    index = FmIndex(text, window)
    owner = np.repeat(stretches["id"].to_numpy(np.int64), sizes + 1)
    counts = sizes - window + 1
    places = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    earliest = np.empty(len(places), np.int64)
    for first in range(0, len(places), 100_000):
        part = places[first:first + 100_000]
        earliest[first:first + 100_000] = index.least(owner, *index.intervals(part))
    return pd.DataFrame({"content": stretches["content"], "earliest": np.split(earliest, np.cumsum(counts)[:-1])})


def _shared_runs(source: DataFrame, window: int) -> DataFrame:
    """(id, anchors, places): each document's runs whose anchor occurs in other documents too.

    A place holds a run's start and, in its last four bits, how many windows it has.
    """
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    runs = _stretches(source.where("id is not null").select("id", hashes.alias("hashes")), window)
    same = Window.partitionBy("anchor")
    shared = runs.select("*", (F.min("id").over(same) < F.max("id").over(same)).alias("shared")).where("shared")
    # Two flat arrays take a third of the space of an array of structs.
    return shared.groupBy("id").agg(F.collect_set(F.struct(
        "anchor", (F.col("start") * 16 + F.col("windows")).alias("place"))).alias("runs")).select(
            "id", F.col("runs.anchor").alias("anchors"), F.col("runs.place").alias("places"))


def _coded_runs(source: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(id, anchor, start, content, codes) of the wanted runs, with 32 bits for each of their words."""
    def coded(anchor: Column, place: Column, code: Column) -> Column:
        start = F.shiftright(place, 4)
        return let(F.slice(code, start + 1, place.bitwiseAND(15) + window - 1), lambda own: F.struct(
            anchor.alias("anchor"), start.alias("start"), F.xxhash64(anchor, own).alias("content"), own.alias("codes")))

    # Half of each word's hash travels: enough to tell apart stretches that differ in one word.
    codes = F.transform(words(F.col("text")), lambda w: F.shiftright(F.xxhash64(w), 32).cast("int"))
    return source.join(wanted, "id").select("id", F.explode(let(codes, lambda code: F.zip_with(
        "anchors", "places", lambda a, p: coded(a, p, code)))).alias("run")).select("id", "run.*")


def _repeated_windows(source: DataFrame, window: int) -> DataFrame:
    """(id, starts): where each document's windows start that an earlier document holds."""
    spark = source.sparkSession
    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    with interim_storage(spark) as keep:
        with interim_storage(spark) as keep_shortly:
            found = keep(_coded_runs(source, keep_shortly(_shared_runs(source, window)), window))
        different = found.groupBy("content").agg(
            F.min("id").alias("id"), F.first("anchor").alias("anchor"), F.first("codes").alias("codes"))
        earliest = keep(different.withColumn("shard", F.pmod(F.hash("anchor"), F.lit(shards))).groupBy(
            "shard").applyInPandas(lambda part: earliest_documents(part, window), "content long, earliest array<long>"))
        return stored(found.select("id", "start", "content").join(earliest, "content").select("id", F.filter(
            F.transform("earliest", lambda e, i: F.when(e < F.col("id"), F.col("start") + i)),
            lambda s: s.isNotNull()).alias("starts")).where(F.size("starts") > 0).groupBy("id").agg(
            F.flatten(F.collect_list("starts")).alias("starts")))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document.

    A word goes if it lies in a window of ``window`` words (at most 16) that
    also starts in a document with a smaller id, as the input stands.  Kept
    words are joined by one space.  Null texts have no words.  Rows with the
    same id count as one document; rows without an id stay whole.  Ids are
    whole numbers.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    repeated = _repeated_windows(source, window)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            rows = []
            for t, s in zip(texts, starts):
                own = (t or "").encode("utf-8", "surrogatepass").split()
                kept = own
                if s is not None and len(s):
                    edge = np.zeros(len(own) + 1, np.int64)
                    s = np.unique(s)
                    edge[s] += 1
                    edge[s + window] -= 1
                    kept = [own[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                rows.append((len(own), len(own) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return source.join(repeated, "id", "left").select(
        F.col("id").alias(doc_id), cut("text", "starts").alias("cut")).select(doc_id, "cut.*")
