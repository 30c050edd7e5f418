"""Exact ranked search: the documents that score highest for each query text.

The score is a whole-number form of BM25, so every engine and every order of
summation gives the same ranking.  It is the inner product of a document's
term weights with the query's terms.  Documents are dealt to shards; each
shard holds its vectors in a ball tree (``ball_tree``), which rules out whole
groups of documents by a safe bound and scores the others exactly.

Queries are taken in blocks of bounded size, and each block is searched in
all documents.  A first part of the shards tells what the best documents of a
query score at least; the other shards start from there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.ball_tree import BallTree, Rows
from streamlens.llm.tokens import LETTERS_AND_DIGITS, split_texts, text_slices
from streamlens.session import scratch_path

BLOCK_QUERIES = 512
BLOCK_TERMS = 1 << 15
SHARD_ROWS = 1 << 14
FIRST_PART = 16


class Block(NamedTuple):
    """Some queries: their different terms, and which query has which."""

    terms: pa.Array
    queries: np.ndarray  # a row per term, a column per query


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, term) of every different term of each query; ``queries`` has columns query and text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_texts(batch.column("text"), LETTERS_AND_DIGITS)
            owner = np.repeat(np.arange(len(words.ends)), np.diff(words.ends, prepend=0))
            yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(owner)), words.names.cast(
                pa.string()).take(pa.array(words.codes))], ["query", "term"])

    kind = queries.schema["query"].dataType.simpleString()
    return queries.mapInArrow(cut, f"query {kind}, term string").distinct()


def _vectors(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """(id, n, terms, counts) of every document: how many terms it has, and those of the queries it holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = split_texts(batch.column("text"), LETTERS_AND_DIGITS)
            size = np.diff(words.ends, prepend=0)
            place = pc.index_in(words.names, terms.cast(words.names.type)).fill_null(-1).to_numpy()[words.codes]
            pair = (np.repeat(np.arange(len(size)), size) * len(terms) + place)[place >= 0]
            pairs, counts = np.unique(pair, return_counts=True)
            owner, term = np.divmod(pairs, max(1, len(terms)))
            offsets = pa.array(np.searchsorted(owner, np.arange(len(size) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(size.astype(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])

    path = scratch_path(docs.sparkSession, "term-vectors")
    docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _weighted(batch: pa.RecordBatch, weights: np.ndarray, texts: int, words: int) -> Rows:
    """The vectors of a batch, each count turned into the term's part of the score."""
    lists = batch.column("terms")
    begin = lists.offsets.to_numpy()
    terms = lists.values.to_numpy()[begin[0]:begin[-1]].astype(np.int64)
    counts = batch.column("counts")
    count = counts.values.to_numpy()[counts.offsets[0].as_py():counts.offsets[-1].as_py()].astype(np.int64)
    length = 50 + 50 * batch.column("n").to_numpy() * texts // words
    own = np.repeat(length, np.diff(begin))
    return Rows((begin[1:] - begin[0]).astype(np.int64), terms,
                weights[terms] * (1_000_000_000 * count // (1000 * count + 20 * own)))


def _search(vectors: DataFrame, block: Block, weights: np.ndarray, texts: int, words: int, top: int,
            floors: np.ndarray) -> DataFrame:
    """(place, id, score): each shard's best documents for each query of the block."""
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        tree = BallTree(_weighted(batch, weights, texts, words), block.queries)
        query, row, score = tree.search(top, floors)
        ids = batch.column("id").take(pa.array(row))
        # Of equal scores the smallest ids stay.
        order = np.lexsort((ids.fill_null(np.iinfo(np.int64).min).to_numpy(), -score, query))
        begin = np.searchsorted(query[order], query[order])
        order = order[np.arange(len(order)) - begin < top]
        return pa.RecordBatch.from_arrays([
            pa.array(query[order].astype(np.int32)), ids.take(pa.array(order)), pa.array(score[order])],
            ["place", "id", "score"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = [], 0
        for batch in batches:
            if len(batch):
                held, many = [*held, batch], many + len(batch)
            if many >= SHARD_ROWS:
                yield search(held)
                held, many = [], 0
        if held:
            yield search(held)

    return vectors.where(F.size("terms") > 0).mapInArrow(shards, "place int, id long, score long")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _rank_block(docs: DataFrame, block: Block, top: int) -> DataFrame:
    """(place, rank, id, score) for the queries of one block."""
    spark = docs.sparkSession
    vectors = _vectors(docs, block.terms)
    texts, words = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(block.terms), np.int64)
    for term, many in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = many
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    part = F.pmod(F.xxhash64("id"), F.lit(FIRST_PART)) == 0
    schema, path = "place int, id long, score long", scratch_path(spark, "ranked-part")
    floors = np.ones(block.queries.shape[1], np.int64)
    _best(_search(vectors.where(part), block, weights, texts, words, top, floors), top).write.parquet(path)
    first = spark.read.parquet(path)
    for place, score in first.where(F.col("rank") == top).select("place", "score").collect():
        floors[place] = score
    rest = _search(vectors.where(F.coalesce(~part, F.lit(True))), block, weights, texts, words, top, floors)
    return _best(first.select("place", "id", "score").union(rest), top)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents for each query with a score above 0.

    Terms are runs of ASCII letters and digits and of characters beyond
    ASCII, lower-cased in ASCII.  A term weighs floor(1000 ln((2 N + 2) /
    (2 df + 1))), where N documents have terms and df of them this one.  A
    document in which it occurs tf times gets that weight times
    10^9 tf div (1000 tf + 20 m), with m = 50 + (50 n N) div L for its
    n terms and the L terms of all documents.

    Equal scores are ranked by ascending id.  Null and empty texts have no
    terms, so they are never found and find nothing.  Query rows with the
    same id are one query with the terms of all of them; repeated document
    rows are ranked each.  Texts are read whole, however long.  Without
    documents or queries there are no rows.
    """
    terms = query_terms(queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")))
    path = scratch_path(docs.sparkSession, "query-terms")
    terms.write.parquet(path)
    terms = docs.sparkSession.read.parquet(path)
    pairs, many = terms.agg(F.count(F.lit(1)), F.count_distinct("query")).first()
    blocks = max(1, math.ceil(pairs / BLOCK_TERMS), math.ceil(many / BLOCK_QUERIES))
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    ranked = []
    for number in range(blocks):
        chosen = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).groupBy(
            "query").agg(F.collect_list("term").alias("terms")).toArrow()
        if not len(chosen) and blocks > 1:
            continue
        held = chosen.column("terms").combine_chunks()
        coded = held.flatten().dictionary_encode()
        table = np.zeros((len(coded.dictionary), len(chosen)), np.uint8)
        table[coded.indices.to_numpy(), np.repeat(np.arange(len(chosen)), held.value_lengths().to_numpy())] = 1
        names = docs.sparkSession.createDataFrame(
            pa.table({"place": pa.array(np.arange(len(chosen), dtype=np.int32)), "query": chosen.column("query")}))
        ranked.append(_rank_block(source, Block(coded.dictionary, table), top).join(F.broadcast(names), "place").select(
            F.col("query").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(doc_id), "score"))
    out = ranked[0]
    for block in ranked[1:]:
        out = out.union(block)
    return out
