"""Phrases whose words occur together far more often than apart.

Documents are cut into shards of numbered words.  Each shard indexes its
words both ways (``phrase_index``) and lists its different phrases with their
counts.  Most phrases of a corpus are rare, so a first pass only sends a
fingerprint and a capped count of each phrase to the bucket that sums it
over all shards; the answer, one bit per phrase, tells each shard which of its
phrases can reach the least count.  Only those are then summed exactly, by
their text.  Fingerprints that collide let a rare phrase through to the exact
sum, and never lose one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.components import cut_lineage
from streamlens.llm.phrase_index import PhraseIndex
from streamlens.llm.tokens import byte_table, split_texts, text_slices
from streamlens.session import scratch_path

SHARD_BYTES = 4 << 20
RANK_SLICES = 32
# Words end at spaces and tabs, phrases also at these marks and line ends.
PHRASE_BYTES = byte_table(b" \t", b".,;:!?\n\x0b\x0c\r")


def _packed(symbols: np.ndarray) -> bytes:
    """32-bit numbers with all upper halves after all lower ones: those are mostly alike and compress well."""
    return symbols.view(np.uint16).reshape(-1, 2).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint16).reshape(2, -1).T).view(np.int32)[:, 0].astype(np.int64)


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One shard at a time, as plain values."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _shards(texts: DataFrame) -> DataFrame:
    """(shard, symbols, words, word_langs, langs, lang_words): numbered words of about SHARD_BYTES of text.

    The same word in two languages is two symbols, so phrases of different
    languages never mix.  A longer single text makes a larger shard.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SHARD_BYTES):
                found = split_texts(part.column("text"), PHRASE_BYTES)
                lang = part.column("lang").dictionary_encode()
                own = np.repeat(lang.indices.to_numpy(), np.diff(found.ends, prepend=0)).astype(np.int64)
                pairs, symbol = np.unique(own * (len(found.names) + 1) + found.codes, return_inverse=True)
                places = np.arange(len(symbol)) + np.cumsum(np.diff(found.phrase, prepend=found.phrase[:1]) > 0)
                text = np.zeros(int(places[-1]) + 2 if len(places) else 1, np.int32)
                text[places] = symbol + 1
                langs, words = np.divmod(pairs, len(found.names) + 1)
                yield pa.RecordBatch.from_pydict({
                    "symbols": pa.array([_packed(text)], pa.binary()),
                    "words": pa.array([found.names.take(pa.array(words)).to_pylist()], pa.list_(pa.string())),
                    "word_langs": pa.array([langs.astype(np.int32)], pa.list_(pa.int32())),
                    "langs": pa.array([lang.dictionary.to_pylist()], pa.list_(pa.string())),
                    "lang_words": pa.array([np.bincount(own, minlength=len(lang.dictionary))], pa.list_(pa.int64()))})

    rows = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        cut, "symbols binary, words array<string>, word_langs array<int>, langs array<string>, lang_words array<long>")
    path = scratch_path(texts.sparkSession, "phrase-shards")
    rows.withColumn("shard", F.monotonically_increasing_id()).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _fingerprints(row: dict, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(phrases as rows of symbols, counts, 64-bit fingerprints) by length, in the same order on every call."""
    langs = row["langs"]
    names = np.array([0] + [xxhash.xxh3_64_intdigest(f"{langs[k]}\0{word}".encode("utf-8", "surrogatepass"))
                            for k, word in zip(row["word_langs"], row["words"])], np.uint64)
    for found in PhraseIndex(_unpacked(row["symbols"]), max_words).phrases():
        mixed = np.zeros(len(found.count), np.uint64)
        for column in found.words.T:
            mixed = (mixed ^ names[column]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        yield found.words, found.count, mixed


def _by_bucket(prints: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of fingerprints by bucket, and where each bucket starts in it."""
    bucket = (prints >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket << np.uint64(32) | prints & np.uint64(0xFFFFFFFF), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _frequent(shards: DataFrame, max_words: int, least: int, buckets: int) -> DataFrame:
    """(shard, bucket, hits): one bit for each of a shard's phrases that may reach ``least`` over all shards."""
    capped = min(least, 255)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            _, counts, prints = map(list, zip(*_fingerprints(row, max_words)))
            counts, prints = np.concatenate(counts), np.concatenate(prints)
            order, starts = _by_bucket(prints, buckets)
            prints = prints[order].astype(np.uint32).tobytes()
            counts = np.minimum(counts[order], capped).astype(np.uint8).tobytes()
            used = np.flatnonzero(np.diff(starts))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([row["shard"]] * len(used), pa.int64()),
                "bucket": pa.array(used.astype(np.int32)),
                "prints": pa.array([prints[4 * starts[b]:4 * starts[b + 1]] for b in used], pa.binary()),
                "counts": pa.array([counts[starts[b]:starts[b + 1]] for b in used], pa.binary())})

    def answer(bucket: pa.Table) -> pa.Table:
        prints = [np.frombuffer(x, np.uint32) for x in bucket.column("prints").to_pylist()]
        counts = np.frombuffer(b"".join(bucket.column("counts").to_pylist()), np.uint8)
        _, which = np.unique(np.concatenate(prints), return_inverse=True)
        enough = (np.bincount(which, counts) >= capped)[which]
        ends = np.cumsum([len(x) for x in prints])
        return pa.table({
            "shard": bucket.column("shard"), "bucket": bucket.column("bucket"),
            "hits": pa.array([np.packbits(x).tobytes() for x in np.split(enough, ends[:-1])], pa.binary())})

    return shards.mapInArrow(send, "shard long, bucket int, prints binary, counts binary").groupBy(
        "bucket").applyInArrow(answer, "shard long, bucket int, hits binary")


def phrase_counts(texts: DataFrame, max_words: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of 1 to ``max_words`` words that occur ``least`` times or more in a language.

    ``texts`` has columns lang and text.  Returns (lang, phrase, words, f)
    and (lang, n), the number of all words of each language.
    """
    shards = _shards(texts)
    sizes = shards.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("l")).groupBy(
        F.col("l.langs").alias("lang")).agg(F.sum("l.lang_words").alias("n"))
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = _frequent(shards, max_words, least, buckets).groupBy("shard").agg(
        F.collect_list(F.struct("bucket", "hits")).alias("hits"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            found = list(_fingerprints(row, max_words))
            order, starts = _by_bucket(np.concatenate([x[2] for x in found]), buckets)
            chosen = np.zeros(len(order), bool)
            for hit in row["hits"]:
                low, high = starts[hit["bucket"]], starts[hit["bucket"] + 1]
                bits = np.unpackbits(np.frombuffer(hit["hits"], np.uint8), count=high - low)
                chosen[order[low:high]] = bits == 1
            names, begin = np.array([None, *row["words"]], object), 0
            langs = np.array([0, *row["word_langs"]])
            for words, counts, _ in found:
                pick = np.flatnonzero(chosen[begin:begin + len(counts)])
                begin += len(counts)
                phrase = names[words[pick, 0]]
                for column in words[pick, 1:].T:
                    phrase = phrase + " " + names[column]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(row["langs"], pa.string()).take(pa.array(langs[words[pick, 0]])),
                    "phrase": pa.array(phrase, pa.string()),
                    "words": pa.array(np.full(len(pick), words.shape[1], np.int32)),
                    "f": pa.array(counts[pick], pa.int64())})

    counts = shards.join(hits, "shard").mapInArrow(count, "lang string, phrase string, words int, f long").groupBy(
        "lang", "phrase").agg(F.first("words").alias("words"), F.sum("f").alias("f")).where(F.col("f") >= least)
    return cut_lineage(counts), sizes


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                 top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``max_words`` words.

    ``a`` is how often the phrase occurs, overlaps included, ``n`` the number
    of words of its language.  The phrase is cut in two where the parts, which
    occur ``l`` and ``r`` times, explain it best: the score is the smallest
    floor(1000000 a a / (l r)), the first cut among equals.  Phrases that
    occur fewer than ``min_count`` times do not count, nor do those that a
    longer phrase contains in ``covered_percent`` of their occurrences or more.
    Words are lower-cased in ASCII; phrases end at punctuation and line ends.

    Null or empty texts hold no words, a null language is ``und``, repeated
    rows count each time, very long texts make a shard of their own.  Equal
    scores are ordered by ``a``, then by phrase.  No documents, no rows.
    """
    counts, sizes = phrase_counts(docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")),
                                  max_words, min_count)
    phrases = counts.where("words > 1")
    parts = F.split("phrase", " ", -1)

    def joined(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    cut = phrases.withColumn("parts", parts).select(
        "lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
        "parts").select("lang", "phrase", "words", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                        joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div "
                   "(cast(l as decimal(18,0)) * cast(r as decimal(18,0))) as bigint)")
    scored = cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).withColumn(
        "score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("best"))
    # Every shorter phrase inside a phrase, with the count of the most frequent phrase around it.
    inside = phrases.where("words > 2").withColumn("parts", parts).select(
        "lang", "f", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length")).select(
        "lang", "f", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1),
                                           lambda start: joined(start, F.col("length")))).alias("phrase"))
    around = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SLICES))).orderBy(*order)
    leading = kept.withColumn("_rank", F.row_number().over(slices)).where(F.col("_rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(sizes), "lang").select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
