"""Removal of repeated and near-repeated lines across documents.

An exact set-similarity join over the words of each line.  Lines with the
same set of words are one line to the join.  The words of a line are ordered
from rare to common; two lines with a Jaccard similarity of at least ``t``
must share a word among their first ``n - ceil(t * n) + 1``, so only those few
are compared.  Length, position and bitmap bounds, all exact, discard most
pairs inside the join, and the rest are verified on the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.components import interim_storage, stored
from streamlens.llm.text import SPACE_CONTROLS

CELLS = 1 << 17
SLICES = 2
BITS = ["bits", "bits1", "bits2", "bits3"]
LONG_LINE = 64  # words beyond which 64 cells tell too few lines apart


@dataclass(frozen=True)
class LineRules:
    similarity: float = 0.8  # Jaccard similarity of the sets of words


def _spaced(text: str, controls: str) -> Column:
    """The text with plain spaces in place of ``controls``."""
    return reduce(lambda out, c: F.replace(out, F.lit(c), F.lit(" ")), controls, F.col(text))


def _cell(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(CELLS - 1).cast("int")


def _rarity(docs: DataFrame, text: str) -> Column:
    """An array that tells per hash cell how common its words are, on a log scale.

    Any fixed order of words gives the same matches; this one keeps common
    words out of the compared prefixes.  All lines of all documents count,
    and the array's size does not depend on their number.  Only cells with a
    single occurrence hold 0.
    """
    words = docs.select(F.explode(F.split(_spaced(text, SPACE_CONTROLS), " ")).alias("word"))
    counts = words.groupBy(_cell(F.xxhash64("word")).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    scale = ["0"] * CELLS
    for cell, level in counts.select("cell", F.least(F.lit(127), F.ceil(F.log2("n") * 4)).cast("int")).collect():
        scale[cell] = str(level)
    # One text that Spark turns into a constant array is planned much faster than a literal per cell.
    return F.split(F.lit(",".join(scale)), ",").cast("array<int>")


def _cut_lines(docs: DataFrame, doc_id: str, text: str, rarity: Column, t: float) -> DataFrame:
    """Every line that has a word: its place, its text and what the join compares.

    ``key`` is a hash of the set of words.  The ``bits`` are the parity of the
    words in each of 64 cells: sets differ in at least as many words as bits.
    Long lines have 256 cells; the other columns hold three quarters of them,
    and ``bits`` the four quarters laid over each other.
    Each of the ``marks`` joins two words that similar lines mostly share.
    ``prefix`` holds 31 bits of each compared word, which are enough to meet
    in a join whose pairs are verified; 0 stands for a word that occurs once
    in the corpus.  A set so small that one word more or less is too much has
    no prefix.
    """
    lines = docs.select(F.col(doc_id).alias("id"), F.posexplode(
        F.split(_spaced(text, SPACE_CONTROLS.replace("\n", "")), "\n")).alias("at", "line")).where(F.trim("line") != "")
    hashed = lines.withColumn("words", F.sort_array(F.array_remove(F.array_distinct(
        F.transform(F.split("line", " "), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))))
    n = F.size("words")
    ordered = hashed.withColumn("n", n).withColumn("ordered", F.sort_array(F.transform("words", lambda h: F.shiftleft(
        F.coalesce(F.get(rarity, _cell(h)), F.lit(0)).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(h, 8)))))
    compared = F.when(F.col("n") < (F.col("n") + 1) * F.lit(t) - F.lit(1e-9), 0).otherwise(
        F.col("n") - F.ceil(F.col("n") * F.lit(t) - F.lit(1e-9)) + 1).cast("int")
    token = lambda w: F.when(w >= 1 << 56, F.greatest(w.bitwiseAND((1 << 31) - 1), F.lit(1))).otherwise(0).cast("int")

    def parity(cells: Callable[[Column], Column] | None = None) -> Column:
        def add(bits: Column, h: Column) -> Column:
            changed = bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int")))
            return F.when(cells(h), changed).otherwise(bits) if cells else changed
        return F.aggregate("words", F.lit(0).cast("long"), add)

    quarters = [F.when(F.col("n") > LONG_LINE, parity(lambda h, k=k: h.bitwiseAND(192) == k * 64)).otherwise(
        F.lit(0).cast("long")).alias(BITS[k]) for k in (1, 2, 3)]
    return ordered.select(
        "id", "at", "line", F.xxhash64("words").alias("key"), "n", parity().alias("bits"), *quarters,
        F.array(F.hash(F.get("words", F.lit(0)), F.get("words", F.lit(1))),
                F.hash(F.get("words", F.col("n") - 1), F.get("words", F.col("n") - 2)),
                F.hash(F.get("ordered", F.lit(0)), F.get("ordered", F.lit(1)))).alias("marks"),
        F.transform(F.slice("ordered", F.lit(1), compared), token).alias("prefix"))


def _different_lines(cut: DataFrame) -> DataFrame:
    """One row per different set of words: its first place, its copies and what the join compares."""
    return cut.groupBy("key").agg(
        F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.first(F.struct("n", *BITS, "marks", "prefix")).alias("sketch")).select("key", "first", "copies", "sketch.*")


def _position(side: str) -> Column:
    """A word's place in its line; entries of settled lines hold its complement."""
    return F.greatest(F.col(f"{side}.i"), F.bitwise_not(f"{side}.i"))


def _least_shared(t: float) -> Column:
    return (F.col("own.n") + F.col("lead.n")) * F.lit(t / (1 + t)) - F.lit(1e-9)


def _may_match(t: float) -> Column:
    """Whether ``lead`` is earlier than ``own`` and neither length nor bitmap tells them apart."""
    n, m = F.col("own.n"), F.col("lead.n")
    bits, *quarters = [F.col(f"own.{b}").bitwiseXOR(F.col(f"lead.{b}")) for b in BITS]
    apart = F.when(F.least(n, m) > LONG_LINE, reduce(Column.__add__, map(F.bit_count, [
        reduce(Column.bitwiseXOR, quarters, bits), *quarters]))).otherwise(F.bit_count(bits))
    return ((n >= m * F.lit(t) - F.lit(1e-9)) & (m >= n * F.lit(t) - F.lit(1e-9))
            & ((n + m - apart) / 2 >= _least_shared(t))
            & (F.struct("own.id", "own.at") > F.struct("lead.id", "lead.at")))


def _places(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.struct("own.id", "own.at").alias("place"),
                        F.struct("lead.id", "lead.at").alias("earlier")).distinct()


def _pairs_with_first(lines: DataFrame, t: float) -> DataFrame:
    """(place, earlier): each line with the earliest line that shares a mark."""
    marked = lines.select("first.id", "first.at", "n", *BITS, F.explode("marks").alias("mark"))
    return _places(marked.withColumn("lead", F.min(F.struct("id", "at", "n", *BITS)).over(
        Window.partitionBy("mark"))).alias("own").where(_may_match(t)))


def _pairs_with_earlier(lines: DataFrame, settled: DataFrame, t: float, part: int) -> DataFrame:
    """(place, earlier): each line that is not settled with every earlier line that shares a compared word.

    Only words of one of the ``SLICES`` parts count.  Both sides of the join
    are the same rows, so that they are shuffled once; the test for settled
    lines stands inside ``when`` to keep it above that shuffle.
    """
    marked = lines.where(F.size("prefix") > 0).join(settled, "key", "left")
    entries = marked.select("first", "n", *BITS, "settled", F.posexplode("prefix").alias("i", "token")).where(
        (F.col("token") != 0) & (F.col("token") % SLICES == part)).select("first.id", "first.at", "n", *BITS, F.when(
            F.col("settled").isNull(), F.col("i")).otherwise(F.bitwise_not("i")).alias("i"), "token")
    near = F.least(F.col("own.n") - F.col("own.i"), F.col("lead.n") - _position("lead")) >= _least_shared(t)
    wanted = F.when(F.col("own.i") >= 0, near & _may_match(t)).otherwise(F.col("lead.n") < 0)
    return _places(entries.alias("own").join(
        entries.alias("lead"), (F.col("own.token") == F.col("lead.token")) & wanted))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   rules: LineRules = LineRules()) -> DataFrame:
    """(id, at) of every line that matches an earlier one.

    Earlier means a smaller document id, or a smaller line number in the same
    document; lines are judged on the input, so a match that is removed
    itself still counts.  Null texts have no lines.  Rows that share an id
    and a line number are one line.
    """
    with interim_storage(docs.sparkSession) as keep:
        return stored(_repeated_lines(docs, doc_id, text, rules.similarity, keep))


def _repeated_lines(docs: DataFrame, doc_id: str, text: str, t: float, keep: Callable[..., DataFrame]) -> DataFrame:
    cut = keep(_cut_lines(docs, doc_id, text, _rarity(docs, text), t))
    lines = keep(_different_lines(cut))
    place = F.struct("id", "at")

    def verified(pairs: DataFrame) -> DataFrame:
        """Keys of the lines whose words are similar enough to an earlier line's."""
        places = pairs.select(F.explode(F.array("place", "earlier")).alias("place")).distinct()
        texts = keep(cut.select(place.alias("place"), "line").join(places, "place").distinct())
        sets = texts.select("place", F.array_remove(F.array_distinct(F.split("line", " ")), "").alias("words"))
        earlier = sets.select(F.col("place").alias("earlier"), F.col("words").alias("others"))
        shared = F.size(F.array_intersect("words", "others"))
        similar = pairs.join(sets, "place").join(earlier, "earlier").where(
            shared >= F.lit(t) * (F.size("words") + F.size("others") - shared) - F.lit(1e-9)).select("place").distinct()
        return lines.select("key", F.col("first").alias("place")).join(similar, "place").select("key").distinct()

    # Most variants of a frequent line match the earliest one.  Settling those
    # first keeps large families from being compared pair by pair.
    settled = keep(verified(keep(_pairs_with_first(lines, t))).withColumn("settled", F.lit(True)))
    # One part of the words after another keeps few of the join's rows on disk.
    pairs = reduce(DataFrame.union, [keep(_pairs_with_earlier(lines, settled, t, k)) for k in range(SLICES)])
    near = settled.select("key").union(verified(keep(pairs.distinct())))
    removed = lines.select("key", "first", "copies").join(
        near.withColumn("near", F.lit(True)), "key", "left").where("near or copies > 1").select(
            "key", "first", F.col("near").isNotNull().alias("near"))
    return cut.select("id", "at", "key").join(removed, "key").where(
        F.col("near") | (place > F.col("first"))).select("id", "at")


def _removed_per_document(docs: DataFrame, doc_id: str, text: str, rules: LineRules) -> DataFrame:
    return repeated_lines(docs, doc_id, text, rules).groupBy("id").agg(
        F.sort_array(F.collect_set("at")).alias("removed_lines"))


def line_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                rules: LineRules = LineRules()) -> DataFrame:
    """Per document: its id, ``n_lines``, ``n_removed`` and ``removed_lines`` (numbers from 0)."""
    removed = _removed_per_document(docs, doc_id, text, rules)
    counted = docs.select(F.col(doc_id).alias("doc"), F.when(F.col(text).isNull(), 0).otherwise(
        F.size(F.split(text, "\n"))).cast("long").alias("n_lines"))
    return counted.join(removed, F.col("doc") == F.col("id"), "left").select(
        F.col("doc").alias(doc_id), "n_lines",
        F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` without the lines that match an earlier one.

    A document that loses every line with a word is a copy throughout and is
    dropped; all others stay, null and blank texts included.
    """
    removed = _removed_per_document(docs, doc_id, text, rules).select(
        F.col("id").alias("_id"), F.col("removed_lines").alias("_removed"))
    joined = docs.join(removed, docs[doc_id] == removed["_id"], "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_removed", i)), "\n")
    return joined.withColumn("_left", F.when(F.col("_removed").isNull(), F.col(text)).otherwise(left)).where(
        F.col("_removed").isNull() | F.col("_left").rlike(r"[^ \t-\r]")).select(
        *[F.col("_left").alias(c) if c == text else docs[c] for c in docs.columns])
