"""Line-first quality cleaning of documents.

Every line is judged by itself; failing lines are cut, and a document that
loses too much of its text that way is rejected.  Two further document rules
reject very short texts and texts that mostly repeat themselves.  Only
built-in column functions are used, so a document is one row throughout and
nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.text import let, total, words

# Marks that prose hardly uses; in quantity they are menus, tables or noise.
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[#*$%&|<>!]"

# How a line that ends a sentence ends, closing quotes and brackets allowed.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"

# Phrases of site furniture and licence notices, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "we use cookies", "accept cookies", "enable javascript", "javascript is disabled",
    "sign up for our newsletter", "subscribe to our", "click here to", "share on facebook",
    "share on twitter", "licensed under", "all content copyright",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line and document rules."""

    min_words: int = 50                # fewer words reject the document
    max_repeat_percent: int = 50       # more words than this in repeated 3-word windows reject it
    max_mark_share: float = 0.05       # marks per character above which a line is navigation or noise
    min_marks: int = 4                 # ... but a few marks never fail a line
    min_open_words: int = 5            # shorter lines without a sentence end are headings or menu entries
    max_notice_chars: int = 300        # a boilerplate phrase condemns lines shorter than this
    min_text_left: float = 0.5         # share of characters that must survive line cleaning


def _line_fails(line: Column, rules: QualityRules) -> Column:
    marks = F.char_length(line) - F.char_length(F.regexp_replace(line, MARKS, ""))
    noisy = let(marks, lambda n: (n >= rules.min_marks)
                & (n > F.char_length(line) * F.lit(rules.max_mark_share)))
    crumb = ~F.right(line, F.lit(12)).rlike(SENTENCE_END) & (
        F.size(words(line)) < rules.min_open_words)
    notice = (F.char_length(line) < rules.max_notice_chars) & let(F.lower(line), lambda low: reduce(
        or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE]))
    return noisy | crumb | notice


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def _repeated_words(tokens: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more.

    Each window becomes one long: its hash, rounded down to a multiple of the
    word count, plus its position.  Sorted, equal windows are neighbours less
    than the word count apart, and the positions of the repeated ones give
    the covered words.
    """
    def repeats(w: Column, n: Column) -> Column:
        def key(i: Column) -> Column:
            window = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return F.call_function("div", F.shiftrightunsigned(window, 2), n) * n + i

        def positions(keys: Column) -> Column:
            return F.transform(F.filter(keys, lambda k, i: (F.get(keys, i + 1) - k < n)
                                        | (k - F.get(keys, i - 1) < n)), lambda k: k % n)

        def covered(p: Column) -> Column:
            return total(F.transform(p, lambda x, i: F.least(
                F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long")))))

        return let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), key)),
                   lambda keys: let(F.sort_array(positions(keys)), covered))

    return let(tokens, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(
        let(F.size(w).cast("long"), lambda n: repeats(w, n))))


def quality_report(docs: DataFrame, text: str = "text",
                   rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with measures, the verdict ``kept`` and the cleaned text.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``clean_text``; input columns of these names are replaced.  A null or
    blank text has no words and is rejected with an empty ``clean_text``.
    Repeated rows are judged alike, each by itself.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    measured = let(words(source), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    lines = let(F.filter(F.split(source, "\n"), _has_word), lambda ls: F.struct(
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(ls, lambda x: ~_line_fails(x, rules)), "\n").alias("clean_text"),
        total(F.transform(ls, lambda x: F.char_length(x).cast("long"))).alias("line_chars")))
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "clean_text"]
    inputs = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    # ``inputs`` are packed so that no name of theirs can meet a working column.
    report = docs.select(F.struct(*inputs).alias("row"), measured.alias("m"), lines.alias("l"), (
        F.char_length(source) - F.char_length(F.regexp_replace(source, SYMBOLS, ""))
    ).cast("long").alias("n_symbols"))
    base_failed = ((F.col("m.n_words") < rules.min_words)
                   | (100 * F.col("m.n_repeat_words") > rules.max_repeat_percent * F.col("m.n_words")))
    enough = F.char_length("l.clean_text") >= F.col("l.line_chars") * F.lit(rules.min_text_left)
    return report.select(
        "row.*", "m.n_words", "m.word_chars", "n_symbols", "l.n_dup_lines", "m.n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & enough).alias("kept"), "l.clean_text")


def clean_documents(docs: DataFrame, text: str = "text",
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """The accepted documents with their failing lines cut; columns as in ``docs``."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(text).alias("text"))
    kept = quality_report(packed, "text", rules).where("kept")
    return kept.select(*[F.col("clean_text").alias(c) if c == text else F.col(f"row.`{c}`")
                         for c in docs.columns])
