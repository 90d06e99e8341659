"""Rule-based quality filter: one table of thresholds compiled into one projection.

Every rule bounds a ratio of counts of one text.  The counts, the ratios and
the verdict are plain column expressions, so the filter is a map over the scan
without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import SPACES, documents, has_word, let, word_array

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "that", "is", "a", "for", "with", "was",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "en",
    "der", "die", "das", "und", "den", "von", "zu", "ein", "ist",
    "el", "los", "las", "y", "del", "se", "por", "con",
]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Rule(NamedTuple):
    """A text passes when ``low <= numerator / denominator <= high``; a ratio over zero passes."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = [
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.3),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.04, 1.0),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", 0.0, 0.5),
]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            repeated = F.filter(
                s,
                lambda e, j: ((j > 0) & (F.get(s, j - 1)["h"] == e["h"]))
                | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False)),
            )
            spread = F.transform(repeated, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))
            return F.size(F.array_distinct(F.flatten(spread)))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(ordered, positions)
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows(words), covered))


# Part of the struct of counts that holds each count.
PARTS = {"n_words": "w", "n_repeat_words": "w", "n_stop_words": "w", "n_lines": "l", "n_dup_lines": "l",
         "word_chars": "c", "n_symbols": "c"}


def text_counts(text: Column) -> Column:
    """Struct of the counts that rules and reports use."""
    content = F.coalesce(text, F.lit(""))
    compact = F.translate(content, SPACES, "")

    def from_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def from_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )

    def from_chars(c: Column) -> Column:
        length = F.length(c)
        return F.struct(
            length.cast("long").alias("word_chars"),
            (length - F.length(F.translate(c, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        )

    lines = F.filter(F.split(content, "\n"), has_word)
    return F.struct(
        let(word_array(content), from_words).alias("w"),
        let(lines, from_lines).alias("l"),
        let(compact, from_chars).alias("c"),
    )


def base_failure(count: Callable[[str], Column] = F.col) -> Column:
    """True for short texts and for texts that mostly repeat themselves."""
    return (count("n_words") < MIN_WORDS) | (100 * count("n_repeat_words") > MAX_REPEATED_PERCENT * count("n_words"))


def verdict(rules: list[Rule] = RULES, count: Callable[[str], Column] = F.col) -> Column:
    """True when every rule of the table holds for the counts that ``count`` gives by name."""
    out = F.lit(True)
    for rule in rules:
        value = count(rule.numerator) / F.nullif(count(rule.denominator), F.lit(0))
        out = out & F.coalesce(value.between(rule.low, rule.high), F.lit(True))
    return out


def rate_quality(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept``.

    NULL, empty and all-blank texts have no words and fail the length rule.
    Columns of ``docs`` that share a name with an added column are replaced.
    """
    counts = docs.withColumn("_counts", text_counts(F.col(text)))
    counted = counts.withColumns({name: F.col(f"_counts.{part}.{name}") for name, part in PARTS.items()}).drop("_counts")
    failed = base_failure()
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their own columns."""

    def good(counts: Column) -> Column:
        def count(name: str) -> Column:
            return counts[PARTS[name]][name]

        return ~base_failure(count) & verdict(RULES, count)

    # A filter on columns of a projection would count every text once for each use of a count.
    return docs.where(let(text_counts(docs["text"]), good))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return rate_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines",
    )
