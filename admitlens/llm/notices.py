"""How much of the wording of given license notices each document contains.

A notice's five-word shingles are looked up among those of the texts, exactly.
The notices are a small table, so they are broadcast after a check of their
size; only matches are shuffled, to be counted per document and notice.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import broadcast_if_small, let
from admitlens.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8


def _words(text: Column) -> Column:
    """Runs of letters and digits; only A-Z are taken as equal to a-z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[^\p{L}\p{N}]+"), "")


def _runs(words: Column, width: Column | int) -> Column:
    """Distinct runs of ``width`` neighbouring words, joined by spaces."""
    width = F.lit(width) if isinstance(width, int) else width
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, width), " ")))


def find_notices(docs: DataFrame, notices: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, notice, share) of every document of ``docs`` (doc_id, text) and notice of ``notices`` (notice, text).

    ``share`` is the part of the notice's shingles that the document has
    anywhere, at least ``least``.  A notice of fewer than five words is one
    shingle.  NULL and empty texts, and notices without words, give no rows.
    Rows with the same doc_id count as one document, notices with the same name
    as one notice.
    """
    width = F.least(F.lit(SHINGLE_WORDS), F.size("words"))
    known = notices.select("notice", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    known = known.select("notice", width.alias("width"), F.explode(_runs(F.col("words"), width)).alias("shingle")).distinct()
    sizes = known.groupBy("notice").agg(F.count("*").alias("shingles"))
    widths = sorted(r.width for r in known.select("width").distinct().collect())  # five at most
    if not widths:
        return docs.select("doc_id", F.lit("").alias("notice"), F.lit(0.0).alias("share")).limit(0)

    runs = let(_words(F.col("text")), lambda words: F.concat(
        *[F.coalesce(_runs(words, w), F.array().cast("array<string>")) for w in widths]))
    found = docs.select("doc_id", F.explode(runs).alias("shingle")).join(
        broadcast_if_small(known.select("notice", "shingle")), "shingle"
    )
    counted = found.groupBy("doc_id", "notice").agg(F.count_distinct("shingle").alias("found"))
    share = F.col("found") / F.col("shingles")
    return counted.join(broadcast_if_small(sizes), "notice").select("doc_id", "notice", share.alias("share")).where(
        F.col("share") >= least
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of ``notice_templates`` in ``notice_documents``."""
    return find_notices(read_table(spark, data_dir, "notice_documents"), read_table(spark, data_dir, "notice_templates"))
