"""How many lines of each document repeat a passage that occurred before.

A report for deciding whether to remove repeated passages; it changes no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, let

PASSAGE_LINES = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines, repeated_lines) per document.

    Lines are compared exactly, empty ones included.  A line is repeated if it
    lies in three or more consecutive lines that also start at an earlier point,
    in a document of smaller doc_id or further up.  A NULL text has no lines, an
    empty one has one; rows without a doc_id are left out.  Every longer passage consists of windows of three lines,
    so these are enough to find it.

    Windows are counted per task before they are shuffled.  Adaptive execution
    splits the join if one window, say of empty lines, is very frequent.
    """

    def windows(lines):
        def key(i):
            window = [F.get(lines, i + k) for k in range(PASSAGE_LINES)]
            return F.struct(i.alias("line"), F.xxhash64(*window).alias("a"), F.xxhash64(F.lit(1), *window).alias("b"))

        return F.when(F.size(lines) >= PASSAGE_LINES, F.transform(F.sequence(F.lit(0), F.size(lines) - PASSAGE_LINES), key))

    docs = docs.where("doc_id is not null")
    split = F.split("text", "\n", -1)
    listed = docs.select("doc_id", F.explode(let(split, windows)).alias("w")).select("doc_id", "w.*")
    first = F.min(F.struct("doc_id", "line")).alias("first")
    repeated = listed.groupBy("a", "b").agg(first, F.count("*").alias("times")).where("times > 1").drop("times")
    later = listed.join(repeated, ["a", "b"]).where(F.struct("doc_id", "line") > F.col("first"))
    # A window adds the lines that the one before it doesn't cover.
    gap = F.col("line") - F.lag("line").over(Window.partitionBy("doc_id").orderBy("line"))
    covered = later.select("doc_id", F.lit(0).alias("lines"), F.least(F.lit(PASSAGE_LINES), gap).alias("repeated"))
    sizes = docs.select("doc_id", F.coalesce(F.size(split), F.lit(0)).alias("lines"), F.lit(0).alias("repeated"))
    return sizes.unionByName(covered).groupBy("doc_id").agg(
        F.sum("lines").alias("lines"), F.sum("repeated").alias("repeated_lines")
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and repeated lines of all documents."""
    return repeated_lines(documents(spark, data_dir))
