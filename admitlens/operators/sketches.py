"""Distinct record ids over any set of crawl snapshots, from one stored summary per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 13 registers: a standard error of about 0.9 %, in a few KB a snapshot.
REGISTERS_LOG2 = 13


def snapshot_sketches(score_rows: DataFrame) -> DataFrame:
    """(snapshot, stamp, rows, ids): row count and mergeable HyperLogLog summary of the trimmed ids."""
    return score_rows.groupBy("snapshot").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg(F.trim("id"), F.lit(REGISTERS_LOG2)).alias("ids")
    ).select("snapshot", F.regexp_extract("snapshot", r"([0-9]{14})\.csv$", 1).alias("stamp"), "rows", "ids")


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """One row (rows, approx_ids) for all snapshots of ``sketches`` together; NULL ids don't count."""
    return sketches.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).alias("approx_ids"),
    )


def ids_to_date(sketches: DataFrame) -> DataFrame:
    """Rows and distinct ids of each snapshot and all before it.  The window holds one row per snapshot."""
    so_far = Window.orderBy("stamp", "snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(
        "snapshot", F.sum("rows").over(so_far).alias("rows_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(so_far)).alias("approx_ids_to_date"),
    )
