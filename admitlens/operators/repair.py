"""Repair of broken links from score records to schools and majors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repair_keys(scores: DataFrame, schools: DataFrame, catalog: DataFrame) -> DataFrame:
    """``scores`` with ``new_school_id`` and ``new_code``, equal to the old values where nothing is broken.

    An unknown school_id is looked up by the school's name, which must belong to
    one school alone.  An unknown code gets its lost leading zero back if that
    makes it a known one.  Both results are known keys, so a second repair
    changes nothing.  The dimensions should be size-checked broadcasts.
    """
    known = schools.select(F.col("school_id").alias("known_id"))
    names = schools.where("school_name != ''").groupBy(F.col("school_name").alias("full_name")).agg(
        F.min("school_id").alias("named_id"), F.count("*").alias("schools")
    ).where("schools = 1").drop("schools")
    codes = catalog.select("code").distinct()
    short = codes.where("code like '0%'").select(F.expr("substr(code, 2)").alias("short"), F.col("code").alias("full_code"))
    short = short.join(codes.select(F.col("code").alias("complete")), F.col("short") == F.col("complete"), "left_anti")
    repaired = (
        scores.join(F.broadcast(known), F.col("school_id") == F.col("known_id"), "left")
        .join(F.broadcast(names), F.col("school_name") == F.col("full_name"), "left")
        .join(F.broadcast(short), F.col("code") == F.col("short"), "left")
    )
    return repaired.select(
        *[scores[c] for c in scores.columns],
        F.coalesce("known_id", "named_id", "school_id").alias("new_school_id"),
        F.coalesce("full_code", "code").alias("new_code"),
    )
