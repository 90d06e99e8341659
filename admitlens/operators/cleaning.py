"""Cleaning of raw crawl rows into the typed school, score and major tables.

Each function takes the raw rows of one snapshot (every field text) and returns
the clean table.  All conversions are built-in column expressions in one
projection per step, so the whole chain stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.functions.parsing import (
    empty_as_null,
    parse_int,
    parse_int_or,
    trim_keep_null,
    trim_null_as_empty,
    yes_flag,
)
from admitlens.functions.rules import UNCATEGORISED
from admitlens.operators.joins import latest_per_key, latest_wide_per_key, split_repeated

# Defaults of the clean school dimension.
DEFAULT_RECRUIT_NUMBER = 0
DEFAULT_RANK = 9999


def school_values(raw: DataFrame, recruit_default: int | None, rank_default: int | None) -> DataFrame:
    """Typed school columns (plus ingest_seq and snapshot) from raw school rows."""
    def number(c: str, default: int | None):
        return parse_int(c) if default is None else parse_int_or(c, default)

    return raw.select(
        parse_int("school_id").alias("school_id"),
        trim_keep_null("school_name").alias("school_name"),
        trim_keep_null("province").alias("province"),
        trim_keep_null("type").alias("type"),
        yes_flag("is_985").alias("is_985"),
        yes_flag("is_211").alias("is_211"),
        number("recruit_number", recruit_default).alias("recruit_number"),
        number("rank", rank_default).alias("rank"),
        "ingest_seq",
        "snapshot",
    )


def clean_schools(raw: DataFrame) -> DataFrame:
    """Clean school dimension: one row per parsed school_id, the latest row winning.

    Rows without a readable school_id are dropped; flags become 0/1; missing
    intake and rank become 0 and 9999.
    """
    typed = school_values(raw, DEFAULT_RECRUIT_NUMBER, DEFAULT_RANK).where(F.col("school_id").isNotNull())
    return latest_per_key(typed, ["school_id"], "ingest_seq").select(*schemas.SCHOOL_COLUMN_NAMES)


def score_values(raw: DataFrame, zero_defaults: bool, trim_to_empty: bool) -> DataFrame:
    """Typed score columns in canonical order from raw score rows.

    ``zero_defaults`` turns missing subject scores, totals and differences into 0;
    ``trim_to_empty`` turns NULL text into '' (else NULL stays NULL).
    Any extra columns of ``raw`` other than the score columns are kept at the end.
    """
    cols = []
    for name, _ in schemas.SCORE_COLUMNS:
        if name == "id":
            cols.append(F.trim("id").alias("id"))
        elif name in schemas.SCORE_ZERO_NUMBERS:
            expr = parse_int_or(name, 0) if zero_defaults else parse_int(name)
            cols.append(expr.alias(name))
        elif name in schemas.SCORE_NULLABLE_NUMBERS:
            cols.append(parse_int(name).alias(name))
        elif name in schemas.SCORE_TRIMMED_TEXT:
            expr = trim_null_as_empty(name) if trim_to_empty else trim_keep_null(name)
            cols.append(expr.alias(name))
        elif trim_to_empty:
            cols.append(F.col(name))
        else:
            cols.append(trim_keep_null(name).alias(name))
    extras = [c for c in raw.columns if c not in schemas.SCORE_COLUMN_NAMES]
    return raw.select(*cols, *extras)


def dedupe_scores(raw: DataFrame) -> DataFrame:
    """One raw row per trimmed id: the row with the greatest ingest_seq."""
    keyed = raw.withColumn("id", F.trim("id"))
    return latest_wide_per_key(keyed, ["id"], "ingest_seq")


def clean_scores(raw: DataFrame) -> DataFrame:
    """Clean score fact: dedup by trimmed id, type, then keep ``total > 0``.

    Dedup runs before the total filter, so an id whose latest row has a bad
    total disappears even when an older row of it was valid.
    """
    typed = score_values(dedupe_scores(raw), zero_defaults=True, trim_to_empty=True)
    return typed.where(F.col("total") > 0).select(*schemas.SCORE_COLUMN_NAMES)


def score_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with the reason.

    'superseded' when a later row of the same trimmed id exists, otherwise
    'invalid_total' when the total is missing or not above 0.
    Returns the raw columns with the id trimmed, plus ``reason``.

    Only rows of repeated ids can be superseded.  The latest order of those ids
    is aggregated first (partial aggregation) and joined back, so an id with
    very many rows is never sorted in one task.
    """
    once, others = split_repeated(raw.withColumn("id", F.trim("id")), ["id"])
    latest = others.groupBy("id").agg(F.max("ingest_seq").alias("_latest"))
    tagged = others.join(latest, others["id"].eqNullSafe(latest["id"])).drop(latest["id"])
    tagged = tagged.unionByName(once.withColumn("_latest", F.col("ingest_seq")))
    total = parse_int("total")
    reason = (
        F.when(F.col("ingest_seq") < F.col("_latest"), F.lit("superseded"))
        .when(total.isNull() | (total <= 0), F.lit("invalid_total"))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_latest")


def derive_major_pairs(raw: DataFrame) -> DataFrame:
    """Trimmed (code, name) pairs of raw rows with both present and non-empty."""
    code = empty_as_null(F.trim("code"))
    name = empty_as_null(F.trim("name"))
    return raw.select(code.alias("code"), name.alias("name")).where(
        F.col("code").isNotNull() & F.col("name").isNotNull()
    )


def clean_majors(raw: DataFrame) -> DataFrame:
    """Majors dimension: one row per code, its smallest name, category uncategorised."""
    return (
        derive_major_pairs(raw)
        .groupBy("code")
        .agg(F.min("name").alias("name"))
        .select("code", "name", F.lit(UNCATEGORISED).alias("category"))
    )
