"""Analytical views over the clean tables.

Aggregations run before dimension joins, so only one row per group crosses
the join, and every groupBy gets Spark's partial (map-side) aggregation: a
school holding a large share of all rows is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.functions.parsing import empty_as_null
from admitlens.functions.rules import TIER_211, TIER_985_211, TIER_REGULAR, school_tier
from admitlens.operators.joins import DEFAULT_BROADCAST_ROWS

SCHOOL_ATTRIBUTES = ["province", "type", "is_985", "is_211", "recruit_number", "rank"]


def enrich_scores(scores: DataFrame, schools: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach school attributes and the school tier to every score row.

    A left join keeps scores whose school is unknown (their attributes are
    NULL, their tier regular).  ``schools`` should be a size-checked broadcast.
    With ``by``, columns of both tables, each of their values has its own
    schools; all views here keep these columns in front and their groups apart.
    """
    dim = schools.select(
        *by,
        "school_id",
        F.col("school_name").alias("school_full_name"),
        *SCHOOL_ATTRIBUTES,
    )
    joined = scores.join(dim, [*by, "school_id"], "left")
    return joined.select(
        *by,
        *schemas.SCORE_COLUMN_NAMES,
        "school_full_name",
        *SCHOOL_ATTRIBUTES,
        school_tier(F.col("is_985"), F.col("is_211")).alias("school_type"),
    )


def major_scores(scores: DataFrame, catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach the catalog category, matching code and trimmed name exactly."""
    dim = catalog.select(
        "code",
        F.trim("name").alias("name"),
        F.col("category").alias("major_category"),
    )
    # A catalog keyed by code has one row per (code, name) pair, so the join
    # cannot multiply score rows.
    return scores.join(dim, ["code", "name"], "left").select(*by, *schemas.SCORE_COLUMN_NAMES, "major_category")


def school_scores_summary(scores: DataFrame, schools: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean scores and row count per (school_id, school_name, year), then school attributes."""
    agg = scores.groupBy(*by, "school_id", "school_name", "year").agg(
        F.avg("total").alias("avg_total_score"),
        F.avg("politics").alias("avg_politics_score"),
        F.avg("english").alias("avg_english_score"),
        F.avg("special_one").alias("avg_special_one_score"),
        F.avg("special_two").alias("avg_special_two_score"),
        F.count(F.lit(1)).alias("major_count"),
    )
    dim = schools.select(*by, "school_id", "province", "type", "is_985", "is_211", "rank")
    return agg.join(dim, [*by, "school_id"], "left").select(
        *by, "school_id", "school_name", "year",
        "avg_total_score", "avg_politics_score", "avg_english_score",
        "avg_special_one_score", "avg_special_two_score", "major_count",
        "province", "type", "is_985", "is_211", "rank",
    )


def major_avg_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean total and row count per (code, name, year) as cleaned ('' is a value)."""
    return scores.groupBy(*by, "code", "name", "year").agg(
        F.avg("total").alias("avg_total_score"),
        F.count(F.lit(1)).alias("school_count"),
    )


def elite_vs_normal(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean total and row count per (school tier, year); NULL year is a group."""
    return enriched.groupBy(*by, "school_type", "year").agg(
        F.avg("total").alias("avg_total_score"),
        F.count(F.lit(1)).alias("record_count"),
    )


def admission_lines(enriched: DataFrame) -> DataFrame:
    """Lowest and mean total and row count per school, school name, code, name and year.

    Empty codes and names count as missing, and missing keys form groups.
    """
    keyed = enriched.select(
        "school_id", "school_full_name",
        empty_as_null("code").alias("code"),
        empty_as_null("name").alias("name"),
        "year", "total",
    )
    return keyed.groupBy("school_id", "school_full_name", "code", "name", "year").agg(
        F.min("total").cast("int").alias("min_score"),
        F.avg("total").alias("avg_score"),
        F.count(F.lit(1)).alias("applicants"),
    )


def tier_trend_pivot(elite: DataFrame) -> DataFrame:
    """One row per year, one column per tier holding that tier's mean total."""
    columns = {TIER_985_211: "elite_985_211", TIER_211: "elite_211", TIER_REGULAR: "regular"}
    pivoted = elite.groupBy("year").pivot("school_type", list(columns)).agg(F.first("avg_total_score"))
    return pivoted.select("year", *[F.col(f"`{k}`").alias(v) for k, v in columns.items()])


def refresh_groups(view: DataFrame, rebuild: Callable[[DataFrame], DataFrame], rows: DataFrame,
                   touched: DataFrame) -> DataFrame:
    """A grouped ``view`` after a merge: only groups with a key in ``touched`` are computed again.

    ``rows`` are all merged rows and ``rebuild`` makes the view from rows;
    ``touched`` has the view's keys, each once (NULL is a key too), and should
    be a written table.  A few keys are broadcast, so ``rows`` aren't shuffled
    for those that stay as they are.
    """
    keys = touched.columns
    marks = touched.select(*[F.col(k).alias(f"touched_{k}") for k in keys])
    if touched.count() <= DEFAULT_BROADCAST_ROWS:
        marks = F.broadcast(marks)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in keys])
    return view.join(marks, same, "left_anti").unionByName(rebuild(rows.join(marks, same, "left_semi")))


def moved_averages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of ``school_scores_summary`` that are new, gone or have other averages or counts."""
    keys = ["school_id", "school_name", "year"]
    values = ["avg_total_score", "avg_politics_score", "avg_english_score", "avg_special_one_score",
              "avg_special_two_score", "major_count"]

    def side(view: DataFrame, name: str) -> DataFrame:
        return view.select(F.struct(*keys).alias(f"{name}_key"), F.struct(*values).alias(name))

    both = side(before, "old").join(side(after, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    key = F.coalesce("new_key", "old_key")
    return both.where("not (old <=> new)").select(
        *[key[k].alias(k) for k in keys],
        F.col("old.avg_total_score").alias("old_avg_total_score"), F.col("new.avg_total_score").alias("new_avg_total_score"),
        F.col("old.major_count").alias("old_major_count"), F.col("new.major_count").alias("new_major_count"),
    )
