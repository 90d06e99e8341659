"""Clean tables of every crawl on file at once, each as it would have been published then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.operators.cleaning import DEFAULT_RANK, DEFAULT_RECRUIT_NUMBER, school_values, score_values
from admitlens.operators.joins import latest_per_key, latest_wide_per_key
from admitlens.sources.snapshots import KIND_SCHOOLS, KIND_SCORES, SNAPSHOT_PATTERNS, snapshot_stamp


def crawls(score_rows: DataFrame, school_rows: DataFrame) -> DataFrame:
    """(snapshot, crawl, school_list) of every full score snapshot.

    ``crawl`` numbers them from the oldest; ``school_list`` is the newest
    school list not younger than the scores, or NULL.  The windows order
    snapshot names, one row per crawl.
    """

    def names(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where(F.col("snapshot").rlike(SNAPSHOT_PATTERNS[kind])).select("snapshot").distinct().select(
            "snapshot", snapshot_stamp(F.col("snapshot")).alias("stamp"), F.lit(kind == KIND_SCORES).alias("has_scores")
        )

    both = names(score_rows, KIND_SCORES).unionByName(names(school_rows, KIND_SCHOOLS))
    by_time = Window.orderBy("stamp", "has_scores")  # a list of the same second counts as older
    lists = F.when(~F.col("has_scores"), F.col("snapshot"))
    matched = both.withColumn("school_list", F.last(lists, ignorenulls=True).over(by_time)).where("has_scores")
    return matched.select("snapshot", F.row_number().over(by_time).alias("crawl"), "school_list")


def scores_per_crawl(score_rows: DataFrame) -> DataFrame:
    """Clean score rows of every full snapshot, with their ``snapshot``."""
    full = score_rows.where(F.col("snapshot").rlike(SNAPSHOT_PATTERNS[KIND_SCORES])).withColumn("id", F.trim("id"))
    typed = score_values(latest_wide_per_key(full, ["snapshot", "id"], "ingest_seq"), zero_defaults=True, trim_to_empty=True)
    return typed.where(F.col("total") > 0).select("snapshot", *schemas.SCORE_COLUMN_NAMES)


def schools_per_crawl(school_rows: DataFrame, crawled: DataFrame) -> DataFrame:
    """The clean schools that each score snapshot of ``crawled`` (see ``crawls``) was published with."""
    typed = school_values(school_rows, DEFAULT_RECRUIT_NUMBER, DEFAULT_RANK).where(F.col("school_id").isNotNull())
    lists = latest_per_key(typed, ["snapshot", "school_id"], "ingest_seq").withColumnRenamed("snapshot", "school_list")
    return lists.join(F.broadcast(crawled), "school_list").select("snapshot", *schemas.SCHOOL_COLUMN_NAMES)


def with_previous_average(elite: DataFrame, crawled: DataFrame) -> DataFrame:
    """Tier averages per snapshot beside those of the crawl before it, NULL where that one has no such group."""
    placed = elite.join(F.broadcast(crawled.select("snapshot", "crawl")), "snapshot")
    by_crawl = Window.partitionBy("school_type", "year").orderBy("crawl")
    follows = F.lag("crawl").over(by_crawl) == F.col("crawl") - 1
    return placed.select(
        "snapshot", "school_type", "year", "avg_total_score", "record_count",
        F.when(follows, F.lag("avg_total_score").over(by_crawl)).alias("previous_avg"),
    )
