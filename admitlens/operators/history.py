"""School attributes over time: periods of validity built from the crawled school lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.functions.parsing import parse_int
from admitlens.functions.rules import school_tier
from admitlens.operators.cleaning import school_values
from admitlens.operators.joins import latest_per_key
from admitlens.sources.snapshots import KIND_SCHOOLS, SNAPSHOT_PATTERNS, snapshot_stamp, stamp_to_timestamp

ATTRIBUTES = [c for c in schemas.SCHOOL_COLUMN_NAMES if c != "school_id"]


def school_periods(school_rows: DataFrame) -> DataFrame:
    """One row per school and period in which its attributes stayed the same.

    A period starts at the first school list that names the school and at each
    later one with other attributes, and ends where the next one starts.  A
    school missing from a list keeps its attributes.  A missing intake or rank
    stays NULL.  The windows order one school's lists, as many as were crawled.
    """
    lists = school_rows.where(F.col("snapshot").rlike(SNAPSHOT_PATTERNS[KIND_SCHOOLS]))
    typed = school_values(lists, None, None).where("school_id is not null")
    seen = latest_per_key(typed, ["school_id", "snapshot"], "ingest_seq").select(
        "school_id", stamp_to_timestamp(snapshot_stamp(F.col("snapshot"))).alias("valid_from"),
        F.struct(*ATTRIBUTES).alias("now"),
    )
    by_time = Window.partitionBy("school_id").orderBy("valid_from")
    starts = seen.withColumn("before", F.lag("now").over(by_time)).where("before is null or not (now <=> before)")
    return starts.select(
        "school_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "now.*"
    )


def scores_as_crawled(score_rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Every crawled score row with the attributes its school had at that time.

    ``periods`` should be a size-checked broadcast: rows are then matched where
    they are read, whatever share of them one school has.
    """
    rows = score_rows.select(
        "ingest_seq", F.trim("id").alias("id"), parse_int("school_id").alias("school_id"),
        parse_int("total").alias("total"),
        stamp_to_timestamp(F.regexp_extract("snapshot", r"([0-9]{14})\.csv$", 1)).alias("crawled_at"),
    )
    known = periods.withColumnRenamed("school_id", "listed_id")
    valid = (
        (F.col("school_id") == F.col("listed_id")) & (F.col("valid_from") <= F.col("crawled_at"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("crawled_at")))
    )
    return rows.join(known, valid, "left").select(
        "ingest_seq", "id", "school_id", "total", "crawled_at", F.col("school_name").alias("school_full_name"),
        *[c for c in ATTRIBUTES if c != "school_name"],
        school_tier(F.col("is_985"), F.col("is_211")).alias("school_type"),
    )
