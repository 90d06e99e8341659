"""The seven published tables as one bundle, from the table store or a CSV export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from admitlens import schemas
from admitlens.sources.csv_io import CSV_OPTIONS
from admitlens.sources.store import TableStore

# Schemas of the published views, for reading CSV exports without inference
# (inference would strip the leading zeros of codes).
VIEW_SCHEMAS = {
    "school_scores_summary": (
        "school_id int, school_name string, year int, avg_total_score double, avg_politics_score double, "
        "avg_english_score double, avg_special_one_score double, avg_special_two_score double, "
        "major_count bigint, province string, type string, is_985 int, is_211 int, rank int"
    ),
    "major_scores": ", ".join(f"{n} {t}" for n, t in schemas.SCORE_COLUMNS) + ", major_category string",
    "major_avg_scores": "code string, name string, year int, avg_total_score double, school_count bigint",
    "elite_vs_normal": "school_type string, year int, avg_total_score double, record_count bigint",
}
TABLE_SCHEMAS = {
    "schools": schemas.CLEAN_SCHOOLS,
    "scores": schemas.CLEAN_SCORES,
    "majors": schemas.MAJORS,
    **VIEW_SCHEMAS,
}


@dataclass
class CleanTables:
    schools: DataFrame
    scores: DataFrame
    majors: DataFrame
    school_scores_summary: DataFrame
    major_scores: DataFrame
    major_avg_scores: DataFrame
    elite_vs_normal: DataFrame


def from_store(store: TableStore) -> CleanTables:
    """The newest committed version of each table."""
    return CleanTables(**{name: store.read(name) for name in TABLE_SCHEMAS})


def from_csv_export(spark: SparkSession, folder: str) -> CleanTables:
    """Tables exported as ``<folder>/<name>.csv`` (a file or a directory of parts), read with explicit schemas."""
    base = folder.rstrip("/")
    return CleanTables(**{
        name: spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{base}/{name}.csv")
        for name, schema in TABLE_SCHEMAS.items()
    })
