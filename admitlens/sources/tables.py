"""Access to the landed input tables of a data directory.

Each input table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the
scan of whatever the query actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlens import schemas

SCORE_ROWS = "score_rows"
SCHOOL_ROWS = "school_rows"
SCORE_PAYLOADS = "score_payloads"
SCHOOL_PAYLOADS = "school_payloads"
MAJOR_CATALOG = "major_catalog"
PROVINCE_ALIASES = "province_aliases"
LINE_REQUESTS = "line_requests"
CHANCE_REQUESTS = "chance_requests"

RAW_SCHEMAS = {SCORE_ROWS: schemas.RAW_SCORE_ROWS, SCHOOL_ROWS: schemas.RAW_SCHOOL_ROWS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; raw crawl rows are bound by name to their explicit schema."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
