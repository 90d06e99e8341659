"""CSV snapshots and exports.

Crawled snapshots are UTF-8 CSV files with a header (and sometimes a byte
order mark).  Notes can hold doubled quotes and line breaks, so files are read
with ``multiLine`` and ``escape='"'``; columns are bound by name against an
explicit all-text schema, whatever their order in the file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from admitlens.sources.snapshots import SCHOOL_SNAPSHOT_PREFIX, SCORE_SNAPSHOT_PREFIX, latest_snapshot_path

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def snapshot_stamp(now: _dt.datetime | None = None) -> str:
    """``yyyyMMddHHmmss`` of ``now`` (default: the current UTC time)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")


def scan_raw_csv(spark: SparkSession, path: str, columns: list[str], keep_order: bool = False) -> DataFrame:
    """Read raw CSV text, binding ``columns`` by header name; absent columns become NULL.

    ``keep_order`` adds ``ingest_seq``, which sorts the rows by file name and line.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    header = [h.lstrip("﻿") for h in header]
    schema = StructType([StructField(h, StringType(), True) for h in header])
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    present = set(header)
    # A file with line breaks in its fields is read by one task, so its ids follow its lines.
    order = F.struct(F.col("_metadata.file_name"), F.monotonically_increasing_id().alias("line")).alias("ingest_seq")
    return df.select(*[
        F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c) for c in columns
    ], *([order] if keep_order else []))


def scan_snapshot(spark: SparkSession, folder: str, kind: str, columns: list[str]) -> DataFrame:
    """The newest snapshot of ``kind`` in ``folder`` as raw rows.

    Empty fields are NULL.  ``ingest_seq`` orders the rows as they stand in the
    snapshot, ``snapshot`` is its name.
    """
    path = latest_snapshot_path(spark, folder, kind)
    rows = scan_raw_csv(spark, path, [c for c in columns if c not in ("snapshot", "ingest_seq")], keep_order=True)
    filled = [F.nullif(c, F.lit("")).alias(c) for c in rows.columns if c != "ingest_seq"]
    return rows.select(F.lit(path.rsplit("/", 1)[1]).alias("snapshot"), "ingest_seq", *filled)


def write_snapshot(df: DataFrame, folder: str, prefix: str, stamp: str | None = None) -> str:
    """Write ``df`` as text CSV snapshot ``<folder>/<prefix><stamp>.csv``; return its path."""
    path = f"{folder.rstrip('/')}/{prefix}{stamp or snapshot_stamp()}.csv"
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    as_text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def write_school_snapshot(df: DataFrame, folder: str, stamp: str | None = None) -> str:
    return write_snapshot(df, folder, SCHOOL_SNAPSHOT_PREFIX, stamp)


def write_score_snapshot(df: DataFrame, folder: str, stamp: str | None = None) -> str:
    return write_snapshot(df, folder, SCORE_SNAPSHOT_PREFIX, stamp)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Export a table as CSV with a header, replacing an earlier export at ``path``.

    Files are written in parallel; ``single_file`` coalesces to one file for
    small tables only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path
