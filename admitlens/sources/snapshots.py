"""Crawl snapshots: classify snapshot names and pick the newest of each kind.

A crawl writes one snapshot file per run, named after its kind and a 14-digit
UTC timestamp ``yyyyMMddHHmmss``.  Landed rows keep that file name in a
``snapshot`` column.  "Newest" compares the timestamps, never whole names, so a
partial ``temp`` dump can never shadow a full snapshot.

The newest snapshot name is found with a one-row aggregate over the
``snapshot`` column alone and then used as a literal filter, which reaches
the Parquet scan: row groups of older snapshots are skipped by their
statistics, and snapshot folders are pruned when the rows are partitioned by
snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Snapshot kinds and the file names that belong to them.
KIND_SCORES = "scores"
KIND_SCORES_TEMP = "scores_temp"
KIND_SCHOOLS = "schools"
SNAPSHOT_PATTERNS = {
    KIND_SCORES: r"^admission_scores_full_([0-9]{14})\.csv$",
    KIND_SCORES_TEMP: r"^admission_scores_temp_[0-9]+_([0-9]{14})\.csv$",
    KIND_SCHOOLS: r"^school_list_([0-9]{14})\.csv$",
}
# File name prefixes used when writing snapshots.
SCORE_SNAPSHOT_PREFIX = "admission_scores_full_"
SCHOOL_SNAPSHOT_PREFIX = "school_list_"
TIMESTAMP_FORMAT = "yyyyMMddHHmmss"


def snapshot_kind(name: Column) -> Column:
    """Kind of a snapshot name, or NULL for names of no known kind."""
    expr = None
    for kind, pattern in SNAPSHOT_PATTERNS.items():
        cond = name.rlike(pattern)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def snapshot_stamp(name: Column) -> Column:
    """The 14-digit timestamp text of a snapshot name of any known kind."""
    expr = None
    for pattern in SNAPSHOT_PATTERNS.values():
        cond = name.rlike(pattern)
        value = F.regexp_extract(name, pattern, 1)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def stamp_to_timestamp(stamp: Column) -> Column:
    """Read ``yyyyMMddHHmmss`` text as a UTC instant, whatever the session time zone."""
    return F.to_timestamp(F.concat(stamp, F.lit("Z")), TIMESTAMP_FORMAT + "X")


def snapshot_inventory(rows: DataFrame) -> DataFrame:
    """Row count per snapshot name, with its kind and timestamp."""
    counted = rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("row_count"))
    name = F.col("snapshot")
    return counted.select(
        snapshot_kind(name).alias("kind"),
        "snapshot",
        stamp_to_timestamp(snapshot_stamp(name)).alias("snapshot_ts"),
        "row_count",
    ).where(F.col("kind").isNotNull())


def latest_per_kind(inventory: DataFrame) -> DataFrame:
    """The newest snapshot of each kind: (kind, snapshot, snapshot_ts, row_count)."""
    best = F.max_by(F.struct("snapshot", "snapshot_ts", "row_count"), F.col("snapshot_ts"))
    return (
        inventory.groupBy("kind")
        .agg(best.alias("s"))
        .select("kind", "s.snapshot", "s.snapshot_ts", "s.row_count")
    )


def latest_snapshot_name(rows: DataFrame, kind: str) -> DataFrame:
    """One-row frame holding the newest snapshot name of ``kind`` (no rows if none)."""
    name = F.col("snapshot")
    pattern = SNAPSHOT_PATTERNS[kind]
    return (
        rows.select("snapshot")
        .where(name.rlike(pattern))
        .agg(F.max_by(name, F.regexp_extract(name, pattern, 1)).alias("snapshot"))
        .where(F.col("snapshot").isNotNull())
    )


def latest_snapshot_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of the newest snapshot of ``kind`` (none when no snapshot of that kind exists).

    The newest name is found first with a one-row aggregate over the
    ``snapshot`` column alone; the rows are then filtered on that literal,
    which Spark pushes into the Parquet scan (row groups of other snapshots
    are skipped by their statistics, and snapshot folders are pruned).
    """
    latest = latest_snapshot_name(rows, kind).first()
    if latest is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("snapshot") == F.lit(latest.snapshot))


def newest_names(rows: DataFrame, kind: str, count: int) -> list[str]:
    """The ``count`` newest snapshot names of ``kind``, newest first."""
    pattern = SNAPSHOT_PATTERNS[kind]
    names = rows.where(F.col("snapshot").rlike(pattern)).select("snapshot").distinct()
    newest = names.orderBy(F.regexp_extract("snapshot", pattern, 1).desc()).limit(count)
    return [r.snapshot for r in newest.collect()]


def latest_snapshot_path(spark, folder: str, kind: str) -> str:
    """Path of the newest snapshot of ``kind`` in ``folder`` (files or part directories).

    Only names are listed (one entry per snapshot, not per row); the newest is
    chosen by the timestamp in the name.  Raises FileNotFoundError if none matches.
    """
    import re

    from admitlens.sources.store import _fs

    fs, hpath = _fs(spark, folder)
    pattern = re.compile(SNAPSHOT_PATTERNS[kind])
    best = None
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            match = pattern.match(name)
            if match and (best is None or match.group(1) > best[0]):
                best = (match.group(1), f"{folder.rstrip('/')}/{name}")
    if best is None:
        raise FileNotFoundError(f"no {kind} snapshot in {folder}")
    return best[1]
