"""Data-quality jobs over the raw rows and the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlens.operators import quality, sketches
from admitlens.plans.context import Sources
from admitlens.sources.store import TableStore


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the score store's key, not-null, domain, length and foreign-key rules."""
    src = Sources(spark, data_dir)
    return quality.check_constraints(src.schools_dim, src.scores, src.majors)


def score_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the numeric text columns of every raw score row."""
    return quality.score_value_audit(Sources(spark, data_dir).score_rows)


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids crawled more than once, with their versions and school ids."""
    return quality.duplicate_id_report(Sources(spark, data_dir).score_rows)


def approx_snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct record ids per score snapshot."""
    return quality.approx_snapshot_ids(Sources(spark, data_dir).score_rows)


def approx_ids_to_date(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct record ids in each score snapshot together with all earlier ones.

    The summaries are stored; ``sketches.distinct_ids`` answers for any set of them.
    """
    summaries = sketches.snapshot_sketches(Sources(spark, data_dir).score_rows)
    return sketches.ids_to_date((store or TableStore(spark)).write_and_read("snapshot_id_sketches", summaries))
