"""Request-table jobs: resolve, enrich and split prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.ml import scoring
from admitlens.operators import quality
from admitlens.plans.context import Sources


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-line requests with school attributes and an 'ok' / 'unknown_school' status."""
    src = Sources(spark, data_dir)
    return scoring.resolve_requests(src.line_requests, src.schools_dim)


def latest_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score-line request: record count of its school and major in the latest year on file."""
    src = Sources(spark, data_dir)
    return scoring.latest_applicants(src.line_requests, src.scores)


def split_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance requests with four subject scores derived from a lone total."""
    return scoring.split_total(Sources(spark, data_dir).chance_requests)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shares of requests whose school is known and whose school and major have history."""
    src = Sources(spark, data_dir)
    columns = ["school_id", "code", "requested_at"]
    requests = src.line_requests.select(F.lit("line").alias("kind"), *columns).unionByName(
        src.chance_requests.select(F.lit("chance").alias("kind"), *columns)
    )
    return quality.request_coverage(requests, src.schools_dim, src.scores)
