"""Relational store access over JDBC: parallel reads and batched upsert loads.

The store names the school ranking column ``ranking``; it is renamed to
``rank`` at this boundary.  Reads are split on ``school_id`` (schools, scores)
so each partition is one range query.  A load writes the merged table (see
``operators.merge``) in batches; the fallback to snapshot files is opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batch sizes of a load.
SCHOOL_BATCH = 1_000
SCORE_BATCH = 10_000
MAJOR_BATCH = 1_000


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 16) -> DataFrame:
    """Read one table, split into ``partitions`` range queries on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    if "ranking" in df.columns:
        df = df.withColumnRenamed("ranking", "rank")
    return df


def read_base_tables(spark: SparkSession, url: str, properties: dict[str, str],
                     fallback: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Read schools, admission scores and majors in parallel; optionally fall back to given frames."""
    try:
        bounds = read_table(spark, url, "(SELECT MIN(school_id) lo, MAX(school_id) hi FROM schools) b",
                            properties).first()
        lo, hi = int(bounds[0] or 0), int(bounds[1] or 0)
        return {
            "schools": read_table(spark, url, "schools", properties, "school_id", lo, hi + 1),
            "scores": read_table(spark, url, "admission_scores", properties, "school_id", lo, hi + 1),
            "majors": read_table(spark, url, "majors", properties),
        }
    except Exception:
        if fallback is None:
            raise
        return fallback


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int,
                mode: str = "overwrite") -> None:
    """Write a merged table in JDBC batches of ``batch_size`` rows."""
    out = df.withColumnRenamed("rank", "ranking") if "rank" in df.columns else df
    (
        out.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).options(**properties).mode(mode).save()
    )


def load_store(schools: DataFrame, scores: DataFrame, majors: DataFrame, url: str,
               properties: dict[str, str]) -> None:
    """Load the merged base tables (1,000 schools, 10,000 scores per batch)."""
    write_table(schools.drop("last_seq"), url, "schools", properties, SCHOOL_BATCH)
    write_table(scores.drop("last_seq"), url, "admission_scores", properties, SCORE_BATCH)
    write_table(majors.select("code", "name", F.col("category")), url, "majors", properties, MAJOR_BATCH)
