"""Continuous scoring of admission-chance requests with the saved admission model.

Requests arrive as files.  Each micro-batch is scored with the saved pipeline
(never refitted) and written to its own batch folder, replacing an earlier
attempt of the same batch after a restart; the stream checkpoint records which
files were consumed, so each request is scored exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitlens.ml import scoring
from admitlens.streaming.versioned_state import BatchVersions

REQUEST_SCHEMA = (
    "request_id bigint, school_id int, code string, year int, score int, politics int, english int, "
    "special_one int, special_two int, requested_at timestamp"
)
RESULT_SCHEMA = (
    "request_id bigint, status string, politics int, english int, special_one int, special_two int, "
    "probability double, band string"
)


def start(spark: SparkSession, landing_dir: str, checkpoint_dir: str, results_dir: str,
          model: PipelineModel, schools: DataFrame, files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start scoring requests landing in ``landing_dir``; ``schools`` is the clean dimension."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    results = BatchVersions(spark, results_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = scoring.score_chances(scoring.chance_features(batch, schools), model)
        results.write(batch_id, scored)

    writer = (
        reader.parquet(landing_dir).writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_requests(spark: SparkSession, results_dir: str) -> DataFrame:
    """All scored requests, one row per request id (the latest batch wins a redelivery)."""
    rows = BatchVersions(spark, results_dir).read_all(RESULT_SCHEMA)
    w = Window.partitionBy("request_id").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
