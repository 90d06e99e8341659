"""ROC curve of a scored table, computed without gathering the rows anywhere.

Rows are first counted per distinct score.  The cumulative positive and
negative counts from the highest score down are a global prefix sum: the
distinct scores are range-partitioned in descending order, each partition's
totals (one row per partition) give the offset of every later partition, and
a window inside each partition finishes the sums.  The trapezoids of the area
need each point's predecessor, which for a partition's first point is the
running total at the end of the previous partition: the same offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roc_curve(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """(threshold, fpr, tpr, auc) from (score, label) rows, label 1 positive.

    One row per distinct score used as threshold ('score >= threshold'), plus
    the endpoints (NULL, 0, 0) and (NULL, 1, 1); ``auc`` is the trapezoid area.
    """
    # One range partition per core by default: the offsets table has one row per partition.
    partitions = partitions or scored.sparkSession.sparkContext.defaultParallelism
    per_score = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    # Offsets, curve and area all read these counts: kept, so that the rows are scored once
    # and every reader sees the same partitions.
    ranged = per_score.repartitionByRange(partitions, F.col("score").desc()).withColumn(
        "_part", F.spark_partition_id()
    ).persist(StorageLevel.MEMORY_AND_DISK)
    totals = ranged.groupBy("_part").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    # One row per partition: offsets are running sums over at most ``partitions`` rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_p").over(before), F.lit(0)).alias("_p0"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
    )
    grand = totals.agg(F.sum("_p").alias("P"), F.sum("_n").alias("N"))
    inside = Window.partitionBy("_part").orderBy(F.col("score").desc())
    running = Window.partitionBy("_part").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = ranged.join(F.broadcast(offsets), "_part").select(
        "_part", "score",
        (F.col("_p0") + F.sum("pos").over(running)).alias("tp"),
        (F.col("_n0") + F.sum("neg").over(running)).alias("fp"),
        "_p0", "_n0",
    )
    cum = cum.select(
        "score", "tp", "fp",
        F.coalesce(F.lag("tp").over(inside), F.col("_p0")).alias("tp_prev"),
        F.coalesce(F.lag("fp").over(inside), F.col("_n0")).alias("fp_prev"),
    ).withColumn("_one", F.lit(1)).join(F.broadcast(grand.withColumn("_one", F.lit(1))), "_one")

    def rate(a: str, b: str):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    points = cum.select(
        F.col("score").cast("double").alias("threshold"),
        rate("fp", "N").alias("fpr"), rate("tp", "P").alias("tpr"),
        rate("fp_prev", "N").alias("fpr_prev"), rate("tp_prev", "P").alias("tpr_prev"),
    )
    # The (0, 0) start is every point chain's first predecessor; the last point
    # reaches (1, 1) whenever both classes occur, so the endpoint adds no area.
    area = points.agg(
        F.coalesce(
            F.sum((F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / 2), F.lit(0.0)
        ).alias("auc")
    )
    endpoints = scored.sparkSession.createDataFrame(
        [(None, 0.0, 0.0), (None, 1.0, 1.0)], "threshold double, fpr double, tpr double"
    )
    curve = points.select("threshold", "fpr", "tpr").unionByName(endpoints)
    # ``area`` is a single row: attaching it is a broadcast of one row.
    return (
        curve.withColumn("_one", F.lit(1))
        .join(F.broadcast(area.withColumn("_one", F.lit(1))), "_one")
        .select("threshold", "fpr", "tpr", "auc")
    )
