"""Typical totals of schools, evened out over the majors and years that each has on file."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS = ["school_id", "code", "year"]


def school_strength(scores: DataFrame) -> DataFrame:
    """(school_id, adjusted_total, mean_total, records) per school.

    A total is explained as a base plus one number each for its school, major
    and year; these minimise the squared errors plus the squares of the
    numbers.  The adjusted total is the base plus the school's number.  Rows
    without a school, year or code don't count.

    The model learns from one row per school, major and year, weighted by its
    records: within such a cell only the mean matters to the solution.
    """
    known = scores.where("school_id is not null and year is not null and code != ''")
    cells = known.groupBy(*EFFECTS).agg(F.sum("total").alias("points"), F.count("*").alias("records"))
    cells = cells.withColumn("total", F.col("points") / F.col("records")).persist()
    try:
        effects = _school_effects(cells)
    finally:
        cells.unpersist()
    adjusted = scores.sparkSession.createDataFrame(effects, "school_id int, adjusted_total double")
    means = known.groupBy("school_id").agg(F.avg("total").alias("mean_total"), F.count("*").alias("records"))
    return means.join(F.broadcast(adjusted), "school_id").select("school_id", "adjusted_total", "mean_total", "records")


def _school_effects(cells: DataFrame) -> list[tuple[int, float]]:
    """Base plus effect of every school; ``cells`` hold the mean total and the records of school, major and year."""
    size, points = cells.agg(F.sum("records"), F.sum("points")).first()
    if not size:
        return []
    spread = cells.agg(F.sqrt(F.sum(F.col("records") * (F.col("total") - points / size) ** 2) / size)).first()[0]
    index = StringIndexer(inputCols=EFFECTS, outputCols=[f"{c}_index" for c in EFFECTS]).fit(cells)
    indexed = index.transform(cells)
    encoder = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_flags" for c in EFFECTS], dropLast=False)
    flags = encoder.fit(indexed).transform(indexed)
    rows = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(flags)
    # The loss is a mean over the records, and the penalty is taken relative to the label's spread.
    ridge = LinearRegression(labelCol="total", weightCol="records", standardization=False, tol=1e-12, maxIter=1000,
                             regParam=spread / size)
    model = ridge.fit(rows)
    numbers = model.coefficients.toArray()
    return [(int(s), float(model.intercept + numbers[i])) for i, s in enumerate(index.labelsArray[0])]
