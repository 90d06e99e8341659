"""Score-line models on years they haven't seen, against repeating the last known line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens.ml import training
from admitlens.ml.features import SCORE_LINE, SCORE_LINE_TARGETS

LINE_KEY = ["school_id", "code", "name"]


def with_last_line(lines: DataFrame) -> DataFrame:
    """Lines with applicants and targets of the latest earlier line of the same school and major as ``last_<name>``."""
    by_year = Window.partitionBy(*LINE_KEY).orderBy("year")
    return lines.select("*", *[F.lag(c).over(by_year).alias(f"last_{c}") for c in ["applicants", *SCORE_LINE_TARGETS]])


def test_lines(lines: DataFrame, year: int) -> DataFrame:
    """What was known before ``year`` about its lines: features of a line come from the one before it."""
    known = with_last_line(lines).where((F.col("year") == year) & F.col("last_applicants").isNotNull())
    return known.withColumn("applicants", F.col("last_applicants"))


def backtest(lines: DataFrame, years: tuple[int, ...]) -> list[tuple]:
    """(test_year, target, model_name, train_rows, test_rows, rmse, naive_rmse) per year, target and model.

    ``lines`` are complete model rows with a year on file.  For each year the
    models learn from earlier lines alone.  No model is saved.
    """
    results = []
    for year in years:
        train = training.prepare(lines.where(F.col("year") < year), SCORE_LINE)
        test = training.prepare(test_lines(lines, year), SCORE_LINE)
        labels = {t: F.col(t).cast("double") for t in SCORE_LINE_TARGETS}
        train, test = train.withColumns(labels), test.withColumns(labels)
        naive = [F.sqrt(F.avg(F.pow(F.col(t) - F.col(f"last_{t}"), 2))).alias(t) for t in SCORE_LINE_TARGETS]
        n_train, tested = train.count(), test.agg(F.count("*").alias("rows"), *naive).first()
        fitted = training.fit_task(train, test, SCORE_LINE, SCORE_LINE_TARGETS) if tested.rows else {}
        for target in SCORE_LINE_TARGETS:
            errors = {c.name: c.metric for c in fitted.get(target, [])}
            for name in training.REGRESSORS:
                results.append((year, target, name, n_train, tested.rows, errors.get(name), tested[target]))
    return results
