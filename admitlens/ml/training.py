"""Model pipelines: frequency indexes, feature assembly, scaling and an estimator.

Every stage is fitted on training rows only and saved together with the
estimator as one ``PipelineModel``, so scoring applies exactly the fitted
indexes and scale and never refits anything on the rows being scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.ml.features import ADMISSION_FEATURES, CATEGORICAL, SCORE_LINE, SCORE_LINE_FEATURES

MODEL_SEED = 42
# Candidate order also breaks metric ties.
REGRESSORS = ("linear", "forest", "gbt")
CLASSIFIERS = ("logistic", "forest", "gbt")
# Every fit keeps its own copies of the training rows, about 200 bytes a row.  Up to so many rows all
# fits run together; with more they run one at a time, so these copies don't push each other to disk.
MOST_ROWS_TOGETHER = 1_000_000


def feature_columns(task: str) -> list[str]:
    """Assembled input columns in model order (categoricals as ``<name>_index``)."""
    base = SCORE_LINE_FEATURES if task == SCORE_LINE else ADMISSION_FEATURES
    cats = set(CATEGORICAL[task])
    return [f"{c}_index" if c in cats else c for c in base]


def regressor(name: str, label: str):
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": "prediction"}
    if name == "linear":
        return LinearRegression(maxIter=10, regParam=0.1, elasticNetParam=0.8, **common)
    if name == "forest":
        return RandomForestRegressor(numTrees=20, maxDepth=5, seed=MODEL_SEED, **common)
    if name == "gbt":
        return GBTRegressor(maxIter=10, maxDepth=5, seed=MODEL_SEED, **common)
    raise ValueError(name)


def classifier(name: str, label: str):
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": "prediction"}
    if name == "logistic":
        return LogisticRegression(maxIter=10, regParam=0.1, **common)
    if name == "forest":
        return RandomForestClassifier(numTrees=20, maxDepth=5, seed=MODEL_SEED, **common)
    if name == "gbt":
        return GBTClassifier(maxIter=10, maxDepth=5, seed=MODEL_SEED, **common)
    raise ValueError(name)


def feature_stages(task: str) -> list:
    """Indexers (unseen or missing values get one extra index), assembler and scaler."""
    cats = CATEGORICAL[task]
    indexer = StringIndexer(
        inputCols=cats, outputCols=[f"{c}_index" for c in cats],
        stringOrderType="frequencyDesc", handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=feature_columns(task), outputCol="raw_features", handleInvalid="skip")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    return [indexer, assembler, scaler]


def pipeline(task: str, estimator) -> Pipeline:
    """The feature stages followed by ``estimator``."""
    return Pipeline(stages=[*feature_stages(task), estimator])


def prepare(df: DataFrame, task: str) -> DataFrame:
    """Cast numeric features to double and categoricals to text, as the pipeline expects."""
    base = SCORE_LINE_FEATURES if task == SCORE_LINE else ADMISSION_FEATURES
    cats = set(CATEGORICAL[task])
    cols = []
    for c in df.columns:
        if c in cats:
            cols.append(F.col(c).cast("string").alias(c))
        elif c in base:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


@dataclass
class Candidate:
    name: str
    model: PipelineModel
    metric: float


def rmse(predictions: DataFrame, label: str) -> float:
    row = predictions.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label), 2))).alias("m")).first()
    return float(row.m) if row.m is not None else float("nan")


def accuracy(predictions: DataFrame, label: str) -> float:
    row = predictions.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("m")).first()
    return float(row.m) if row.m is not None else float("nan")


def kind_of(target: str) -> str:
    """'classification' for the admitted label, else 'regression'."""
    return "classification" if target == "admitted" else "regression"


def fit_task(train: DataFrame, test: DataFrame, task: str, targets: list[str]) -> dict[str, list[Candidate]]:
    """Fit every candidate of every target of one task; results per target in candidate order.

    The targets of a task share their input rows and features, so the feature
    stages are fitted once on the training rows and the transformed vectors
    are shared.  The (target, candidate) fits are independent: on up to
    ``MOST_ROWS_TOGETHER`` training rows their Spark jobs are submitted from
    parallel threads and share the executors.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import StorageLevel

    prepared = Pipeline(stages=feature_stages(task)).fit(train)
    train_x = prepared.transform(train).select("features", *targets).persist(StorageLevel.MEMORY_AND_DISK)
    test_x = prepared.transform(test).select("features", *targets).persist(StorageLevel.MEMORY_AND_DISK)

    def run(job: tuple[str, str]) -> Candidate:
        target, name = job
        kind = kind_of(target)
        est = regressor(name, target) if kind == "regression" else classifier(name, target)
        fitted = est.fit(train_x)
        predictions = fitted.transform(test_x)
        metric = rmse(predictions, target) if kind == "regression" else accuracy(predictions, target)
        return Candidate(name, PipelineModel(stages=[*prepared.stages, fitted]), metric)

    jobs = [(t, n) for t in targets for n in (REGRESSORS if kind_of(t) == "regression" else CLASSIFIERS)]
    try:
        together = len(jobs) if train_x.count() <= MOST_ROWS_TOGETHER else 1
        with ThreadPoolExecutor(max_workers=together) as pool:
            done = list(pool.map(run, jobs))
    finally:
        train_x.unpersist()
        test_x.unpersist()
    out: dict[str, list[Candidate]] = {t: [] for t in targets}
    for (target, _), cand in zip(jobs, done):
        out[target].append(cand)
    return out


def best_index(candidates: list[Candidate], kind: str) -> int:
    """Lowest RMSE or highest accuracy; ties go to the earlier candidate."""
    best = 0
    for i, c in enumerate(candidates):
        cur = candidates[best].metric
        better = c.metric < cur if kind == "regression" else c.metric > cur
        if better:
            best = i
    return best
