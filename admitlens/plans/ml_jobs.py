"""Model jobs: model inputs, training with winner selection, evaluation and batch prediction.

Winners are saved per data folder under ``<workspace>/models/<digest>``.  Jobs
that use a model load it and never fit one: without a saved winner they raise
FileNotFoundError.  ``train_missing`` trains what isn't saved yet.
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.ml import backtest, evaluation, features, recommend, scoring, strength, training
from admitlens.ml.store import ModelStore
from admitlens.plans.context import Sources
from admitlens.sources.store import workspace_dir

log = logging.getLogger(__name__)

ADMITTED = "admitted"
TOTAL = "total"
# Model slots: (task of the input rows, target).
SCORE_LINE_SLOTS = [(features.SCORE_LINE, t) for t in features.SCORE_LINE_TARGETS]
ADMISSION_SLOT = (features.ADMISSION, ADMITTED)
TOTAL_SLOT = (features.ADMISSION, TOTAL)
FORECAST_YEARS = (2025, 2026)
BACKTEST_YEARS = (2023, 2024)
# Part of the path of saved winners: raise it when features or models change their meaning.
MODEL_VERSION = 1
METRICS_SCHEMA = (
    "target string, model_name string, metric_name string, metric double, is_best boolean, "
    "train_rows bigint, test_rows bigint"
)


def model_store(spark: SparkSession, data_dir: str, root: str | None = None) -> ModelStore:
    """Saved winners of ``data_dir``.

    A change to the input files or to ``MODEL_VERSION`` starts a new store, so
    predictions never use winners trained on other data or features.
    """
    from admitlens.sources import tables
    from admitlens.sources.store import fingerprint

    inputs = fingerprint(spark, [tables.table_path(data_dir, t) for t in (tables.SCORE_ROWS, tables.SCHOOL_ROWS)])
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return ModelStore(spark, root or f"{workspace_dir(spark)}/models/{digest}-{inputs}-v{MODEL_VERSION}")


def candidates(src: Sources) -> dict[str, DataFrame]:
    return {
        features.SCORE_LINE: features.score_line_candidates(src.admission_lines, src.schools_dim),
        features.ADMISSION: features.admission_candidates(src.enriched, features.group_means(src.scores)),
    }


def kept_rows(src: Sources) -> dict[str, DataFrame]:
    return {task: features.keep_complete(df, task) for task, df in candidates(src).items()}


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, dropped for missing values, and kept, per model task (drops are logged)."""
    counts = features.input_row_counts(candidates(Sources(spark, data_dir)))
    features.log_drops(counts)
    return counts


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indexes of the categorical model inputs of each task."""
    return features.category_index(kept_rows(Sources(spark, data_dir)))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test row counts per task of the seeded, partition-independent split."""
    return features.split_counts(kept_rows(Sources(spark, data_dir)))


def feature_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed, assembled and scaled feature vectors of both tasks' training rows.

    The feature stages are fitted on training rows; the result holds task,
    split, label and the scaled vector unpacked into an array.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    parts = []
    for task, df in kept_rows(Sources(spark, data_dir)).items():
        rows = training.prepare(features.with_split(df, task), task)
        stages = training.pipeline(task, training.regressor("linear", "_unused")).getStages()[:-1]
        fitted = Pipeline(stages=stages).fit(rows.where(F.col("split") == "train"))
        label = "min_score" if task == features.SCORE_LINE else ADMITTED
        parts.append(fitted.transform(rows).select(
            F.lit(task).alias("task"), "split", F.col(label).cast("double").alias("label"),
            vector_to_array("features").alias("features"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _train(spark: SparkSession, data_dir: str, slots: list[tuple[str, str]],
           store: ModelStore | None = None) -> DataFrame:
    """Fit, evaluate and save the winner of every (task, target) slot.

    Slots of one task share its rows, split and fitted feature stages; all
    candidate fits of a task run concurrently, and so do the tasks.
    """
    from concurrent.futures import ThreadPoolExecutor

    store = store or model_store(spark, data_dir)
    rows_by_task = kept_rows(Sources(spark, data_dir))
    targets_by_task: dict[str, list[str]] = {}
    for task, target in slots:
        targets_by_task.setdefault(task, []).append(target)
    def train_task(item: tuple[str, list[str]]) -> list[tuple]:
        task, targets = item
        inputs = features.SCORE_LINE_FEATURES if task == features.SCORE_LINE else features.ADMISSION_FEATURES
        labels = {t: F.col(t).cast("double") for t in targets}
        rows = training.prepare(features.with_split(rows_by_task[task], task), task).withColumns(labels).select(
            "split", *inputs, *targets
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            train = rows.where(F.col("split") == "train")
            test = rows.where(F.col("split") == "test")
            split_rows = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
            n_train, n_test = split_rows.get("train", 0), split_rows.get("test", 0)
            fitted_by_target = training.fit_task(train, test, task, targets)
        finally:
            rows.unpersist()
        out = []
        for target in targets:
            fitted = fitted_by_target[target]
            kind = training.kind_of(target)
            metric_name = "rmse" if kind == "regression" else "accuracy"
            best = training.best_index(fitted, kind)
            winner = fitted[best]
            store.save(task, target, winner.model, {
                "model_name": winner.name, "metric_name": metric_name, "metric": winner.metric,
                "features": training.feature_columns(task), "target": target,
                "raw_features": inputs,
            })
            for i, c in enumerate(fitted):
                log.info("%s/%s %s %s=%.4f", task, target, c.name, metric_name, c.metric)
                out.append((target, c.name, metric_name, c.metric, i == best, n_train, n_test))
        return out

    # Tasks are independent too: their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=len(targets_by_task)) as pool:
        results = [row for rows in pool.map(train_task, targets_by_task.items()) for row in rows]
    return spark.createDataFrame(results, METRICS_SCHEMA)


def train_score_line_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear, forest and GBT regressors per score-line target; save the lowest-RMSE winner."""
    return _train(spark, data_dir, SCORE_LINE_SLOTS)


def train_admission_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic, forest and GBT classifiers of the admitted label; save the most accurate."""
    return _train(spark, data_dir, [ADMISSION_SLOT])


def train_total_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regressors of the total score from subjects and school attributes; save the best."""
    return _train(spark, data_dir, [TOTAL_SLOT])


def train_missing(spark: SparkSession, data_dir: str, slots: list[tuple[str, str]]) -> None:
    """Train and save the winners of ``slots`` unless all of them are saved."""
    store = model_store(spark, data_dir)
    if not all(store.exists(task, target) for task, target in slots):
        _train(spark, data_dir, slots, store)


def _score_line_models(spark: SparkSession, data_dir: str):
    store = model_store(spark, data_dir)
    return [store.load(task, target) for task, target in SCORE_LINE_SLOTS]


def predict_line_requests(spark: SparkSession, src: Sources, requests: DataFrame) -> DataFrame:
    """Score-line predictions for any request table (request_id, school_id, code, year)."""
    (min_model, _), (avg_model, _) = _score_line_models(spark, src.data_dir)
    counted = scoring.with_applicants(requests, src.scores)
    return scoring.score_lines(scoring.resolve_requests(counted, src.schools_dim, ("applicants",)), min_model, avg_model)


def predict_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and average admitted totals predicted for every score-line request."""
    src = Sources(spark, data_dir)
    return predict_line_requests(spark, src, src.line_requests)


def predict_admission_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of reaching the school-major mean, with an advice band, per chance request."""
    src = Sources(spark, data_dir)
    model, _ = admission_winner(spark, data_dir)
    return scoring.score_chances(scoring.chance_features(src.chance_requests, src.schools_dim), model)


def predict_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted total of chance requests that give all four subject scores."""
    src = Sources(spark, data_dir)
    model, _ = model_store(spark, data_dir).load(*TOTAL_SLOT)
    return scoring.score_totals(scoring.chance_features(src.chance_requests, src.schools_dim), model)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out (label, prediction) pairs of each score-line winner, with the label range."""
    src = Sources(spark, data_dir)
    rows = features.with_split(kept_rows(src)[features.SCORE_LINE], features.SCORE_LINE)
    test = training.prepare(rows.where(F.col("split") == "test"), features.SCORE_LINE)
    parts = []
    for (task, target), (model, _) in zip(SCORE_LINE_SLOTS, _score_line_models(spark, data_dir)):
        scored = model.transform(test)
        parts.append(scored.select(
            F.lit(target).alias("target"),
            F.col(target).cast("double").alias("label"),
            F.col("prediction").cast("double").alias("prediction"),
        ))
    pairs = reduce(DataFrame.unionByName, parts)
    # One row per target.
    ranges = pairs.groupBy("target").agg(F.min("label").alias("label_min"), F.max("label").alias("label_max"))
    return pairs.join(F.broadcast(ranges), "target").select("target", "label", "prediction", "label_min", "label_max")


def admission_winner(spark: SparkSession, data_dir: str):
    """The saved admission classifier and its manifest."""
    return model_store(spark, data_dir).load(*ADMISSION_SLOT)


def admission_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and area of the admission winner on its training rows."""
    from pyspark.ml.functions import vector_to_array

    src = Sources(spark, data_dir)
    model, _ = admission_winner(spark, data_dir)
    rows = features.with_split(kept_rows(src)[features.ADMISSION], features.ADMISSION)
    train = training.prepare(rows.where(F.col("split") == "train"), features.ADMISSION)
    scored = model.transform(train).select(
        vector_to_array("probability")[1].alias("score"), F.col(ADMITTED).cast("int").alias("label")
    )
    return evaluation.roc_curve(scored)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the admission winner's ten features when it is a tree model."""
    model, manifest = admission_winner(spark, data_dir)
    names = features.ADMISSION_FEATURES
    tree = model.stages[-1]
    rows = []
    if manifest["model_name"] in ("forest", "gbt"):
        rows = [(n, float(v)) for n, v in zip(names, tree.featureImportances.toArray())]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.col("importance").desc(), F.col("feature").asc()
    )


def advice_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted chance against the admitted share per advice band, on rows the admission winner hasn't seen."""
    from pyspark.ml.functions import vector_to_array

    from admitlens.functions.rules import ADVICE_BANDS, ADVICE_FLOOR, advice_band

    model, _ = admission_winner(spark, data_dir)
    rows = features.with_split(kept_rows(Sources(spark, data_dir))[features.ADMISSION], features.ADMISSION)
    test = training.prepare(rows.where(F.col("split") == "test"), features.ADMISSION)
    scored = model.transform(test).select(vector_to_array("probability")[1].alias("p"), F.col(ADMITTED).cast("int").alias("label"))
    found = scored.groupBy(advice_band(F.col("p")).alias("band")).agg(
        F.count("*").alias("rows"), F.avg("p").alias("mean_probability"), F.avg("label").alias("admitted_share")
    )
    bands = spark.createDataFrame([(b,) for b in [*(name for _, name in ADVICE_BANDS), ADVICE_FLOOR]], "band string")
    return bands.join(found, "band", "left").select(
        "band", F.coalesce("rows", F.lit(0)).alias("rows"), "mean_probability", "admitted_share"
    )


def recommend_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chance request, the 20 most demanding schools for its major within reach, with the admission chance."""
    src = Sources(spark, data_dir)
    model, _ = admission_winner(spark, data_dir)
    listed = recommend.recommend(src.chance_requests, src.scores, src.schools_dim)
    scored = scoring.score_chances(scoring.chance_features(listed, src.schools_dim), model)
    return scored.select("request_id.*", "probability", "band")


def school_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical total of every school, evened out over the majors and years that it has on file."""
    return strength.school_strength(Sources(spark, data_dir).scores)


def backtest_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the score-line models on years they haven't seen, and of repeating the last known line."""
    src = Sources(spark, data_dir)
    dated = src.admission_lines.where("year is not null")
    lines = features.keep_complete(features.score_line_candidates(dated, src.schools_dim), features.SCORE_LINE)
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = backtest.backtest(lines, BACKTEST_YEARS)
    finally:
        lines.unpersist()
    return spark.createDataFrame(results, (
        "test_year int, target string, model_name string, train_rows bigint, test_rows bigint, rmse double, naive_rmse double"
    ))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and two forecast years of the predicted minimum line per school and major."""
    src = Sources(spark, data_dir)
    lines = src.admission_lines
    known = src.schools_dim.select("school_id")
    history = (
        lines.where(F.col("school_id").isNotNull() & F.col("code").isNotNull())
        .join(known, "school_id", "left_semi")
    )
    keys = history.select("school_id", "code").distinct()
    years = history.where(F.col("year").isNotNull()).select("school_id", "code", "year").unionByName(
        keys.select("school_id", "code", F.explode(F.array(*[F.lit(y) for y in FORECAST_YEARS])).alias("year"))
    ).distinct()
    scores = history.groupBy("school_id", "code", "year").agg(F.min("min_score").cast("int").alias("score"))
    grid = years.join(scores, ["school_id", "code", "year"], "left")
    # The whole row serves as the request id, so predictions needn't be joined back.
    requests = grid.select(F.struct("school_id", "code", "year", "score").alias("request_id"), "school_id", "code", "year")
    rows = predict_line_requests(spark, src, requests).select("request_id.*", F.col("line_min").alias("predicted"))
    from admitlens.functions.rules import prediction_delta

    diff, direction = prediction_delta(F.col("predicted"), F.col("score"))
    by_key = Window.partitionBy("school_id", "code")
    return rows.select(
        "school_id", "code", F.col("year").cast("int").alias("year"), "score",
        F.col("predicted").cast("int").alias("predicted"), diff.alias("difference"), direction.alias("direction"),
        F.max("predicted").over(by_key).cast("int").alias("max_predicted"),
        F.avg("predicted").over(by_key).alias("mean_predicted"),
    )


def top_school_trends(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Yearly mean totals and two forecast years for the n schools with most records."""
    from admitlens.operators import rankings

    src = Sources(spark, data_dir)
    top = rankings.top_schools(src.scores, src.schools_dim, n).select("school_id")
    history = (
        src.scores.join(F.broadcast(top), "school_id", "left_semi")
        .where(F.col("year").isNotNull())
        .groupBy("school_id", "year").agg(F.avg("total").alias("value"))
        .select("school_id", F.col("year").cast("int").alias("year"), F.lit("history").alias("kind"), "value")
    )
    codes = (
        src.admission_lines.where(F.col("code").isNotNull())
        .join(F.broadcast(top), "school_id", "left_semi")
        .select("school_id", "code").distinct()
    )
    requests = codes.select(
        "school_id", "code", F.explode(F.array(*[F.lit(y) for y in FORECAST_YEARS])).alias("year")
    ).withColumn("request_id", F.struct("school_id", "code", "year"))
    predicted = predict_line_requests(spark, src, requests).select("request_id", "predicted_avg")
    forecast_values = (
        requests.join(predicted, "request_id").groupBy("school_id", "year")
        .agg(F.avg("predicted_avg").alias("value"))
    )
    forecast = (
        top.select("school_id", F.explode(F.array(*[F.lit(y) for y in FORECAST_YEARS])).alias("year"))
        .join(forecast_values, ["school_id", "year"], "left")
        .select("school_id", F.col("year").cast("int").alias("year"), F.lit("forecast").alias("kind"), "value")
    )
    return history.unionByName(forecast)


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole analysis job: popularity, trends and distributions, then train and save every model.

    Each report is published to the table store; returns one row per step
    with the table or model it produced and its row count or winning metric.
    """
    from admitlens.operators import distributions, rankings, trends, views
    from admitlens.sources.store import TableStore

    store = TableStore(spark)
    src = Sources(spark, data_dir)
    summary = views.school_scores_summary(src.scores, src.schools_dim)
    elite = views.elite_vs_normal(src.enriched)
    reports = {
        "major_popularity": rankings.major_popularity(src.scores, 30),
        "category_distribution": trends.category_distribution(src.major_scores),
        "yearly_trend": trends.yearly_trend(summary),
        "tier_trend_pivot": views.tier_trend_pivot(elite),
        "province_scores": trends.scores_by(src.enriched, "province"),
        "type_scores": trends.scores_by(src.enriched, "type"),
        "type_box_stats": distributions.type_box_stats(src.enriched),
        "tier_density": distributions.tier_density(src.enriched),
    }
    steps = []
    for name, df in reports.items():
        written = store.write_and_read(f"analysis_{name}", df)
        steps.append(("report", name, float(written.count())))
    # All four model slots in one training pass: the admission and total
    # models share their rows and fitted feature stages.
    metrics = _train(spark, data_dir, [*SCORE_LINE_SLOTS, ADMISSION_SLOT, TOTAL_SLOT])
    for row in metrics.where(F.col("is_best")).collect():
        steps.append(("model", f"{row.target}:{row.model_name}", float(row.metric)))
    return spark.createDataFrame(steps, "step string, output string, value double")
