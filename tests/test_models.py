"""Model jobs: winners beat constant predictors, saved pipelines score consistently."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from admitlens.ml import features, training
from admitlens.plans import ml_jobs
from admitlens.plans.context import Sources


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    return {
        "score_line": ml_jobs.train_score_line_models(spark, medium_dir).collect(),
        "admission": ml_jobs.train_admission_models(spark, medium_dir).collect(),
        "total": ml_jobs.train_total_model(spark, medium_dir).collect(),
    }


def _split_rows(spark, data_dir, task):
    rows = features.with_split(ml_jobs.kept_rows(Sources(spark, data_dir))[task], task)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _constant_rmse(train, test, target):
    mean = train.agg(F.avg(target)).first()[0]
    return test.agg(F.sqrt(F.avg(F.pow(F.col(target) - F.lit(mean), 2)))).first()[0]


def test_one_winner_per_target(trained):
    for rows in trained.values():
        by_target = {}
        for r in rows:
            by_target.setdefault(r.target, []).append(r)
        for cands in by_target.values():
            assert sum(c.is_best for c in cands) == 1
            assert len({c.train_rows for c in cands}) == 1


def test_regressors_beat_the_training_mean(spark, medium_dir, trained):
    train, test = _split_rows(spark, medium_dir, features.SCORE_LINE)
    for target in features.SCORE_LINE_TARGETS:
        best = next(r for r in trained["score_line"] if r.target == target and r.is_best)
        assert best.metric < _constant_rmse(train, test, target)
    train, test = _split_rows(spark, medium_dir, features.ADMISSION)
    best = next(r for r in trained["total"] if r.is_best)
    assert best.metric < _constant_rmse(train, test, "total")


def test_classifier_beats_the_majority_class(spark, medium_dir, trained):
    _, test = _split_rows(spark, medium_dir, features.ADMISSION)
    share = test.agg(F.avg("admitted")).first()[0]
    best = next(r for r in trained["admission"] if r.is_best)
    assert best.metric > max(share, 1 - share)


def test_held_out_pairs_reproduce_the_metric(spark, medium_dir, trained):
    pairs = ml_jobs.actual_vs_predicted(spark, medium_dir)
    got = {r.target: (r.rmse, r.n) for r in pairs.groupBy("target").agg(
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n")).collect()}
    for r in trained["score_line"]:
        if r.is_best:
            assert got[r.target][0] == pytest.approx(r.metric, rel=1e-9)
            assert got[r.target][1] == r.test_rows


def test_score_lines_alone_equal_batch(spark, medium_dir, trained):
    src = Sources(spark, medium_dir)
    batch = {r.request_id: r for r in ml_jobs.predict_score_lines(spark, medium_dir).collect()}
    some = [r.request_id for r in list(batch.values())[:3]]
    for rid in some:
        alone = ml_jobs.predict_line_requests(
            spark, src, src.line_requests.where(F.col("request_id") == rid)).first()
        assert alone == batch[rid]


def test_different_requests_get_different_lines(spark, medium_dir, trained):
    rows = ml_jobs.predict_score_lines(spark, medium_dir).where(F.col("status") == "ok")
    assert rows.select("predicted_min").distinct().count() > 1


def test_chance_statuses_and_bands(spark, medium_dir, trained):
    rows = ml_jobs.predict_admission_chance(spark, medium_dir).collect()
    for r in rows:
        if r.status == "ok":
            assert 0.0 <= r.probability <= 1.0 and r.band in {"high", "likely", "reach", "low"}
        else:
            assert r.probability is None and r.band is None


def test_roc_area_and_endpoints(spark, medium_dir, trained):
    rows = ml_jobs.admission_roc(spark, medium_dir).collect()
    ends = {(r.fpr, r.tpr) for r in rows if r.threshold is None}
    assert ends == {(0.0, 0.0), (1.0, 1.0)}
    auc = rows[0].auc
    assert 0.5 < auc <= 1.0 and all(math.isclose(r.auc, auc) for r in rows)


def test_feature_importances(spark, medium_dir, trained):
    winner = next(r for r in trained["admission"] if r.is_best)
    rows = ml_jobs.feature_importance(spark, medium_dir).collect()
    if winner.model_name == "logistic":
        assert rows == []
    else:
        assert {r.feature for r in rows} == set(features.ADMISSION_FEATURES)
        assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_feature_order_of_tasks():
    assert training.feature_columns(features.SCORE_LINE) == [
        "applicants", "is_985", "is_211", "type_index", "code_index", "province_index", "rank", "year"]
    assert training.feature_columns(features.ADMISSION)[6:8] == ["type_index", "code_index"]


def test_fits_on_many_rows_run_one_at_a_time(spark, monkeypatch):
    running, together = [], []

    class Watched:
        def __init__(self, estimator):
            self.estimator = estimator

        def fit(self, rows):
            running.append(self)
            together.append(len(running))
            try:
                return self.estimator.fit(rows)
            finally:
                running.remove(self)

    build = training.regressor
    monkeypatch.setattr(training, "regressor", lambda name, label: Watched(build(name, label)))
    monkeypatch.setattr(training, "MOST_ROWS_TOGETHER", 39)
    rows = spark.range(40).selectExpr(
        "double(id % 7) applicants", "double(id % 2) is_985", "double(id % 3) is_211", "string(id % 4) type",
        "string(id % 5) code", "string(id % 6) province", "double(id) rank", "double(2020 + id % 4) year",
        "double(300 + id) min_score",
    )
    fitted = training.fit_task(rows, rows, features.SCORE_LINE, ["min_score"])["min_score"]
    assert [c.name for c in fitted] == list(training.REGRESSORS)
    assert together == [1, 1, 1]
