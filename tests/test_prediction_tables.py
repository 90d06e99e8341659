"""Prediction tables: their non-model columns against DuckDB, their model columns for consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitlens.plans import ml_jobs, requests
from admitlens.plans.reference_sql import reference_sql, with_clean_tables
from tests.compare import assert_same_rows, duck_views


@pytest.fixture(scope="module", autouse=True)
def saved_models(spark, medium_dir):
    ml_jobs.train_missing(spark, medium_dir, [*ml_jobs.SCORE_LINE_SLOTS, ml_jobs.TOTAL_SLOT])


def test_score_line_predictions_carry_resolution_and_history(spark, medium_dir):
    pred = ml_jobs.predict_score_lines(spark, medium_dir)
    resolved = requests.resolve_requests(spark, medium_dir).select("request_id", "status", "year")
    applicants = requests.latest_applicants(spark, medium_dir).select("request_id", "applicants")
    expected = resolved.join(applicants, "request_id")
    assert_same_rows(pred.select("request_id", "status", "year", "applicants").collect(), expected.collect())
    bad = pred.where(
        ((F.col("status") == "ok") & (F.col("predicted_min").isNull() | F.col("line_min").isNull()))
        | ((F.col("status") != "ok") & F.col("predicted_min").isNotNull())
        | (F.col("line_min") < 0) | (F.col("line_min") > 500)
        | (F.abs(F.col("line_min") - F.least(F.lit(500.0), F.greatest(F.lit(0.0), F.col("predicted_min")))) > 0.5)
    )
    assert bad.count() == 0


def test_forecast_keys_years_and_history_match_sql(spark, medium_dir):
    got = ml_jobs.forecast_table(spark, medium_dir)
    con = duck_views(medium_dir)
    sql = reference_sql("admission_lines").replace("SELECT * FROM admission_lines", """
        SELECT l.school_id, l.code, y.year, h.score FROM (
            SELECT DISTINCT school_id, code FROM admission_lines
            WHERE school_id IS NOT NULL AND code IS NOT NULL
              AND school_id IN (SELECT school_id FROM clean_schools)) l
        JOIN (SELECT school_id, code, year FROM admission_lines WHERE year IS NOT NULL
              UNION SELECT DISTINCT school_id, code, 2025 FROM admission_lines
              UNION SELECT DISTINCT school_id, code, 2026 FROM admission_lines) y
          ON l.school_id = y.school_id AND l.code = y.code
        LEFT JOIN (SELECT school_id, code, year, CAST(min(min_score) AS INTEGER) AS score
                   FROM admission_lines GROUP BY ALL) h
          ON h.school_id = l.school_id AND h.code = l.code AND h.year = y.year""")
    expected = con.execute(sql).fetchall()
    assert_same_rows(got.select("school_id", "code", "year", "score").collect(), expected)
    rows = got.collect()
    for r in rows:
        if r.predicted is None or r.score is None:
            assert r.difference is None and r.direction is None
        else:
            assert r.difference == r.predicted - r.score
            assert r.direction == ("up" if r.difference > 0 else "down" if r.difference < 0 else "flat")
    per_key = {}
    for r in rows:
        per_key.setdefault((r.school_id, r.code), []).append(r)
    for group in per_key.values():
        values = [r.predicted for r in group if r.predicted is not None]
        for r in group:
            assert r.max_predicted == (max(values) if values else None)


def test_top_school_trend_history_matches_sql(spark, medium_dir):
    got = ml_jobs.top_school_trends(spark, medium_dir)
    con = duck_views(medium_dir)
    sql = reference_sql("admission_lines").replace("SELECT * FROM admission_lines", """
        SELECT s.school_id, CAST(s.year AS INTEGER), 'history', avg(s.total)
        FROM clean_scores s JOIN (SELECT school_id FROM clean_scores WHERE school_id IS NOT NULL
                     GROUP BY school_id ORDER BY count(*) DESC, school_id LIMIT 5) t
          ON s.school_id = t.school_id
        WHERE s.year IS NOT NULL GROUP BY s.school_id, s.year""")
    expected = con.execute(sql).fetchall()
    assert_same_rows(got.where(F.col("kind") == "history").collect(), expected)
    forecast = got.where(F.col("kind") == "forecast").collect()
    assert sorted({r.year for r in forecast}) == [2025, 2026]
    assert len(forecast) == 2 * len({r[0] for r in expected} | {r.school_id for r in forecast})


def test_totals_are_predicted_from_four_subjects(spark, medium_dir):
    got = {r.request_id: r for r in ml_jobs.predict_totals(spark, medium_dir).collect()}
    known = duck_views(medium_dir).execute(with_clean_tables("""
        SELECT request_id, school_id IN (SELECT school_id FROM clean_schools) AS known,
               politics + english + special_one + special_two AS total FROM chance_requests""")).fetchall()
    assert set(got) == {r[0] for r in known}
    errors = []
    for request_id, is_known, total in known:
        row = got[request_id]
        assert row.status == ("unknown_school" if not is_known else "no_subjects" if total is None else "ok")
        assert (row.predicted_total is not None) == (row.status == "ok")
        if row.status == "ok":
            errors.append(abs(row.predicted_total - total))
    assert errors and sorted(errors)[len(errors) // 2] < 40


def test_feature_frames_hold_scaled_inputs_of_all_kept_rows(spark, medium_dir):
    kept = {r.task: r.rows_kept for r in ml_jobs.model_input_rows(spark, medium_dir).collect()}
    frames = ml_jobs.feature_frames(spark, medium_dir).select(
        "task", "split", F.size("features").alias("width"), F.element_at("features", -1).alias("year"))
    found = frames.groupBy("task").agg(F.count("*").alias("rows"), F.min("width").alias("width"), F.max("width").alias("most"),
                                       F.avg((F.col("split") == "train").cast("int")).alias("share")).collect()
    assert {r.task: r["rows"] for r in found} == kept
    assert {r.task: (r.width, r.most) for r in found} == {"score_line": (8, 8), "admission": (10, 10)}
    assert all(0.77 < r.share < 0.83 for r in found)
    spread = frames.where("split = 'train'").groupBy("task").agg(F.stddev_samp("year").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in spread)


def test_ranking_cache_reads_back_the_rankings(spark, medium_dir, tmp_path):
    from admitlens.plans import reports
    from admitlens.sources.store import TableStore

    store = TableStore(spark, str(tmp_path))
    sizes = {r.list: r.row_count for r in reports.refresh_ranking_cache(spark, medium_dir, store).collect()}
    for name in ("schools", "majors", "provinces"):
        expected = duck_views(medium_dir).execute(reference_sql(f"top_{name}")).fetchall()
        assert_same_rows(reports.read_ranking_cache(spark, name, store).collect(), expected)
        assert sizes[name] == len(expected)
