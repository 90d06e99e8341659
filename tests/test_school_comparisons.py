"""Backfilled views and evened-out school totals against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlens.ml.strength import school_strength
from admitlens.operators import cleaning, views
from admitlens.operators.backfill import crawls
from admitlens.plans.context import Sources
from admitlens.plans.views import backfill_views
from admitlens.sources.store import TableStore
from tests.compare import assert_same_rows


def test_backfill_equals_cleaning_each_crawl_alone(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    got = backfill_views(spark, small_dir, store).collect()
    again = backfill_views(spark, small_dir, store).collect()
    assert_same_rows(again, got)

    src = Sources(spark, small_dir)
    stamped = {n: n[-18:-4] for (n,) in src.score_rows.select("snapshot").distinct().collect() if "_full_" in n}
    lists = {n: n[-18:-4] for (n,) in src.school_rows.select("snapshot").distinct().collect()}
    expected, before = [], {}
    for name in sorted(stamped, key=stamped.get):
        known = [n for n in lists if lists[n] <= stamped[name]]
        newest = max(known, key=lists.get, default="")
        scores = cleaning.clean_scores(src.score_rows.where(F.col("snapshot") == name))
        schools = cleaning.clean_schools(src.school_rows.where(F.col("snapshot") == newest))
        elite = views.elite_vs_normal(views.enrich_scores(scores, schools)).collect()
        expected += [(name, *r, before.get((r.school_type, r.year))) for r in elite]
        before = {(r.school_type, r.year): r.avg_total_score for r in elite}
        summary = store.read("school_scores_summary_by_crawl").where(F.col("snapshot") == name)
        alone = views.school_scores_summary(scores, schools)
        assert_same_rows(summary.select(alone.columns).collect(), alone.collect())
        assert store.read("major_scores_by_crawl").where(F.col("snapshot") == name).count() == scores.count()
    assert len(stamped) > 1
    assert_same_rows(got, expected)


def test_school_lists_younger_than_the_scores_are_unknown(spark):
    scores = [("admission_scores_full_20240102000000.csv",), ("admission_scores_full_20240104000000.csv",),
              ("admission_scores_temp_1_20240109000000.csv",), ("admission_scores_full_20240106000000.csv",)]
    schools = [("school_list_20240103000000.csv",), ("school_list_20240106000000.csv",), ("other.csv",)]
    got = crawls(spark.createDataFrame(scores, "snapshot string"), spark.createDataFrame(schools, "snapshot string"))
    assert {r.crawl: r.school_list for r in got.collect()} == {1: None, 2: schools[0][0], 3: schools[1][0]}


def test_school_strength_solves_the_penalised_least_squares(spark):
    draw = np.random.default_rng(3)
    rows = [(int(s), f"0{c}", 2020 + int(y), int(300 + 9 * s - 7 * c + 4 * y + draw.integers(-20, 20)))
            for s, c, y in zip(draw.integers(0, 9, 400), draw.integers(0, 5, 400) ** 2, draw.integers(0, 3, 400), strict=True)]
    rows.append((77, "unique", 2020, 500))
    ignored = [(None, "01", 2020, 9), (1, "", 2020, 9), (1, "01", None, 9)]
    frame = spark.createDataFrame(rows + ignored, "school_id int, code string, year int, total int")
    got = {r.school_id: r for r in school_strength(frame).collect()}

    levels = [sorted({r[k] for r in rows}) for k in range(3)]
    flags = np.array([[1.0, *[r[k] == v for k in range(3) for v in levels[k]]] for r in rows])
    penalty = np.diag([0.0, *[1.0] * (flags.shape[1] - 1)])
    solution = np.linalg.solve(flags.T @ flags + penalty, flags.T @ np.array([r[3] for r in rows], float))
    assert set(got) == set(levels[0])
    for i, school in enumerate(levels[0]):
        totals = [r[3] for r in rows if r[0] == school]
        assert got[school].adjusted_total == pytest.approx(solution[0] + solution[1 + i], abs=1e-6)
        assert (got[school].mean_total, got[school].records) == (pytest.approx(np.mean(totals)), len(totals))


def test_school_strength_of_no_rows_and_of_equal_totals(spark):
    schema = "school_id int, code string, year int, total int"
    assert school_strength(spark.createDataFrame([], schema)).count() == 0
    equal = spark.createDataFrame([(1, "a", 2020, 300), (2, "b", 2021, 300)], schema)
    assert {r.adjusted_total for r in school_strength(equal).collect()} == {300.0}
