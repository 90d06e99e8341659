"""Daily merges, refreshed views, shortlists, backtests, keyword tables and id summaries against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.ml import backtest
from admitlens.operators import sketches, views
from admitlens.operators.repair import repair_keys
from admitlens.operators.search import search_keywords
from admitlens.plans import ml_jobs, quality
from admitlens.plans.context import Sources
from admitlens.sources.store import TableStore
from tests.compare import duck_views

NAMES = schemas.SCORE_COLUMN_NAMES


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def scores(spark, rows: dict[str, tuple[int | None, int]]):
    """Clean score rows with only a school and a total; everything else is empty."""
    values = [tuple({"id": i, "school_id": s, "total": t, "year": 2023}.get(c) for c in NAMES) for i, (s, t) in rows.items()]
    return spark.createDataFrame(values, ", ".join(f"{n} {t}" for n, t in schemas.SCORE_COLUMNS)).na.fill(0, [
        c for c in schemas.SCORE_ZERO_NUMBERS if c != "total"]).na.fill("", schemas.SCORE_TRIMMED_TEXT)


def response(fetch_id: int, time: str, records: list[tuple[str | None, int, int]]) -> tuple:
    body = {"code": "0000", "message": "", "data": [{"id": i, "school_id": s, "total": t, "year": 2023} for i, s, t in records]}
    return fetch_id, 1, "A", 2023, dt.datetime.fromisoformat(time + "+00:00"), json.dumps(body)


def test_repairing_twice_changes_nothing(spark, small_dir):
    src = Sources(spark, small_dir)
    once = repair_keys(src.scores, src.schools_dim, src.catalog_dim)
    fixed = once.withColumn("school_id", F.col("new_school_id")).withColumn("code", F.col("new_code")).select(*NAMES)
    again = repair_keys(fixed, src.schools_dim, src.catalog_dim)
    assert again.where("not (school_id <=> new_school_id) or code != new_code").count() == 0


def test_keyword_table_finds_what_single_searches_find(spark):
    schools = [(1, "north sea college"), (2, "a%b_"), (3, None), (4, "")]
    majors = [("0101", "sea law", "x"), ("0102", "0101 studies", "x"), ("02", "é sea", "x")]
    words = ["sea", "s", "", "01", "0101", "%", "_", "SEA", "é", "zz", "ea l", None, "sea", "north sea college!"]
    got = search_keywords(
        spark.createDataFrame([(w,) for w in words], "keyword string"),
        spark.createDataFrame(schools, "school_id int, school_name string"),
        spark.createDataFrame(majors, "code string, name string, category string"),
    )
    expected = {(w, "school", str(i), n) for w in words if w is not None for i, n in schools if n is not None and w in n}
    expected |= {(w, "major", c, n) for w in words if w is not None for c, n, _ in majors if w in n or w in c}
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_id_summaries_answer_for_any_snapshots(spark, medium_dir, store):
    got = quality.approx_ids_to_date(spark, medium_dir, store).orderBy("rows_to_date").collect()
    rows = duck_views(medium_dir).execute("SELECT snapshot, trim(id) FROM score_rows").fetchall()
    ids, count = set(), 0
    for r in got:
        own = [i for s, i in rows if s == r.snapshot]
        ids, count = ids | set(own) - {None}, count + len(own)
        assert r.rows_to_date == count and abs(r.approx_ids_to_date - len(ids)) <= 0.05 * len(ids)
    chosen = [got[0].snapshot, got[-1].snapshot]
    stored = store.read("snapshot_id_sketches")
    some = sketches.distinct_ids(stored.where(F.col("snapshot").isin(chosen))).first()
    exact = len({i for s, i in rows if s in chosen} - {None})
    assert abs(some.approx_ids - exact) <= 0.05 * exact
    assert tuple(sketches.distinct_ids(stored.limit(0)).first()) == (0, 0)


SHORTLISTS = """
WITH latest AS (
    SELECT school_id, code, year, min(total) AS line FROM clean_scores
    WHERE year IS NOT NULL AND school_id IN (SELECT school_id FROM clean_schools) GROUP BY school_id, code, year
    QUALIFY row_number() OVER (PARTITION BY school_id, code ORDER BY year DESC) = 1
),
asked AS (
    SELECT request_id, trim(code) AS code,
           coalesce(score, coalesce(politics, 0) + coalesce(english, 0) + coalesce(special_one, 0) + coalesce(special_two, 0)) AS total
    FROM chance_requests WHERE trim(code) <> '' AND coalesce(score, politics, english, special_one, special_two) IS NOT NULL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY line DESC, school_id) AS position,
       school_id, total, year, line
FROM asked JOIN latest USING (code) WHERE line <= total
QUALIFY position <= 20
"""


def test_scoring_without_a_saved_model_fails(spark, small_dir, monkeypatch, tmp_path):
    empty = ml_jobs.model_store(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(ml_jobs, "model_store", lambda *_: empty)
    for job in (ml_jobs.predict_totals, ml_jobs.predict_score_lines, ml_jobs.predict_admission_chance, ml_jobs.recommend_schools):
        with pytest.raises(FileNotFoundError):
            job(spark, small_dir)


def test_backtest_doesnt_see_the_test_year(spark):
    draw = random.Random(3)
    rows = [(s, f"s{s}", f"c{c}", "n", y, draw.randint(250, 400), draw.randint(1, 30), s % 2, 0, "t", "p", s)
            for s in range(12) for c in range(4) for y in (2021, 2022, 2023) if (s + c + y) % 5]
    schema = ("school_id int, school_full_name string, code string, name string, year int, min_score int, applicants int, "
              "is_985 int, is_211 int, type string, province string, rank int")
    lines = spark.createDataFrame(rows, schema).withColumn("avg_score", F.col("min_score") + 10.5)
    test = {(r.school_id, r.code): r for r in backtest.test_lines(lines, 2023).collect()}
    known = {(r[0], r[2]): r for r in sorted(rows, key=lambda r: r[4]) if r[4] < 2023}
    assert set(test) == {(r[0], r[2]) for r in rows if r[4] == 2023} & set(known)
    assert all(r.applicants == known[k][6] and r.last_min_score == known[k][5] for k, r in test.items())
    found = backtest.backtest(lines, (2023, 2030))
    assert Counter((r[0], r[1]) for r in found) == {(y, t): 3 for y in (2023, 2030) for t in ("min_score", "avg_score")}
    naive = (sum((r.min_score - r.last_min_score) ** 2 for r in test.values()) / len(test)) ** 0.5
    for year, target, _, train_rows, test_rows, error, repeated in found:
        if year == 2030:
            assert (train_rows, test_rows, error, repeated) == (len(rows), 0, None, None)
        else:
            assert (train_rows, test_rows) == (sum(r[4] < 2023 for r in rows), len(test)) and error > 0
            assert repeated == pytest.approx(naive), target
