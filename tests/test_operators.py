"""Edge cases of the operators on small rows built by the tests.

All names, ids and scores below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.functions import parsing, rules
from admitlens.ml import evaluation, features
from admitlens.operators import cleaning, regions, views
from admitlens.sources import snapshots


def _raw_scores(spark, rows):
    """Raw score rows: every column text; unspecified columns NULL."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in schemas.SCORE_COLUMN_NAMES}
        base.update(r)
        base.setdefault("snapshot", "admission_scores_full_20240101000000.csv")
        base.setdefault("ingest_seq", i)
        full.append(base)
    return spark.createDataFrame(full, schemas.RAW_SCORE_ROWS)


def test_parse_int(spark):
    values = ["12", "12.0", "-", "", None, "  7 ", "３３８", "-3.9", "+5", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parsing.parse_int("v")).collect()]
    assert got == [12, 12, None, None, None, 7, None, -3, 5, None]


def test_yes_flag(spark):
    df = spark.createDataFrame([("是",), ("否",), ("1",), (None,), (" 是 ",)], "v string")
    assert [r[0] for r in df.select(parsing.yes_flag("v")).collect()] == [1, 0, 0, 0, 1]


def test_school_tier(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (1, 0), (0, 0), (None, None)], "a int, b int")
    got = [r[0] for r in df.select(rules.school_tier(F.col("a"), F.col("b"))).collect()]
    assert got == ["985&211", "211", "普通院校", "普通院校", "普通院校"]


def test_clean_scores_filters_after_dedup(spark):
    raw = _raw_scores(spark, [
        {"id": "a", "total": "300"}, {"id": "a ", "total": "0"},
        {"id": "n", "total": None}, {"id": "z", "total": "0"}, {"id": "m", "total": "-1"},
        {"id": "o", "total": "1"}, {"id": "h", "total": "600.0"},
    ])
    got = {r.id: r.total for r in cleaning.clean_scores(raw).collect()}
    assert got == {"o": 1, "h": 600}


def test_clean_scores_text_and_defaults(spark):
    raw = _raw_scores(spark, [{"id": " x ", "total": " 310 ", "code": " 085400 ", "politics": "-",
                               "school_name": None, "note": "  kept  "}])
    row = cleaning.clean_scores(raw).first()
    assert (row.id, row.code, row.politics, row.school_name, row.note) == ("x", "085400", 0, "", "  kept  ")


def test_latest_snapshot_ignores_temp_dumps(spark):
    rows = spark.createDataFrame([
        ("admission_scores_temp_90_20250101000000.csv",),
        ("admission_scores_full_20240101000000.csv",),
        ("admission_scores_full_20231231235959.csv",),
    ], "snapshot string")
    got = snapshots.latest_snapshot_name(rows, snapshots.KIND_SCORES).first().snapshot
    assert got == "admission_scores_full_20240101000000.csv"


def test_normalize_provinces(spark):
    aliases = spark.createDataFrame([("北京市", "北京"), ("广西壮族自治区", "广西")], "long_name string, short_name string")
    provinces = spark.createDataFrame([("北京市",), ("广西壮族自治区",), ("NATION_3省",), ("未知",), (None,)],
                                      "province string")
    got = dict(regions.normalize_provinces(provinces, aliases).collect())
    assert got == {"北京市": "北京", "广西壮族自治区": "广西", "NATION_3省": "NATION_3", "未知": "未知"}


def test_clamp_and_band(spark):
    df = spark.createDataFrame([(-3.0,), (300.5,), (301.5,), (612.0,), (None,)], "p double")
    assert [r[0] for r in df.select(rules.clamp_score(F.col("p"))).collect()] == [0, 300, 302, 500, None]
    probs = spark.createDataFrame([(0.8,), (0.5,), (0.3,), (0.29,), (None,)], "p double")
    assert [r[0] for r in probs.select(rules.advice_band(F.col("p"))).collect()] == [
        "high", "likely", "reach", "low", None]


def test_label_admitted(spark):
    scores = spark.createDataFrame(
        [("a", 1, "c", 2022, 300), ("b", 1, "c", 2023, 310), ("d", 1, "c", 2024, 320), ("e", 1, "", 2024, 400)],
        "id string, school_id int, code string, year int, total int",
    )
    got = {r.id: (r.group_mean, r.admitted) for r in features.label_admitted(scores).collect()}
    assert got == {"a": (310.0, 0), "b": (310.0, 1), "d": (310.0, 1), "e": (None, 0)}


def test_major_scores_needs_both_code_and_name(spark):
    scores = _raw_scores(spark, [{"id": "a", "code": "01", "name": "X", "total": "300"},
                                 {"id": "b", "code": "01", "name": "Y", "total": "300"}])
    catalog = spark.createDataFrame([("01", "X ", "Law")], schemas.MAJORS)
    got = {r.id: r.major_category for r in views.major_scores(cleaning.clean_scores(scores), catalog).collect()}
    assert got == {"a": "Law", "b": None}


def test_roc_matches_brute_force(spark):
    data = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.4, 0), (0.2, 1), (0.1, 0)]
    scored = spark.createDataFrame(data, "score double, label int")
    got = evaluation.roc_curve(scored, partitions=3).collect()
    pos = sum(1 for _, y in data if y == 1)
    neg = len(data) - pos
    points = [(0.0, 0.0)]
    for t in sorted({s for s, _ in data}, reverse=True):
        tp = sum(1 for s, y in data if s >= t and y == 1)
        fp = sum(1 for s, y in data if s >= t and y == 0)
        points.append((fp / neg, tp / pos))
    auc = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert {(r.fpr, r.tpr) for r in got if r.threshold is not None} == set(points[1:])
    assert all(r.auc == pytest.approx(auc) for r in got)
    assert len(got) == len(points) - 1 + 2


def test_roc_scores_every_row_once(spark):
    """Curve, offsets and area share one pass over the scored rows."""
    scored_rows = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        scored_rows.add(1)
        return i % 50 / 50

    scored = spark.range(1000).select(score("id").alias("score"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    assert len(evaluation.roc_curve(scored, partitions=3).collect()) == 52
    assert scored_rows.value == 1000


def test_cleaning_sorts_only_rows_of_repeated_ids(spark):
    """Records whose id occurs once reach the result without a sort or a shuffle of their texts."""
    rows = [{"id": f"r{i % 90}" if i % 7 else None, "total": str(i + 1), "note": "n"} for i in range(100)]
    raw = _raw_scores(spark, rows)
    last = {r["id"]: int(r["total"]) for r in rows}
    clean = cleaning.clean_scores(raw)
    assert {r.id: r.total for r in clean.collect()} == last
    assert clean.count() == len(last)
    branches = clean._jdf.queryExecution().optimizedPlan().toString().split("Window")
    assert "LeftAnti" in branches[0]
    rejects = cleaning.score_rejects(raw).collect()
    assert len(rejects) == len(rows) - len(last)
    assert {r.reason for r in rejects} == {"superseded"}


def test_split_repeated_sends_every_row_one_way(spark):
    from admitlens.operators.joins import split_repeated

    df = spark.range(3000).select(F.when(F.col("id") > 9, F.col("id") % 2000).alias("key"), "id")
    once, others = (x.collect() for x in split_repeated(df, ["key"]))
    assert sorted(r.id for r in once + others) == list(range(3000))
    seen = [r.key for r in once]
    assert len(seen) == len(set(seen)) and not set(seen) & {r.key for r in others}
    assert {r.id for r in others} >= {*range(1000), *range(2010, 3000)}


def test_enrich_plan_broadcasts_and_has_no_python(spark):
    scores = _raw_scores(spark, [{"id": "a", "school_id": "1", "total": "300"}])
    schools = spark.createDataFrame([Row(school_id=1, school_name="S", province="P", type="T", is_985=1,
                                         is_211=1, recruit_number=0, rank=1)], schemas.CLEAN_SCHOOLS)
    from admitlens.operators.joins import bounded_broadcast

    plan = views.enrich_scores(cleaning.clean_scores(scores), bounded_broadcast(schools))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text


def test_admission_label_of_a_record_without_id(spark):
    from admitlens.ml import features

    columns = ("id string, school_id int, total int, politics int, english int, special_one int, special_two int, "
               "is_985 int, is_211 int, type string, code string, rank int, year int")
    rows = spark.createDataFrame([
        (None, 1, 400, 1, 1, 1, 1, 0, 0, "t", "01", 1, 2024), ("a", 1, 300, 1, 1, 1, 1, 0, 0, "t", "01", 1, 2024),
        ("b", None, 500, 1, 1, 1, 1, 0, 0, "t", "01", 1, 2024),
    ], columns)
    labelled = features.admission_candidates(rows, features.group_means(rows))
    assert {r["id"]: r["admitted"] for r in labelled.collect()} == {None: 1, "a": 0, "b": 0}
    assert labelled.count() == 3


def test_group_means_of_many_majors_are_broadcast(spark):
    """More pairs of school and major than a dimension has rows don't make every record move."""
    from admitlens.operators.joins import DEFAULT_BROADCAST_ROWS

    pairs = DEFAULT_BROADCAST_ROWS + 1000
    scores = spark.range(pairs).select(
        (F.col("id") % 1000).cast("int").alias("school_id"), F.col("id").cast("string").alias("code"),
        F.lit(300).alias("total"),
    )
    means = features.group_means(scores)
    assert "strategy=broadcast" in means._jdf.queryExecution().analyzed().toString()
    assert means.count() == pairs


def _score_facts(spark, rows):
    kinds = ", ".join(f"{n} {t}" for n, t in schemas.SCORE_COLUMNS)
    return spark.createDataFrame(
        [tuple({"id": i, "school_id": s, "total": t}.get(n) for n in schemas.SCORE_COLUMN_NAMES) for i, s, t in rows], kinds
    )


def _passes_unshuffled(df) -> bool:
    """Whether the first branch of ``df`` only drops marked rows: no shuffle but those of the marks."""
    branch = df._jdf.queryExecution().optimizedPlan().toString().split("FullOuter")[0].split("LeftSemi")[0]
    return "LeftAnti" in branch and "getbit" in branch
