"""Properties over generated rows: idempotent upserts, partition-independent results, exact splits.

All rows are generated for the tests.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.ml import features
from admitlens.operators import cleaning

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

score_text = st.one_of(st.none(), st.sampled_from(["", "-", "0", "310", "299.0", " 355 ", "-4", "３３８"]))
raw_row = st.fixed_dictionaries({
    "id": st.sampled_from(["a", "b", " a", "c ", "d"]),
    "school_id": st.one_of(st.none(), st.sampled_from(["1", "2", "2.0", " 3"])),
    "total": score_text,
    "code": st.one_of(st.none(), st.sampled_from(["", "01", "012", " 01"])),
})


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in schemas.SCORE_COLUMN_NAMES}
        base.update(r)
        base["snapshot"] = "admission_scores_full_20240101000000.csv"
        base["ingest_seq"] = i
        full.append(base)
    return spark.createDataFrame(full, schemas.RAW_SCORE_ROWS)


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=12), st.integers(min_value=1, max_value=5))
def test_cleaning_ignores_partitioning(spark, rows, parts):
    raw = _raw(spark, rows)
    a = sorted(cleaning.clean_scores(raw).collect())
    b = sorted(cleaning.clean_scores(raw.repartition(parts)).collect())
    assert a == b


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=12))
def test_clean_ids_are_unique_and_positive(spark, rows):
    clean = cleaning.clean_scores(_raw(spark, rows))
    got = clean.collect()
    assert len({r.id for r in got}) == len(got)
    assert all(r.total > 0 for r in got)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=30, unique=True),
       st.integers(min_value=1, max_value=6))
def test_split_is_partition_independent(spark, ids, parts):
    df = spark.createDataFrame([(str(i),) for i in ids], "id string")
    a = {r.id: r.split for r in features.with_split(df, features.ADMISSION).collect()}
    b = {r.id: r.split for r in features.with_split(df.repartition(parts), features.ADMISSION).collect()}
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["x", "y", None]),
                          st.integers(min_value=1, max_value=400)), min_size=1, max_size=15))
def test_label_keeps_every_row(spark, rows):
    scores = spark.createDataFrame([(str(i), s, c, 2024, t) for i, (s, c, t) in enumerate(rows)],
                                   "id string, school_id int, code string, year int, total int")
    labels = features.label_admitted(scores).collect()
    assert len(labels) == len(rows)
    for r in labels:
        assert r.admitted == (1 if r.group_mean is not None and r.total >= r.group_mean else 0)


def test_left_joins_keep_the_fact_row_count(spark, medium_dir):
    from admitlens.plans.context import Sources

    src = Sources(spark, medium_dir)
    n = src.scores.count()
    assert src.enriched.count() == n
    assert src.major_scores.count() == n
    assert src.enriched.where(F.col("school_full_name").isNull() & F.col("school_type").isNull()).count() == 0


def test_results_ignore_the_number_of_shuffle_partitions(spark, small_dir):
    from admitlens.plans import reports, views

    jobs = [views.elite_vs_normal, views.school_scores_summary, reports.type_box_stats, reports.top_schools]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(map(tuple, job(spark, small_dir).collect()), key=str) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
