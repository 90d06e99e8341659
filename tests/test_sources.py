"""Sources and sinks: CSV snapshots, payload checks, versioned tables.

Rows and bodies below are made up for the tests.
"""

from __future__ import annotations

import json
import math

import pytest

from admitlens.plans.context import Sources
from admitlens.sources import csv_io
from admitlens.sources.store import TableStore


def test_raw_csv_keeps_quotes_newlines_and_zeros(spark, tmp_path):
    path = tmp_path / "admission_scores_full_20240101000000.csv"
    text = '﻿code,note,id\n085400,"says ""hi""\nsecond line",x1\n'
    path.write_text(text, encoding="utf-8")
    df = csv_io.scan_raw_csv(spark, str(path), ["id", "code", "note", "missing"])
    rows = df.collect()
    assert len(rows) == 1
    assert (rows[0].id, rows[0].code, rows[0].note, rows[0].missing) == ("x1", "085400", 'says "hi"\nsecond line', None)


def test_snapshot_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("0012", "a,b", 1)], "code string, note string, n int")
    path = csv_io.write_snapshot(df, str(tmp_path), "school_list_", "20240101000000")
    assert path.endswith("school_list_20240101000000.csv")
    back = csv_io.scan_raw_csv(spark, path, ["code", "note", "n"]).collect()
    assert [tuple(r) for r in back] == [("0012", "a,b", "1")]


def test_versioned_store_keeps_previous_until_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish("t", spark.range(3))
    first = store.current_path("t")
    store.publish("t", spark.range(5))
    assert store.current_path("t") != first
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3


def test_latest_snapshot_file_skips_temp_dumps(spark, tmp_path):
    from admitlens.sources import snapshots

    for name in ["admission_scores_full_20240101000000.csv", "admission_scores_temp_90_20250101000000.csv",
                 "admission_scores_full_20231231000000.csv", "notes.txt"]:
        (tmp_path / name).write_text("id\n1\n", encoding="utf-8")
    (tmp_path / "school_list_20240102000000.csv").mkdir()
    got = snapshots.latest_snapshot_path(spark, str(tmp_path), snapshots.KIND_SCORES)
    assert got.endswith("admission_scores_full_20240101000000.csv")
    assert snapshots.latest_snapshot_path(spark, str(tmp_path), snapshots.KIND_SCHOOLS).endswith(
        "school_list_20240102000000.csv")


def test_bundle_round_trip_through_csv_export(spark, small_dir, tmp_path):
    from admitlens.plans import ingest
    from admitlens.sources import bundle

    store = TableStore(spark, str(tmp_path / "tables"))
    export = str(tmp_path / "export")
    counts = dict(ingest.clean_and_build_views(spark, small_dir, store=store, export_dir=export).collect())
    stored = bundle.from_store(store)
    exported = bundle.from_csv_export(spark, export)
    for name in bundle.TABLE_SCHEMAS:
        assert getattr(stored, name).count() == counts[name]
        assert getattr(exported, name).count() == counts[name]
    codes = {r.code for r in exported.majors.collect()}
    assert codes == {r.code for r in stored.majors.collect()}


def test_fingerprint_changes_with_a_file(spark, tmp_path):
    from admitlens.sources.store import fingerprint

    (tmp_path / "part").mkdir()
    (tmp_path / "part" / "a").write_text("1")
    before = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == before
    (tmp_path / "part" / "a").write_text("12")
    assert fingerprint(spark, [str(tmp_path)]) != before
    assert fingerprint(spark, [str(tmp_path / "none")]) != before


def test_newest_csv_snapshots_of_a_folder_are_cleaned(spark, tmp_path):
    """Crawled files made up for the test: byte order mark, quotes, line breaks, own column order, repeated ids."""
    from admitlens.plans import ingest

    def put(name, text):
        (tmp_path / name).write_text(text, encoding="utf-8-sig")

    put("school_list_20240101000000.csv", "school_id,school_name\n7,Old\n")
    with pytest.raises(FileNotFoundError):
        ingest.clean_csv_folder(spark, str(tmp_path))
    put("school_list_20240201000000.csv", "school_name,school_id,is_985,is_211\n First ,7.0,是,是\nNew,7,否,是\n")
    put("admission_scores_full_20240301000000.csv",
        'total,id,school_id,code,note,year\n300,a,7,0101,old,2023\n'
        '360.0, a ,7,0101," said ""yes"",\nthen left ",2024\n0,b,7,0101,,2024\n310,c,8,,"",2024\n')
    put("admission_scores_full_20240201000000.csv", "id,total\nz,400\n")
    put("admission_scores_temp_9_20250301000000.csv", "id,total\ny,400\n")
    got = {r.id: r for r in ingest.clean_csv_folder(spark, str(tmp_path)).collect()}
    assert set(got) == {"a", "c"}
    assert (got["a"].total, got["a"].note) == (360, ' said "yes",\nthen left ')
    assert (got["a"].school_full_name, got["a"].is_985, got["a"].school_type) == ("New", 0, "211")
    assert (got["c"].note, got["c"].code, got["c"].school_full_name) == (None, "", None)


def test_snapshot_changes_name_the_differing_columns(spark):
    from admitlens import schemas
    from admitlens.operators import quality

    def table(*records):
        rows = [tuple(r.get(c) for c in schemas.SCORE_COLUMN_NAMES) for r in records]
        return spark.createDataFrame(rows, schemas.CLEAN_SCORES)

    old = table({"id": "a", "total": 300, "year": 2023}, {"id": "b", "total": 310}, {"id": "c", "total": 320}, {"total": 1})
    new = table({"id": "a", "total": 301, "code": "01", "year": 2023}, {"id": "b", "total": 310}, {"id": "d", "total": 330})
    got = {tuple(r[:2]): (list(r[2]), r[3], r[4]) for r in quality.snapshot_changes(old, new).collect()}
    assert got == {("a", "changed"): (["code", "total"], 300, 301), ("c", "removed"): ([], 320, None),
                   ("d", "added"): ([], None, 330)}
