"""License notices, repeated lines and fingerprints against plain computations."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex

from admitlens.llm import fingerprints
from admitlens.llm.line_report import line_dedup_report, repeated_lines
from admitlens.llm.notices import find_notices, license_notices
from admitlens.llm.words import split_words

UPPER = {c: c + 32 for c in range(65, 91)}


def notice_shares(docs, notices) -> dict:
    def words(text):
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").translate(UPPER))

    def runs(w, width):
        return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}

    found = {}
    for name, notice in notices:
        own = words(notice)
        width = min(5, len(own))
        for doc_id, text in docs if own else []:
            share = len(runs(own, width) & runs(words(text), width)) / len(runs(own, width))
            if share >= 0.8:
                found[doc_id, name] = share
    return found


def test_shares_of_notices(spark):
    # Made-up notices and texts.
    notices = [("long", "Copies may be given away by anyone who keeps this notice with them, unchanged."), ("short", "Free Terms 1.0"),
               ("word", "Ätherlizenz"), ("none", " - "), ("null", None)]
    docs = [
        (1, "# COPIES may be\n# given away by anyone who\n# keeps this notice with them, unchanged\n free terms 1.0"),
        (2, "Copies may be given away by anyone who keeps this notice with him, unchanged."),
        (3, "Copies may be given away by anyone who keeps this notice with them. Ätherlizenz"), (4, "ätherlizenz, free terms 10"),
        (5, None), (6, ""), (7, "with them unchanged " * 3000 + notices[0][1] * 2),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    table = spark.createDataFrame(notices, "notice string, text string")
    got = {(r.doc_id, r.notice): r.share for r in find_notices(frame, table).collect()}
    assert got == pytest.approx(notice_shares(docs, notices)) and {(1, "long"), (1, "short"), (3, "word"), (7, "long")} <= set(got)
    assert find_notices(frame, table.where("notice = 'none'")).count() == find_notices(frame.limit(0), table).count() == 0


def test_notices_of_whole_tables(spark, small_dir):
    got = {(r.doc_id, r.notice): r.share for r in license_notices(spark, small_dir).collect()}
    docs, notices = (spark.read.parquet(f"{small_dir}/notice_{x}.parquet").collect() for x in ("documents", "templates"))
    assert got and got == pytest.approx(notice_shares(docs, notices))


def repeats(docs) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        lines = [] if text is None else text.split("\n")
        covered = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen:
                covered |= {i, i + 1, i + 2}
            seen.add(window)
        result[doc_id] = (len(lines), len(covered))
    return result


def test_repeated_lines(spark):
    draw = random.Random(5)
    docs = [(1, "a\na\na\na"), (2, None), (3, ""), (4, "\n\n\n\n\n"), (5, "a\na\na"), (6, "x"), (7, "\n".join("abc" * 4000))]
    docs += [(10 + i, "\n".join(draw.choice("ab ") for _ in range(draw.randint(1, 14)))) for i in range(60)]
    draw.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.lines, r.repeated_lines) for r in repeated_lines(frame).collect()}
    assert got == repeats(docs) and got[1] == (4, 3)
    assert repeated_lines(frame.limit(0)).count() == 0


def test_repeated_lines_of_all_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    got = {r.doc_id: (r.lines, r.repeated_lines) for r in line_dedup_report(spark, folder).collect()}
    want = repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    assert got == want and any(n for _, n in got.values())


def test_fingerprints_by_hand(spark):
    """Each hash sums the mixed terms of its part of the lexicon, computed here with plain integers."""
    full = (1 << 64) - 1

    def spread(x: int) -> int:
        x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & full
        x = (x ^ x >> 27) * 0x94D049BB133111EB & full
        return x ^ x >> 31

    draw = random.Random(2)
    words = [f"t{i}" for i in range(90)]
    texts = [" ".join(draw.choices(words[: 9 * k], k=12 * k)) for k in range(1, 11)] + ["", "unseen words only"]
    hashes = {w: int(split_words(pa.array([w])).hash[0]) for w in {w for t in texts for w in t.split()}}
    known = sorted(hashes[w] for w in words[:60] if w in hashes)
    got = fingerprints.fingerprint(pa.array(texts), np.array(known, np.uint64))
    for text, prints in zip(texts, got, strict=True):
        terms = {hashes[w] for w in text.split()}
        terms = terms & set(known) or terms
        for k in range(fingerprints.DRAWS):
            offset = (2 * k + 1) * 0x9E3779B97F4A7C15 & full
            for level in range(fingerprints.LEVELS):
                part = [spread(t) for t in terms if spread(t + offset & full) < 1 << (63 - level)]
                want = max(spread(sum(part) & full) >> 64 - 4 * fingerprints.HASH_CHARS, 1) if part else 0
                assert int(prints[level, k]) == want


def test_neighbours_across_ranges_and_of_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_DOCS", 3)
    docs = [(None, "first of all"), *[(i, f"text {i} " * i) for i in range(1, 30)], (7, None), (7, "again seven")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    runs = [sorted((str(r) for r in fingerprints.compare_with_next(frame.repartition(n)).collect())) for n in (1, 5)]
    assert runs[0] == runs[1] and len(runs[0]) == len(docs)
