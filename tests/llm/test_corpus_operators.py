"""Text corpus operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from admitlens.llm import (
    chat_format,
    fingerprints,
    language_model,
    licenses,
    line_dedup,
    mixing,
    packing,
    page_text,
    quality_rules,
    similar_documents,
)
from admitlens.llm.words import count_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(words)]


def corpus() -> list[tuple]:
    """Texts with exact and near copies, short and blank ones, NULLs and a shared passage."""
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "one two three", "One two  three", "a b c d e f"]
    shared = " ".join(prose(0, 40))
    for seed in range(1, 25):
        words = prose(seed, 20 + 9 * seed)
        texts.append(" ".join(words))
        edited = list(words)
        edited[seed] = "Changed"
        texts += [" ".join(edited), shared + "\n" + " ".join(prose(100 + seed, 30))]
    texts += [" ".join(words), "é ü x " * 30, "\n".join(["same line here", "x y", "z"] * 4)]
    return [(i, t, "en", [None, "b", "a", "ä"][i % 4], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def lowered(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similarity_join_equals_all_pairs(docs):
    sets = {}
    for i, text, *_ in corpus():
        w = lowered(text)
        sets[i] = set(zip(*[w[k:] for k in range(5)], strict=False)) if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, r in sets.items():
            for j, s in sets.items():
                if r and s and 100 * len(r & s) >= 80 * len(r | s):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r[0]: tuple(r[1:]) for r in similar_documents.link_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = similar_documents.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in group if group[i] == i}


def test_similar_texts_without_an_id_are_linked_and_kept_once(spark):
    texts = [" ".join(prose(k, 60)) for k in range(3)]
    rows = [(None, texts[0]), (None, texts[0] + " more"), (None, texts[1]), (4, texts[1] + " more"), (4, texts[2]), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    linked = similar_documents.link_documents(frame).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in linked) == [(0, 0), (0, 0), (0, 0), (0, 4), (4, 4), (4, 4)]
    kept = [tuple(r) for r in similar_documents.keep_one_per_group(frame).collect()]
    assert len(kept) == 4 and {r for r in kept if r[1] not in (texts[0], texts[0] + " more")} == {rows[3], rows[4], rows[5]}


def test_large_group_of_near_copies_is_one_component(spark):
    """Copies with edits of their own, whose similarity runs in chains."""
    draw = random.Random(4)
    words = prose(1, 200, 10**6)
    rows, sets = [], []
    for i in range(60):
        words = list(words)
        for _ in range(3):
            words[draw.randrange(200)] = f"e{i}"
        rows.append((i, " ".join(words)))
        sets.append(set(zip(*[words[k:] for k in range(5)], strict=False)))
    group = list(range(60))
    for _ in group:
        for i, r in enumerate(sets):
            for j, s in enumerate(sets):
                if 100 * len(r & s) >= 80 * len(r | s):
                    group[i] = group[j] = min(group[i], group[j])
    got = similar_documents.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_members_of_keys_met_in_several_blocks(spark, monkeypatch):
    """However few rows a task holds at a time, all nodes of a key are compared or listed."""
    monkeypatch.setattr(similar_documents, "PARTITION_KEYS", 3)
    draw = random.Random(8)
    rows = [(draw.randint(1, 12), draw.randint(1, 15)) for _ in range(60)] + [(20, 1), (21, 5), (21, 6), (21, 5)]
    batches = [pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*rows[k : k + 2], strict=True), (pa.int64(), pa.int64()), strict=True)]
        + [pa.array([n % 4 for _, n in rows[k : k + 2]], pa.int16())], ["key", "node", "room"]) for k in range(0, len(rows), 2)]
    met = [tuple(r.values()) for b in similar_documents._meet(iter(batches)) for r in b.to_pylist()]
    pairs = {(a, b) for key, a, b in met if key is None}
    frame = spark.createDataFrame(met, "key long, a long, b long")
    members = [tuple(r) for r in similar_documents._members(frame).collect()]
    assert len(members) == len(set(members))
    for key in {k for k, _ in rows}:
        nodes = sorted({n for k, n in rows if k == key})
        if len(nodes) > 2:
            assert sorted(m for m in members if m[0] == key) == [(key, n, n % 4) for n in nodes]
        elif len(nodes) == 2:
            assert tuple(nodes) in pairs


def test_shared_passages_stay_out_of_the_rare_index(spark):
    rows = []
    for pair in range(6):
        shared = prose(700 + pair, 12, 10**6)
        rows += [(" ".join(prose(800 + 2 * pair + k, 30, 10**6) + shared),) for k in (0, 1)]
    keys = similar_documents._rare_first(spark.createDataFrame(rows, "text string"))
    assert keys.count() == keys.select("key").distinct().count() > 0


def test_quality_counts(docs):
    for r in quality_rules.rate_quality(docs).collect():
        words = WORD.findall(r["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_repeat_words"], r["n_dup_lines"]) == (len(covered), len(lines) - len(set(lines)))
        assert not (r["base_failed"] and r["kept"])
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {r["doc_id"] for r in quality_rules.rate_quality(docs).collect() if r["kept"]}


def test_line_dedup_keeps_first_occurrences(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, f"intro\n{passage}\nend"), (2, f"other\n{passage}"), (3, passage), (4, "first line\nsecond line"),
            (5, None), (None, f"{passage}\nlast"), (6, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumnsRenamed({})
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeats(frame).collect()}
    first = min(got, key=lambda i: (i is not None, i or 0))  # a NULL id comes first
    assert got[first] == (f"{passage}\nlast", 0)
    assert got[1] == ("intro\nend", 4) and got[2] == ("other", 4) and got[3] == ("", 4)
    assert got[4] == ("first line\nsecond line", 0) and got[5] == (None, 0) and got[6] == ("", 0)


def test_dedup_finds_passages_inside_lines(spark):
    """All repeated runs of 50 words go, whatever lines they lie in; the first occurrence stays whole."""
    draw = random.Random(3)
    shared = [prose(900 + k, n, 10**6) for k, n in enumerate((50, 63, 49, 140))]
    texts = []
    for i in range(40):
        words = prose(i, draw.randint(0, 80), 10**6) + draw.choice(shared) + prose(100 + i, draw.randint(0, 30), 10**6)
        texts.append("".join(w + draw.choice(["  ", " ", " ", " "]) for w in words).strip())
    texts += ["again " * 120, f"head\n{' '.join(shared[0])} tail"]
    seen, want = {}, []
    for i, words in enumerate(map(str.split, texts)):
        gone = set()
        for at in range(len(words) - 49):
            doc, first = seen.setdefault(tuple(words[at : at + 50]), (i, at))
            if (doc, first) != (i, at):
                gone.update(range(max(at, first + 50) if doc == i else at, at + 50))
        want.append([w for k, w in enumerate(words) if k not in gone])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_dedup.remove_repeats(frame).collect()}
    assert [got[i]["text"].split() for i in range(len(texts))] == want
    assert [got[i]["removed_lines"] > 0 for i in range(len(texts))] == [
        len(w) < len(t.split()) for w, t in zip(want, texts, strict=True)]
    assert got[len(texts) - 1]["text"] == "head\ntail"


def test_dedup_keeps_rows_that_share_an_id_apart(spark):
    """Equal or missing ids don't mix texts up; a repeated row stays like its twin."""
    passage, other = " ".join(prose(1, 60, 10**6)), " ".join(prose(2, 80, 10**6))
    rows = [(1, passage), (2, f"new {passage}"), (2, other), (2, other), (None, "short"), (None, f"{passage} more"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["text"] or "") for r in line_dedup.remove_repeats(frame).collect())
    assert got == sorted([("1", ""), ("2", "new"), ("2", other), ("2", other), ("None", "short"), ("None", f"{passage} more"), ("None", "")])


def test_dedup_of_many_near_copies_read_in_small_batches(spark):
    """Groups that span batches, overlapping repeats and a long text give what comparing all windows gives."""
    draw = random.Random(8)
    base = prose(5, 300, 10**6)
    texts = [list(base) for _ in range(60)]
    for words in texts:
        for _ in range(3):
            words[draw.randrange(300)] = f"edit{draw.randrange(40)}"
    texts += [prose(6, 70, 10**6) * 3, prose(7, 30_000, 10**6) + base[100:180], ["x", "y", "z"] * 50]
    seen, want = {}, []
    for i, words in enumerate(texts):
        gone = set()
        for at in range(len(words) - 49):
            doc, first = seen.setdefault(tuple(words[at : at + 50]), (i, at))
            if (doc, first) != (i, at):
                gone.update(range(max(at, first + 50) if doc == i else at, at + 50))
        want.append([w for k, w in enumerate(words) if k not in gone])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["doc_id"]: r["text"].split() for r in line_dedup.remove_repeats(frame).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [got[i] for i in range(len(texts))] == want


def test_cuts_in_texts_that_are_worked_on_in_several_runs():
    texts = [" ".join(f"w{i}x{j}" for j in range(60_000)) for i in range(4)] + [None, "a b c"]
    spans = [[(i + 1) << 32 | 59_999] for i in range(4)] + [None, [1]]
    left = line_dedup._cut(pa.array(texts), pa.array(spans, pa.list_(pa.int64()))).to_pylist()
    for i in range(4):
        words = texts[i].split()
        assert left[i] == {"text": " ".join(words[: i + 1] + words[59_999:]), "lines": 1}
    assert left[4:] == [{"text": None, "lines": 0}, {"text": "b c", "lines": 1}]


def test_mix_follows_targets(spark):
    draw = random.Random(5)
    rows = [(i, "x " * draw.randint(0, 60), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnsRenamed({})
    planned = mixing.plan_mix(frame).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in planned:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    want, weights, open_ = dict.fromkeys(sizes, 0.0), dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), set(sizes)
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in sizes if s not in open_)
        want = {s: rest * weights[s] / sum(weights[x] for x in open_) if s in open_ else 2 * sizes[s] for s in sizes}
        above = {s for s in open_ if want[s] > 2 * sizes[s]}
        if not above:
            break
        open_ -= above
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and taken[s] == pytest.approx(want[s], rel=0.02)
    again = {r["doc_id"]: r["copies"] for r in mixing.plan_mix(frame.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in planned}
    assert mixing.mix(frame).count() == sum(again.values())


def test_packing_covers_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    whole = Tokenizer.from_file(path)
    expected = {i: [*whole.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t, *_ in corpus()}
    pieces = packing.pack(docs, path, capacity=64, group_docs=20).collect()
    found, rooms = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = packing.unpack_ids(p["ids"])
        assert p["start"] == len(found.setdefault(p["doc_id"], [])) and p["length"] == len(ids)
        assert p["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        found[p["doc_id"]] += ids.tolist()
        rooms.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == expected
    for places in rooms.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert sum(map(len, expected.values())) > 0.9 * 64 * len(rooms)


def test_language_model_counts_and_scores(docs):
    rows = {i: [*lowered(t), None] for i, t, *_ in corpus()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in rows}
    counts = Counter(w for i, words in rows.items() if not held[i] for w in words)
    total = sum(counts.values())
    better = 0
    for r in language_model.score_documents(docs).collect():
        words = rows[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[r["doc_id"]], len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words) and r["base_score"] == pytest.approx(base)
        better += r["score"] > r["base_score"]
    assert better > 0.8 * len(rows)


def test_language_model_estimates_every_pair(monkeypatch, docs):
    """Scores don't depend on which words and pairs count as frequent, and use the pairs that aren't."""

    def scores() -> dict:
        return {r["doc_id"]: (r["score"], r["base_score"], r["n_tokens"], r["n_known"])
                for r in language_model.score_documents(docs).collect()}

    expected = scores()
    for words, pairs in ((0.002, 0.001), (2.0, 2.0)):
        monkeypatch.setattr(language_model, "WORD_SHARE", words)
        monkeypatch.setattr(language_model, "PAIR_SHARE", pairs)
        monkeypatch.setattr(language_model, "PARTITION_ROWS", 3000)
        found = scores()
        assert found.keys() == expected.keys()
        assert all(found[i] == pytest.approx(expected[i]) for i in expected)


def test_fingerprints_of_equal_edited_and_next_texts(monkeypatch, docs):
    monkeypatch.setattr(fingerprints, "SLICE_DOCS", 11)
    rows = corpus()
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    prints = {}
    for k, (i, text, *_) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert len(got) == len(rows)


def test_chat_round_trip(spark):
    turns = {
        1: [("system", "be brief"), ("user", "<|end|> <\\|turn|>"), ("assistant", " <|text|>é\U0001f600 \n"), ("assistant", "")],
        2: [("", "no role"), ("assistant", "a<"), ("user", ""), ("assistant", "  b")],
    }
    rows = [(c, t, role or None, text or None) for c, x in turns.items() for t, (role, text) in enumerate(x)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    formatted = chat_format.format_conversations(frame, chat_format.tokenizer_path())
    for r in formatted.collect():
        assert chat_format.parse(r["formatted"]) == turns[r["conv_id"]] and len(r["ids"]) == len(r["loss"])
    for r in chat_format.summarize(formatted).collect():
        learned = "".join(text for role, text in turns[r["conv_id"]] if role == "assistant")
        assert r["loss_chars"] == len(learned) and r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_page_text_is_the_article():
    page = """<html><head><title>t</title></head><body><header class="top">Site</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><main><article><header><h1>Title &amp; more</h1></header>
      <p>First  <b>bold</b>
      text of the story, long enough to count.<p>Second paragraph of the story, <a href=y>linked</a> once.</p>
      <div class="ad">Buy now</div><form><label>Mail</label></form><section><p>Short.</p></section></article>
      <section id="comments"><p>I liked this very much, thank you for a long story.</p></section></main>
      <aside>More</aside><script>var a = "</p>";</script><footer>&copy; x</footer></body></html>"""
    assert page_text.main_text(page).split("\n") == [
        "Title & more", "First bold text of the story, long enough to count.",
        "Second paragraph of the story, linked once.", "Short.",
    ]
    plain = "<div id=menu><a>x</a></div><div><h2>Head</h2><p>" + "words " * 30 + "</p><p>" + "more " * 30 + "</p></div>"
    assert page_text.main_text(plain).split("\n")[0] == "Head" and len(page_text.main_text(plain).split("\n")) == 3
    assert page_text.main_text("") == "" and page_text.main_text("<p>") == ""


def test_page_text_inside_wrappers_named_like_asides():
    story = "".join(f"<p>Paragraph {k} of a story that is long enough to count as text.</p>" for k in range(4))
    want = [f"Paragraph {k} of a story that is long enough to count as text." for k in range(4)]
    side = '<div class="sidebar-left"><p>Most read today.</p></div>'
    for opening in ('<div class="layout has-sidebar">', "<div class='no-comments'>", "<div id=widget>", "<form action=x>"):
        for text in (story, f"<article>{story}</article>"):
            assert page_text.main_text(f"<body>{opening}{text}</div></form>{side}</body>").split("\n") == want
    thread = "".join(f'<article class="comment-body"><p>Comment {k}: {"so true " * 20}</p></article>' for k in range(9))
    page = f'<main><article>{story}</article><section id="comments">{thread}</section></main>'
    assert page_text.main_text(page).split("\n") == want


def test_license_notices(spark):
    rows = [(1, "text before. Licensed under the Apache License,\nVersion 2.0. And after"), (2, "released under the mit license"),
            (3, "a license to drive under the bridge of the town"), (4, None), (5, "MIT License")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(1, "Apache-2.0"), (2, "MIT")}


def test_license_versions_and_families(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} Public "
           "License as published by\n * the Free Software Foundation; either version {} of the License, or (at your option) any "
           "later version. You should have received a copy of the GNU General Public License along with this program.")
    texts = {
        "GPL-2.0": gnu.format("General", 2), "GPL-3.0": gnu.format("General", 3), "LGPL-2.1": gnu.format("Lesser General", 2.1),
        "LGPL-3.0": gnu.format("Lesser General", 3), "AGPL-3.0": gnu.format("Affero General", 3),
        "GPL": "Use it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                   "2.0 which is available at",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-SA-3.0": "It is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "CC-BY-4.0": "It is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((x, x) for x in texts)


def test_empty_tables_and_clashing_columns(spark):
    """No rows give no rows; input columns named like added ones do no harm."""
    empty = spark.createDataFrame([], SCHEMA)
    for job in (similar_documents.link_documents, quality_rules.rate_quality, line_dedup.remove_repeats, mixing.plan_mix,
                language_model.score_documents, fingerprints.compare_with_next, licenses.find_licenses,
                lambda d: packing.pack(d, packing.tokenizer_path())):
        assert job(empty).count() == 0
    extra = {c: "lit" for c in ("size", "copies", "node", "label", "kept", "group", "removed_lines", "slice", "key", "n_words")}
    rows = spark.createDataFrame([(i, " ".join(prose(i, 60)) + " the of and to", "en", "a", 1, *extra.values()) for i in (1, 2, 2)],
                                 SCHEMA + "".join(f", {c} string" for c in extra))
    for job in (similar_documents.keep_one_per_group, quality_rules.keep_good, line_dedup.remove_repeats):
        assert job(rows).count() == 3
    assert mixing.mix(rows).columns == rows.columns
    assert packing.pack(rows, packing.tokenizer_path()).count() == 3


def test_pipeline_stages_keep_document_columns(spark):
    import corpus_pipeline

    stage = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    before = stage.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        stage = corpus_pipeline.materialize(step(spark, stage, ""), name)
        assert stage.columns == corpus_pipeline.COLUMNS and stage.count() > 0
    assert before > 0 and corpus_pipeline.STAGES[-1][1](spark, stage, "").count() >= stage.count()


def test_word_counts_equal_pattern_matches():
    draw = random.Random(1)
    for _ in range(200):
        texts = [None if draw.random() < 0.1 else "".join(draw.choice("ab é\n\t ") for _ in range(draw.randint(0, 12)))
                 for _ in range(draw.randint(0, 9))]
        column = pa.array(["one more", *texts], pa.string()).slice(1)
        assert count_words(column).tolist() == [len(WORD.findall(t or "")) for t in texts]
