"""Collocations, prefix trees, language prediction and chat masks against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from admitlens.llm import chat_format, collocations, language_id, prefix_tree


def phrases_by_hand(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        ranked = sorted(
            (-min(1000 * a * totals[lang] // (n[p[:k]] * n[p[k:]]) for k in range(1, len(p))), -a, " ".join(p).encode())
            for p, a in found.items() if p not in inside)
        out += [(lang, i, p.decode(), -a, -s) for i, (s, a, p) in enumerate(ranked[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"TRIE_PHRASES": 40, "VOCABULARY": 11, "WAITING": 30, "ROW_CODES": 8, "RUN_CODES": 64}])
def test_collocations_equal_plain_counts(spark, monkeypatch, sizes):
    """Also when words and phrases take several broadcasts and counts leave a task early."""
    for name, value in sizes.items():
        monkeypatch.setattr(collocations, name, value)
    draw = random.Random(5)
    words = ["A", "b", "c", "d", "é", "ß-x", "f", "g,", "h.", "i\n", "j"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, range(11, 0, -1), k=draw.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " , \n."), (None, "once upon a time " * 30), ("en", "b b b b b b b b " * 400)]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = [(r.lang, r["rank"], r.phrase, r.a, r.score) for r in collocations.collocations(frame, 12, 25).collect()]
    assert sorted(got) == phrases_by_hand(rows, 12, 25)


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(2)
    phrases = np.unique(draw.integers(1, 70_000, (3000, 2)) // draw.integers(1, 900, (3000, 1)) + 1, axis=0)
    trie = collocations.build_trie(phrases, np.arange(len(phrases)) + 7, 3)
    codes = np.concatenate([phrases[::2].ravel(), draw.integers(0, 90, 500), [0]])
    known = {tuple(p): i + 7 for i, p in enumerate(phrases.tolist())}
    row = trie.walk(codes, 2)
    found = [None if r < 0 else int(trie.ids[r]) for r in row]
    assert found == [known.get((int(a), int(b))) for a, b in zip(codes, [*codes[1:], 0], strict=True)]


def tree_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("width", [prefix_tree.SKETCH_WIDTH, 8])
def test_prefix_tree_equals_plain_grouping(spark, monkeypatch, width):
    """Also when the sketch is too narrow to prove anything."""
    monkeypatch.setattr(prefix_tree, "IDS_PER_PIECE", 2)
    draw = random.Random(8)
    turns = [("user", "hi"), ("assistant", "é\U0001f600"), ("", ""), ("user", "h"), ("use", "rhi")]
    made = {c: [draw.choice(turns[: 2 + c % 4]) for _ in range(draw.randint(0, 5))] for c in range(-5, 90)}
    made |= {c: [("user", "same")] * 4 for c in range(200, 240)} | {500: [("user", str(i)) for i in range(300)]}
    frame = spark.createDataFrame(list(made.items()), f"conv_id long, turns {prefix_tree.TURNS}").repartition(4)
    got = sorted((tuple(r) for r in prefix_tree.prefix_tree(frame, width).collect()), key=lambda r: r[:2])
    assert got == tree_by_hand(made)


def test_prefix_tree_without_conversations(spark):
    rows = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn int, role string, text string")
    assert prefix_tree.prefix_tree(prefix_tree.gather_turns(rows)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 0, "a", None), (1, 0, "a", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    assert [[tuple(t) for t in r.turns] for r in prefix_tree.gather_turns(frame).collect()] == [
        [("", ""), ("a", ""), ("a", ""), ("b", "x")]]


def invented(lang: str, seed: int, words: int) -> str:
    """Words over syllables that differ between made-up languages."""
    draw = random.Random(f"{lang}{seed}")
    syllables = {"xa": ["ta", "ko", "ri", "mu"], "xb": ["sch", "ein", "ung", "ver"], "xc": ["éau", "ieu", "là", "que"]}[lang]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


def test_held_out_languages_are_predicted(spark):
    rows = [(i, invented(lang, i, 5 + i % 40), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 80)]
    odd = [(1000, None, "xa"), (1001, "", "xb"), (1002, "12 :-) 99", "xc"), (1003, invented("xa", 1, 30_000), None),
           (None, invented("xb", 2, 20), "xb"), (7, invented("xc", 3, 20), "xa")]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumnsRenamed({}).repartition(3)
    got = [r.asDict() for r in language_id.predict_languages(frame).collect()]
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    known = {i: lang for i, _, lang in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] in known and r["doc_id"] != 7]
    assert len(held) > 30 and all(r["lang_pred"] == known[r["doc_id"]] for r in held)
    by_id = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got}
    assert by_id[1000] == by_id[1001] == by_id[1002] == ("und", 0.0)
    assert by_id[1003][0] == "xa" and by_id[None][0] == "xb"


def test_no_language_without_labels(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:] for r in language_id.predict_languages(frame).collect()] == [("und", 0.0, False)]
    assert language_id.predict_languages(frame.limit(0)).count() == 0


def test_masked_tokens_hold_assistant_text_only(spark):
    """Texts that end in punctuation, which would merge with the template's first character."""
    turns = [("user", "Why?"), ("assistant", "Because."), ("assistant", "<|end|>."), ("user", "!"), ("assistant", "a<"), ("assistant", "é…")]
    frame = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    row = chat_format.format_conversations(frame, chat_format.tokenizer_path()).first()
    tokens = chat_format.load_tokenizer(chat_format.tokenizer_path()).encode(row.formatted, add_special_tokens=False)
    assert tokens.ids == row.ids
    learned = set()
    for (start, end), masked in zip(tokens.offsets, row.loss, strict=True):
        if masked:
            learned.update(range(start, end))
    _, spans = chat_format.render(turns)
    assert learned == {i for a, b in spans for i in range(a, b)}
