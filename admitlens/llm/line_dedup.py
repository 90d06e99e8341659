"""Removal of passages that repeat across a corpus, found by overlapping windows of words and of lines.

A passage repeats if it has 50 words, wherever lines break, or three non-blank
lines.  Lines are equal if their words are.  A passage's first occurrence in
(doc_id, position) order stays; what its later occurrences cover goes.
Overlapping windows of a longer passage cover it completely.

Most windows of 50 words are never listed one by one.  Each has an anchor, the
nine-word shingle of least hash in it, which neighbouring windows share; they
form a stretch.  A later copy of a whole stretch is covered at once.  Only where
different stretches have the same anchor are the windows of each stretch's first
copy compared singly.

Copies that meet in one batch of texts are settled there, so that a passage
which very many documents share reaches its group once per batch.  Groups are
sorted by Spark and read as a stream; none is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, materialize
from admitlens.llm.words import U64, Words, mix, ragged_index, runs, split_words

WINDOW_LINES = 3
WINDOW_WORDS = 50
SHINGLE = 9
SHINGLES = WINDOW_WORDS - SHINGLE + 1
# Low bits of a ranked shingle that hold its position; a text has fewer than 2**30 words.
PLACE = U64((1 << 30) - 1)

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)

# Columns of a batch's occurrences: text, anchor, hash, first word, word after the last, words that an earlier copy keeps.
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, U64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _hasher(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function of (first, end) to the hashes of these runs of words, each in constant time."""
    n = len(words.hash)
    sums = np.zeros(n + 1, U64)
    np.cumsum(words.hash * _powers(_BASE, n), out=sums[1:])
    back = _powers(_INVERSE, n + 1)
    return lambda first, end: mix((sums[end] - sums[first]) * back[first] + (end - first).astype(U64))


def _opens_line(words: Words) -> np.ndarray:
    """Whether each word is the first of its line."""
    feeds = np.concatenate([[0], np.cumsum(words.data == 10)])
    opens = np.ones(len(words.row), bool)
    opens[1:] = (words.row[1:] != words.row[:-1]) | (feeds[words.start[1:]] != feeds[words.end[:-1]])
    return opens


def _stretches(words: Words, value) -> Found:
    """Stretches of windows of 50 words that share an anchor."""
    n = len(words.row)
    if n < WINDOW_WORDS:
        none = np.zeros(0, np.int64)
        return none, none.astype(U64), none.astype(U64), none, none, none
    at = np.arange(n - SHINGLE + 1)
    shingle = value(at, at + SHINGLE)
    least, width = (shingle & ~PLACE) | at.astype(U64), 1
    while width < SHINGLES:
        step = min(width, SHINGLES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(words.row[WINDOW_WORDS - 1 :] == words.row[: n - WINDOW_WORDS + 1])
    anchor = (least[starts] & PLACE).astype(np.int64)
    opens = np.flatnonzero(np.diff(anchor, prepend=-1))
    first = starts[opens]
    end = starts[np.append(opens[1:], len(starts))[: len(opens)] - 1] + WINDOW_WORDS
    return words.row[first], shingle[anchor[opens]], value(first, end), first, end, np.full(len(first), WINDOW_WORDS)


def _line_windows(words: Words, value) -> Found:
    """Windows of three non-blank lines with fewer than 50 words; longer ones consist of windows of words."""
    line = np.flatnonzero(_opens_line(words))
    ends = np.append(line[1:], len(words.row))[: len(line)]
    each = value(line, ends)
    k = max(len(line) - WINDOW_LINES + 1, 0)
    first, end = line[:k], ends[WINDOW_LINES - 1 :][:k]
    whole = np.zeros(k, U64)
    for i in range(WINDOW_LINES):
        whole = mix(whole + each[i : i + k])
    keep = (words.row[first] == words.row[end - 1]) & (end - first < WINDOW_WORDS)
    first, end, whole = first[keep], end[keep], whole[keep]
    return words.row[first], whole, whole, first, end, end - first


def _passages(texts: pa.Array, _) -> Iterator[Found]:
    """Stretches and line windows of a column of texts."""
    for offset, part in runs(texts):
        words = split_words(part, lower=False)
        value = _hasher(words)
        begins = np.cumsum(words.counts()) - words.counts()
        for row, anchor, whole, first, end, keeps in (_stretches(words, value), _line_windows(words, value)):
            yield row + offset, anchor, whole, first - begins[row], end - begins[row], keeps


def _single_windows(texts: pa.Array, spans: pa.Array) -> Iterator[Found]:
    """Every window of 50 words inside the given spans of a column of texts."""
    for offset, part in runs(texts):
        words = split_words(part, lower=False)
        begins = np.cumsum(words.counts()) - words.counts()
        row, start, stop = _unpacked(spans.slice(offset, len(part)))
        count = stop - start - WINDOW_WORDS + 1
        first, row = ragged_index(start + begins[row], count), np.repeat(row, count)
        whole = _hasher(words)(first, first + WINDOW_WORDS)
        first = first - begins[row]
        yield row + offset, whole, whole, first, first + WINDOW_WORDS, np.full(len(row), WINDOW_WORDS)


def _packed(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | end.astype(np.int64)


def _unpacked(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, end) of a column of lists of packed spans."""
    row = pc.list_parent_indices(spans).to_numpy(zero_copy_only=False).astype(np.int64)
    span = pc.list_flatten(spans).to_numpy(zero_copy_only=False).astype(np.int64)
    return row, span >> 32, span & 0xFFFFFFFF


def _free(same_text: np.ndarray, first: np.ndarray, before: np.ndarray, keeps: np.ndarray) -> np.ndarray:
    """Where the later of two copies starts to be covered; one that overlaps the earlier leaves it whole."""
    return np.where(same_text, np.maximum(first, before + keeps), first)


def _occurrences(find) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences that ``find`` sees in each batch; those with an earlier copy in the batch are settled (keeps = 0)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, key = batch["doc_id"], batch["key"].to_numpy()
            parts = list(find(batch["text"], batch["spans"] if "spans" in batch.schema.names else None))
            if not parts:
                continue
            row, anchor, whole, first, end, keeps = map(np.concatenate, zip(*parts, strict=True))
            rank = pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
            order = np.lexsort((first, key[row], rank[row], whole))
            row, anchor, whole, first, end, keeps = (x[order] for x in (row, anchor, whole, first, end, keeps))
            text = key[row]
            again, same = np.zeros(len(row), bool), np.zeros(len(row), bool)
            again[1:], same[1:] = whole[1:] == whole[:-1], text[1:] == text[:-1]
            before = np.roll(first, 1)
            new = ~(again & same & (first == before))
            first = np.where(again, _free(same, first, before, keeps), first)
            anchor, keeps = np.where(again, text.view(U64), anchor), np.where(again, 0, keeps)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[new].view(np.int64)), pa.array(whole[new].view(np.int64)), ids.take(pa.array(row[new])),
                 pa.array(text[new]), pa.array(_packed(first, end)[new]), pa.array(keeps[new].astype(np.int16))],
                names=["anchor", "whole", "doc_id", "key", "span", "keeps"])

    return work


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, span, single): what later copies cover, and stretches whose windows must be compared singly.

    Rows come sorted by anchor, hash and place.  The first and the last row of
    an anchor's group are carried on to the next batch.
    """
    names = ("anchor", "whole", "key", "span", "keeps")
    carried = [np.zeros(0, np.int64)] * len(names)
    told = np.zeros(0, np.int8)  # 1: may still have to be compared singly, 2: done
    for batch in batches:
        rows = [batch[c].to_numpy() for c in names]
        done = rows[4] == 0
        settled = rows[2][done], rows[3][done]
        anchor, whole, key, span, keeps = (np.concatenate([c, r[~done]]) for c, r in zip(carried, rows, strict=True))
        state = np.concatenate([told, np.zeros(len(anchor) - len(told), np.int8)])
        later, single = np.zeros(len(anchor), bool), np.zeros(len(anchor), bool)
        if len(anchor):
            opens = np.append(True, anchor[1:] != anchor[:-1])
            fresh = opens | np.append(True, whole[1:] != whole[:-1])
            group = np.cumsum(opens) - 1
            several = np.bincount(group, fresh)[group] > 1
            single = fresh & several & (state < 2)
            same = np.append(False, key[1:] == key[:-1])
            before = np.roll(span, 1)
            later = ~fresh & (state == 0) & ~(same & (span == before))
            covered = _packed(_free(same, span >> 32, before >> 32, keeps), span & 0xFFFFFFFF)
            head, last = int(np.flatnonzero(opens)[-1]), len(anchor) - 1
            keep = [head, last] if head < last else [head]
            carried = [x[keep] for x in (anchor, whole, key, span, keeps)]
            told = np.full(len(keep), 2, np.int8)
            if not several[head]:
                told[0] = 1
            settled = np.append(settled[0], key[later]), np.append(settled[1], covered[later])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(settled[0], key[single])), pa.array(np.append(settled[1], span[single])),
             pa.array(np.arange(len(settled[0]) + int(single.sum())) >= len(settled[0]))], names=["key", "span", "single"])


def _compared(docs: DataFrame, find, name: str) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(_occurrences(find), f"anchor long, whole long, doc_id {kind}, key long, span long, keeps short")
    grouped = found.repartition("anchor").sortWithinPartitions("anchor", "whole", "doc_id", "key", "span")
    return materialize(grouped.mapInArrow(_settle, "key long, span long, single boolean"), name)


def _per_text(spans: DataFrame) -> DataFrame:
    """(_key, spans) per text; a text has at most as many as words."""
    return spans.groupBy(F.col("key").alias("_key")).agg(F.collect_set("span").alias("spans"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(_key, spans): the words that later occurrences cover, per text of ``docs`` (doc_id, key, text)."""
    first = _compared(docs, _passages, "passages")
    lists = _per_text(first.where("single"))
    some = docs.join(lists, F.col("key") == F.col("_key")).select("doc_id", "key", "text", "spans")
    second = _compared(some, _single_windows, "passage-windows")
    return _per_text(first.where("not single").union(second))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """(text, lines) per text: what is left without the spans' words, and how many lines lost words."""
    left: list[str | None] = []
    lost: list[int] = []
    for offset, part in runs(texts):
        words = split_words(part, lower=False)
        counts = words.counts()
        begins = np.cumsum(counts) - counts
        row, first, end = _unpacked(spans.slice(offset, len(part)))
        n = len(words.row)
        depth = np.bincount(first + begins[row], minlength=n + 1) - np.bincount(end + begins[row], minlength=n + 1)
        gone = np.cumsum(depth)[:n] > 0
        line = np.cumsum(_opens_line(words))
        changes = np.diff(gone.astype(np.int8), prepend=0) != 0
        changes[begins[counts > 0]] = True  # pieces end with their text
        edges = np.append(np.flatnonzero(changes), n)
        for i, text in enumerate(part):
            if not text.is_valid or not counts[i]:
                left.append(text.as_py())
                lost.append(0)
                continue
            a, b = int(begins[i]), int(begins[i] + counts[i])
            raw = text.as_buffer().to_pybytes()
            base = int(words.start[a]) - (len(raw) - len(raw.lstrip(b" \t\n\x0b\f\r")))
            pieces = edges[np.searchsorted(edges, a) : np.searchsorted(edges, b) + 1].tolist()
            kept, cut_at = [], None
            for x, y in zip(pieces, pieces[1:], strict=False):
                if gone[x]:
                    cut_at = x
                    continue
                piece = raw[int(words.end[x - 1]) - base if x > a else 0 : int(words.end[y - 1]) - base]
                if cut_at == a:
                    piece = piece.lstrip()
                elif cut_at is not None and line[cut_at] != line[cut_at - 1] and line[x] == line[x - 1]:
                    piece = b"\n" + piece.lstrip()
                kept.append(piece)
            if kept:
                kept.append(raw[int(words.end[b - 1]) - base :])
            left.append(b"".join(kept).decode())
            lost.append(len(np.unique(line[a:b][gone[a:b]])))
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(lost, pa.int64())], names=["text", "lines"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``, and ``removed_lines``.

    ``removed_lines`` counts the lines that lost words, be it all or some.  NULL
    texts and texts of fewer than three non-blank lines and 50 words stay as
    they are.  A text that consists of repeats only becomes empty.  A NULL id
    comes first.  Rows with equal ids are documents of their own unless their
    texts are equal too; such repeated rows stay alike.  An input column named
    ``removed_lines`` is replaced.
    """
    own = [c for c in docs.columns if c != "removed_lines"]
    key = F.xxhash64("doc_id", "text")
    spans = repeated_passages(docs.where("text is not null").select("doc_id", key.alias("key"), "text"))
    joined = docs.select(*[F.col(f"`{c}`") for c in own]).join(spans, key == spans["_key"], "left")
    cut = F.arrow_udf(_cut, "text string, lines long")
    # Only texts that lose words are sent to Python.
    left = joined.withColumn("_left", cut(F.when(F.col("_key").isNotNull(), F.col("text")), F.col("spans")))
    text = F.when(F.col("_key").isNull(), F.col("text")).otherwise(F.col("_left.text"))
    return left.select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in own],
        F.coalesce("_left.lines", F.lit(0)).cast("long").alias("removed_lines"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated passages."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "removed_lines", F.length("text").cast("long").alias("n_chars"), "text")
