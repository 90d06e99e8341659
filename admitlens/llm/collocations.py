"""Phrases of two to five words that occur together far more often than by chance.

Phrases grow by one word a pass.  The frequent phrases of the last length form
a double-array trie that is broadcast.  Every task moves the states of all its
text positions through the trie at once, level by level.  Where a frequent
phrase starts at a position and another at the next, the two make a candidate;
no other phrase can be frequent.  Counts of the candidates are added up in the
task and then over all tasks.

Texts are read twice, to count words and to replace them by numbers.  All
longer phrases are counted on the numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, materialize
from admitlens.llm.words import U64, Words, mix, ragged_index, runs, split_words

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
UNDETERMINED = "und"

ROW_CODES = 512  # word numbers in a stored row, up to the next end of a piece
RUN_CODES = 1 << 17  # word numbers whose states are in memory at once
TRIE_PHRASES = 1_000_000  # phrases in one trie; more phrases take more passes
VOCABULARY = 4_000_000  # words whose numbers are broadcast at once; more words take more passes
WAITING = 1_000_000  # counts a task keeps before it hands them on
RANK_GROUPS = 64

# Punctuation and line ends part pieces; they become line feeds before words are split.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_AS_LINES = np.arange(256, dtype=np.uint8)
_AS_LINES[list(_PIECE_ENDS)] = 10


def _split(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased words of a text column, and for each whether it opens a piece."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[0] + size]
    data = _AS_LINES[data]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    words = split_words(plain)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(len(words.row), bool)
    opens[1:] = (words.row[1:] != words.row[:-1]) | (lines[words.start[1:]] != lines[words.end[:-1]])
    return words, opens


def _keys(words: Words, languages: np.ndarray) -> np.ndarray:
    """64-bit keys of words that differ between languages."""
    return mix(words.hash + languages.view(U64)[words.row])


def _count_words(texts: DataFrame) -> DataFrame:
    """(lang, language, word, n) of all words of texts (lang, language, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in runs(batch.column("text")):
                own = batch.slice(first, len(part))
                words, _ = _split(part)
                _, at, n = np.unique(_keys(words, own.column("language").to_numpy()), return_index=True, return_counts=True)
                length = words.end[at] - words.start[at]
                data = words.data[ragged_index(words.start[at], length)]
                data = np.where((data > 64) & (data < 91), data + 32, data).astype(np.uint8)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
                found = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data))
                rows = pa.array(words.row[at])
                yield pa.RecordBatch.from_arrays(
                    [own.column("lang").take(rows), own.column("language").take(rows), found.cast(pa.string()), pa.array(n)],
                    ["lang", "language", "word", "n"],
                )

    counted = texts.mapInArrow(count, "lang string, language long, word string, n long")
    return counted.groupBy("lang", "language", "word").agg(F.sum("n").alias("n"))


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written with an ``id`` column from 0, without gaps, in the order of its files."""
    df = materialize(df, name)
    part = df.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    part = materialize(part, name)
    sizes = part.groupBy("part").agg(F.count("*").alias("size"), F.min("row").alias("least"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", (before - F.col("least")).alias("shift"))
    return materialize(
        part.join(F.broadcast(starts), "part").select(*df.columns, (F.col("row") + F.col("shift")).alias("id")), name
    )


def _encode(texts: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """``codes``: the numbers of frequent words from 1, with 0 wherever a phrase can't go on.

    With more words than are broadcast at once, a word without a number yet
    keeps a negative key until its part of the vocabulary has its turn.
    """
    spark = texts.sparkSession
    coded = None
    steps = max(1, -(-size // VOCABULARY))
    for step in range(steps):
        table = vocabulary.where(F.col("id").between(step * VOCABULARY, (step + 1) * VOCABULARY - 1)).toArrow()
        words, _ = _split(pa.concat_arrays(table.column("word").chunks) if len(table) else pa.array([], pa.string()))
        key = _keys(words, table.column("language").to_numpy()).view(np.int64) | np.int64(-1 << 63)
        order = np.argsort(key)
        shared = spark.sparkContext.broadcast((key[order], table.column("id").to_numpy()[order] + 1))
        done = step == steps - 1

        def number(code: np.ndarray, shared=shared, done=done) -> np.ndarray:
            keys, ids = shared.value
            if len(keys):
                at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
                code = np.where(keys[at] == code, ids[at], code)
            if not done:
                return code
            code = np.maximum(code, 0)
            stop = code == 0
            alone = np.concatenate([[True], stop[:-1]]) & np.concatenate([stop[1:], [True]])
            return np.append(code[~alone], 0)

        def first_pass(batches: Iterator[pa.RecordBatch], number=number) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, part in runs(batch.column("text")):
                    words, opens = _split(part)
                    own = batch.slice(first, len(part)).column("language").to_numpy()
                    code = np.zeros(len(opens) + int(opens.sum()), np.int64)
                    code[np.arange(len(opens)) + np.cumsum(opens)] = _keys(words, own).view(np.int64) | np.int64(-1 << 63)
                    yield _listed(number(code))

        def next_pass(batches: Iterator[pa.RecordBatch], number=number) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for codes in _code_runs(batch.column("codes")):
                    yield _listed(number(codes))

        source, work = (texts.select("language", "text"), first_pass) if coded is None else (coded, next_pass)
        coded = materialize(source.mapInArrow(work, "codes array<long>"), "word-numbers")
    return coded


def _listed(codes: np.ndarray) -> pa.RecordBatch:
    """Rows of about ``ROW_CODES`` codes, cut where no phrase goes on."""
    ends = np.flatnonzero(codes == 0) + 1
    ends = ends[np.diff(ends // ROW_CODES, prepend=0) > 0]
    cuts = np.unique(np.concatenate([[0], ends, [len(codes)]])).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(cuts), pa.array(codes))], ["codes"])


def _code_runs(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The codes of several rows at a time."""
    offsets, codes = column.offsets.to_numpy(), column.values.to_numpy()
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + RUN_CODES, side="right")) - 1, first + 1)
        yield codes[offsets[first] : offsets[last]]
        first = last


class Trie(NamedTuple):
    """A double-array trie over the bytes of word numbers: state s goes on with byte b to base[s] + b if check is s there."""

    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray  # row of the phrase that ends in a state
    ids: np.ndarray  # id of every phrase
    digits: int  # bytes per word number

    def walk(self, codes: np.ndarray, words: int) -> np.ndarray:
        """Row of the phrase of ``words`` words that starts at each position, or -1."""
        at = np.flatnonzero(codes[: max(len(codes) - words + 1, 0)])
        state = np.zeros(len(at), np.int32)
        for word in range(words):
            for digit in range(self.digits):
                following = self.base[state] + ((codes[at + word] >> (8 * digit)) & 255)
                alive = self.check[following] == state
                at, state = at[alive], following[alive].astype(np.int32)
        found = np.full(len(codes), -1, np.int64)
        found[at] = self.phrase[state]
        return found


def build_trie(phrases: np.ndarray, ids: np.ndarray, digits: int) -> Trie:
    """The trie of distinct phrases, one per row of word numbers."""
    path = ((phrases[:, :, None] >> (8 * np.arange(digits))) & 255).reshape(len(phrases), phrases.shape[1] * digits)
    order = np.lexsort(path.T[::-1])
    path = path[order]
    # Nodes of every level are runs of rows that agree so far; node 0 is the root.
    fresh = np.zeros(len(path), bool)
    fresh[:1] = True
    node, count = np.zeros(len(path), np.int64), 1
    parents, symbols = [], []
    for column in path.T:
        fresh[1:] |= column[1:] != column[:-1]
        parents.append(node[fresh])
        symbols.append(column[fresh])
        node = count + np.cumsum(fresh) - 1
        count += int(fresh.sum())
    parent, symbol = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (parents, symbols))

    children = np.bincount(parent, minlength=count)
    edges = np.argsort(parent, kind="stable")
    first = np.cumsum(children) - children
    base = np.zeros(count, np.int64)
    # Nodes with many children get 256 places of their own; the others share a region, the larger ones first.
    room = 2 * len(parent) + 512
    large = np.flatnonzero(children > 16)
    base[large] = room + 256 * np.arange(len(large))
    size = room + 256 * (len(large) + 1)
    taken = np.zeros(size, bool)
    taken[0] = True  # the root's own place
    draw = np.random.default_rng(len(parent))
    for least, most in ((9, 16), (5, 8), (3, 4), (2, 2), (1, 1)):
        left = np.flatnonzero((children >= least) & (children <= most))
        while len(left):
            tried = draw.integers(1, room - 256, len(left))
            own = ragged_index(first[left], children[left])
            holder = np.repeat(np.arange(len(left)), children[left])
            place = tried[holder] + symbol[edges[own]]
            winner = np.zeros(len(place), bool)
            winner[np.unique(place, return_index=True)[1]] = True
            lost = np.bincount(holder, weights=taken[place] | ~winner, minlength=len(left)) > 0
            base[left[~lost]] = tried[~lost]
            taken[place[~lost[holder]]] = True
            left = left[lost]

    place = np.zeros(count, np.int64)
    place[1:] = base[parent] + symbol
    bases, check, ends = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    bases[place] = base
    check[place[1:]] = place[parent]
    ends[place[node]] = np.arange(len(path))
    return Trie(bases, check, ends, ids[order], digits)


def _summed(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    key, at = np.unique(key, return_inverse=True)
    return key, np.bincount(at, weights=n, minlength=len(key)).astype(np.int64)


def _extended(coded: DataFrame, trie: Trie, length: int, whole: bool) -> DataFrame:
    """(prefix, word, n): how often each phrase of the trie is followed by each frequent word.

    If the trie is ``whole``, the phrase from the second word on must be frequent too.
    """
    shared = coded.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def summed() -> pa.RecordBatch:
            key, n = _summed(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            columns = [trie.ids[key >> 32], key & 0xFFFFFFFF, n]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "word", "n"])

        for batch in batches:
            for codes in _code_runs(batch.column("codes")):
                state = trie.walk(codes, length)
                following = np.append(codes[length:], np.zeros(min(length, len(codes)), np.int64))
                goes_on = (state >= 0) & (following > 0)
                if whole:
                    goes_on[:-1] &= state[1:] >= 0
                at = np.flatnonzero(goes_on)
                waiting.append(_summed(state[at] << 32 | following[at], np.ones(len(at), np.int64)))
                size += len(waiting[-1][0])
                if size > WAITING:
                    yield summed()
                    waiting, size = [], 0
        if waiting:
            yield summed()

    counted = coded.mapInArrow(count, "prefix long, word long, n long")
    return counted.groupBy("prefix", "word").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, words, n) of up to ``longest`` words that occur ``least`` times in a language, and its words (lang, total).

    ``texts`` has lang and text; a phrase is an array of words.
    """
    texts = texts.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    texts = texts.select("lang", F.xxhash64("lang").alias("language"), "text")
    words = materialize(_count_words(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    vocabulary = _numbered(words.where(F.col("n") >= least), "vocabulary")
    size = vocabulary.count()
    coded = _encode(texts, vocabulary, size)
    digits = max(1, -(-size.bit_length() // 8))

    found = [vocabulary.select("lang", F.array("word").alias("words"), "n")]
    level = vocabulary.select("lang", "id", F.array("word").alias("words"), F.array(F.col("id") + 1).alias("codes"))
    names = vocabulary.select((F.col("id") + 1).alias("word"), F.col("word").alias("last"))
    for length in range(1, longest):
        parts = []
        blocks = max(1, -(-size // TRIE_PHRASES))
        for block in range(blocks):
            own = level.where(F.col("id").between(block * TRIE_PHRASES, (block + 1) * TRIE_PHRASES - 1))
            table = own.select("id", "codes").toArrow()
            codes = table.column("codes").combine_chunks()
            phrases = (codes.flatten().to_numpy() if len(table) else np.zeros(0, np.int64)).reshape(-1, length)
            trie = build_trie(phrases, table.column("id").to_numpy(), digits)
            grown = _extended(coded, trie, length, blocks == 1).where(F.col("n") >= least)
            parts.append(materialize(grown, "phrase-counts"))
        grown = parts[0]
        for part in parts[1:]:
            grown = grown.union(part)
        known = level.select(F.col("id").alias("prefix"), "lang", "words", "codes")
        longer = grown.join(known, "prefix").join(names, "word").select(
            "lang", F.array_append("words", F.col("last")).alias("words"), F.array_append("codes", F.col("word")).alias("codes"), "n"
        )
        level = _numbered(longer, "phrases")
        size = level.count()
        found.append(level.select("lang", "words", "n"))
        if not size:
            break
    phrases = found[0]
    for longer in found[1:]:
        phrases = phrases.union(longer)
    return phrases, totals


def collocations(texts: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language of ``texts`` (lang, text) by how much they exceed chance.

    a counts the phrase; l and r count its two parts at the cut that explains
    it best; n counts all words of the language; score is 1000 a n / (l r),
    rounded down.  A phrase that always occurs inside a longer one is left out.
    A NULL lang is ``und``; NULL texts have no words; without any phrase there
    is no row.
    """
    phrases, totals = frequent_phrases(texts, least)
    phrases = materialize(phrases, "frequent-phrases")
    several = phrases.where(F.size("words") > 1)

    # If a longer phrase is as frequent, so is the one that is longer by one word.
    longer = several.where(F.size("words") > 2)
    inside = longer.select("lang", "n", F.explode(F.array(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))).alias("words"))
    kept = several.join(inside, ["lang", "words", "n"], "left_anti")

    cut = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.withColumn("first", F.slice("words", 1, F.col("k"))).withColumn(
        "rest", F.slice("words", F.col("k") + 1, F.size("words"))
    )
    counts = phrases.select("lang", F.col("words").alias("first"), F.col("n").alias("l"))
    cut = cut.join(counts, ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    cut = cut.join(F.broadcast(totals), "lang")

    def exact(name):
        return F.col(name).cast("decimal(18,0)")

    score = F.expr("(1000 * a * total) div (l * r)")
    cut = cut.select("lang", "words", "k", exact("n").alias("a"), exact("l").alias("l"), exact("r").alias("r"), exact("total").alias("total"))
    scored = cut.withColumn("score", score).groupBy("lang", "words").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("best")
    )
    rows = scored.select("lang", F.array_join("words", " ").alias("phrase"), "best.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranks within parts of a language first, so that no task sorts all of its phrases.
    group = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    first = rows.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase",
        *[F.col(c).cast("long").alias(name) for c, name in (("a", "a"), ("l", "l"), ("r", "r"), ("total", "n"), ("score", "score"))],
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(documents(spark, data_dir).select("lang", "text"))
