"""Language-model scores of documents: word n-grams mixed by deleted interpolation.

The model mixes three maximum-likelihood estimates of a token: after the word
before it, on its own, and uniform over the vocabulary.  How much the first one
counts depends on how often its context was seen.  These weights come from
expectation-maximisation in which each token of the training part is predicted
from the counts without that token.

Every pair of words has an estimate of its own.  A word, or a pair of words,
that makes up a fixed share of all tokens is frequent; there can be only so many
of them, so their counts are broadcast.  Tokens of all other pairs are dealt to
tasks by a rare word of the pair or by the pair, and counted there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, materialize
from admitlens.llm.words import U64, mix, runs, split_words

FOLDS = 10
HELD_OUT_FOLD = 0  # never learned from
WORD_SHARE = 2e-6  # at most 500,000 frequent words
PAIR_SHARE = 2e-7  # at most 5,000,000 frequent pairs
BASE_ADD = 0.1
END = U64(1)  # the token that ends a text and precedes its first word
PARTITION_ROWS = 1_500_000
ODDS_STEPS = 20  # a factor of e between two estimates is told apart in this many steps
NO_ID = np.iinfo(np.int64).min


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, token, token before) of all texts; every text ends with END, which also precedes its first word."""
    words = split_words(texts)
    row = np.concatenate([words.row, np.arange(words.rows)])
    order = np.argsort(row, kind="stable")
    token = np.concatenate([words.hash, np.full(words.rows, END)])[order]
    before = np.concatenate([np.full(min(len(token), 1), END), token[:-1]])
    return row[order], token, before


def _summed(key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys with the sums of their values."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    return [key[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)]


def _count(docs: DataFrame, keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(key, n) over the training part; ``keys`` gives (row, key).

    Each task adds up its own rows before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        size = 0
        for batch in batches:
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            for first, texts in runs(batch.column("text")):
                row, key = keys(texts)
                key = key[learned[first + row]]
                parts.append(_summed(key, np.ones(len(key), np.int64)))
                size += len(parts[-1][0])
                if size > 2 * PARTITION_ROWS:
                    parts = [_summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))]
                    if len(parts[0][0]) > PARTITION_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts.pop()], ["key", "n"])
                    size = sum(len(x[0]) for x in parts)
        if parts:
            merged = _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged], ["key", "n"])

    counted = docs.select("text", "learned").mapInArrow(count, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """Counts of frequent words and pairs; ``total`` tokens and ``kinds`` distinct ones were learned from."""

    total: int
    kinds: int
    alone: float  # weight of a word's own estimate against the uniform one
    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    pairs: np.ndarray  # context index * len(words) + word index, sorted
    pair_counts: np.ndarray

    def find(self, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indexes of the context, the token and their pair among the frequent ones, or -1."""
        context, word = _find(self.words, before), _find(self.words, token)
        both = (context >= 0) & (word >= 0)
        return context, word, _find(self.pairs, np.where(both, context * len(self.words) + word, -1))

    def frequent(self, index: np.ndarray) -> np.ndarray:
        """Counts of the words at these indexes, 0 at -1."""
        return np.where(index >= 0, self.counts[index], 0) if len(self.counts) else np.zeros(len(index), np.int64)


def _find(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.full(len(key), -1)
    at = np.minimum(np.searchsorted(table, key), len(table) - 1)
    return np.where(table[at] == key, at, -1)


def _mixture(weight: np.ndarray, one: np.ndarray, other: np.ndarray, rounds: int = 30) -> float:
    """Weight of the estimates ``one`` against ``other`` that makes the weighted events most likely."""
    share = 0.5
    for _ in range(rounds):
        part = share * one
        share = float((weight * part / (part + (1 - share) * other)).sum() / max(weight.sum(), 1e-9))
        share = min(max(share, 1e-6), 1 - 1e-6)
    return share


def learn(docs: DataFrame) -> Model:
    """Counts of the frequent words and pairs of the training part of ``docs`` (text, learned)."""

    def singles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row, token, _ = _tokens(texts)
        return row, token.view(np.int64)

    words = materialize(_count(docs, singles), "lm-words")
    total, kinds = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    # One row per distinct count: fewer than the square root of twice the tokens.
    seen = words.groupBy("n").agg(F.sum("n").alias("events")).toArrow()
    n, events = (seen.column(c).to_numpy().astype(float) for c in ("n", "events"))
    alone = _mixture(events, (n - 1) / max(total - 1, 1), np.full(len(n), 1 / (kinds + 1)))

    frequent = words.where(F.col("n") >= WORD_SHARE * total).toArrow()
    token = frequent.column("key").to_numpy().view(U64)
    order = np.argsort(token)
    token, count = token[order], frequent.column("n").to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast(token)

    def pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row, word, before = _tokens(texts)
        a, b = _find(shared.value, before), _find(shared.value, word)
        both = (a >= 0) & (b >= 0)
        return row[both], a[both] * len(shared.value) + b[both]

    kept = _count(docs, pairs).where(F.col("n") >= PAIR_SHARE * total).toArrow()
    order = np.argsort(kept.column("key").to_numpy())
    key, n = (kept.column(c).to_numpy()[order] for c in ("key", "n"))
    return Model(total, kinds, alone, token, count, key, n)


def _dealt(parts: int, key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per target task with the values whose ``key`` belongs there, so that few rows are shuffled."""
    part = (mix(key) % U64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    task, start = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(start, len(part)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(task), *lists], ["part", *columns])


def _received(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """The values dealt to this task."""
    rows = list(batches)
    names = rows[0].schema.names[1:] if rows else []
    return {c: np.concatenate([b.column(c).flatten().to_numpy(zero_copy_only=False) for b in rows]) for c in names}


def _times(key: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """How often each row's key occurs in the training part."""
    _, index = np.unique(key, return_inverse=True)
    return np.bincount(index, weights=learned).astype(np.int64)[index]


def _size(count: np.ndarray) -> np.ndarray:
    """Number of binary digits of a count: contexts of one size share a weight."""
    return np.frexp(count)[1].astype(np.int32)


DEALT = "part int, pair array<long>, word array<long>, n_word array<long>, n_context array<long>, doc_id array<long>, learned array<boolean>"
COUNTED = "doc_id long, learned boolean, size int, n_context long, n_word long, n_pair long"


def _count_other_pairs(docs: DataFrame, shared: Broadcast[Model]) -> DataFrame:
    """One row per token whose pair isn't frequent, with the counts of its context, itself and the pair."""
    # No rare word and no such pair has more than a small share of the tokens, so the tasks are even.
    parts = max(1, -(-shared.value.total // (2 * PARTITION_ROWS)))

    def deal(known_context: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for batch in batches:
                ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                learned = batch.column("learned").to_numpy(zero_copy_only=False)
                for first, texts in runs(batch.column("text")):
                    row, token, before = _tokens(texts)
                    context, word, pair = model.find(token, before)
                    left = (pair < 0) & ((context >= 0) == known_context)
                    row, token, before, context, word = (x[left] for x in (row, token, before, context, word))
                    both = mix(before) + token
                    rare = np.where(word < 0, token, U64(0))
                    columns = {
                        "pair": both.view(np.int64), "word": rare.view(np.int64), "n_word": model.frequent(word),
                        "n_context": model.frequent(context) if known_context else before.view(np.int64),
                        "doc_id": ids[first + row], "learned": learned[first + row],
                    }
                    yield _dealt(parts, np.where(word < 0, token, both) if known_context else before, columns)

        return tokens

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the rare contexts, which stand in the place of their counts, and deal the tokens on."""
        got = _received(batches)
        if got:
            got["n_context"] = _times(got["n_context"], got["learned"])
            yield _dealt(parts, np.where(got["word"] != 0, got["word"], got["pair"]).view(U64), got)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = _received(batches)
        if got:
            rare = got["word"] != 0
            got["n_word"][rare] = _times(got["word"][rare], got["learned"][rare])
            got["n_pair"] = _times(got["pair"], got["learned"])
            got["size"] = _size(got["n_context"])
            names = [c.split()[0] for c in COUNTED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(got[c]) for c in names], names)

    rows = docs.select("doc_id", "text", "learned")
    after_rare = rows.mapInArrow(deal(False), DEALT).repartitionById(parts, "part").mapInArrow(count_contexts, DEALT)
    return rows.mapInArrow(deal(True), DEALT).unionByName(after_rare).repartitionById(parts, "part").mapInArrow(
        count_pairs, COUNTED
    )


def _single(model: Model, n_word, taken: int = 0):
    """Chance of a word of this count whatever precedes it, with ``taken`` of its occurrences left out."""
    return model.alone * (n_word - taken) / max(model.total - taken, 1) + (1 - model.alone) / (model.kinds + 1)


def _context_weights(model: Model, counted: DataFrame) -> np.ndarray:
    """Weight of the estimate after a context, by the size of the context's count."""
    # How much likelier the pair makes the token than the word alone, both without this occurrence.
    odds = (F.col("n_pair") - 1) / F.greatest(F.col("n_context") - 1, F.lit(1)) / _single(model, F.col("n_word"), 1)
    step = F.when(F.col("n_pair") > 1, F.round(F.log(odds) * ODDS_STEPS))
    seen = counted.where("learned").groupBy("size", step.alias("step")).agg(F.count("*").alias("events")).toArrow()
    size, events, step = (seen.column(c).to_numpy() for c in ("size", "events", "step"))

    context, word = np.divmod(model.pairs, max(len(model.words), 1))
    after, n = model.frequent(context), model.pair_counts
    odds = (n - 1) / np.maximum(after - 1, 1) / _single(model, model.frequent(word), 1)
    more = np.round(np.log(odds, where=n > 1, out=np.full(len(n), -np.inf)) * ODDS_STEPS)
    size, events = np.concatenate([size, _size(after)]), np.concatenate([events, n]).astype(float)
    # A pair that occurs once has no step: without this occurrence it is unknown.
    odds = np.exp(np.concatenate([np.nan_to_num(step.astype(float), nan=-np.inf, neginf=-np.inf), more]) / ODDS_STEPS)
    weights = np.zeros(65)
    for s in np.unique(size[size > 0]):
        own = size == s
        weights[s] = _mixture(events[own], odds[own], np.ones(int(own.sum())))
    return weights


PARTS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    A document is held out when the CRC-32 of its doc_id as text is divisible
    by ten.  NULL and blank texts consist of the end token.  Rows that share a
    doc_id, a NULL one included, are scored as one document.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT_FOLD))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (fold != HELD_OUT_FOLD).alias("learned"))
    model = learn(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counted = materialize(_count_other_pairs(docs, shared), "lm-pairs")
    weights = _context_weights(model, counted)
    base_total = model.total + BASE_ADD * (model.kinds + 1)

    def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for first, texts in runs(batch.column("text")):
                row, token, before = _tokens(texts)
                context, word, pair = model.find(token, before)
                found = pair >= 0
                row, pair = row[found], pair[found]
                after, n = model.frequent(context[found]), model.frequent(word[found])
                weight = weights[_size(after)]
                chance = weight * model.pair_counts[pair] / after + (1 - weight) * _single(model, n)
                times = np.bincount(row, minlength=len(texts))
                sums = [np.bincount(row, weights=np.log10(x), minlength=len(texts)).astype(float)
                        for x in ((n + BASE_ADD) / base_total, chance)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in [ids[first : first + len(texts)], times, times, *sums]], PARTS
                )

    weight = F.lit(weights.tolist())[F.col("size")]
    chance = weight * F.col("n_pair") / F.greatest("n_context", F.lit(1)) + (1 - weight) * _single(model, F.col("n_word"))
    others = counted.groupBy("doc_id").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("n_word") > 0).alias("n_known"),
        F.sum(F.log10((F.col("n_word") + BASE_ADD) / base_total)).alias("base_score"), F.sum(F.log10(chance)).alias("score"),
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    sums = docs.select("doc_id", "text").mapInArrow(frequent_pairs, schema).unionByName(others).groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in PARTS[1:]]
    )
    doc_id = F.nullif(F.col("doc_id"), F.lit(int(NO_ID)))
    held_out = F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))
    return sums.select(
        doc_id.alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(int(model.total)).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    return score_documents(documents(spark, data_dir))
