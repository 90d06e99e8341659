"""I-Match fingerprints: hashes of the mid-frequency terms of a text under random lexicons.

Terms in a band of document frequency form the lexicon; very common and very
rare words say little about whether two texts are versions of one another.  A
fingerprint has one hash for each of several random parts of the lexicon: the
hash of the text's distinct terms in that part, in sorted order.  The parts
range from half of the lexicon to a small fraction of it, so that some hashes
change with any edit and others survive large ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, materialize
from admitlens.llm.words import U64, mix, runs, split_words

# Share of documents that a lexicon term occurs in.  The lower bound limits the
# lexicon to a text's average number of distinct words times its inverse.
LEAST_SHARE = 0.0005
MOST_SHARE = 0.05
DRAWS = 8  # random orders of the lexicon
LEVELS = 8  # parts per order: its first half, quarter, eighth ..
SLICE_DOCS = 4000
HASH_CHARS = 5


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct words of every text, sorted."""
    words = split_words(texts)
    order = np.lexsort((words.hash, words.row))
    row, term = words.row[order], words.hash[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    return row[fresh], term[fresh]


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Sorted hashes of the words whose share of the documents lies between the bounds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [_distinct_terms(texts)[1] for _, texts in runs(batch.column("text"))]
            term, n = np.unique(np.concatenate(terms), return_counts=True) if terms else (np.zeros(0, U64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counted.where(F.col("n").between(least * total, max(most * total, 2))).select("term").toArrow()
    return np.sort(kept.column("term").to_numpy().view(U64))


def fingerprint(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """One row of hashes per text, 0 where a text has no term of a part.

    A text without any lexicon term is described by all its words.
    """
    row, term = _distinct_terms(texts)
    if len(terms):
        known = terms[np.minimum(np.searchsorted(terms, term), len(terms) - 1)] == term
        described = np.bincount(row[known], minlength=len(texts)) > 0
        kept = known | ~described[row]
        row, term = row[kept], term[kept]
    out = np.zeros((len(texts), LEVELS, DRAWS), U64)
    for draw in range(DRAWS):
        place = mix(term + U64((2 * draw + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at, own = row, mix(term)
        for level in range(LEVELS):
            inside = place < U64(1 << (63 - level))
            at, own, place = at[inside], own[inside], place[inside]
            first = np.flatnonzero(np.concatenate([np.ones(min(len(at), 1), bool), at[1:] != at[:-1]]))
            if len(first):
                hashes = mix(np.add.reduceat(own, first)) >> U64(64 - 4 * HASH_CHARS)
                out[at[first], level, draw] = np.maximum(hashes, U64(1))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike two fingerprints are, from 0 to 1, at the part size that shows it best.

    At each size it is the share of equal hashes among the parts that either
    text has terms of, with one unequal part added so that a single hit counts
    little.  Equal fingerprints are alike to 1.
    """
    used = ((a != 0) | (b != 0)).sum(2)
    equal = ((a == b) & (a != 0)).sum(2)
    return np.where((a == b).all((1, 2)), 1.0, (equal / (used + 1)).max(1))


def _text(prints: np.ndarray) -> list[str]:
    return ["".join(f"{int(h):0{HASH_CHARS}x}" for h in row.ravel()) for row in prints]


def _compared(ids: list, texts: list[str], terms: np.ndarray) -> pa.RecordBatch:
    """Results for all texts but the last, each compared with the text after it."""
    halves = [len(x) // 2 for x in texts[:-1]]
    edited = [x[: len(x) - h] + y[:h] for x, y, h in zip(texts, texts[1:], halves, strict=False)]
    own, changed = fingerprint(pa.array(texts, pa.string()), terms), fingerprint(pa.array(edited, pa.string()), terms)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[:-1], pa.int64()), pa.array([len(x) for x in texts[:-1]], pa.int64()),
         pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
         pa.array(_text(own[:-1]), pa.string()), pa.array(_text(changed), pa.string()),
         pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:])),
         pa.nulls(len(edited), pa.int64()), pa.nulls(len(edited), pa.bool_()), pa.nulls(len(edited), pa.binary())],
        RESULT + EDGE,
    )


RESULT = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
EDGE = ["slice", "is_first", "packed"]
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, slice long, is_first boolean, packed binary")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, which ends with the beginning of the next text.

    Texts follow one another by doc_id, NULL ids first and the first text after
    the last; rows that share an id follow one another by their packed text.  A
    NULL text is empty.  Spark deals the texts to partitions by ranges of
    doc_id, which are sorted and read through one by one; only the first and
    last text of a partition meet texts of another one.
    """
    import zstandard

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs))
    slices = max(1, -(-docs.count() // SLICE_DOCS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [squeeze.compress(x.encode()) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        now = TaskContext.get().partitionId()
        ids, texts, size, starts = [], [], 0, True

        def edge(first: bool) -> pa.RecordBatch:
            packed = zstandard.ZstdCompressor(level=1).compress(texts[-1].encode())
            row = dict.fromkeys(RESULT) | {"doc_id": ids[-1], "slice": now, "is_first": first, "packed": packed}
            return pa.RecordBatch.from_pylist([row], kinds)

        for batch in batches:
            for doc_id, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(doc_id)
                texts.append(expand.decompress(packed).decode())
                size += len(texts[-1])
                if starts:
                    starts = False
                    yield edge(True)
                if size > 1 << 20 and len(texts) > 1:
                    yield _compared(ids, texts, terms.value)
                    ids, texts = ids[-1:], texts[-1:]
                    size = len(texts[0])
        if texts:
            yield _compared(ids, texts, terms.value)
            yield edge(False)

    kinds = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                       ("near_next", pa.float64()), ("slice", pa.int64()), ("is_first", pa.bool_()), ("packed", pa.binary())])

    ranges = docs.mapInArrow(pack, "doc_id long, packed binary").repartitionByRange(slices, "doc_id")
    rows = materialize(ranges.sortWithinPartitions("doc_id", "packed").mapInArrow(walk, SCHEMA), "fingerprints")

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc_id, last, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts = [expand.decompress(x).decode() for x in (last, following)]
                yield _compared([doc_id, None], texts, terms.value)

    # Two rows per partition that has texts; the window orders their numbers alone.
    edges = rows.where("slice is not null")
    heads = edges.where("is_first").select(F.col("slice").alias("next"), F.col("packed").alias("following"))
    numbers = edges.where("is_first").select("slice")
    by_number = Window.orderBy("slice")
    everything = by_number.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = numbers.select("slice", F.coalesce(F.lead("slice").over(by_number), F.first("slice").over(everything)).alias("next"))
    met = edges.where("not is_first").join(order, "slice").join(heads, "next").select("doc_id", "packed", "following")
    return rows.where("slice is null").unionByName(met.mapInArrow(join_edges, SCHEMA)).select(*RESULT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike those of edited and of neighbouring texts are."""
    return compare_with_next(documents(spark, data_dir))
