"""Language of documents by nearest centroid.

A text is a normalised TF-IDF vector of its byte n-grams.  Every language has
several centroids, clustered from a bounded sample of its labelled texts, and a
document takes the language of the centroid at the greatest cosine.  A document
further from that centroid than nearly all texts it was made of is rejected: it
keeps its nearest language, with ``accepted`` false.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, materialize

UNDETERMINED = "und"
FOLDS = 4
HELD_OUT_FOLD = 2  # never learned from

BITS = 13  # n-grams are hashed to 2 ** BITS features
GRAMS = (2, 3)
SAMPLE = 500  # labelled texts per language that its centroids are made of
CLUSTERS = 4
FARTHEST = 0.005  # share of a cluster's own texts that its limit leaves outside
ROWS = 128  # texts whose vectors are in memory at once

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32  # ASCII without letters separates words, however much of it there is
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts of n-grams per text and feature) for ``ROWS`` texts at a time."""
    for first in range(0, len(texts), ROWS):
        part = texts.slice(first, ROWS)
        counts = np.zeros((len(part), 1 << BITS), np.float32)
        for row, text in enumerate(part):
            data = _FOLD[np.frombuffer(text.as_buffer(), np.uint8)] if text.is_valid else _FOLD[:0]
            if not len(data):
                continue
            blank = data == 32
            data = data[~(blank & np.concatenate([[False], blank[:-1]]))].astype(np.uint32)
            for n in GRAMS:
                code = np.full(max(len(data) - n + 1, 0), n, np.uint32)
                for k in range(n):
                    code = code * np.uint32(257) + data[k : len(data) - n + 1 + k]
                feature = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
                counts[row] += np.bincount(feature, minlength=1 << BITS)
        yield first, counts


def _normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Centroids(NamedTuple):
    """Unit vectors with the language and the least cosine of the texts that belong to each."""

    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray
    limits: np.ndarray


def _clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by k-means on the unit sphere, starting from texts far from each other, and their limits."""
    centres = vectors.mean(axis=0, keepdims=True)
    for _ in range(CLUSTERS - 1):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(20):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.maximum(norms, 1e-12))[norms[:, 0] > 0]
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    used = np.unique(nearest)
    return centres[used], np.array([np.quantile(cosines[nearest == k, k], FARTHEST) for k in used])


def _inverse_frequencies(labelled: DataFrame) -> np.ndarray:
    """Weight per feature, from the number of labelled texts that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for _, counts in _grams(batch.column("text")):
                found += (counts > 0).sum(axis=0)
                rows += len(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, 1 << BITS)), pa.array(np.concatenate([[rows], found]))], ["feature", "n"]
        )

    sums = labelled.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = sums.toArrow().sort_by("feature").column("n").to_numpy()
    return np.log((1 + table[0]) / (1 + table[1:])).astype(np.float32) + 1 if len(table) else np.ones(1 << BITS, np.float32)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Centroids:
    """Centroids of every ``lang`` of ``docs`` (text, lang); rows without a language or a letter teach nothing.

    At most ``sample`` different texts per language are clustered, chosen by a
    hash of the text; feature weights come from all rows.
    """
    labelled = docs.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    idf = _inverse_frequencies(labelled)

    hashed = labelled.select("lang", "text", F.xxhash64("text").alias("key"))
    kinds = hashed.groupBy("lang").agg(F.approx_count_distinct("key").alias("kinds"))
    chance = F.pmod(F.shiftrightunsigned("key", 20), F.lit(1 << 30)) / float(1 << 30)
    # A few times the sample, then exactly one row of each text.
    likely = hashed.join(F.broadcast(kinds), "lang").where(chance * F.col("kinds") < 3 * sample + 50)
    single = likely.groupBy("lang", "key").agg(F.first("text").alias("text"))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in _grams(batch.column("text")):
                own = batch.slice(first, len(counts))
                vectors = [v.tobytes() for v in _normalised(counts, idf)]
                yield pa.RecordBatch.from_arrays([own.column("lang"), own.column("key"), pa.array(vectors)],
                                                 ["lang", "key", "vector"])

    def cluster(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").slice(0, sample)
        vectors = np.stack([np.frombuffer(v, np.float32) for v in table.column("vector").to_pylist()])
        centres, limits = _clusters(vectors)
        return pa.table({
            "lang": [table.column("lang")[0].as_py()] * len(centres),
            "vector": [c.astype(np.float32).tobytes() for c in centres], "least": limits.astype(float),
        })

    vectors = single.mapInArrow(vectorise, "lang string, key long, vector binary")
    found = materialize(vectors.groupBy("lang").applyInArrow(cluster, "lang string, vector binary, least double"),
                        "language-centroids").orderBy("lang", "vector").collect()
    centres = np.stack([np.frombuffer(r.vector, np.float32) for r in found]) if found else np.zeros((0, 1 << BITS), np.float32)
    return Centroids(idf, [r.lang for r in found], centres, np.array([r.least for r in found]))


def identify(docs: DataFrame, centroids: Centroids) -> DataFrame:
    """``docs`` (doc_id, text) with lang_pred, score and accepted, one row per row.

    ``score`` is the cosine with the nearest centroid.  A text that is NULL or
    has no letter is undetermined, with score 0, as is every text when no
    language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, counts in _grams(batch.column("text")):
                own = batch.slice(first, len(counts))
                best, score = np.full(len(counts), -1), np.zeros(len(counts))
                if len(model.vectors):
                    cosines = _normalised(counts, model.idf) @ model.vectors.T
                    letters = own.column("letters").to_numpy(zero_copy_only=False)
                    best = np.where(letters, cosines.argmax(axis=1), -1)
                    score = np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
                accepted = (best >= 0) & (score >= np.append(model.limits, 2)[best])
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        nearest, f"doc_id {kind}, lang_pred string, score double, accepted boolean"
    )


def _fold(doc_id):
    """The fold of a document; one without an id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT_FOLD))


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and accepted of every row, learned from three quarters of the documents."""
    centroids = learn(docs.where(_fold("doc_id") != HELD_OUT_FOLD).select("text", "lang"))
    return identify(docs, centroids).select(
        "doc_id", (_fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return predict_languages(documents(spark, data_dir))
