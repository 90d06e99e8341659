"""Packing of tokenized documents into fixed-length training sequences.

Documents are tokenized once and dealt into random groups of a few thousand.
Inside a group, whole sequences are cut from long documents, and what is left
of each document is packed first-fit decreasing: pieces from the longest to the
shortest, each into the first sequence with room, which a tournament tree over
the room left in the sequences finds in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import documents
from admitlens.llm.words import ragged_index, runs, split_words

SEQUENCE_TOKENS = 2048
GROUP_DOCS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Word encodings kept by a Python worker; the table starts anew beyond this many.
KEPT_WORDS = 2_000_000
# The tokenizer returns some hundred bytes for each token, so it gets this many words at a time.
CALL_WORDS = 4096
RUN_BYTES = 2 << 20


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins characters across white space.

    Each distinct word is encoded once per worker and looked up afterwards.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in "Aa"]
        self.ignores_case = ids[0] == ids[1]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, counts = [], []
        for first in range(0, len(texts), CALL_WORDS):
            some = texts[first : first + CALL_WORDS]
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(np.bincount(np.fromiter(encoded.word_ids, np.int64, len(ids[-1])), minlength=len(some)))
        lengths = np.concatenate(counts)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *ids])
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        words = split_words(column, lower=self.ignores_case)
        if not len(words.row):
            return np.zeros(0, np.uint32), np.zeros(words.rows, np.int64)
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        fresh = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(fresh):
            data = words.data.tobytes()
            at = first[fresh]
            texts = [data[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            self._learn(distinct[fresh], texts)
        known = np.searchsorted(self.hashes, distinct)[inverse]
        lengths = self.lengths[known]
        ids = self.ids[ragged_index(self.starts[known], lengths)]
        return ids, np.bincount(words.row, weights=lengths, minlength=words.rows).astype(np.int64)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): little-endian 32-bit token ids of each text and the closing id, compressed.

    NULL and blank texts have the closing id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, texts in runs(batch.column("text"), RUN_BYTES):
                ids, lengths = encoder.encode(texts)
                ends = np.cumsum(lengths)
                packed = [
                    pack_ids(np.append(ids[b - n : b], np.uint32(END_ID)))
                    for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(packed, pa.binary())], ["doc_id", "ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as bytes: two each while all are below 65,536, else four, after a byte that says which."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 65536 else b"\x04" + ids.astype("<u4").tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype("<u4")


class RoomTree:
    """Tournament tree over the room left in up to ``bins`` sequences."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room; its number and the room before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        before = room[node]
        room[node] = before - size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_, before


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover documents of these lengths.

    Every document gives its whole sequences first; the rests are packed
    first-fit decreasing into further sequences.
    """
    pieces, rests, used = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        pieces += [(doc, k * capacity, capacity, used + k, 0) for k in range(whole)]
        used += whole
        if length % capacity:
            rests.append((length % capacity, doc, whole * capacity))
    tree = RoomTree(len(rests), capacity)
    for size, doc, start in sorted(rests, key=lambda r: -r[0]):
        bin_, room = tree.place(size)
        pieces.append((doc, start, size, used + bin_, capacity - room))
    return pieces


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Pieces of all documents of ``docs`` with their place in the packed sequences.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset
    and the piece's ``ids`` (see ``unpack_ids``).  Repeated rows are packed as
    often as they occur.
    """
    groups = max(1, -(-docs.count() // group_docs))
    dealt = tokenize(docs, tokenizer).withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(groups)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack_group(group: pa.Table) -> pa.Table:
        ids = [unpack_ids(x) for x in group.column("ids").to_pylist()]
        names = group.column("doc_id").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (names[i] is None, names[i], len(ids[i])))
        pieces = pack_lengths([len(ids[i]) for i in order], capacity)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        own = [order[d] for d in doc.tolist()]
        cuts = [ids[d][s : s + n] for d, s, n in zip(own, start.tolist(), length.tolist(), strict=True)]
        first = group.column("group")[0].as_py() << 32
        return pa.table({
            "doc_id": pa.array([names[d] for d in own], group.schema.field("doc_id").type),
            "start": start,
            "length": length,
            "ids_crc32": pa.array([zlib.crc32(c.tobytes()) for c in cuts], pa.int64()),
            "doc_tokens": pa.array([len(ids[d]) for d in own], pa.int64()),
            "sequence_id": first + sequence,
            "offset": offset,
            "ids": pa.array([pack_ids(c) for c in cuts], pa.binary()),
        })

    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")
    return dealt.groupBy("group").applyInArrow(pack_group, schema)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(documents(spark, data_dir), tokenizer_path()).drop("ids")
