"""Exact n-gram Jaccard join of a corpus: documents linked by similar sets of word shingles.

Two sets r, s of similarity 0.8 or more differ in at most (|r| + |s|) / 9
elements.  For every band of set sizes the universe of shingles is cut into
segments by hash, more of them than that difference can spoil, so two similar
sets agree on some segment (pigeonhole).  A segment is indexed by a hash of the
set's elements in it; a wider segment is also indexed by all its
one-element deletions and then tolerates one difference more.  How many of each
kind a band gets is the cheaper of the allocations that cover the difference.

Equal sets are one node.  Nodes that share an index key become candidates
without ever listing all pairs of a key: each is compared with the key's first
node and with its neighbour, and only keys whose nodes end up in different
components are looked at further.  Sets with segments to spare may do without
the keys that many nodes have (a passage that unrelated texts share).  The
others are indexed once more by single elements, as many of their rarest ones as
two similar sets can't all miss.  A parity sketch, whose distance never exceeds
that of the sets, discards most false candidates; the rest is verified on the
complete sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.components import components
from admitlens.llm.tables import broadcast_if_small, documents, materialize
from admitlens.llm.words import U64, mix, runs, shingles, split_words

SHINGLE_WORDS = 5
# Similar: 100 * intersection >= 80 * union, which is 9 * difference <= both sizes.
DIFFERENCE = 9
# Index keys per shuffle partition; a key row takes 16 bytes in a task's memory.
PARTITION_KEYS = 1_000_000
# Sets of a band that a false match on an empty segment is reckoned against.
BAND_SETS = 100_000
SKETCH_BITS = 1 << 15
# Keys with more nodes count as frequent.
FREQUENT_NODES = 8
# Hash classes of the table that ranks shingles from rare to frequent.
RANK_CLASSES = 1 << 20


class Layout(NamedTuple):
    """Segments of a size band: ``exact`` narrow ones, then ``wide`` ones of twice the share.

    Their tolerances add up to ``spare`` more than the band's difference needs,
    so up to ``spare`` narrow segments may go unindexed in a set.
    """

    exact: int
    wide: int
    spare: int

    @property
    def shares(self) -> int:
        return self.exact + 2 * self.wide


@lru_cache(None)
def band_limits() -> np.ndarray:
    """Largest set size of every band; each is about 1.3 times the one before."""
    limits = [4, 8]
    while limits[-1] < 1 << 40:
        limits.append(math.ceil(limits[-1] * 1.3))
    return np.array(limits, np.int64)


@lru_cache(None)
def layout(limit: int) -> Layout:
    """The allocation of least cost for sets of up to ``limit`` elements.

    The cost of a set is its number of index keys plus the false candidates it
    is expected to meet on empty segments.
    """
    need = 2 * limit // DIFFERENCE + 1
    best = None
    for spare in range(0, 2 + need // 8):
        shares = need + spare
        fill = 0.85 * limit / shares
        for wide in {0, 1, shares // 2} if need < 12 else {0}:
            exact = shares - 2 * wide
            if exact < 0:
                continue
            empty = math.exp(-fill)
            mean, tail, term = exact * empty, 1.0, math.exp(-exact * empty)
            for k in range(spare + 1):  # Poisson chance of more than ``spare`` empty segments
                tail -= term
                term *= mean / (k + 1)
            bare = math.exp(-2 * fill)
            false = max(tail, 0.0) ** 2 + wide * bare * bare * (1 + 4 * fill) * (wide > 1 or exact > 0)
            cost = exact + wide * (1 + 2 * fill) + BAND_SETS * false
            if best is None or cost < best[0]:
                best = cost, Layout(exact, wide, spare)
    return best[1]


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(set size per text, start of each set, all shingles, node per text)."""
    words = split_words(texts)
    row, value = shingles(words, SHINGLE_WORDS)
    size = np.bincount(row, minlength=len(texts))
    start = np.cumsum(size) - size
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(value))])
    node = mix(sums[start + size] - sums[start] + size.astype(U64)).view(np.int64)
    return size, start, value, node


def _sketch(values: np.ndarray) -> bytes:
    """Parity of the number of elements per hash class; as many classes as elements or a few more."""
    bits = min(max(64, 1 << (len(values) - 1).bit_length()), SKETCH_BITS)
    return np.packbits(np.bincount((values & U64(bits - 1)).astype(np.int64), minlength=bits) & 1 == 1,
                       bitorder="little").tobytes()


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, sketch) of every document; node and sketch are NULL for an empty set.

    ``text_key`` tells rows with the same doc_id, or none, apart.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in runs(batch.column("text")):
                size, start, value, node = _sets(texts)
                sketches = [_sketch(value[a : a + n]) if n else None
                            for a, n in zip(start.tolist(), size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(texts)) for c in ("doc_id", "text_key")), pa.array(size, pa.int64()),
                     pa.array(node, mask=size == 0), pa.array(sketches, pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "node", "sketch"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _text_key(docs), "text").mapInArrow(
        describe, f"doc_id {kind}, text_key long, n_shingles long, node long, sketch binary"
    )


def _text_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"]).alias("text_key")


def _rows_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a written table of (doc_id, text_key) names."""
    named = broadcast_if_small(places.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(named, same, "left_semi")


def _band_keys(band: int, size: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, key) of the index keys of consecutive sets under the segments of one band, and each set's room.

    The lowest bit of a key tells neighbouring bands apart.  A similar set
    shares one of a set's keys even if ``room`` of them are left out.
    """
    plan = layout(int(band_limits()[band]))
    owner = np.repeat(np.arange(len(size)), size)
    share = ((value >> U64(32)) * U64(plan.shares) >> U64(32)).astype(np.int64)
    segment = np.where(share < plan.exact, share, plan.exact + (share - plan.exact) // 2)
    segments = plan.exact + plan.wide
    slot = owner * segments + segment  # not decreasing, as a set's shingles are sorted
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(value ^ U64(0x5BD1E995)))])
    count = np.bincount(slot, minlength=len(size) * segments)
    ends = np.cumsum(count)
    content = sums[ends] - sums[ends - count]
    place = np.arange(len(content)) % segments
    salt = (place + (band << 32)).astype(U64)
    narrow = place < plan.exact
    empty = np.bincount(np.arange(len(content)) // segments, weights=narrow & (count == 0), minlength=len(size))
    kept = (count > 0) | ~narrow | (np.repeat(empty, segments) > plan.spare)
    owners, keys = [np.flatnonzero(kept) // segments], [mix(content + mix(salt))[kept]]
    if plan.wide:
        inner = segment >= plan.exact
        at = slot[inner]
        owners.append(owner[inner])
        keys.append(mix(content[at] - mix(value[inner] ^ U64(0x5BD1E995)) + mix(salt[at])))
    room = np.where(empty > plan.spare, plan.spare, plan.spare - empty) // (2 if plan.wide else 1)
    key = np.concatenate(keys)
    return np.concatenate(owners), key ^ (key & U64(1)) ^ U64(band & 1), room.astype(np.int16)


def index_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, node, room) under which the distinct sets of some texts are indexed.

    A set is indexed in the band of its size, and in the next one if a similar
    set can be that large.
    """
    size, start, value, node = _sets(texts)
    limits = band_limits()
    rows = np.unique(node, return_index=True)[1]
    rows = rows[size[rows] > 0]
    home = np.searchsorted(limits, size[rows])
    keys, nodes, rooms = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int16)]
    for step in (0, 1):
        joins = np.ones(len(rows), bool) if step == 0 else 5 * size[rows] // 4 > limits[home]
        for band in np.unique(home[joins]):
            own = rows[joins & (home == band)]
            values = np.concatenate([value[start[r] : start[r] + size[r]] for r in own])
            owner, key, room = _band_keys(int(band) + step, size[own], values)
            keys.append(key)
            nodes.append(node[own][owner])
            rooms.append(room[owner])
    return np.concatenate(keys).view(np.int64), np.concatenate(nodes), np.concatenate(rooms)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that meet under a key of this partition.

    Gives rows (NULL, a, b), pairs to compare, and (key, node, room), the
    members of keys with three nodes or more.  Of keys seen so far only the
    first node is carried on, so a frequent key takes no more memory.  In a
    partition of several blocks a key's nodes may come in different ones: members
    of keys with two nodes are given too, maybe repeatedly, with -1 - room.
    """
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int16)]

    def settle(key: np.ndarray, node: np.ndarray, room: np.ndarray, parted: bool):
        order = np.lexsort((node, key))
        key, node, room = key[order], node[order], room[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node, room = key[fresh], node[fresh], room[fresh]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        group = np.cumsum(first) - 1
        heads = np.flatnonzero(first)
        later = np.flatnonzero(~first)
        a = np.concatenate([node[heads[group[later]]], node[later - 1]])
        b = np.concatenate([node[later], node[later]])
        pairs = pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"], use_threads=False).aggregate([])
        many = np.bincount(group, minlength=len(heads))[group] > (1 if parted else 2) if len(key) else first
        given = room[many].astype(np.int64)
        out = pa.concat_tables([
            pairs.add_column(0, "key", pa.nulls(len(pairs), pa.int64())),
            pa.table({"key": key[many], "a": node[many], "b": -1 - given if parted else given}),
        ])
        return [key[heads], node[heads], room[heads]], out.to_batches()

    def joined(waiting: list[pa.RecordBatch]) -> list[np.ndarray]:
        return [np.concatenate([old, *(x.column(i).to_numpy() for x in waiting)]) for i, old in enumerate(kept)]

    waiting: list[pa.RecordBatch] = []
    rows, parted = 0, False
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows > PARTITION_KEYS * 2:
            parted = True
            kept, out = settle(*joined(waiting), parted)
            yield from out
            waiting, rows = [], 0
    yield from settle(*joined(waiting), parted)[1]


def _members(met: DataFrame) -> DataFrame:
    """(key, node, room), each once, of the keys that ``_meet`` gives members of."""
    rows = met.where("key is not null").select("key", F.col("a").alias("node"), F.col("b").alias("room"))
    parted = rows.where("room < 0").select("key", "node", (-1 - F.col("room")).alias("room")).distinct()
    return rows.where("room >= 0").union(parted)


def meetings(docs: DataFrame, shingles_total: int) -> DataFrame:
    """Rows of ``_meet`` for all index keys of ``docs``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in index_keys(texts)], ["key", "node", "room"])

    parts = max(1, -(-shingles_total // (2 * PARTITION_KEYS)))
    keys = docs.select("text").mapInArrow(emit, "key long, node long, room short").repartition(parts, "key")
    return keys.mapInArrow(_meet, "key long, a long, b long")


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    while len(sketch) > size:
        half = len(sketch) // 2
        sketch = sketch[:half] ^ sketch[half:]
    return sketch


def _may_match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches do not rule out similar sets."""
    for batch in batches:
        x = batch.to_pydict()
        kept = []
        for n, m, r, s in zip(x["na"], x["nb"], x["sa"], x["sb"], strict=True):
            size = min(len(r), len(s))
            apart = _fold(np.frombuffer(r, np.uint8), size) ^ _fold(np.frombuffer(s, np.uint8), size)
            kept.append(5 * min(n, m) >= 4 * max(n, m) and DIFFERENCE * int(np.bitwise_count(apart).sum()) <= n + m)
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose complete sets are similar."""
    for batch in batches:
        kept = []
        for r, s in zip(batch.column("ra").to_pylist(), batch.column("rb").to_pylist(), strict=True):
            r, s = np.frombuffer(r, U64), np.frombuffer(s, U64)
            both = np.concatenate([r, s])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            kept.append(100 * common >= 80 * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


class _Verifier:
    """Compares pairs of nodes on the complete sets of one document of each."""

    def __init__(self, docs: DataFrame, nodes: DataFrame):
        self.docs, self.nodes = docs, nodes

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Distinct pairs that pass the sketch filter, written out."""
        side = {x: self.nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n{x}"),
                                     F.col("sketch").alias(f"s{x}")) for x in "ab"}
        joined = pairs.distinct().join(side["a"], "a").join(side["b"], "b")
        return materialize(joined.select("a", "b", "na", "nb", "sa", "sb").mapInArrow(_may_match, "a long, b long"),
                           "set-pairs")

    def texts(self, wanted: DataFrame) -> DataFrame:
        """The text of one document of each wanted node."""
        places = materialize(self.nodes.join(wanted, "node").select("place.doc_id", "place.text_key"), "set-places")
        return _rows_of(self.docs, places).select("text")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The similar ones of a written table of pairs."""
        kept = self.texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, texts in runs(batch.column("text")):
                    size, start, value, node = _sets(texts)
                    packed = [value[a : a + n].tobytes() for a, n in zip(start.tolist(), size.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(packed, pa.binary())], ["node", "set"])

        sets = kept.mapInArrow(emit, "node long, set binary")
        joined = pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("rb")), "b").join(
            sets.select(F.col("node").alias("a"), F.col("set").alias("ra")), "a"
        )
        return materialize(joined.select("a", "b", "ra", "rb").mapInArrow(_similar, "a long, b long"), "set-links")


def _across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose nodes are in different components so far."""
    side = {x: labels.select(F.col("node").alias(x), F.col("label").alias(f"l{x}")) for x in "ab"}
    joined = pairs.join(side["a"], "a", "left").join(side["b"], "b", "left")
    return joined.where(F.coalesce("la", "a") != F.coalesce("lb", "b")).select("a", "b")


def _open_nodes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Nodes that may have a similar set in another component, from the (key, node, room) of large keys.

    A node can do without its frequent keys if it has room for leaving out all
    of them: its similar sets then share another of its keys.
    """
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    labelled = materialize(labelled, "set-members")
    unsettled = (
        labelled.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("l"), F.max("label").alias("m"))
        .where("n > 2 and l != m").select("key", (F.col("n") > FREQUENT_NODES).alias("frequent"))
    )
    per_band = (
        labelled.join(unsettled, "key").groupBy("node", F.pmod("key", F.lit(2)))
        .agg(F.count_if("frequent").alias("n"), F.min("room").alias("room"), F.count_if(~F.col("frequent")).alias("few"))
    )
    return per_band.where("n > room or few > 0").select("node").distinct()


def _rare_first(docs: DataFrame) -> DataFrame:
    """(key, node) of the rarest shingles of each set, enough that two similar sets share one.

    Any fixed order of the shingles finds all similar sets; ordering by the
    frequency of a shingle's hash class keeps shared passages out of the index.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RANK_CLASSES, np.int64)
        for batch in batches:
            for _, texts in runs(batch.column("text")):
                total += np.bincount((_sets(texts)[2] % U64(RANK_CLASSES)).astype(np.int64), minlength=RANK_CLASSES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["class", "n"])

    # At most one row per hash class reaches the driver.
    counted = docs.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(RANK_CLASSES, np.int32)
    frequency[counted.column("class").to_numpy()] = np.minimum(counted.column("n").to_numpy(), 1 << 30)
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in runs(batch.column("text")):
                size, _, value, node = _sets(texts)
                owner = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((value, shared.value[(value % U64(RANK_CLASSES)).astype(np.int64)], owner))
                place = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
                kept = place <= np.repeat(size - -(-4 * size // 5), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[order][kept].view(np.int64)), pa.array(node[owner[kept]])], ["key", "node"]
                )

    return docs.mapInArrow(emit, "key long, node long").distinct()


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plausible pairs across components among the nodes of each key; rows come sorted by key."""
    found: set[tuple[int, int]] = set()

    def settle(group: list[tuple]) -> None:
        group.sort()
        for k, (n, node, label, width, sketch) in enumerate(group):
            for m, other, other_label, bits, against in islice(group, k + 1, None):
                if 4 * m > 5 * n:
                    break
                if label != other_label:
                    while bits > width:
                        bits //= 2
                        against = (against ^ against >> bits) & ((1 << bits) - 1)
                    if DIFFERENCE * (sketch ^ against).bit_count() <= n + m:
                        found.add((min(node, other), max(node, other)))

    now, group = None, []
    for batch in batches:
        for key, node, label, n, sketch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != now:
                settle(group)
                now, group = key, []
            group.append((n, node, label, 8 * len(sketch), int.from_bytes(sketch, "little")))
    settle(group)
    pairs = sorted(found)
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _facing(keys: DataFrame, labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that share a key but no component and pass the sketch filter."""
    crowd = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    sketched = nodes.select("node", "n_shingles", "sketch")
    rows = keys.join(crowd, "key").join(labels, "node", "left").join(sketched, "node").select(
        "key", "node", F.coalesce("label", "node").alias("label"), "n_shingles", "sketch"
    )
    pairs = rows.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_groups, "a long, b long")
    return pairs.distinct()


def _linked(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The described rows of ``docs`` and (node, component_id, first), with the place of each component's first row."""
    described = materialize(describe_sets(docs), "sets")
    place = F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", "text_key")
    nodes = materialize(
        described.where("node is not null").groupBy("node").agg(
            F.min(place).alias("place"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        ),
        "set-nodes",
    )
    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    met = materialize(meetings(docs, total), "set-meetings")
    verifier = _Verifier(docs, nodes)

    pairs = verifier.plausible(met.where("key is null").select("a", "b"))
    # One comparison per node settles most components; the others are needed only across them.
    links = verifier.similar(materialize(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "set-first"))
    labels = materialize(components(links), "set-labels")
    links = links.union(verifier.similar(materialize(_across(pairs, labels), "set-rest")))
    labels = materialize(components(links), "set-labels")
    keys = materialize(_rare_first(verifier.texts(_open_nodes(_members(met), labels))), "set-rare")
    untried = _facing(keys, labels, nodes).join(pairs, ["a", "b"], "left_anti")
    links = links.union(verifier.similar(materialize(untried, "set-untried")))
    labels = components(links)

    named = nodes.join(labels, "node", "left").select("node", "place", F.coalesce("label", "node").alias("label"))
    first = named.groupBy("label").agg(F.min("place").alias("first"))
    by_node = named.join(first, "label").select("node", F.col("first.doc_id").alias("component_id"), "first")
    return described, materialize(by_node, "set-components")


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that links of similar sets lead to.
    Texts without words, NULL included, have an empty set and are linked with
    nothing.  Rows that repeat a doc_id, or have none, are described one by one.
    """
    described, by_node = _linked(docs)
    return described.drop("sketch").join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The first row of each group of similar documents, by doc_id (none comes last), and all texts without words.

    Rows equal in doc_id and text stay or go together.
    """
    described, by_node = _linked(docs)
    kept = by_node.select("first.doc_id", "first.text_key").distinct().union(
        described.where("node is null").select("doc_id", "text_key").distinct()
    )
    return _rows_of(docs, materialize(kept, "set-kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set and the group of similar documents it belongs to."""
    return link_documents(documents(spark, data_dir).select("doc_id", "text"))
