"""Tree of the turn sequences that conversations begin with.

Every distinct sequence of first turns is a node; conversations that begin with
it are its members.  Most nodes have one member only.  A count-min sketch of
all prefix digests finds them: a count of one is never wrong, so what follows
such a prefix is written out where the conversation is read.  Only prefixes
that may be shared are grouped exactly.

A node belongs to its member with the smallest conv_id, its owner.  An owner
owns everything further down its own path too, so sums over a subtree are sums
over its members, and no level has to wait for the one below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import materialize

SKETCH_ROWS = 3
SKETCH_WIDTH = 1 << 20  # counters per row, whatever the size of the input
HOT_PARENTS = 1000  # parents with more than a thousandth of all children each
IDS_PER_PIECE = 4096

TURNS = "array<struct<role:string,text:string>>"
EMPTY_SHA = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn: turns in order, NULL first, and NULL role or text empty.

    Rows without a conv_id belong to no conversation and are left out; turns of
    equal number are ordered by role and text.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.sort_array(F.collect_list(turn))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).cast(TURNS).alias("turns")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every prefix of every conversation, the empty one first, and code points of every turn."""
    for batch in batches:
        paths, lengths = [], []
        for turns in batch.column("turns"):
            path = [bytes(16)]
            size = [0]
            for turn in turns.as_py() or []:
                role = (turn["role"] or "").encode()
                text = turn["text"] or ""
                step = path[-1] + len(role).to_bytes(8, "little") + role + text.encode()
                path.append(hashlib.blake2b(step, digest_size=16).digest())
                size.append(len(text))
            paths.append(path)
            lengths.append(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(lengths, pa.list_(pa.int64()))],
            ["conv_id", "path", "lengths"],
        )


def _slots(path: list[bytes], width: int) -> np.ndarray:
    """Counters of the prefixes of one path in every row of the sketch, without the empty prefix."""
    halves = np.frombuffer(b"".join(path[1:]), np.uint64).reshape(-1, 2)
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    column = (halves[:, 0] + (rows + np.uint64(1)) * halves[:, 1]) % np.uint64(width)
    return (column + rows * np.uint64(width)).astype(np.int64)


def _screen(paths: DataFrame, width: int) -> DataFrame:
    """``paths`` cut after the prefixes that may be shared, with the number of turns as ``size``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, np.int64)
        for batch in batches:
            slots = [_slots(path, width).ravel() for path in batch.column("path").to_pylist()]
            if slots:
                np.add.at(counts, np.concatenate(slots), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    counted = paths.select("path").mapInArrow(sketch, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    several = np.zeros(SKETCH_ROWS * width, bool)
    several[counted.where("n > 1").select("slot").toArrow().column("slot").to_numpy()] = True
    shared = paths.sparkSession.sparkContext.broadcast(several)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, lengths, sizes = [], [], []
            for path, length in zip(batch.column("path").to_pylist(), batch.column("lengths").to_pylist(), strict=True):
                single = np.append(~shared.value[_slots(path, width)].all(axis=0), True)
                known.append(path[: int(single.argmax()) + 1])
                lengths.append(length[: len(known[-1])])
                sizes.append(len(path) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(sizes, pa.int64()), pa.array(known, pa.list_(pa.binary())),
                 pa.array(lengths, pa.list_(pa.int64()))], ["conv_id", "size", "path", "lengths"],
            )

    return paths.mapInArrow(cut, "conv_id long, size long, path array<binary>, lengths array<long>")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): SHA-256 of each node's conv_ids, ascending, joined by commas.

    The ids are sorted over all tasks and joined to pieces there, so a node
    where very many conversations end is a short list of pieces for the last task.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, conv = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i in range(len(node)) if not i or node[i] != node[i - 1]]
            cuts = [(i, j) for a, b in zip(starts, [*starts[1:], len(node)], strict=True)
                    for i in range(a, b, IDS_PER_PIECE) for j in [min(i + IDS_PER_PIECE, b)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node[i] for i, _ in cuts], pa.binary()), pa.array([conv[i] for i, _ in cuts], pa.int64()),
                 pa.array([",".join(map(str, conv[i:j])) for i, j in cuts], pa.string())], ["node", "first", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if node == current:
                    state.update(b"," + ids.encode())
                    continue
                if current is not None:
                    nodes.append(current)
                    digests.append(state.hexdigest())
                current, state = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "sha"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["node", "sha"])

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        digest, "node binary, ends_sha256 string"
    )


def _owners_of(wanted: DataFrame, nodes: DataFrame) -> DataFrame:
    """(conv_id, parent_conv_id) of (conv_id, parent); the few parents with very many children are broadcast."""
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = nodes.agg(F.sum("n_children")).first()[0] or 0
    hot = F.col("n_children") * HOT_PARENTS > children
    near = wanted.join(F.broadcast(owners.where(hot)), "parent", "left").drop("n_children")
    far = near.where("parent_conv_id is null").drop("parent_conv_id").join(owners.where(~hot), "parent")
    return near.where("parent_conv_id is not null").select("conv_id", "parent_conv_id").union(
        far.select("conv_id", "parent_conv_id")
    )


def prefix_tree(conversations: DataFrame, sketch_width: int = SKETCH_WIDTH) -> DataFrame:
    """One row per node of the tree of ``conversations`` (conv_id, turns; one row each).

    conv_id: the owner; depth: number of turns; parent_conv_id: the parent's
    owner, NULL for the root; n_convs: members; n_children; n_leaves: childless
    nodes in the subtree, the node included; saved_tokens: code points that
    members repeat, summed over the subtree; ends_sha256: digest of the
    conversations that end here.  Conversations without turns are members of
    the root.  Without any conversation there is no node.
    """
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turns")
    paths = materialize(known.mapInArrow(_digests, "conv_id long, path array<binary>, lengths array<long>"), "prefixes")
    paths = materialize(_screen(paths, sketch_width), "shared-prefixes")

    steps = F.transform("path", lambda node, depth: F.struct(depth.cast("long").alias("depth"), node.alias("node")))
    members = paths.select("conv_id", "size", F.explode(steps).alias("at")).select("conv_id", "size", "at.*")
    shared = materialize(
        members.groupBy("node").agg(
            F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.max("size").alias("deepest"),
        ), "prefix-nodes",
    )

    # The first node that each conversation owns, and whether a childless one is among them.
    owned = shared.groupBy("conv_id").agg(
        F.min("depth").alias("from_shared"), F.max(F.col("deepest") == F.col("depth")).alias("ends_shared")
    )
    last = F.size("path").cast("long")  # depth of the first prefix that is not shared
    has_tail = F.col("size") >= last
    owners = materialize(
        paths.join(owned, "conv_id", "left").select(
            "conv_id", "size", "path", "lengths", last.alias("tail"),
            F.coalesce("from_shared", last).alias("first"),
            (has_tail | F.coalesce("ends_shared", F.lit(False))).alias("leaf"),
        ), "prefix-owners",
    )

    def part(node, depth):
        rest = F.slice("lengths", depth + 1, F.greatest(F.col("first").cast("int") - depth, F.lit(0)))
        child = (F.col("first") <= depth + 1) & (F.col("size") > depth)
        return F.struct(node.alias("node"), child.cast("long").alias("child"),
                        F.aggregate(rest, F.lit(0).cast("long"), lambda a, b: a + b).alias("saved"))

    sums = owners.select(F.col("leaf").cast("long").alias("leaf"), F.explode(F.transform("path", part)).alias("at"))
    sums = sums.groupBy("at.node").agg(
        F.sum("at.child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("at.saved").alias("saved_tokens")
    )
    nodes = materialize(shared.join(sums, "node"), "prefix-sums")

    # Above the first node that a conversation owns lies another one's; further down it is its own parent.
    first = owners.where("first > 0 and first <= size")
    above = _owners_of(first.select("conv_id", F.element_at("path", F.col("first").cast("int")).alias("parent")), nodes)
    top = first.select("conv_id", "first").join(above, "conv_id")
    parent = F.when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(F.col("parent_conv_id"))
    inner = F.when(F.col("depth") > 0, F.coalesce(parent, F.col("conv_id"))).alias("parent_conv_id")

    ends = _end_digests(owners.where("size < tail").select(F.element_at("path", -1).alias("node"), "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = nodes.join(ends, "node", "left").join(top, "conv_id", "left").select(
        "conv_id", "depth", inner, "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA)).alias("ends_sha256"),
    )
    tails = owners.where("size >= tail").join(top.drop("first"), "conv_id", "left")
    tails = tails.withColumn("depth", F.explode(F.sequence("tail", "size")))
    ended = F.col("depth") == F.col("size")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = tails.select(
        "conv_id", "depth", inner, one.alias("n_convs"), (~ended).cast("long").alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(ended, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(EMPTY_SHA).alias("ends_sha256"),
    )
    return grouped.select(columns).union(single.select(columns))
