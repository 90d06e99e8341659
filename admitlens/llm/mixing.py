"""Mixing of sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents is expected
``target / source size`` times in the mix; the running sum of these
expectations plus one random offset per source is followed through the source,
and a document is emitted once for every integer that its step crosses.
Documents are stepped through by size, so each part of the size range
contributes its share and the words taken stay close to the target.

A source is cut into cells of similar size and equal hash share.  The running
sum inside a cell is a window over the cell alone; the sums of the cells before
it come from a small table of counts.  A source of any size is thus spread over
many tasks, and the same rows always give the same mix.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import broadcast_if_small, documents, materialize
from admitlens.llm.words import count_words

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating; NULL comes last
SHARE = 1.5  # words of the mix per word of the input
MOST_COPIES = 2  # a source's target is at most this many times its size
CELLS = 64  # hash shares per source and size class


def _source_key(source: Column) -> Column:
    """The source as a non-null key that sorts by code point with NULL last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of its text (NULL: 0)."""

    @F.arrow_udf("long")
    def words(text: pa.Array) -> pa.Array:
        return pa.array(count_words(text))

    return docs.withColumn("size", words("text"))


def _placed(sized: DataFrame) -> DataFrame:
    return (
        sized.withColumn("_source", _source_key(F.col("source")))
        .withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int"))
    )


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank`` from 0 in key order, numbered range by range."""
    ranged = materialize(
        sources.repartitionByRange("_source").withColumn("_part", F.spark_partition_id()), "mix-sources"
    )
    # One row per range partition.
    parts = ranged.groupBy("_part").agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_source")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.row_number().over(inside) - 1 + F.col("_before"))
        .drop("_part", "_before")
    )


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (_source, source_size) rows.

    The wanted words are dealt out by weight; what a source can't take beyond
    ``most`` times its size is dealt out again among the others.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    weighed = materialize(_ranked(sources).withColumn("weight", weight), "mix-weights")
    limit = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        open_ = level * F.col("weight") < limit
        row = weighed.agg(
            F.sum("source_size").alias("total"),
            F.count_if(~open_).alias("full"),
            F.sum(F.when(~open_, limit)).alias("spent"),
            F.sum(F.when(open_, F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full = row["full"]
        level = (share * row["total"] - (row["spent"] or 0.0)) / row["weight"]
    return weighed.withColumn("target", F.least(F.lit(level) * F.col("weight"), limit).cast("double"))


def plan_copies(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """Rows of (doc_id, source, size) and more columns with ``source_size``, ``target`` and ``copies``.

    Rows without a source form the last source.  No row is emitted more than
    ``most`` times.  Input columns of the added names are replaced.
    """
    keys = ["_source", "_class", "_cell"]
    sized = _placed(sized)
    cells = materialize(sized.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-cells")
    sources = cells.groupBy("_source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    earlier = Window.partitionBy("_source").orderBy("_class", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        cells.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets.select("_source", "source_size", "target"), "_source")
        .select(*keys, "_before", "source_size", "target"),
        "mix-offsets",
    )
    inside = Window.partitionBy(*keys).orderBy("doc_id", "size")
    place = F.col("_before") + F.row_number().over(inside)
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    shift = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    plain = sized.drop("source_size", "target", "copies")
    return (
        plain.join(broadcast_if_small(offsets), keys)
        .withColumn("_place", place)
        .withColumn(
            "copies",
            F.floor(F.col("_place") * expected + shift) - F.floor((F.col("_place") - 1) * expected + shift),
        )
        .drop(*keys, "_before", "_place")
    )


def plan_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with ``size`` (words of the text; NULL has none), ``source_size``, ``target`` and ``copies``.

    Input columns of these names are replaced.
    """
    return plan_copies(with_sizes(docs), **settings)


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the plan says, with its own columns."""
    own = docs.columns
    packed = docs.select(F.struct(*[docs[c] for c in own]).alias("row"), "doc_id", "text", "source")
    planned = plan_copies(with_sizes(packed).drop("text"), **settings).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    sized = with_sizes(documents(spark, data_dir)).select("doc_id", "source", "size")
    planned = plan_copies(materialize(sized, "mix-sizes"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
