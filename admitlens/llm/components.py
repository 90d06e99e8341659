"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import materialize


def _hook(directed: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours of every node to the least node among the node and its neighbours.

    ``keep_larger`` links the neighbours above the node (large star), else the
    node and its neighbours, which are all below it (small star).
    """
    least = directed.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = directed.join(least, "u")
    if keep_larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    own = least.select("u", F.col("m").alias("v"))
    return joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the least node that each node of an edge table (a, b) is connected to.

    Every round is written out, so a lost executor repeats one round at most.
    Nodes without an edge to another node are not listed.
    """
    down = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    down = materialize(down, "edges")
    before = None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = materialize(_hook(_hook(both, True), False), "edges")
        now = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return down.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        down.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )
