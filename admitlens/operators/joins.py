"""Join helpers: size-checked broadcasts and one-row-per-key deduplication."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_ROWS = 200_000
# Marks for repeated keys: at most so many words of 64 bits, whatever the number of rows.
MARK_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else None.

    The frame is persisted first so the count and the join share one
    computation.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the (persisted) frame is returned as is and Spark plans a
    shuffle join (adaptive execution may still convert it at run time).
    """
    small = broadcast_if_small(df, max_rows)
    return small if small is not None else df.persist(StorageLevel.MEMORY_AND_DISK)


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task ships at most one row per key: a hot key cannot pile
    its duplicates onto one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")



def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, all other rows), without shuffling anything but hashes of the keys.

    Repeated keys are marked in a broadcast bitmap of fixed size.  A key that
    occurs once may share its mark with a repeated one; its row is then among
    the others, so the others still need whatever repeated keys need.
    """
    repeated = df.groupBy(F.xxhash64(*keys).alias("_code")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    return _split_marked(df, keys, repeated)


def split_by_keys(df: DataFrame, keys: list[str], other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key isn't in ``other``, all other rows), without shuffling ``df``.

    The keys of ``other`` are marked like repeated ones in ``split_repeated``, so
    the second part may hold some rows whose key isn't in ``other`` either.  A
    NULL key is a key.
    """
    return _split_marked(df, keys, other.select(F.xxhash64(*keys).alias("_code")))


def _split_marked(df: DataFrame, keys: list[str], codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    def word(code: Column) -> Column:
        return F.shiftrightunsigned(code, 6).bitwiseAND(F.lit(MARK_WORDS - 1))

    code = F.xxhash64(*keys)
    bit = F.expr("shiftleft(1L, cast(_code & 63 as int))")
    marks = F.broadcast(codes.groupBy(word(F.col("_code")).alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    marked = (word(code) == F.col("_word")) & (F.getbit("_marks", code.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return df.join(marks, marked, "left_anti"), df.join(marks, marked, "left_semi")


def latest_wide_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``latest_per_key`` for wide rows whose keys seldom repeat: only rows of repeated keys are sorted and shuffled."""
    once, others = split_repeated(df, keys)
    return once.unionByName(latest_per_key(others, keys, order))
