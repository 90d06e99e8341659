"""Inputs and lineage cuts shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.sources.store import workspace_dir
from admitlens.sources.tables import read_table

# Words are runs of anything but the six ASCII white-space characters.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

# A side of a join with at most this many rows of a few plain columns is broadcast.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back.

    Cuts the lineage: a lost executor costs one read of the files, not the
    jobs that made them, and every later use sees the same rows.
    """
    spark = df.sparkSession
    path = f"{workspace_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a materialised table) marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def let(value, body):
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_array(text):
    """The words of a text column; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def has_word(text):
    """Whether a text has anything but white space."""
    return text.rlike(r"[^\x20\x09-\x0D]")
