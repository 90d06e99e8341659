"""Micro-batch outputs keyed by batch id, for exactly-once results with ``foreachBatch``.

A micro-batch that is replayed after a restart gets the same batch id, so
writing its output to ``<root>/batch_id=<id>`` with overwrite replaces any
partial earlier attempt instead of adding to it.  A folder counts only once
Spark's committer has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlens.sources.store import SUCCESS_MARKER, _exists, _list_dirs

PREFIX = "batch_id="


class BatchVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{PREFIX}{batch_id}"

    def committed(self) -> list[int]:
        ids = []
        for name in _list_dirs(self.spark, self.root):
            if name.startswith(PREFIX) and _exists(self.spark, f"{self.root}/{name}/{SUCCESS_MARKER}"):
                ids.append(int(name[len(PREFIX):]))
        return sorted(ids)

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self.committed() if b < batch_id]
        return earlier[-1] if earlier else None

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path(batch_id))

    def read_all(self, schema: str, after: int | None = None) -> DataFrame:
        """Every committed batch folder (those after ``after``) as one table with a ``batch_id`` column."""
        paths = [self.path(b) for b in self.committed() if after is None or b > after]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, batch_id int")
        return (
            self.spark.read.schema(f"{schema}, batch_id int")
            .option("basePath", self.root).parquet(*paths)
        )
