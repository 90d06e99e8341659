"""Versioned table outputs.

Parquet has no MERGE and an in-place overwrite deletes the old files before the
new ones exist.  Every write therefore goes to a fresh version directory
``<root>/<name>/v_<time>_<id>``; Spark's committer marks it complete with a
``_SUCCESS`` file, and readers take the newest complete version.  The previous
version stays readable until the new one is committed, and a failed write
never replaces anything.

Outputs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless a caller names another root.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str

CHECKPOINT_CONF = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset (a
    local session, as in tests) a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="admitlens-"))
    return sc.getCheckpointDir().rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths`` (name, size, modification time).

    Changes whenever an input file is added, replaced or rewritten, so a table
    derived from the inputs can be reused exactly as long as they are unchanged.
    """
    digest = hashlib.sha1()
    for path in sorted(paths):
        if not _exists(spark, path):
            digest.update(f"{path}:absent".encode())
            continue
        # The file source lists folders in parallel; contents are not read.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        entry = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
        digest.update(f"{path}:{tuple(files.agg(F.count('*'), F.sum(entry)).first())}".encode())
    return digest.hexdigest()[:16]


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{workspace_dir(spark)}/tables").rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{self.table_dir(name)}/v_{stamp}_{uuid.uuid4().hex[:8]}"

    def current_path(self, name: str, marker: str = SUCCESS_MARKER) -> str | None:
        """Path of the newest version of ``name`` that holds ``marker``, or None."""
        base = self.table_dir(name)
        for version in sorted(_list_dirs(self.spark, base), reverse=True):
            path = f"{base}/{version}"
            if version.startswith("v_") and _exists(self.spark, f"{path}/{marker}"):
                return path
        return None

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet",
                partition_by: list[str] | None = None, **options) -> str:
        """Write ``df`` as a new version of ``name`` and return its path."""
        path = self.new_version_path(name)
        writer = df.write.format(fmt).mode("errorifexists").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def read(self, name: str, fmt: str = "parquet", schema: Schema | None = None, **options) -> DataFrame:
        """Read the newest committed version of ``name``."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def write_and_read(self, name: str, df: DataFrame, fmt: str = "parquet",
                       partition_by: list[str] | None = None, schema: Schema | None = None,
                       **options) -> DataFrame:
        """Publish ``df`` and return the committed table read back with ``df``'s schema."""
        path = self.publish(name, df, fmt=fmt, partition_by=partition_by, **options)
        reader = self.spark.read.format(fmt).options(**options).schema(schema or df.schema)
        out = reader.load(path)
        return out.select(*df.columns)
