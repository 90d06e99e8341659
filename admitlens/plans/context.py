"""Shared building blocks of the jobs: inputs of a data directory and their clean forms.

A ``Sources`` object is created per job.  Its properties are lazy DataFrames;
using the same property twice in one job gives Spark the same sub-plan, which
it reuses (exchange reuse) instead of recomputing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from admitlens.operators import cleaning, views
from admitlens.operators.joins import bounded_broadcast
from admitlens.sources import snapshots, tables
from admitlens.sources.store import TableStore, fingerprint, workspace_dir


def code_digest(*modules) -> str:
    """Digest of the source of ``modules``: derived tables built by other code never match."""
    import hashlib
    import inspect

    digest = hashlib.sha1()
    for module in modules:
        digest.update(inspect.getsource(module).encode())
    return digest.hexdigest()[:12]


def cleaning_digest() -> str:
    from admitlens import schemas
    from admitlens.functions import parsing

    return code_digest(cleaning, parsing, schemas, snapshots)


# Size-checked dimensions shared by the jobs of one application, keyed by
# the fingerprint of the files they derive from.
_SHARED_DIMENSIONS: dict[tuple[str, str, str], DataFrame] = {}


class Sources:
    """Landed tables of ``data_dir`` and the clean tables derived from them.

    The clean school and score tables are materialised once per set of input
    files: the first job that needs them cleans the newest snapshots and
    publishes the result under the workspace, keyed by a fingerprint of the
    raw files; later jobs read the committed Parquet instead of re-parsing the
    raw text.  Any change to the raw files changes the key.  Pass
    ``materialize=False`` to always clean from the raw rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize

    def _shared_dimension(self, name: str, inputs: list[str], build) -> DataFrame:
        """A broadcast-checked dimension, checked once per application and input version."""
        if not self.materialize:
            return bounded_broadcast(build())
        key = (
            self.spark.sparkContext.applicationId,
            name,
            fingerprint(self.spark, [tables.table_path(self.data_dir, t) for t in inputs]),
        )
        if key not in _SHARED_DIMENSIONS:
            _SHARED_DIMENSIONS[key] = bounded_broadcast(build())
        return _SHARED_DIMENSIONS[key]

    def _materialized(self, name: str, inputs: list[str], build) -> DataFrame:
        if not self.materialize:
            return build()
        # Keyed by the raw files and by the cleaning code that derives the table.
        key = fingerprint(self.spark, [tables.table_path(self.data_dir, t) for t in inputs])
        store = TableStore(self.spark, f"{workspace_dir(self.spark)}/materialized/{key}-{cleaning_digest()}")
        if store.current_path(name) is None:
            store.publish(name, build())
        return store.read(name)

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    # Raw inputs -------------------------------------------------------------
    @cached_property
    def score_rows(self) -> DataFrame:
        return self.raw(tables.SCORE_ROWS)

    @cached_property
    def school_rows(self) -> DataFrame:
        return self.raw(tables.SCHOOL_ROWS)

    @cached_property
    def major_catalog(self) -> DataFrame:
        return self.raw(tables.MAJOR_CATALOG)

    @cached_property
    def province_aliases(self) -> DataFrame:
        return self.raw(tables.PROVINCE_ALIASES)

    @cached_property
    def line_requests(self) -> DataFrame:
        return self.raw(tables.LINE_REQUESTS)

    @cached_property
    def chance_requests(self) -> DataFrame:
        return self.raw(tables.CHANCE_REQUESTS)

    @cached_property
    def score_payloads(self) -> DataFrame:
        return self.raw(tables.SCORE_PAYLOADS)

    @cached_property
    def school_payloads(self) -> DataFrame:
        return self.raw(tables.SCHOOL_PAYLOADS)

    # Latest snapshots -------------------------------------------------------
    @cached_property
    def latest_score_rows(self) -> DataFrame:
        return snapshots.latest_snapshot_rows(self.score_rows, snapshots.KIND_SCORES)

    @cached_property
    def latest_school_rows(self) -> DataFrame:
        return snapshots.latest_snapshot_rows(self.school_rows, snapshots.KIND_SCHOOLS)

    # Clean tables -----------------------------------------------------------
    @cached_property
    def schools(self) -> DataFrame:
        return self._materialized(
            "schools", [tables.SCHOOL_ROWS], lambda: cleaning.clean_schools(self.latest_school_rows)
        )

    @cached_property
    def schools_dim(self) -> DataFrame:
        """The clean school dimension, broadcast when its size check passes."""
        return self._shared_dimension("schools", [tables.SCHOOL_ROWS], lambda: self.schools)

    @cached_property
    def scores(self) -> DataFrame:
        return self._materialized(
            "scores", [tables.SCORE_ROWS], lambda: cleaning.clean_scores(self.latest_score_rows)
        )

    @cached_property
    def majors(self) -> DataFrame:
        return cleaning.clean_majors(self.latest_score_rows)

    @cached_property
    def catalog_dim(self) -> DataFrame:
        return self._shared_dimension("catalog", [tables.MAJOR_CATALOG], lambda: self.major_catalog)

    # Views ------------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return views.enrich_scores(self.scores, self.schools_dim)

    @cached_property
    def major_scores(self) -> DataFrame:
        return views.major_scores(self.scores, self.catalog_dim)

    @cached_property
    def admission_lines(self) -> DataFrame:
        return views.admission_lines(self.enriched)
