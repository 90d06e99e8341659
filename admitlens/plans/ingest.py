"""Ingestion jobs: pick the newest snapshots, clean them and publish the clean tables.

The published tables are written to new versions in the table store and read
back, so later stages start from committed files rather than from the lineage
of the raw snapshot.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.operators import cleaning, quality, views
from admitlens.operators.joins import bounded_broadcast
from admitlens.plans.context import Sources
from admitlens.sources import csv_io, payloads, snapshots
from admitlens.sources.store import TableStore

log = logging.getLogger(__name__)

CLEAN_SCHOOLS = "schools"
CLEAN_SCORES = "scores"
CLEAN_MAJORS = "majors"


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot of each kind, with its time and row count."""
    src = Sources(spark, data_dir)
    inventory = snapshots.snapshot_inventory(src.score_rows).unionByName(
        snapshots.snapshot_inventory(src.school_rows)
    )
    return snapshots.latest_per_kind(inventory)


def ingest_schools(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean school dimension of the newest school list, published as a table."""
    return _store(spark, store).write_and_read(CLEAN_SCHOOLS, Sources(spark, data_dir, materialize=False).schools)


def ingest_scores(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean score fact of the newest full snapshot, published partitioned by year."""
    scores = Sources(spark, data_dir, materialize=False).scores
    return _store(spark, store).write_and_read(CLEAN_SCORES, scores, partition_by=["year"])


def clean_csv_folder(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Clean the newest school list and full score snapshot of a folder of crawled CSV files.

    Publishes the clean schools, scores and majors and returns the scores with
    their school's attributes.  Raises FileNotFoundError if a snapshot is missing.
    """
    store = _store(spark, store)
    raw_schools = csv_io.scan_snapshot(spark, folder, snapshots.KIND_SCHOOLS, schemas.RAW_SCHOOL_ROWS.names)
    raw_scores = csv_io.scan_snapshot(spark, folder, snapshots.KIND_SCORES, schemas.RAW_SCORE_ROWS.names)
    schools = store.write_and_read(CLEAN_SCHOOLS, cleaning.clean_schools(raw_schools))
    scores = store.write_and_read(CLEAN_SCORES, cleaning.clean_scores(raw_scores), partition_by=["year"])
    store.publish(CLEAN_MAJORS, cleaning.clean_majors(raw_scores))
    return views.enrich_scores(scores, bounded_broadcast(schools))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are new, gone or changed in the newest full snapshot against the one before it."""
    rows = Sources(spark, data_dir).score_rows
    newest = [*snapshots.newest_names(rows, snapshots.KIND_SCORES, 2), None, None]
    new, old = (cleaning.clean_scores(rows.where(F.col("snapshot") == F.lit(name))) for name in newest[:2])
    return quality.snapshot_changes(old, new)


def clean_majors(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Majors dimension derived from the newest full snapshot, published as a table."""
    return _store(spark, store).write_and_read(CLEAN_MAJORS, Sources(spark, data_dir).majors)


def score_row_rejects(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Raw rows of the newest full snapshot that cleaning drops, with the reason.

    The quarantined raw rows are published with their reason; the result lists
    (ingest_seq, id, reason).
    """
    rejects = cleaning.score_rejects(Sources(spark, data_dir).latest_score_rows)
    written = _store(spark, store).write_and_read("score_rejects", rejects)
    return written.select("ingest_seq", "id", "reason")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after loading and after each cleaning step, for the three base tables."""
    src = Sources(spark, data_dir)
    return stage_counts(src)


def stage_counts(src: Sources) -> DataFrame:
    """(table_name, stage, row_count) for every loading and cleaning step, in one job."""
    raw_scores = src.latest_score_rows

    def count(df: DataFrame, table: str, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(stage).alias("stage"), "row_count"
        )

    parts = [
        count(src.latest_school_rows, "schools", "loaded"),
        count(src.schools, "schools", "clean"),
        count(raw_scores, "scores", "loaded"),
        count(cleaning.dedupe_scores(raw_scores), "scores", "deduplicated"),
        count(src.scores, "scores", "clean"),
        count(raw_scores.select("code", "name").distinct(), "majors", "derived"),
        count(src.majors, "majors", "clean"),
    ]
    return reduce(DataFrame.unionByName, parts)


def clean_and_build_views(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          export_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: clean the three tables, build four views, publish all seven.

    Views are built from the committed clean tables.  With ``export_dir`` each
    table is also exported as CSV with a header.  Returns (table_name, row_count).
    """
    store = _store(spark, store)
    src = Sources(spark, data_dir, materialize=False)
    for row in stage_counts(src).collect():
        log.info("%s/%s: %d rows", row.table_name, row.stage, row.row_count)

    schools = store.write_and_read(CLEAN_SCHOOLS, src.schools)
    scores = store.write_and_read(CLEAN_SCORES, src.scores, partition_by=["year"])
    majors = store.write_and_read(CLEAN_MAJORS, src.majors)
    schools_dim = bounded_broadcast(schools)
    built = {
        "school_scores_summary": views.school_scores_summary(scores, schools_dim),
        "major_scores": views.major_scores(scores, bounded_broadcast(src.major_catalog)),
        "major_avg_scores": views.major_avg_scores(scores),
        "elite_vs_normal": views.elite_vs_normal(views.enrich_scores(scores, schools_dim)),
    }
    outputs = {CLEAN_SCHOOLS: schools, CLEAN_SCORES: scores, CLEAN_MAJORS: majors}
    for name, df in built.items():
        outputs[name] = store.write_and_read(name, df)
    if export_dir:
        for name, df in outputs.items():
            csv_io.export_csv(df, f"{export_dir.rstrip('/')}/{name}.csv")
    counts = [(name, df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def parse_school_payloads(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Flatten stored school-list responses and store them as a raw school snapshot.

    The snapshot is a text CSV ``school_list_<yyyyMMddHHmmss>.csv``, the
    crawler's landing format.  CSV cannot tell an empty text from a missing
    one, so the result is the parsed rows themselves, with that distinction.
    """
    rows = payloads.parse_school_payloads(Sources(spark, data_dir).school_payloads)
    folder = f"{_store(spark, store).root}/snapshots"
    csv_io.write_school_snapshot(rows, folder)
    return rows


def parse_score_payloads(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Flatten stored score responses and store them as a raw full score snapshot."""
    rows = payloads.parse_score_payloads(Sources(spark, data_dir).score_payloads)
    folder = f"{_store(spark, store).root}/snapshots"
    csv_io.write_score_snapshot(rows, folder)
    return rows


def school_crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school-list crawl date: pages and schools received against the reported total."""
    return payloads.school_crawl_completeness(Sources(spark, data_dir).school_payloads)

