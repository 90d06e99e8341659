"""Jobs that build the analytical views of the clean score fact.

Each function takes a session and the folder of landed tables and returns the
view.  Views that are published as tables are written to a new version in the
table store and returned as read back from it, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators import backfill, history, likeness, trends, views
from admitlens.operators.joins import bounded_broadcast
from admitlens.plans.context import Sources
from admitlens.sources.store import TableStore


def elite_vs_normal(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Average total and record count of elite and regular schools, year by year (written)."""
    src = Sources(spark, data_dir)
    view = views.elite_vs_normal(src.enriched)
    return (store or TableStore(spark)).write_and_read("elite_vs_normal", view)


def enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean score record with its school's attributes and tier."""
    return Sources(spark, data_dir).enriched


def major_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean score record with the catalog category of its (code, name)."""
    return Sources(spark, data_dir).major_scores


def school_scores_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores per school, school name and year, with school attributes."""
    src = Sources(spark, data_dir)
    return views.school_scores_summary(src.scores, src.schools_dim)


def major_avg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total and record count per major code, name and year."""
    return views.major_avg_scores(Sources(spark, data_dir).scores)


def admission_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Lowest and mean admitted total per school, major and year (exported as a table)."""
    lines = Sources(spark, data_dir).admission_lines
    return (store or TableStore(spark)).write_and_read("admission_lines", lines)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted yearly mean and spread of school-year average totals."""
    src = Sources(spark, data_dir)
    summary = views.school_scores_summary(src.scores, src.schools_dim)
    return trends.yearly_trend(summary)


def tier_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier averages with one row per year and one column per tier."""
    src = Sources(spark, data_dir)
    return views.tier_trend_pivot(views.elite_vs_normal(src.enriched))


def province_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total and record count per school province, highest mean first."""
    return trends.scores_by(Sources(spark, data_dir).enriched, "province")


def type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total and record count per kind of school, highest mean first."""
    return trends.scores_by(Sources(spark, data_dir).enriched, "type")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean score records per major category, largest first."""
    return trends.category_distribution(Sources(spark, data_dir).major_scores)


def major_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major codes recorded under more than one name."""
    return trends.major_name_variants(Sources(spark, data_dir).scores)


def label_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic admitted label: total at or above its school-major mean."""
    from admitlens.ml import features

    return features.label_admitted(Sources(spark, data_dir).scores)


def score_crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools with no clean record for one of the crawled years."""
    src = Sources(spark, data_dir)
    return trends.score_crawl_gaps(src.scores, src.schools)



def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each school-major minimum admission line."""
    return trends.line_changes(Sources(spark, data_dir).admission_lines)


def line_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the minimum line of each school and major has spread over the years."""
    return trends.line_volatility(Sources(spark, data_dir).scores)


def school_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and crawl year: records, distinct majors and share of rows with all four subjects."""
    src = Sources(spark, data_dir)
    return trends.school_year_coverage(src.scores, src.schools_dim)


def school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of every school over all crawled school lists, as periods of validity."""
    return history.school_periods(Sources(spark, data_dir).school_rows)


def scores_as_crawled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled score row with the school attributes that were valid when it was crawled."""
    src = Sources(spark, data_dir)
    return history.scores_as_crawled(src.score_rows, bounded_broadcast(history.school_periods(src.school_rows)))


def similar_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed school the ten schools with the most similar majors, and how their lines differ."""
    src = Sources(spark, data_dir)
    return likeness.similar_schools(likeness.latest_lines(src.scores).join(src.schools_dim, "school_id", "left_semi"))


def backfill_views(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The four views of every full crawl on file, as they would have been published then.

    Each view is written as one table with a folder per snapshot; a later run
    writes all of it anew.  Returns the tier averages per snapshot and how they
    were before, in the crawl before that.
    """
    store = store or TableStore(spark)
    src = Sources(spark, data_dir)
    by = ["snapshot"]
    crawled = store.write_and_read("crawls", backfill.crawls(src.score_rows, src.school_rows))
    scores = store.write_and_read("scores_by_crawl", backfill.scores_per_crawl(src.score_rows), partition_by=by)
    schools = bounded_broadcast(backfill.schools_per_crawl(src.school_rows, crawled))
    built = {
        "school_scores_summary": views.school_scores_summary(scores, schools, by),
        "major_scores": views.major_scores(scores, src.catalog_dim, by),
        "major_avg_scores": views.major_avg_scores(scores, by),
        "elite_vs_normal": views.elite_vs_normal(views.enrich_scores(scores, schools, by), by),
    }
    written = {name: store.write_and_read(f"{name}_by_crawl", view, partition_by=by) for name, view in built.items()}
    return backfill.with_previous_average(written["elite_vs_normal"], crawled)
