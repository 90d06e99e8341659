"""Ranking, region, search and distribution reports of the clean score fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators import distributions, rankings, regions, search, trends
from admitlens.operators.joins import bounded_broadcast
from admitlens.plans.context import Sources
from admitlens.sources.store import TableStore

# Sizes of the dashboard lists and of the subtotals their shares refer to.
TOP_SCHOOLS = 20
TOP_MAJORS = 20
TOP_PROVINCES = 20
POPULAR_MAJORS = 30
SHARE_SIZES = {"provinces": 20, "schools": 10, "majors": 10}


def _top_schools(src: Sources) -> DataFrame:
    return rankings.top_schools(src.scores, src.schools_dim, TOP_SCHOOLS)


def _top_majors(src: Sources) -> DataFrame:
    return rankings.top_majors(src.scores, src.catalog_dim, TOP_MAJORS)


def _top_provinces(src: Sources) -> DataFrame:
    return rankings.top_provinces(src.enriched, TOP_PROVINCES)


def _ranking_lists(src: Sources) -> DataFrame:
    return rankings.ranking_lists(_top_schools(src), _top_majors(src), _top_provinces(src))


def major_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent (code, name) pairs of the clean scores, missing keys included."""
    return rankings.major_popularity(Sources(spark, data_dir).scores, POPULAR_MAJORS)


def top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 schools with most clean records, with their attributes."""
    return _top_schools(Sources(spark, data_dir))


def top_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent majors, with their catalog category."""
    return _top_majors(Sources(spark, data_dir))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 school provinces with most clean records."""
    return _top_provinces(Sources(spark, data_dir))


def rank_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province score table re-ranked by record count, first ten rows numbered."""
    ranking = trends.scores_by(Sources(spark, data_dir).enriched, "province")
    return rankings.rank_slice(ranking, by="count", key="province", n=10)


def top_major_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts of the top 20 majors summed by category."""
    return rankings.top_major_categories(_top_majors(Sources(spark, data_dir)))


def share_of_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top entry's percentage of its list's top-n subtotal."""
    return rankings.share_of_top(_ranking_lists(Sources(spark, data_dir)), SHARE_SIZES)


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dashboard lists in one table, with list lengths and the top province count."""
    return rankings.dashboard_stats(_ranking_lists(Sources(spark, data_dir)))


# Read-back schemas of the ranking cache; codes stay text so leading zeros survive.
CACHE_SCHEMAS = {
    "schools": "school_id int, school_name string, count bigint, province string, type string, "
               "is_985 int, is_211 int",
    "majors": "code string, name string, count bigint, category string",
    "provinces": "province string, count bigint",
}


def refresh_ranking_cache(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Recompute the three ranking lists and publish each as JSON records.

    Each list is written to a new version and only then becomes the current
    cache; it is read back with an explicit schema.  Failures raise.
    Returns (list, row_count) of the records read back.
    """
    store = store or TableStore(spark)
    src = Sources(spark, data_dir)
    lists = {"schools": _top_schools(src), "majors": _top_majors(src), "provinces": _top_provinces(src)}
    counts = []
    for name, df in lists.items():
        cached = store.write_and_read(f"ranking_cache_{name}", df.coalesce(1), fmt="json",
                                      schema=CACHE_SCHEMAS[name])
        counts.append((name, cached.count()))
    return spark.createDataFrame(counts, "list string, row_count bigint")


def read_ranking_cache(spark: SparkSession, name: str, store: TableStore | None = None) -> DataFrame:
    """The current cached ranking list ``name`` ('schools', 'majors' or 'provinces')."""
    store = store or TableStore(spark)
    return store.read(f"ranking_cache_{name}", fmt="json", schema=CACHE_SCHEMAS[name])


def normalize_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every province spelling of the clean school list mapped to a short region name."""
    src = Sources(spark, data_dir)
    return regions.normalize_provinces(src.schools, bounded_broadcast(src.province_aliases))


def complete_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts for every map region, zero where no province maps to it."""
    src = Sources(spark, data_dir)
    aliases = bounded_broadcast(src.province_aliases)
    normalized = regions.normalize_provinces(src.schools, aliases)
    return regions.complete_regions(src.enriched, normalized, aliases)


def search_schools(spark: SparkSession, data_dir: str, keyword: str = "理工") -> DataFrame:
    """Clean schools whose name contains ``keyword``."""
    return search.search_schools(Sources(spark, data_dir).schools, keyword)


def search_majors(spark: SparkSession, data_dir: str, keyword: str = "管理") -> DataFrame:
    """Clean majors whose name or code contains ``keyword``."""
    return search.search_majors(Sources(spark, data_dir).majors, keyword)


def type_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of total score per kind of school."""
    return distributions.type_box_stats(Sources(spark, data_dir).enriched)


def approx_type_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of total score per kind of school."""
    return distributions.approx_type_box_stats(Sources(spark, data_dir).enriched)


def tier_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of total score per school tier on a 200-point grid."""
    return distributions.tier_density(Sources(spark, data_dir).enriched)
