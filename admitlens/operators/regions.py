"""Region names: map every province spelling to a short region name, fill map regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trailing suffixes stripped from a province name when no alias matches, tried
# in this order; only the first that matches is removed.
PROVINCE_SUFFIXES = ("特别行政区", "自治区", "省", "市", "维吾尔", "回族", "壮族")


def strip_suffix(name: Column) -> Column:
    """Remove the first matching suffix of ``PROVINCE_SUFFIXES``; otherwise keep the value."""
    expr = None
    for suffix in PROVINCE_SUFFIXES:
        cond = name.endswith(suffix)
        stripped = F.left(name, F.char_length(name) - F.lit(len(suffix)))
        expr = F.when(cond, stripped) if expr is None else expr.when(cond, stripped)
    return expr.otherwise(name)


def normalize_provinces(provinces: DataFrame, aliases: DataFrame) -> DataFrame:
    """(province, short_name) for each distinct non-NULL ``province`` value.

    An exact match on an alias's long or short name wins; otherwise one suffix
    is stripped.  ``aliases`` should be a size-checked broadcast.
    """
    values = provinces.select("province").where(F.col("province").isNotNull()).distinct()
    by_long = aliases.select(F.col("long_name").alias("province"), F.col("short_name").alias("_long_hit"))
    by_short = aliases.select(F.col("short_name").alias("province"), F.col("short_name").alias("_short_hit"))
    joined = values.join(by_long, "province", "left").join(by_short, "province", "left")
    short = F.coalesce(F.col("_long_hit"), F.col("_short_hit"), strip_suffix(F.col("province")))
    return joined.select("province", short.alias("short_name"))


def complete_regions(enriched: DataFrame, normalized: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per alias region: the largest record count among provinces mapping to it, else 0."""
    counts = (
        enriched.where(F.col("province").isNotNull())
        .groupBy("province").agg(F.count(F.lit(1)).alias("count"))
    )
    per_region = (
        counts.join(normalized, "province", "inner")
        .groupBy(F.col("short_name").alias("region")).agg(F.max("count").alias("count"))
    )
    regions = aliases.select(F.col("short_name").alias("region")).distinct()
    return regions.join(per_region, "region", "left").select(
        "region", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )

