"""Keyword search over the clean dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_schools(schools: DataFrame, keyword: str) -> DataFrame:
    """Schools whose name contains ``keyword`` literally (case sensitive)."""
    return schools.where(F.col("school_name").contains(F.lit(keyword)))


def search_majors(majors: DataFrame, keyword: str) -> DataFrame:
    """Majors whose name or code contains ``keyword`` literally (case sensitive)."""
    kw = F.lit(keyword)
    hit = F.coalesce(F.col("name").contains(kw), F.lit(False)) | F.coalesce(F.col("code").contains(kw), F.lit(False))
    return majors.where(hit).select("code", "name", "category")


def _grams(text: F.Column) -> F.Column:
    """Distinct pairs of neighbouring characters of a text, its single characters and the empty text."""
    at = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    single = F.transform(at, lambda i: F.substring(text, i, F.lit(1)))
    pairs = F.transform(at, lambda i: F.substring(text, i, F.lit(2)))
    return F.array_distinct(F.concat(F.array(F.lit("")), single, pairs))


def search_keywords(keywords: DataFrame, schools: DataFrame, majors: DataFrame) -> DataFrame:
    """(keyword, kind, key, name): every school and major that each keyword of a table finds.

    Finds the same as one search per keyword.  Names and codes are indexed by
    their character pairs; a keyword is compared only with the texts that hold
    its rarest pair.  NULL keywords find nothing, the empty one everything.
    """
    texts = schools.select(
        F.lit("school").alias("kind"), F.col("school_id").cast("string").alias("key"),
        F.col("school_name").alias("name"), F.col("school_name").alias("text"),
    )
    for column in ("name", "code"):
        texts = texts.union(majors.select(F.lit("major"), "code", "name", column))
    index = texts.where("text is not null").withColumn("gram", F.explode(_grams(F.col("text"))))
    sizes = index.groupBy("gram").agg(F.count("*").alias("texts"))

    asked = keywords.select("keyword").where("keyword is not null").distinct()
    # Pairs of the keyword alone: its last character starts none.
    at = F.sequence(F.lit(1), F.greatest(F.length("keyword") - 1, F.lit(1)))
    own = asked.withColumn("gram", F.explode(F.transform(at, lambda i: F.substring("keyword", i, F.lit(2)))))
    rarest = own.join(sizes, "gram", "left").groupBy("keyword").agg(
        F.min_by("gram", F.struct(F.coalesce("texts", F.lit(0)), "gram")).alias("gram")
    )
    found = rarest.join(index, "gram").where(F.col("text").contains(F.col("keyword")))
    return found.select("keyword", "kind", "key", "name").distinct()
