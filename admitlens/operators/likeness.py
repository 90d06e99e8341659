"""Schools that offer nearly the same majors, and how their score lines compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens.operators.joins import bounded_broadcast

NEIGHBOURS = 10


def latest_lines(scores: DataFrame) -> DataFrame:
    """(school_id, code, line): the least total of each school and major in its latest year.

    Rows without a school, a year or a code don't count.
    """
    known = scores.where("school_id is not null and year is not null and code != ''")
    newest = F.min(F.struct((-F.col("year")).alias("age"), F.col("total").alias("line")))
    return known.groupBy("school_id", "code").agg(newest.alias("newest")).select("school_id", "code", "newest.line")


def similar_schools(lines: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each school of ``lines`` (see ``latest_lines``) the schools with the most similar set of majors.

    Likeness is the number of shared majors by the number that either has;
    equal ones are ordered by school id.  ``line_gap`` is the mean difference of
    the lines in shared majors, positive where the other school asks for more.
    Lines are dealt by school and matched with a broadcast of all lines, so pairs
    are counted and ranked where they arise, and a major that all schools offer
    doesn't fill one task.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = lines.join(bounded_broadcast(lines.groupBy("school_id").agg(F.count("*").alias("majors"))), "school_id")
    other = bounded_broadcast(sized.select("code", *[F.col(c).alias(f"other_{c}") for c in ("school_id", "line", "majors")]))
    pairs = sized.repartition(tasks, "school_id").join(other, "code").where("school_id != other_school_id")
    shared = pairs.groupBy("school_id", "other_school_id").agg(
        F.count("*").alias("shared_majors"), F.avg(F.col("other_line") - F.col("line")).alias("line_gap"),
        F.first(F.col("majors") + F.col("other_majors")).alias("both"),
    )
    rated = shared.withColumn("likeness", F.col("shared_majors") / (F.col("both") - F.col("shared_majors")))
    best = Window.partitionBy("school_id").orderBy(F.desc("likeness"), "other_school_id")
    return rated.withColumn("position", F.row_number().over(best)).where(F.col("position") <= neighbours).select(
        "school_id", "position", "other_school_id", "likeness", "shared_majors", "line_gap"
    )
