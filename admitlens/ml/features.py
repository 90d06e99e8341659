"""Model inputs: the synthetic admission label, model rows, category indexes and the split.

Two tasks feed the models:

* ``score_line``: one row per admission line (school, major, year) with school
  attributes; targets ``min_score`` and ``avg_score``.
* ``admission``: one row per clean score record with school attributes and
  the synthetic ``admitted`` label; also the rows of the total-score model.

The label says whether a record's total reaches the mean total of its school
and major over all years.  It is not a real admission outcome.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens.functions.parsing import empty_as_null
from admitlens.operators.joins import bounded_broadcast

log = logging.getLogger(__name__)

# Means are three narrow columns for each pair of school and major, about 100 bytes in memory.
# So many are still broadcast; joining more of them shuffles every record.
MOST_MEANS_BROADCAST = 2_000_000

SCORE_LINE = "score_line"
ADMISSION = "admission"

# Feature columns of each task, in model order.  Categorical columns are
# replaced by their frequency index (suffix ``_index``) before assembly.
SCORE_LINE_FEATURES = ["applicants", "is_985", "is_211", "type", "code", "province", "rank", "year"]
ADMISSION_FEATURES = [
    "politics", "english", "special_one", "special_two", "is_985", "is_211", "type", "code", "rank", "year",
]
CATEGORICAL = {SCORE_LINE: ["type", "code", "province"], ADMISSION: ["type", "code"]}
SCORE_LINE_TARGETS = ["min_score", "avg_score"]

# Fill values of model inputs: a missing rank is 999 and a missing year 2022 here
# (unlike the 9999 of the clean school table).
MODEL_RANK_DEFAULT = 999
MODEL_YEAR_DEFAULT = 2022
# Columns that must be present for a row to be kept.
SCORE_LINE_REQUIRED = ["school_full_name", "code", "name", "type", "province"]
ADMISSION_REQUIRED = ["type", "code"]

SPLIT_SEED = 42
TRAIN_SHARE = 0.8
SPLIT_BUCKETS = 10_000
SPLIT_KEYS = {
    SCORE_LINE: ["school_id", "school_full_name", "code", "name", "year"],
    ADMISSION: ["id"],
}


def label_admitted(scores: DataFrame) -> DataFrame:
    """(id, school_id, code, year, total, group_mean, admitted) for every clean record.

    """
    keyed = scores.select("id", "school_id", empty_as_null("code").alias("code"), "year", "total")
    return with_admitted(keyed, group_means(scores)).select(
        "id", "school_id", "code", "year", "total", "group_mean", "admitted"
    )


def group_means(scores: DataFrame) -> DataFrame:
    """(school_id, code, group_mean): mean total of each school and major over all years.

    Partial aggregation absorbs hot groups, and the means are broadcast when
    their number passes the size check, so no group's records meet in one task.
    """
    keyed = scores.select("school_id", empty_as_null("code").alias("code"), "total").dropna(subset=["school_id", "code"])
    means = keyed.groupBy("school_id", "code").agg(F.avg("total").alias("group_mean"))
    return bounded_broadcast(means, MOST_MEANS_BROADCAST)


def with_admitted(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``group_mean`` and ``admitted``; a row without school or code has no mean and counts as 0."""
    admitted = F.when(F.col("total") >= F.col("group_mean"), F.lit(1)).otherwise(F.lit(0))
    return rows.join(means, ["school_id", "code"], "left").withColumn("admitted", admitted)


def fill_model_defaults(df: DataFrame, zero_columns: list[str]) -> DataFrame:
    """Fill NULL scores, counts and flags with 0, rank with 999 and year with 2022."""
    fills = {c: 0 for c in zero_columns}
    fills.update({"rank": MODEL_RANK_DEFAULT, "year": MODEL_YEAR_DEFAULT})
    return df.na.fill(fills)


def score_line_candidates(lines: DataFrame, schools: DataFrame) -> DataFrame:
    """Admission lines with school attributes and model defaults, before dropping."""
    dim = schools.select("school_id", "is_985", "is_211", "type", "province", "rank")
    rows = lines.join(dim, "school_id", "left")
    return fill_model_defaults(rows, ["min_score", "avg_score", "applicants", "is_985", "is_211"])


def admission_candidates(enriched: DataFrame, means: DataFrame) -> DataFrame:
    """Enriched records with the admitted label and model defaults, before dropping."""
    rows = enriched.select(
        "id", "school_id", "total", "politics", "english", "special_one", "special_two",
        "is_985", "is_211", "type", empty_as_null("code").alias("code"), "rank", "year",
    )
    return fill_model_defaults(
        with_admitted(rows, means).drop("group_mean"), ["politics", "english", "special_one", "special_two", "total", "is_985", "is_211", "admitted"]
    )


def _complete(df: DataFrame, required: list[str]) -> any:
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def keep_complete(df: DataFrame, task: str) -> DataFrame:
    required = SCORE_LINE_REQUIRED if task == SCORE_LINE else ADMISSION_REQUIRED
    return df.where(_complete(df, required))


def input_row_counts(candidates: dict[str, DataFrame]) -> DataFrame:
    """(task, rows_in, rows_dropped, rows_kept) for each task, one aggregation per task."""
    parts = []
    for task, df in candidates.items():
        required = SCORE_LINE_REQUIRED if task == SCORE_LINE else ADMISSION_REQUIRED
        kept = F.count_if(_complete(df, required))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_in"), kept.alias("rows_kept")).select(
            F.lit(task).alias("task"), "rows_in",
            (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"), "rows_kept",
        ))
    return reduce(DataFrame.unionByName, parts)


def category_index(kept: dict[str, DataFrame]) -> DataFrame:
    """(task, column_name, value, frequency, idx): indexes by frequency desc, value asc.

    The window runs per (task, column) over distinct values only.
    """
    parts = []
    for task, df in kept.items():
        for column in CATEGORICAL[task]:
            parts.append(df.select(
                F.lit(task).alias("task"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
            ))
    values = reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())
    counted = values.groupBy("task", "column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("task", "column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counted.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def split_column(task: str, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE):
    """'train' or 'test' from a seeded hash of the row's key: independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in SPLIT_KEYS[task]]), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(train_share * SPLIT_BUCKETS)), F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame, task: str, seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn("split", split_column(task, seed))


def split_counts(kept: dict[str, DataFrame], seed: int = SPLIT_SEED) -> DataFrame:
    parts = [
        with_split(df, task, seed).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(task).alias("task"), "split", "rows")
        for task, df in kept.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def log_drops(counts: DataFrame) -> None:
    for row in counts.collect():
        log.warning("%s: %d of %d model rows dropped for missing values", row.task, row.rows_dropped, row.rows_in)
