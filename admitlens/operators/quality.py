"""Data-quality reports: store constraints, raw value profiles, duplicates, row counts.

Every report is a single aggregation pass (plus a key count or an anti join
where a rule needs one); rule results are stacked into rows with ``stack``
instead of separate jobs per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens import schemas
from admitlens.functions.parsing import (
    CLASS_EMPTY,
    CLASS_FRACTION,
    CLASS_NULL,
    CLASS_NUMBER,
    CLASS_OTHER,
    number_class,
    parse_int,
)

# Numeric text columns of the raw score rows, in report order.
AUDITED_COLUMNS = [
    "school_id", "depart_id", "politics", "english", "special_one", "special_two", "total",
    "year", "crawl_year", "diff_total", "diff_politics", "diff_english", "diff_special_one",
    "diff_special_two",
]

# Store limits (characters).
SCHOOL_NAME_MAX = 100
SCORE_ID_MAX = 20
CODE_MAX = 20
DEGREE_TYPE_MAX = 10


def _stack(agg: DataFrame, table: str, rules: list[str]) -> DataFrame:
    """Turn one row of per-rule counts into (table_name, rule, violations) rows."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)"),
    ).select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def rule_counts(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row: ``pk`` (rows whose key occurs more than once) and a count per rule.

    Rules are counted per key first and summed after, so the key count and the
    row rules come out of one two-level aggregation.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    return per_key.agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("pk"),
        *[F.sum(name).alias(name) for name in rules],
    )


def check_constraints(schools: DataFrame, scores: DataFrame, majors: DataFrame) -> DataFrame:
    """Violations per rule of the score store's constraints; every rule is reported.

    ``schools`` is joined to the scores for the foreign-key rule; pass a
    size-checked broadcast.
    """
    school_rules = rule_counts(schools, "school_id", {
        "name_required": F.col("school_name").isNull() | (F.col("school_name") == ""),
        "flag_domain": ~F.coalesce(F.col("is_985").isin(0, 1) & F.col("is_211").isin(0, 1), F.lit(False)),
        "name_length": F.char_length("school_name") > SCHOOL_NAME_MAX,
    })
    known = schools.select("school_id", F.lit(True).alias("_known")).dropDuplicates(["school_id"])
    marked = scores.join(known, "school_id", "left")
    score_rules = rule_counts(marked, "id", {
        "id_length": F.char_length("id") > SCORE_ID_MAX,
        "school_required": F.col("school_id").isNull(),
        "name_required": F.col("school_name") == "",
        "fk_school": F.col("school_id").isNotNull() & F.col("_known").isNull(),
        "code_length": F.char_length("code") > CODE_MAX,
        "degree_length": F.char_length("degree_type") > DEGREE_TYPE_MAX,
    })
    major_rules = rule_counts(majors, "code", {
        "name_required": F.col("name").isNull() | (F.col("name") == ""),
    })
    return reduce(DataFrame.unionByName, [
        _stack(school_rules, "schools", ["pk", "name_required", "flag_domain", "name_length"]),
        _stack(score_rules, "scores", ["pk", "id_length", "school_required", "name_required",
                                       "fk_school", "code_length", "degree_length"]),
        _stack(major_rules, "majors", ["pk", "name_required"]),
    ])


def score_value_audit(score_rows: DataFrame) -> DataFrame:
    """Per numeric text column: NULL, empty, number, fractional-number and other counts."""
    # Classify each value once, then count the classes in one aggregation.
    classes = score_rows.select(*[number_class(c).alias(c) for c in AUDITED_COLUMNS])
    aggs = []
    for c in AUDITED_COLUMNS:
        cls = F.col(c)
        aggs += [
            F.count_if(cls == CLASS_NULL).alias(f"{c}__nulls"),
            F.count_if(cls == CLASS_EMPTY).alias(f"{c}__empties"),
            F.count_if(cls.isin(CLASS_NUMBER, CLASS_FRACTION)).alias(f"{c}__numbers"),
            F.count_if(cls == CLASS_FRACTION).alias(f"{c}__with_fraction"),
            F.count_if(cls == CLASS_OTHER).alias(f"{c}__others"),
        ]
    one_row = classes.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__empties`, `{c}__numbers`, `{c}__with_fraction`, `{c}__others`"
        for c in AUDITED_COLUMNS
    )
    return one_row.select(F.expr(
        f"stack({len(AUDITED_COLUMNS)}, {parts}) AS (column_name, nulls, empties, numbers, with_fraction, others)"
    ))


def duplicate_id_report(score_rows: DataFrame) -> DataFrame:
    """Ids with more than one raw row: rows, snapshots, distinct versions and school ids.

    A first aggregation collapses identical (id, snapshot, version, school)
    combinations, so the distinct counts work on far fewer rows.  A version is
    known by 128 bits of hash, so its texts are never shuffled.
    """
    values = [F.col(c) for c in schemas.SCORE_COLUMN_NAMES]
    missing = F.concat(*[v.isNull().cast("string") for v in values])  # hashing passes over NULLs
    version = F.struct(F.xxhash64(missing, *values), F.xxhash64(F.lit(1), missing, *values))
    combos = score_rows.groupBy(
        F.trim("id").alias("id"), "snapshot", version.alias("version"),
        parse_int("school_id").alias("school_num"),
    ).agg(F.count(F.lit(1)).alias("n"))
    per_id = combos.groupBy("id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("snapshot").cast("int").alias("snapshots"),
        F.count_distinct("version").alias("versions"),
        F.count_distinct("school_num").alias("school_ids"),
    )
    return per_id.where(F.col("rows") > 1)


def approx_snapshot_ids(score_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct trimmed ids per snapshot.

    ``rsd`` is the estimator's relative standard deviation; 0.02 keeps the
    relative error below 0.05 with about 98% probability while each group's
    sketch stays a few KB.
    """
    return score_rows.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.trim("id"), rsd).alias("_approx"),
    ).select("snapshot", "rows", F.least("_approx", "rows").alias("approx_ids"))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records that differ between two clean score tables, matched by id (NULL ids are left out).

    ``changed_columns`` names the differing columns in alphabetical order; it
    is empty for added and removed records.
    """
    names = sorted(c for c in schemas.SCORE_COLUMN_NAMES if c != "id")

    def side(scores: DataFrame, name: str) -> DataFrame:
        return scores.where("id is not null").select("id", F.struct(*names).alias(name))

    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names]),
        lambda c: c.isNotNull(),
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = side(old, "old").join(side(new, "new"), "id", "full").select(
        "id", change.alias("change"), differing.alias("differing"),
        F.col("old.total").alias("old_total"), F.col("new.total").alias("new_total"),
    )
    changed = F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return compared.where("change != 'changed' or size(differing) > 0").select(
        "id", "change", changed.alias("changed_columns"), "old_total", "new_total"
    )


def request_coverage(requests: DataFrame, schools: DataFrame, scores: DataFrame) -> DataFrame:
    """Per month and kind of request: shares with a known school, with score history, and with both.

    ``requests`` holds (kind, school_id, code, requested_at).  Requests for the
    same school and major are counted before they are joined.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    asked = requests.groupBy(
        F.trunc(day, "month").alias("month"), "kind", "school_id", F.trim("code").alias("code")
    ).agg(F.count("*").alias("n"))
    known = schools.select("school_id", F.lit(1).alias("known"))
    history = scores.where("code != ''").select("school_id", "code").distinct().withColumn("history", F.lit(1))
    joined = asked.join(known, "school_id", "left").join(history, ["school_id", "code"], "left")

    def share(flag):
        return F.sum(F.when(flag, F.col("n")).otherwise(0)) / F.sum("n")

    has_school, has_history = F.col("known").isNotNull(), F.col("history").isNotNull()
    return joined.groupBy("month", "kind").agg(
        F.sum("n").alias("requests"),
        share(has_school).alias("known_share"),
        share(has_history).alias("history_share"),
        share(has_school & has_history).alias("covered_share"),
    )
