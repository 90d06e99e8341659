"""Domain rules written as column expressions over whole tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# School tier labels: both elite designations, the 211 designation only, and
# every other school (985-only schools and scores without a school included).
TIER_985_211 = "985&211"
TIER_211 = "211"
TIER_REGULAR = "普通院校"
TIERS = (TIER_985_211, TIER_211, TIER_REGULAR)

# Label of a major without a known discipline, and of a missing category.
UNCATEGORISED = "未分类"

# Score lines live on a 0-500 scale.
SCORE_MIN = 0
SCORE_MAX = 500

# Advice bands of an admission probability, highest threshold first.
ADVICE_BANDS = ((0.8, "high"), (0.5, "likely"), (0.3, "reach"))
ADVICE_FLOOR = "low"


def school_tier(is_985: Column, is_211: Column) -> Column:
    """'985&211' for (1, 1), '211' for (0, 1), otherwise the regular label."""
    return (
        F.when((is_985 == 1) & (is_211 == 1), F.lit(TIER_985_211))
        .when((is_985 == 0) & (is_211 == 1), F.lit(TIER_211))
        .otherwise(F.lit(TIER_REGULAR))
    )


def split_total_columns(score: Column, politics: Column, english: Column,
                        special_one: Column, special_two: Column) -> dict[str, Column]:
    """Derive the four subject scores from a total when only the total is given.

    politics takes a fifth of the total and english three tenths (both
    floored); the rest is halved between the two specialist subjects, the
    second taking any odd point, so the four always sum to the total.
    """
    derive = score.isNotNull() & politics.isNull()
    p = F.floor(score * F.lit(0.2)).cast("int")
    e = F.floor(score * F.lit(0.3)).cast("int")
    s1 = F.floor((score - p - e) / F.lit(2)).cast("int")
    s2 = (score - p - e - s1).cast("int")
    return {
        "politics": F.when(derive, p).otherwise(politics).cast("int"),
        "english": F.when(derive, e).otherwise(english).cast("int"),
        "special_one": F.when(derive, s1).otherwise(special_one).cast("int"),
        "special_two": F.when(derive, s2).otherwise(special_two).cast("int"),
        "derived": derive,
    }


def clamp_score(prediction: Column) -> Column:
    """Round half to even, then clamp to the 0-500 scale; NULL stays NULL."""
    rounded = F.bround(prediction, 0)
    return F.when(
        prediction.isNotNull(),
        F.greatest(F.lit(SCORE_MIN), F.least(F.lit(SCORE_MAX), rounded.cast("int"))),
    ).cast("int")


def advice_band(probability: Column) -> Column:
    """Map a probability to an advice band; NULL stays NULL."""
    expr = None
    for threshold, label in ADVICE_BANDS:
        cond = probability >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(probability.isNotNull(), expr.otherwise(F.lit(ADVICE_FLOOR)))


def prediction_delta(predicted: Column, score: Column) -> tuple[Column, Column]:
    """Difference predicted - score and its direction ('up', 'down', 'flat')."""
    diff = (predicted - score).cast("int")
    direction = (
        F.when(diff > 0, F.lit("up"))
        .when(diff < 0, F.lit("down"))
        .when(diff == 0, F.lit("flat"))
    )
    return diff, direction
