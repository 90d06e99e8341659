"""Column expressions that turn crawled text into typed values.

Every raw field arrives as text.  Numbers may be padded, carry a fraction
(``'360.0'``), or be junk such as ``'-'`` or full-width digits.  These helpers
keep the whole conversion inside Catalyst expressions so it runs in
whole-stage generated code instead of Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, ASCII digits and an optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same with its integer part, including the sign, as a group.
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?$"

# Flag text meaning "yes" in the crawled school list.
YES = "是"
NO = "否"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Read trimmed text as an integer truncated toward zero.

    Empty text, ``'-'``, full-width digits, other text and values that do not
    fit an ``int`` all give NULL.
    """
    # Text that is no number gives '', which is no int either.
    return F.regexp_extract(F.trim(_col(c)), WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def parse_int_or(c: Column | str, default: int) -> Column:
    """``parse_int`` with a default for missing values."""
    return F.coalesce(parse_int(c), F.lit(default))


def trim_keep_null(c: Column | str) -> Column:
    """Trim surrounding spaces; NULL stays NULL."""
    return F.trim(_col(c))


def trim_null_as_empty(c: Column | str) -> Column:
    """Trim surrounding spaces and turn NULL into the empty string."""
    return F.coalesce(F.trim(_col(c)), F.lit(""))


def empty_as_null(c: Column | str) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(_col(c), F.lit(""))


def yes_flag(c: Column | str) -> Column:
    """1 when the trimmed text is exactly the "yes" literal, else 0 (NULL included)."""
    return F.when(F.trim(_col(c)) == F.lit(YES), F.lit(1)).otherwise(F.lit(0)).cast("int")


# Classes of raw numeric text, as returned by ``number_class``.
CLASS_NULL, CLASS_EMPTY, CLASS_NUMBER, CLASS_FRACTION, CLASS_OTHER = 0, 1, 2, 3, 4


def number_class(c: Column | str) -> Column:
    """Classify raw numeric text: NULL, empty, whole number, fractional number or other."""
    raw = _col(c)
    t = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit(CLASS_NULL))
        .when(t == F.lit(""), F.lit(CLASS_EMPTY))
        .when(t.rlike(NUMBER_PATTERN), F.when(t.contains("."), F.lit(CLASS_FRACTION)).otherwise(F.lit(CLASS_NUMBER)))
        .otherwise(F.lit(CLASS_OTHER))
    )
