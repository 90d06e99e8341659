"""Explicit schemas of the raw and clean tables.

Raw crawl snapshots carry every field as text; cleaning casts each column once.
Binding columns by name against these schemas keeps the order of columns in a
CSV file or JSON record irrelevant.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Score record columns in their canonical order, with their clean types.
SCORE_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("data_type", "string"),
    ("school_id", "int"),
    ("school_name", "string"),
    ("depart_id", "int"),
    ("depart_name", "string"),
    ("code", "string"),
    ("name", "string"),
    ("politics", "int"),
    ("politics_str", "string"),
    ("english", "int"),
    ("english_str", "string"),
    ("special_one", "int"),
    ("special_one_str", "string"),
    ("special_two", "int"),
    ("special_two_str", "string"),
    ("total", "int"),
    ("note", "string"),
    ("year", "int"),
    ("degree_type", "string"),
    ("special_remark", "string"),
    ("diff_total", "int"),
    ("diff_politics", "int"),
    ("diff_english", "int"),
    ("diff_special_one", "int"),
    ("diff_special_two", "int"),
    ("crawl_year", "int"),
]
SCORE_COLUMN_NAMES = [c for c, _ in SCORE_COLUMNS]

# Numeric score columns: those that are NULL-able keys or years ...
SCORE_NULLABLE_NUMBERS = ["school_id", "depart_id", "year", "crawl_year"]
# ... and those whose missing values count as 0 once cleaned.
SCORE_ZERO_NUMBERS = [
    "politics", "english", "special_one", "special_two", "total",
    "diff_total", "diff_politics", "diff_english", "diff_special_one", "diff_special_two",
]
# Text columns trimmed with NULL turned into ''.
SCORE_TRIMMED_TEXT = [
    "school_name", "depart_name", "code", "name",
    "politics_str", "english_str", "special_one_str", "special_two_str",
]
# Text columns kept exactly as crawled.
SCORE_VERBATIM_TEXT = ["data_type", "note", "degree_type", "special_remark"]

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType()}


def struct(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


CLEAN_SCORES = struct(SCORE_COLUMNS)

RAW_SCORE_ROWS = StructType(
    [StructField("snapshot", StringType(), False), StructField("ingest_seq", LongType(), False)]
    + [StructField(n, StringType(), True) for n in SCORE_COLUMN_NAMES]
)

SCHOOL_COLUMNS: list[tuple[str, str]] = [
    ("school_id", "int"),
    ("school_name", "string"),
    ("province", "string"),
    ("type", "string"),
    ("is_985", "int"),
    ("is_211", "int"),
    ("recruit_number", "int"),
    ("rank", "int"),
]
SCHOOL_COLUMN_NAMES = [c for c, _ in SCHOOL_COLUMNS]
CLEAN_SCHOOLS = struct(SCHOOL_COLUMNS)

RAW_SCHOOL_ROWS = StructType(
    [StructField("snapshot", StringType(), False), StructField("ingest_seq", LongType(), False)]
    + [StructField(n, StringType(), True) for n in SCHOOL_COLUMN_NAMES]
)

MAJOR_COLUMNS: list[tuple[str, str]] = [("code", "string"), ("name", "string"), ("category", "string")]
MAJORS = struct(MAJOR_COLUMNS)

# JSON record of the score API.  Numbers are read as text, as the API sends some
# of them quoted or with a fraction.
SCORE_RECORD_JSON = struct([(name, "string") for name, _ in SCORE_COLUMNS if name != "crawl_year"])
SCORE_PAYLOAD_JSON = StructType([
    StructField("code", StringType()),
    StructField("message", StringType()),
    StructField("data", ArrayType(SCORE_RECORD_JSON)),
])

SCHOOL_RECORD_JSON = StructType([
    StructField("school_id", StringType()),
    StructField("school_name", StringType()),
    StructField("province_name", StringType()),
    StructField("type_name", StringType()),
    StructField("is_985", StringType()),
    StructField("is_211", StringType()),
    StructField("recruit_number", StringType()),
    StructField("rk_rank", StringType()),
])
SCHOOL_PAYLOAD_JSON = StructType([
    StructField("code", StringType()),
    StructField("message", StringType()),
    StructField("data", StructType([
        StructField("total", StringType()),
        StructField("data", ArrayType(SCHOOL_RECORD_JSON)),
    ])),
])

LINE_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("school_id", IntegerType()),
    StructField("code", StringType()),
    StructField("year", IntegerType()),
    StructField("requested_at", TimestampType()),
])

CHANCE_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("school_id", IntegerType()),
    StructField("code", StringType()),
    StructField("year", IntegerType()),
    StructField("score", IntegerType()),
    StructField("politics", IntegerType()),
    StructField("english", IntegerType()),
    StructField("special_one", IntegerType()),
    StructField("special_two", IntegerType()),
    StructField("requested_at", TimestampType()),
])
