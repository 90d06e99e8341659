"""License notices in documents, found by exact word shingles.

The shingles that a text shares with any notice are looked up first.  What
counts is then the share of a notice's shingles that the text contains.  Licenses
of a family differ in a few words only, such as the version; a notice marks them
in square brackets, and a text has to contain these parts completely.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm.tables import documents, let

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8



def _gnu_notices() -> list[tuple[str, str]]:
    found = []
    for short, name, versions in (("GPL", "GNU General", "1 2 3"), ("LGPL", "GNU Library General", "2"),
                                  ("LGPL", "GNU Lesser General", "2.1 3"), ("AGPL", "GNU Affero General", "3")):
        full, by = f"{name} Public License", "as published by the Free Software Foundation"
        found.append((short, f"under the terms of the [{full} {by}]"))
        for v in versions.split():
            license = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            found += [(license, text) for text in (
                f"under the terms of the [{full} {by}], [either version {v} of the License]",
                f"under the terms of the [{full} {by}], [version {v} of the License]",
                f"under the terms of the [{full} version {v}] {by}",
                f"under the terms of [version {v} of the {full}] {by}",
                f"licensed under the [{full}, version {v}]",
                f"licensed under the [{full} v{v}]",
                f"licensed [under the {short} version {v}]",
            )]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    parts = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = []
    for kind in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(["Attribution", *[parts[x] for x in kind.split("-")[1:]]])
        for v, port in (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found += [(f"CC-{kind}-{v}", f"licensed under a [Creative Commons {name} {v}] {port} License"),
                      (f"CC-{kind}-{v}", f"[Licensed under CC {kind} {v}]")]
    return found


# Usual notices of public licenses; a license may have several.  A name without a version, such as GPL, is for
# notices that don't tell it.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written "
                     "permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, [provided that the above copyright notice and this permission notice appear in all copies]"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, [provided that the above copyright notice and this permission notice appear in all copies]"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee [is hereby "
             "granted. The software is provided] as is"),
    ("MPL-1.1", "subject to the [Mozilla Public License Version 1.1]"),
    ("MPL-2.0", "subject to the terms of the [Mozilla Public License, v. 2.0]"),
    *[(f"EPL-{v}", f"made available under the terms of the [Eclipse Public License {sign}{v}]")
      for v in ("1.0", "2.0") for sign in ("", "v", "v. ", "version ")],
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any [person or organization obtaining a copy] of the software "
                "and accompanying documentation covered by this license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely"),
    *_gnu_notices(),
    *_creative_commons_notices(),
]


def _shingles(text: Column) -> Column:
    """Hashes of the five-word shingles of a text in order; case and punctuation don't count."""

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(w) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))

    return let(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""), windows)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  least: float = LEAST_CONTAINED) -> DataFrame:
    """(doc_id, license, contained): one row per document and license whose notice it contains.

    ``contained`` is the best share of a template's shingles.  A license without
    a version gives way to its versions.  NULL texts and texts of fewer than five
    words contain none.
    """
    spark = docs.sparkSession
    parts = [(name, notice, re.findall(r"\[(.*?)\]", notice)) for name, notice in templates]
    table = spark.createDataFrame(parts, "license string, notice string, marked array<string>")
    known = table.select("license", F.array_distinct(_shingles(F.col("notice"))).alias("shingles"),
                         F.array_distinct(F.flatten(F.transform("marked", _shingles))).alias("marked")).collect()

    def literal(hashes: list[int]) -> Column:
        return F.array(*[F.lit(h) for h in hashes]).cast("array<bigint>")

    keys = literal(sorted({h for t in known for h in t["shingles"]}))
    notices = F.array(*[F.struct(F.lit(t["license"]).alias("license"), literal(t["shingles"]).alias("shingles"),
                                 literal(t["marked"]).alias("marked")) for t in known])

    def verified(x: Column) -> Column:
        shares = F.transform(F.filter(notices, lambda t: F.size(F.array_except(t["marked"], x)) == 0), lambda t: F.struct(
            t["license"].alias("license"),
            (F.size(F.array_intersect(t["shingles"], x)) / F.size(t["shingles"])).alias("contained")))
        return let(F.filter(shares, lambda s: s["contained"] >= least), lambda found: F.filter(
            found, lambda s: ~F.exists(found, lambda t: t["license"].startswith(F.concat(s["license"], F.lit("-"))))))

    def matches(shingles: Column) -> Column:
        return let(F.array_intersect(shingles, keys), lambda x: F.when(F.size(x) > 0, verified(x)))

    found = docs.select("doc_id", F.explode(matches(_shingles(F.col("text")))).alias("m"))
    return found.groupBy("doc_id", "m.license").agg(F.max("m.contained").alias("contained"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(documents(spark, data_dir))
