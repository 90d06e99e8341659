"""Sketch-based jobs stay within their stated error against exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from admitlens.plans import quality, reports
from admitlens.plans.context import Sources


def test_distinct_ids_within_five_percent(spark, medium_dir):
    got = {r.snapshot: r for r in quality.approx_snapshot_ids(spark, medium_dir).collect()}
    raw = Sources(spark, medium_dir).raw("score_rows")
    exact = raw.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.trim("id")).alias("ids"))
    for r in exact.collect():
        assert got[r.snapshot].rows == r.rows
        assert got[r.snapshot].approx_ids <= r.rows
        assert abs(got[r.snapshot].approx_ids - r.ids) <= 0.05 * r.ids


def test_approximate_quartiles_are_observed_values_near_their_rank(spark, medium_dir):
    got = {r.type: r for r in reports.approx_type_box_stats(spark, medium_dir).collect()}
    enriched = Sources(spark, medium_dir).enriched.where(F.col("type").isNotNull())
    totals = {}
    for r in enriched.select("type", "total").collect():
        totals.setdefault(r.type, []).append(r.total)
    assert set(got) == set(totals)
    for kind, values in totals.items():
        values.sort()
        n = len(values)
        row = got[kind]
        assert row.n == n
        assert row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in values
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
            target = p * (n - 1)
            # Some position holding the value lies within 0.01 n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
