"""Quality checks over small tables with nulls, repeats and an empty table."""

from __future__ import annotations

from seriesmart.operators import quality
from seriesmart.operators.quality import Check


def test_checks_share_passes_over_a_table(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "b"), (None, "c"), (2, "c"), (2, "c")], "k int, v string")
    checks = [Check("t", "k", "not_null"), Check("t", "k", "unique"), Check("t", "v", "accepted_values", ("a",)),
              Check("t", "v", "not_null"), Check("none", "k", "unique"), Check("none", "k", "not_null")]
    report = quality.run_checks({"t": rows, "none": rows.limit(0)}, checks)
    assert {tuple(r) for r in report.collect()} == {
        ("t", "k", "not_null", 2, False), ("t", "k", "unique", 2, False), ("t", "v", "accepted_values", 2, False),
        ("t", "v", "not_null", 1, False), ("none", "k", "unique", 0, True), ("none", "k", "not_null", 0, True)}
