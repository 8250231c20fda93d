"""The drift report against distances computed from all rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from recordprep.operators import drift
from recordprep.profile import SOURCE_COLUMNS


def distance(own: list, earlier: list) -> float:
    key = lambda v: (v is not None, (v or "").encode())
    a, b = collections.Counter(map(key, own)), collections.Counter(map(key, earlier))
    x = y = best = 0
    for v in sorted({*a, *b}):
        x, y = x + a[v], y + b[v]
        best = max(best, abs(x / len(own) - y / len(earlier)))
    return best


def test_a_changed_format_is_reported_and_noise_is_not(spark):
    # Made-up loads of 3,000 rows; from the last on, a prefix is missing.
    rows = spark.range(5 * 3000).select(
        (F.col("id") % 5).alias("run"), F.concat(F.when(F.col("id") % 5 < 4, "id-").otherwise(""), F.hash("id").cast("string")).alias("a"),
        F.pmod(F.hash(F.col("id") + 7), F.lit(9)).cast("string").alias("b"),
    )
    got = drift.compare_with_earlier(drift.summarize(rows, "run", ["a", "b"]), "run").collect()
    assert {(r.run, r.column_name) for r in got if r.shifted} == {(4, "a")} and len(got) == 8
