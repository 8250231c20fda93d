"""Suggestions for unknown borough names against a full comparison."""

from __future__ import annotations

import random
import unicodedata

import pytest

from recordprep.functions.normalize import borough_key
from recordprep.operators.boroughs import suggest_names
from recordprep.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def check(spark, got, vocabulary):
    keys = {r.v: r.k for r in spark.createDataFrame([(r.arrondissement,) for r in got] + [(r.official_name,) for r in vocabulary], "v string").select(
        "v", borough_key("v").alias("k")).collect()}
    plain = {v: "".join(c for c in unicodedata.normalize("NFD", k) if not unicodedata.combining(c)) for v, k in keys.items()}
    for r in got:
        every = sorted((edits(plain[r.arrondissement], plain[d.official_name]), d.district_id, d.official_name) for d in vocabulary)
        assert (r.distance, r.district_id, r.official_name) == every[0]


def test_suggestions_equal_a_full_comparison(spark, sf001):
    vocabulary = read_table(spark, sf001, "district_names")
    rng = random.Random(6)
    made = {"", "x", "Z" * 40}  # misspelt names, made up for this test
    for d in vocabulary.collect():
        for n in (0, 1, 2, 3, 6):
            name = list(d.official_name)
            for _ in range(n):
                name[rng.randrange(len(name))] = rng.choice(["", "e", "é", "-", "xy"])
            made.add("".join(name))
    values = spark.createDataFrame([(m, 1) for m in made], "arrondissement string, n_rows long")
    got = suggest_names(values, vocabulary).collect()
    assert {r.arrondissement for r in got} == made
    check(spark, got, vocabulary.collect())
