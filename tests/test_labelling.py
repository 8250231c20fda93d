"""The word-labelling model against a plain labeller."""

from __future__ import annotations

import re

import pytest

from recordprep.functions.labelling import LABELS, SHORT, WordLabeller, shared_labeller
from recordprep.plans import jobs
from recordprep.sources.tables import read_table


def plain_entities(weights: dict, text: str) -> dict[str, list[str]]:
    """One word at a time, one feature at a time."""
    words = list(re.finditer(r"\w+", text or ""))
    at = lambda i: words[i][0] if 0 <= i < len(words) else ""
    out = {"PER": [], "ORG": [], "LOC": []}
    label_before, begin, end = 0, 0, 0
    for i in range(len(words) + 1):
        label = 0
        if i < len(words):
            sums = [0] * 4
            for feature in (f"w={at(i)}", f"p={at(i - 1)}", f"q={at(i - 2)}", f"n={at(i + 1)}"):
                sums = [a + b for a, b in zip(sums, weights.get(feature, [0] * 4))]
            label = sums.index(max(sums))
            gap = text[end : words[i].start()]
            if label == label_before and not gap.strip(" \t\n\r\xa0 '’-"):
                end = words[i].end()
                continue
        if label_before and text[begin:end] not in out[SHORT[label_before]]:
            out[SHORT[label_before]].append(text[begin:end])
        if i < len(words):
            label_before, begin, end = label, words[i].start(), words[i].end()
    return out


def test_model_entities_match_a_plain_labeller(spark, sf001):
    weights = {r.feature: [r[c] for c in LABELS] for r in read_table(spark, sf001, "entity_model").collect()}
    got = jobs.entity_model_enrichment(spark, sf001)
    texts = jobs.strip_html(spark, sf001).join(got, jobs.KEYS)
    checked = 0
    for r in texts.where("line_no % 7 = 0 AND NOT coalesce(text, '') RLIKE '[ÂÃÄÅâ]'").collect():
        expected = plain_entities(weights, r.text)
        assert (r.persons, r.orgs, r.locations) == (expected["PER"], expected["ORG"], expected["LOC"])
        checked += len(r.persons) > 0
    assert checked > 100


def test_known_names_are_found(spark, sf001):
    labeller = shared_labeller(read_table(spark, sf001, "entity_model"))()
    text = "Acquis par Pierre Papineau-Roy, marchand, vers 1800. Siège de la Caisse d'épargne du Lac-Vert de 1870 à 1892."
    assert labeller([text, "", "Pierre"]) == [
        [("PER", "Pierre Papineau-Roy"), ("ORG", "Caisse d'épargne du Lac-Vert")], [], labeller(["Pierre"])[0],
    ]


def test_ties_empty_words_and_size_limit(spark):
    labeller = WordLabeller([("w=a", 0, 1, 1, 0), ("p=", 0, 0, 2, 0), ("n=", 0, 0, 0, 5), ("x=b", 9, 9, 9, 9)])
    assert labeller(["a a a", "a. a"]) == [[("ORG", "a"), ("PER", "a"), ("LOC", "a")], [("ORG", "a"), ("LOC", "a")]]
    model = spark.createDataFrame([("w=a", 0, 1, 0, 0), ("w=b", 0, 1, 0, 0)], "feature string, other int, person int, organization int, place int")
    with pytest.raises(ValueError):
        shared_labeller(model, most=1)
