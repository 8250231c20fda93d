"""Importance resampling and infilling against plain versions, on made-up rows
with nulls, empty texts, markers, repeated rows and clashing column names."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from recordprep.llm import infill, resample
from recordprep.sources.store import workspace

DOCS = "doc_id long, text string, form string, rank long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def draws(doc_id: int) -> list[int]:
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["the", "Élan", "a", "MILL", "x9", "ß", "stone.", "river", "日本", "\t", "\n\n", "<S", "P>"]
    made = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 90)))) for i in range(300)]
    odd = [None, "", "  ", "\n", "one", " lead", "trail \t", "a<M>b", "<", "<P", "é" * 5000, "x " * 70_000]
    made += [(1000 + i, t) for i, t in enumerate(odd * 4)]
    made += [(-5, "Negative id " * 12), (2**63 - 1, "stone river mill " * 12), (-(2**63), "stone river mill " * 12)]
    return made + made[:2]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", 7) for i, t in rows], DOCS).repartition(5)


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_resampling_equals_a_plain_version(spark, docs, rows, percent):
    target = ["the river mill of stone", None, "The RIVER", ""]
    s = collections.Counter(b for _, t in rows for b in features(t)[1])
    t = collections.Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = []
    for i, text in rows:
        n, own = features(text)
        weight = sum(map(gain, own))
        noise = math.floor(-1000 * math.log(-math.log((draws(i)[0] + 0.5) / 4294967296)))
        expected.append((i, n, len(own), weight, weight + noise))
    able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0]))
    drawn = able[: len(able) * percent // 100]
    table = spark.createDataFrame([(x,) for x in target], "text string")
    got = resample.resample(docs, table, percent, docs.columns).collect()
    assert sorted((r.doc.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == sorted(expected)
    ranked = sorted((r.rank, r.doc.doc_id) for r in got if r["rank"])
    assert ranked == [(k + 1, e[0]) for k, e in enumerate(drawn)]
    assert all(r.doc["rank"] == 7 for r in got)


def test_resampling_of_nothing_and_without_ids(spark, docs):
    none = docs.limit(0)
    assert resample.resample(none, docs, 5, ["doc_id"]).count() == 0
    lost = spark.createDataFrame([(None, "stone " * 30), (1, "stone " * 30)], "doc_id long, text string")
    got = {r.doc.doc_id: (r.score is None, r["rank"]) for r in resample.resample(lost, none, 100, ["doc_id"]).collect()}
    assert got == {None: (True, None), 1: (False, 1)}


def test_radix_sort_is_stable_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(resample, "BLOCK", 50)
    rng = random.Random(5)
    made = [(rng.choice([0, 3, 5000, 1 << 40, -1]), rng.randint(0, 3000), i) for i in range(700)]
    table = spark.createDataFrame(made, "a long, b long, i long").repartition(4)
    with workspace(spark) as keep:
        got = resample.radix_sort(table, ["a", "b"], keep).orderBy("place").collect()
    assert [r.place for r in got] == list(range(700))
    assert [(r.a, r.b) for r in got] == sorted(((a, b) for a, b, _ in made), key=lambda k: (k[0] % 2**64, k[1]))


def plain_infill(i, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = draws(i)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_infilling_equals_a_plain_version_and_restores(docs, rows):
    got = infill.restore(infill.transform(docs, docs.columns)).collect()
    assert len(got) == len(rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_infill(r.doc.doc_id, r.doc.text)
        assert r.restored == (r.doc.text or "") and r.doc.form == "own"


def test_infilling_of_nothing_and_without_ids(spark, docs):
    assert infill.restore(infill.transform(docs.limit(0), ["doc_id"])).count() == 0
    lost = infill.transform(spark.createDataFrame([(None, "some words here")], "doc_id long, text string"), ["doc_id"])
    assert lost.select("form", "output").first() == ("plain", "some words here")
    assert infill.restore(lost.where(F.lit(True))).first().restored == "some words here"
