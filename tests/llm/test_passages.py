"""Removal of repeated word passages against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from recordprep.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = ["the", "of", "Élan", "a", "mill x", "stone", "日本", "old"] + [f"w{i}" for i in range(40)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [words(rng.randint(18, 45)) for _ in range(8)]
    made = []
    for i in range(120):
        parts = words(rng.randint(0, 70)) + rng.choice(shared) + words(rng.randint(0, 30)) + rng.choice(shared)
        made.append((i * 3 - 40, "".join(w + rng.choice([" ", "\n", " \t"]) for w in parts)))
    made += [(500, made[3][1]), (501, None), (502, ""), (503, "same " * 300), (504, " \n"), (505, " ".join(words(19))), (None, made[3][1])]
    return made + [made[5]]


def plain(rows):
    seen, out = set(), []
    for i, text in sorted((r for r in set(rows) if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("crowded", [1000, 2])
def test_repeated_words_are_removed_exactly(spark, rows, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_words int").repartition(4)
    got = passages.remove_repeats(docs, docs.columns).collect()
    assert {(r.doc.doc_id, r.n_words, r.n_removed, r.kept) for r in got if r.doc.doc_id is not None} == set(plain(rows))
    assert [r.n_removed for r in got if r.doc.doc_id is None] == [0]
    assert len(got) == len(rows)
    assert passages.remove_repeats(docs.limit(0), ["doc_id"]).count() == 0


def test_first_windows_of_random_words():
    rng = np.random.default_rng(4)
    words = rng.integers(1, 4, 4000)
    words[1000:1400] = words[200:600]
    words[3000:3100] = words[250:350]
    words[-1] = 0
    place = rng.permutation(len(words))
    start = np.arange(len(words) - passages.WINDOW)
    first: dict[bytes, int] = {}
    for i in start:
        key = words[i : i + passages.WINDOW].tobytes()
        first[key] = min(first.get(key, i), i, key=lambda k: place[k])
    found = passages.first_windows(words, 4, start, place)
    assert found.tolist() == [first[words[i : i + passages.WINDOW].tobytes()] for i in start]


def test_slices_of_a_long_text_hold_every_window_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(passages.rolling, "BLOCK_BYTES", 1 << 12)
    monkeypatch.setattr(passages, "_SLICE", 1 << 12)
    rng = random.Random(2)
    text = " ".join("x" * rng.choice([1, 5, 900]) + str(rng.random()) for _ in range(3000))
    whole = WORD.findall(text)
    parts = [(number, len(words)) for _, words, _, number in passages._hashed_words(pa.array([text]))]
    assert len(parts) > 10
    windows = [number + k for number, n in parts for k in range(n - passages.WINDOW + 1)]
    assert windows == list(range(len(whole) - passages.WINDOW + 1))
