"""Overlap of received files against a comparison of all their stretches."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from recordprep.operators import overlap


def plain(files: list[tuple]) -> set[tuple]:
    out = set()
    for file_id, at, content in files:
        every, best = set(), (0, None)
        for other, before, text in sorted(files, key=lambda f: f[0]):
            if (before, other) < (at, file_id):
                known = {text[i : i + 1000] for i in range(len(text) - 999)}
                own = {b for i in range(len(content) - 999) if content[i : i + 1000] in known for b in range(i, i + 1000)}
                every |= own
                best = max(best, (len(own), other), key=lambda x: x[0])
        out.add((file_id, len(content), len(every), best[1] if every else None))
    return out


def test_blocks_change_nothing(monkeypatch):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 4, 20_000, dtype=np.uint8), rng.integers(4, 8, 20_000, dtype=np.uint8)
    a[3000:9000], a[15_000:16_500] = b[8000:14_000], b[:1500]
    anchors, runs = overlap._anchors(a), overlap._repeated(a, b)
    assert runs.tolist() == [[3000, 9000], [15_000, 16_500]]
    monkeypatch.setattr(overlap, "_BLOCK", 1700)
    assert np.array_equal(overlap._anchors(a), anchors) and np.array_equal(overlap._repeated(a, b), runs)


def test_overlap_of_made_up_files(spark):
    rng = random.Random(4)
    text = lambda n: bytes(rng.choices(b"abc,\n", k=n))
    a, b = text(6000), text(3000)
    contents = [a, a[:2500] + b"new line\n" + a[2500:], b + a[1000:2300], a[:999], b"", text(1500), b"same\n" * 500, b"same\n" * 300, a]
    files = [(i, datetime(2026, 1, 1 + (i * 5) % 7), c) for i, c in enumerate(contents)]
    got = overlap.repeated_bytes(spark.createDataFrame([(i, t, bytearray(c)) for i, t, c in files], "file_id long, received_at timestamp, content binary"))
    assert {tuple(r) for r in got.collect()} == plain(files)


def test_rows_stay_small_whatever_the_size_of_a_file():
    """Made-up files: a repeated line, and random bytes shared in part."""
    rng = np.random.default_rng(6)
    lines, other = np.frombuffer(b"same line\n" * 60_000, np.uint8), rng.integers(0, 256, 300_000, dtype=np.uint8)
    for data, most in ((lines, 250), (np.concatenate([other, lines]), 3500)):
        found = list(overlap._surroundings(data, overlap._anchors(data)[1]))
        assert 0 < len(found) < most
        assert max(len(left) + len(right) for _, left, right, _ in found) <= 1000
    assert overlap._repeated(np.concatenate([other, lines]), lines).tolist() == [[300_000, 900_000]]
