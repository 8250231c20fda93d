"""Licence notices found through a positional index of their rare words.

How many documents hold each licence word is counted over the whole corpus.
The rarest words of every notice (those with the highest inverse document
frequency) index it by position.  Where a file has such a word, its postings
say which notice may stand there and where that would begin; all that agree on
a place are one candidate.  A candidate counts when enough of the notice's
words stand in their places and its key phrase is complete.

Short notices and the standard headers of source files are indexed whole.  The
full texts of licences (``licence_texts``) are cut into passages, leaving out
those that another licence has too; a text counts when passages with half of
its words are found.  Where notices of two licences overlap, the one with more
words in place stands.

Fixed phrases are looked up besides, and their labels are always reported.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z in lower case.  Defined results: a null or empty text has no words, no
labels and score 0; repeated rows are scanned each on its own; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.llm import rolling

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label: (notice, phrase that must be complete), in normalised words.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "mit": ("released under the mit license", "mit license"),
    "gpl-3.0": (
        "this work is licensed under the gnu general public license version 3",
        "gnu general public license version 3",
    ),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "mpl-2.0": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted",
        "permission to use copy modify",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "unencumbered software released into the public domain",
    ),
}
# Further notices of a label, each with its key phrase.
HEADERS = [
    ("mit", "licensed under the mit license", "mit license"),
    *(
        (
            f"{label}-{version}",
            f"this {thing} is free software you can redistribute it and or modify it under the terms of the gnu {name}"
            f" as published by the free software foundation {either}version {number} of the license",
            f"gnu {name} as published by the free software foundation {either}version {number} of the license",
        )
        for label, thing, name, versions in (
            ("gpl", "program", "general public license", {"2.0": "2", "3.0": "3"}),
            ("lgpl", "library", "lesser general public license", {"2.1": "2 1", "3.0": "3"}),
            ("agpl", "program", "affero general public license", {"3.0": "3"}),
        )
        for version, number in versions.items()
        for either in ("either ", "")
    ),
    *(
        (label, f"licensed under the gnu {name}", f"gnu {name}")
        for label, name in (
            ("gpl-2.0", "general public license version 2"),
            ("lgpl-2.1", "lesser general public license version 2 1"),
            ("lgpl-3.0", "lesser general public license version 3"),
            ("agpl-3.0", "affero general public license version 3"),
        )
    ),
    (
        "agpl-3.0",
        "the gnu affero general public license is a free copyleft license for software and other kinds of works"
        " specifically designed to ensure cooperation with the community in the case of network server software",
        "gnu affero general public license",
    ),
    *(
        (label, f"licensed under {name}", name)
        for label, short, long in (
            ("cc-by-4.0", "by", "attribution"),
            ("cc-by-sa-4.0", "by sa", "attribution sharealike"),
            ("cc-by-nc-4.0", "by nc", "attribution noncommercial"),
        )
        for name in (f"cc {short} 4 0", f"a creative commons {long} 4 0 international license", f"the creative commons {long} 4 0 international license")
    ),
    (
        "cc0-1.0",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        "waived all copyright and related or neighboring rights",
    ),
]
TEXTS = Path(__file__).parent / "licence_texts"  # label.txt
PASSAGE_WORDS = 40  # at most; a remainder of under a quarter is left out
RARE_WORDS = 3  # indexed words of each notice
MIN_SHARE = 0.8  # of a notice's words that must stand in place
MIN_TEXT_SHARE = 0.5  # of a full text's own words, in passages found
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Notice(NamedTuple):
    """Words to find in a row, and the share of its licence's text that they
    are (None for a notice that says enough by itself)."""

    label: str
    words: list[str]
    key: str = ""
    weight: float | None = None


def notices() -> list[Notice]:
    """Short notices, headers and the passages of full texts."""
    found = [Notice(label, words.split(), key) for label, (words, key) in NOTICES.items()]
    found += [Notice(label, words.split(), key) for label, words, key in HEADERS]
    texts = {file.stem: file.read_text("utf-8") for file in sorted(TEXTS.glob("*.txt"))}
    plain = {label: " ".join(_WORD.findall(text.lower())) for label, text in texts.items()}
    for label, text in texts.items():
        own = []
        for paragraph in re.split(r"\n\s*\n", text):
            words = _WORD.findall(paragraph.lower())
            passages = [words[i : i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)]
            own += [
                p for p in passages
                if len(p) >= PASSAGE_WORDS / 4 and not any(" ".join(p) in other for name, other in plain.items() if name != label)
            ]
        total = sum(map(len, own))
        found += [Notice(label, p, weight=len(p) / total) for p in own]
    return found


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word of a block."""
    low = rolling.lowered(data)
    start, end, text = rolling.words(low, offsets, rolling.ALPHANUMERIC)
    return rolling.mix(rolling.stretch_hash(rolling.prefix_hashes(low), start, end)), text


def _phrase(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def _find(hashes: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Word positions at which the phrase stands within one text."""
    n = max(len(hashes) - len(phrase) + 1, 0)
    at = np.flatnonzero(hashes[:n] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + i] == word]
    return at[text[at] == text[at + len(phrase) - 1]]


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of the given words occurs."""
    wanted = np.concatenate([_phrase(w) for w in words])
    order = np.argsort(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, data, offsets in rolling.blocks(batch.column(0)):
                hashes, text = word_hashes(data, offsets)
                row = np.minimum(np.searchsorted(wanted[order], hashes), len(wanted) - 1)
                hit = wanted[order][row] == hashes
                pairs = np.unique(row[hit] * len(offsets) + text[hit])
                total += np.bincount(order[pairs // len(offsets)], minlength=len(wanted))
        yield pa.record_batch({"word": pa.array(words), "n": pa.array(total)})

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {word: n for word, n in rows.collect()}  # one row for each word of the notices


def rare_word_index(frequency: dict[str, int], wanted: list[Notice]) -> dict[int, list[tuple[int, int]]]:
    """Postings (notice, position) of each notice's rarest words.  A notice of
    which too many words occur nowhere in the corpus stands nowhere either."""
    index: dict[int, list[tuple[int, int]]] = {}
    for number, notice in enumerate(wanted):
        known = [w for w in notice.words if frequency.get(w)]
        if len(known) < MIN_SHARE * len(notice.words):
            continue
        rare = sorted(set(known), key=lambda w: (frequency[w], w))[:RARE_WORDS]
        for at, word in enumerate(notice.words):
            if word in rare:
                index.setdefault(int(_phrase(word)[0]), []).append((number, at))
    return index


def _scan(hashes: np.ndarray, text: np.ndarray, index: dict, wanted: list) -> Iterator[tuple[int, str, float]]:
    """(text, label, share of words in place) of every licence found."""
    if not index or not len(hashes):
        return
    starts: dict[int, list[np.ndarray]] = {}
    keys = np.sort(np.array(list(index), np.uint64))
    row = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    rare = np.flatnonzero(keys[row] == hashes)
    rare = rare[np.argsort(row[rare], kind="stable")]
    for at in np.split(rare, np.flatnonzero(np.diff(row[rare])) + 1) if len(rare) else ():
        for number, position in index[int(hashes[at[0]])]:
            starts.setdefault(number, []).append(np.stack([at - position, text[at]]))
    found: dict[int, list[tuple[float, int, int, int]]] = {}
    for number, places in starts.items():
        _, words, key_at, key_size, _ = wanted[number]
        # A notice can begin before its text does, when its first words are missing.
        every = np.unique(np.concatenate(places, axis=1), axis=1)
        for i in range(0, every.shape[1], 1 << 14):
            begin, own = every[:, i : i + (1 << 14)]
            at = begin[:, None] + np.arange(len(words))
            inside = np.clip(at, 0, len(hashes) - 1)
            same = (at == inside) & (hashes[inside] == words) & (text[inside] == own[:, None])
            share = same.mean(axis=1)
            for k in np.flatnonzero((share >= MIN_SHARE) & same[:, key_at : key_at + key_size].all(axis=1)).tolist():
                found.setdefault(int(own[k]), []).append((float(share[k]), int(begin[k]), int(begin[k]) + len(words), number))
    for t, places in found.items():
        best: dict[int, float] = {}
        for share, low, high, number in places:
            label = wanted[number][0]
            if not any(s > share and a < high and low < b and wanted[n][0] != label for s, a, b, n in places):
                best[number] = max(best.get(number, 0.0), share)
        whole: dict[str, float] = {}
        for number, share in best.items():
            label, weight = wanted[number][0], wanted[number][-1]
            if weight is None:
                yield t, label, share
            else:
                whole[label] = whole.get(label, 0.0) + weight * share
        for label, share in whole.items():
            if share >= MIN_TEXT_SHARE:
                yield t, label, min(share, 1.0)


def scan(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_base (places of the fixed phrases), first_word
    and last_word (their smallest and largest start), base_labels and labels
    (arrays, sorted) and score, the best share of a notice or full text found in place."""
    known = notices()
    index = rare_word_index(document_frequencies(docs, sorted({w for notice in known for w in notice.words})), known)
    wanted = []
    for label, words, key, weight in known:
        notice = " ".join(words)
        wanted.append((label, _phrase(notice), len(notice[: notice.index(key)].split()), len(key.split()), weight))
    phrases = [(_phrase(p), label) for p, label in PHRASES.items()]
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in rolling.blocks(batch.column(1)):
                hashes, text = word_hashes(data, offsets)
                n = len(offsets) - 1
                counts = np.bincount(text, minlength=n)
                begin = np.cumsum(counts) - counts
                places: list[list[int]] = [[] for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                for phrase, label in phrases:
                    for at in _find(hashes, text, phrase).tolist():
                        places[text[at]].append(at - int(begin[text[at]]))
                        base[text[at]].add(label)
                labels, score = [set(b) for b in base], [0.0] * n
                for t, label, share in _scan(hashes, text, index, wanted):
                    labels[t].add(label)
                    score[t] = max(score[t], share)
                yield pa.record_batch({
                    "doc_id": batch.column(0)[row : row + n],
                    "n_words": pa.array(counts, pa.int64()),
                    "n_base": pa.array([len(p) for p in places], pa.int64()),
                    "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                    "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                    "base_labels": pa.array([sorted(b) for b in base], pa.list_(pa.string())),
                    "labels": pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                    "score": pa.array(score, pa.float64()),
                })

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, (
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>,"
        " labels array<string>, score double"
    ))
