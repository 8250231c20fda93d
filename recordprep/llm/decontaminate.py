"""Benchmark decontamination with suffix arrays over the training texts.

Each block of training documents is a shard.  Its suffix array lists the word
positions in the order of the words that follow; every suffix of a test item
is looked up by binary search, one word deeper at a time, which gives all
places of the longest match up to the window.  Suffixes whose first words no
test item has cannot match and are left out before sorting.  Matches at
neighbouring places join into longer verbatim passages.

The test set is searched in parts of bounded size, so that what is sent to the
tasks never grows with it; every part meets all documents.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z in lower case.  A window is ``window`` consecutive words of an item; an
item of fewer words, but not none, is one window.  Defined results: a null or
empty text has no words and is clean; items without an id are searched like
any other but not listed; repeated rows are judged each on its own; an empty
test set leaves every document clean.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.llm import rolling
from recordprep.sources.store import materialize

WINDOW = 10
PART_BYTES = 4 << 20  # test text searched in one pass over the documents
_LEAD = 3  # words that a suffix must share with a test window to be sorted
_SLOTS = 20  # bits of the table that says which leading words occur


@dataclass
class Windows:
    """Test windows of one length: their words' hashes in sorted order, the
    items that hold each, and the table of leading words."""

    rows: np.ndarray
    items: list[list[str]]
    lead: np.ndarray


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = rolling.lowered(data)
    start, end, text = rolling.words(low, offsets, rolling.ALPHANUMERIC)
    return rolling.mix(rolling.stretch_hash(rolling.prefix_hashes(low), start, end)), text


def _lead_slots(hashes: np.ndarray, n: int, length: int) -> np.ndarray:
    """Table slot of the leading words at the first ``n`` positions."""
    slot = np.zeros(n, np.uint64)
    for i in range(min(_LEAD, length)):
        slot = (slot ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
    return slot >> np.uint64(64 - _SLOTS)


def index_items(items: list[tuple[str | None, str]], window: int) -> dict[int, Windows]:
    """The windows of test items, by length."""
    found: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    texts = pa.array([text for _, text in items], pa.string())
    for first, data, offsets in rolling.blocks(texts):
        hashes, text = _word_hashes(data, offsets)
        cuts = np.searchsorted(text, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            own = hashes[cuts[i] : cuts[i + 1]]
            length = min(window, len(own))
            for j in range(len(own) - length + 1) if length else ():
                found[length][tuple(own[j : j + length].tolist())].add(items[first + i][0])
    out = {}
    for length, windows in found.items():
        keys = sorted(windows)
        rows = np.array(keys, np.uint64)
        lead = np.zeros(1 << _SLOTS, bool)
        for row in rows:
            lead[_lead_slots(row, 1, length)] = True
        out[length] = Windows(rows, [sorted(x for x in windows[k] if x is not None) for k in keys], lead)
    return out


def _bound(column: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """First row in [low, high) whose word is not below (``after``: above)
    the value, for all searches at once."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((word <= value) if after else (word < value))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def search(hashes: np.ndarray, text: np.ndarray, tests: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Places in the shard where test windows stand: (word position, window)."""
    length = tests.rows.shape[1]
    n = max(len(hashes) - length + 1, 0)
    inside = text[:n] == text[length - 1 : length - 1 + n]
    suffix = np.flatnonzero(inside & tests.lead[_lead_slots(hashes, n, length)])
    if not len(suffix):
        return suffix, suffix
    following = hashes[suffix[:, None] + np.arange(length)]
    order = np.lexsort(following.T[::-1])
    suffix, following = suffix[order], following[order]
    low, high = np.zeros(len(tests.rows), np.int64), np.full(len(tests.rows), len(suffix))
    for depth in range(length):
        column, value = np.ascontiguousarray(following[:, depth]), tests.rows[:, depth]
        low, high = _bound(column, value, low, high, False), _bound(column, value, low, high, True)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    places = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return suffix[places], window


def _parts(items: DataFrame, window: int) -> Iterator[tuple[dict[int, Windows], bool]]:
    """The windows of the test items in parts of bounded text size, and whether
    a part is the last.  Tasks build and store them; one at a time is read."""
    rows = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = [], 0
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part.append((item, text))
                held += len(text.encode())
                if held >= 2 * PART_BYTES:  # rows are dealt evenly, but not their sizes
                    yield pa.record_batch({"part": pa.array([pickle.dumps(index_items(part, window))], pa.binary())})
                    part, held = [], 0
        if part:
            yield pa.record_batch({"part": pa.array([pickle.dumps(index_items(part, window))], pa.binary())})

    stored = materialize(rows.repartition(size // PART_BYTES + 1).mapInArrow(run, "part binary"), "test-windows")
    parts = stored.toLocalIterator()
    part = next(parts, None)
    if part is None:
        yield {}, True
    while part is not None:
        following = next(parts, None)
        yield pickle.loads(part[0]), following is None
        part = following


def _matches(texts: pa.Array, index: dict[int, Windows]) -> Iterator[tuple]:
    """Per block: its texts' number of words, and for each place of a window
    the text, first word, length and items."""
    for _, data, offsets in rolling.blocks(texts):
        hashes, text = _word_hashes(data, offsets)
        counts = np.bincount(text, minlength=len(offsets) - 1)
        before = np.cumsum(counts) - counts
        found = []
        for length, tests in index.items():
            place, window = search(hashes, text, tests)
            found += [
                (t, p, length, tests.items[w])
                for t, p, w in zip(text[place].tolist(), (place - before[text[place]]).tolist(), window.tolist())
            ]
        yield counts, found


_MATCH = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("items", pa.list_(pa.string()))])
_MATCHES = "array<struct<start:long,length:long,items:array<string>>>"


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words and ``matches``: every place of a test window with its
    first word, length in words and items."""
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() AS {_MATCHES})").alias("matches"))
    for part, last in _parts(items, window):
        tests = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], tests=tests, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, matches = [], batch.column(3).to_pylist()
                for n, found in _matches(batch.column(1), tests.value):
                    first = sum(map(len, counts))
                    counts.append(n)
                    for text, start, length, ids in found:
                        matches[first + text].append({"start": start, "length": length, "items": ids})
                texts = pa.nulls(len(batch), pa.string()) if last else batch.column(1)
                n_words = np.concatenate(counts) if counts else np.zeros(0, np.int64)
                yield pa.record_batch([batch.column(0), texts, pa.array(n_words), pa.array(matches, pa.list_(_MATCH))], batch.schema.names)

        rows = rows.mapInArrow(run, f"doc_id {id_type}, text string, n_words long, matches {_MATCHES}")
        if not last:
            rows = materialize(rows, "test-matches")
    return rows.select("doc_id", "n_words", "matches")


def _longest(matches: list[dict]) -> int:
    """Words of the longest stretch whose windows all stand in one item."""
    best, runs = 0, {}
    for match in sorted(matches, key=lambda m: m["start"]):
        for item in match["items"]:
            last, words = runs.get(item, (-2, 0))
            words = words + 1 if match["start"] == last + 1 else max(words if match["start"] == last else 0, match["length"])
            runs[item] = match["start"], words
            best = max(best, words)
    return best


def report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside a match), n_items and
    item_ids (items with a match, sorted as text), longest_match (words of the
    longest stretch found in one item) and contaminated."""
    found = find_matches(docs, items, window)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, longest, ids = [], [], []
            for matches in batch.column(2).to_pylist():
                total = end = 0
                for start, stop in sorted((m["start"], m["start"] + m["length"]) for m in matches):
                    total += max(stop - max(start, end), 0)
                    end = max(end, stop)
                hits.append(total)
                longest.append(_longest(matches))
                ids.append(sorted({i for m in matches for i in m["items"]}))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(hits, pa.int64()), pa.array(longest, pa.int64()), pa.array(ids, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "longest_match", "item_ids"],
            )

    out = found.mapInArrow(run, f"doc_id {id_type}, n_words long, n_hit long, longest_match long, item_ids array<string>")
    return out.withColumns({"n_items": F.size("item_ids").cast("long"), "contaminated": F.col("n_hit") > 0})


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a test window.  Documents pass whole
    through the search, so nothing is joined or shuffled."""
    at = docs.columns.index("text")
    for part, last in _parts(items, window):
        tests = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                first = 0
                for counts, found in _matches(batch.column(at), tests.value):
                    clean[[first + text for text, *_ in found]] = False
                    first += len(counts)
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
        if not last:  # else every task would hold the windows of all parts
            docs = materialize(docs, "clean-documents")
    return docs
