"""Removal of repeated passages by hash-compared suffix sorting.

A byte is removed when a string of ``length`` bytes around it also starts
earlier (in a smaller doc_id, or earlier in the same document).  Sorting every
suffix of a corpus would take many times its size, so only suffixes at anchors
are sorted: in each string of ``length`` bytes, the anchor is the stretch of
``GRAM`` bytes with the smallest hash.  Equal strings have equal anchors, and
the strings that share an anchor form one segment of the text, on average 30
strings long.

1. Segments whose anchor occurs only once hold nothing repeated.  A bit table
   of fixed size tells most of them apart; where it errs, rows are kept.
2. Of equal segments only the first keeps its bytes.  A cryptographic digest
   of their bytes tells which are equal, so no colliding hash removes text.
3. First segments that share an anchor but differ somewhere are sorted: a
   mergesort of the suffixes at their anchors, where binary search over prefix
   hashes finds the common extension of two suffixes.  Neighbours in that order
   show which strings are equal, and the bytes are compared before any go.
4. An anchor in very many different surroundings (the edge of a passage that
   countless documents share) has its strings compared by hash and digest over
   the whole cluster instead, so that no task receives them all.

Defined results: null counts as an empty text; a row without a doc_id has no
place in the order, so it neither loses bytes nor makes others lose any; rows
that share a doc_id count as one document; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.llm import rolling
from recordprep.sources.store import materialize, workspace

LENGTH = 100
GRAM = 40
# Different surroundings from which an anchor's strings are compared over the
# whole cluster.
CROWDED = 1000
_TABLE_BITS = 28  # 32 MB
_RANGE_BITS = 8
_PLACE_BITS = 20  # position inside a slice, kept beside 44 bits of hash
_SORTED_BYTES = 4 << 20  # segment text sorted at once


# ---------------------------------------------------------------- segments


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Blocks of texts, with texts longer than a slice cut into overlapping
    slices: (first row, bytes, offsets, position of the slice in its text).
    A slice begins only where a string of ``LENGTH`` bytes can follow."""
    most = 1 << _PLACE_BITS
    for row, data, offsets in rolling.blocks(texts, most // 2):
        for at in range(0, max(len(data) - LENGTH + 1, 1), most - LENGTH + 1):
            part = data[at : at + most]
            yield row, part, offsets if len(data) <= most else np.array([0, len(part)]), at


def _segments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of a slice: text number, start, number of strings, anchor
    position (all in bytes of the slice) and the hash of the anchor."""
    inside = np.zeros(len(data) + 1, np.int32)
    long_enough = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(inside, offsets[long_enough], 1)
    np.add.at(inside, offsets[long_enough + 1] - LENGTH + 1, -1)
    string = np.flatnonzero(np.cumsum(inside))
    if not len(string):
        return {k: string for k in ("text", "start", "count", "at", "anchor")}
    sums = rolling.prefix_hashes(data)
    grams = rolling.mix((sums[GRAM:] - sums[:-GRAM]) * rolling.powers(len(sums))[1][: len(sums) - GRAM])
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, window = 1, LENGTH - GRAM + 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[string] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (string[1:] != string[:-1] + 1)]))
    start, at = string[first], at[first]
    count = np.diff(np.append(first, len(string)))
    return {
        "text": np.searchsorted(offsets, start, "right") - 1,
        "start": start,
        "count": count,
        "at": at,
        "anchor": rolling.mix(grams[at]),  # the smallest hashes, spread out again
    }


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> list[bytes]:
    """Digests of stretches of bytes."""
    view = memoryview(np.ascontiguousarray(data))
    return [blake2b(view[a:b], digest_size=size).digest() for a, b in zip(start.tolist(), end.tolist())]


def _place(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of a position in the corpus."""
    return rolling.mix(rolling.mix(doc_id.astype(np.uint64)) + start.astype(np.uint64))


# --------------------------------------------------------------- bit tables


def bit_table(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int) -> Broadcast:
    """A table of 2**28 bits in which a key's bit is set if at least
    ``least`` (1 or 2) rows have it; other keys may share the bit.

    Its size is fixed, so it can be sent to every executor whatever the data.
    Each range of bits is filled by one task that reads packed keys in turn."""
    cells = 1 << (_TABLE_BITS - _RANGE_BITS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashed in keys(batch):
                bit = np.sort((hashed >> np.uint64(64 - _TABLE_BITS)).astype(np.uint32))
                cut = np.searchsorted(bit, np.arange((1 << _RANGE_BITS) + 1, dtype=np.int64) * cells)
                own = np.flatnonzero(np.diff(cut))
                yield pa.record_batch({
                    "part": pa.array(own, pa.int32()),
                    "bits": pa.array([(bit[cut[i] : cut[i + 1]] - np.uint32(i * cells)).tobytes() for i in own], pa.binary()),
                })

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                bit = np.frombuffer(packed.as_buffer(), np.uint32)
                count = seen.setdefault(part, np.zeros(cells, np.uint8))
                again = bit[1:][bit[1:] == bit[:-1]]
                count[bit] = np.minimum(count[bit] + 1, 2)
                count[again] = 2
        for part, count in seen.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(count >= least).tobytes()], pa.binary())})

    schema = "part int, bits binary"
    filled = rows.mapInArrow(pack, schema).repartition("part").mapInArrow(fill, schema)
    table = np.zeros((1 << _RANGE_BITS, cells // 8), np.uint8)
    for part, bits in filled.toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table.reshape(-1))


def _in_table(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    bit = hashed >> np.uint64(64 - _TABLE_BITS)
    return (table[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


# -------------------------------------------------------------- suffix sort


class Suffixes:
    """Suffixes at the anchors of segments, compared within their group."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray, group: np.ndarray):
        self.data, self.at, self.end, self.group = data, at, end, group
        self.sums = rolling.prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes, up to ``LENGTH``."""
        x, y = self.at[a], self.at[b]
        low = np.zeros(len(a), np.int64)
        high = np.minimum(LENGTH, np.minimum(self.end[a] - x, self.end[b] - y))
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) >> 1
            same = rolling.stretch_hash(self.sums, x, x + middle) == rolling.stretch_hash(self.sums, y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b (``or_equal``: or level with it)."""
        out = self.group[a] < self.group[b]
        same = np.flatnonzero(self.group[a] == self.group[b])
        a, b = a[same], b[same]
        shared = self.common(a, b)
        x, y = self.at[a] + shared, self.at[b] + shared
        over = shared == LENGTH
        left = np.where(over | (x >= self.end[a]), -1, self.data[np.minimum(x, len(self.data) - 1)].astype(np.int16))
        right = np.where(over | (y >= self.end[b]), -1, self.data[np.minimum(y, len(self.data) - 1)].astype(np.int16))
        out[same] = (left < right) | (or_equal[same] & (left == right))
        return out

    def sorted(self) -> np.ndarray:
        """Mergesort from the bottom up: at each width, every suffix finds its
        rank in the neighbouring run by binary search, all at once."""
        order, place = np.arange(len(self.at)), np.arange(len(self.at))
        width = 1
        while width < len(order):
            run = place // width
            other = np.minimum((run ^ 1) * width, len(order))
            low, high = other.copy(), np.minimum(other + width, len(order))
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) >> 1
                right = self.before(order[middle], order[active], run[active] % 2 == 1)
                low[active[right]], high[active[~right]] = middle[right] + 1, middle[~right]
                active = active[low[active] < high[active]]
            merged = np.empty_like(order)
            merged[run // 2 * 2 * width + place % width + low - other] = order
            order, width = merged, 2 * width
        return order


def repeated_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of the segments that equal one of an earlier segment of the
    same group: (segment, position in ``data``).  Segments come in the order
    of the corpus within each group."""
    suffixes = Suffixes(data, at, end, group)
    order = suffixes.sorted()
    shared = np.zeros(len(order), np.int64)
    near = np.flatnonzero(group[order[1:]] == group[order[:-1]]) + 1
    shared[near] = suffixes.common(order[near - 1], order[near])
    found, places = [], []
    strings = np.arange(LENGTH)
    for lead in range(LENGTH - GRAM + 1):  # bytes of the string before its anchor
        has = (at - start >= lead) & (end - LENGTH >= at - lead)
        alike = np.empty(len(order), np.int64)
        alike[order] = np.cumsum(shared < LENGTH - lead)
        own = np.flatnonzero(has)
        head = rolling.stretch_hash(suffixes.sums, at[own] - lead, at[own])
        _, first, which = np.unique(rolling.mix(head + alike[own].astype(np.uint64)), return_index=True, return_inverse=True)
        later = np.flatnonzero(first[which] != np.arange(len(own)))
        a, b = at[own[later]] - lead, at[own[first[which[later]]]] - lead
        for i in range(0, len(a), 1 << 15):
            equal = (data[a[i : i + (1 << 15), None] + strings] == data[b[i : i + (1 << 15), None] + strings]).all(axis=1)
            found.append(own[later[i : i + (1 << 15)][equal]])
            places.append(a[i : i + (1 << 15)][equal])
    return np.concatenate(found or [order[:0]]), np.concatenate(places or [order[:0]])


# ------------------------------------------------------------------ on Spark


def _anchor_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, data, offsets, _ in _slices(batch.column(1)):
        yield _segments(data, offsets)["anchor"]


def _spans(doc_id: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": pa.array(doc_id, pa.int64()), "low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, low, high): stretches of bytes to remove; they may overlap."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    shared = bit_table(texts, _anchor_keys, least=2)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets, at in _slices(batch.column(1)):
                s = _segments(data, offsets)
                s = {k: v[_in_table(shared.value, s["anchor"])] for k, v in s.items()} if len(s["start"]) else s
                digests = _digests(data, s["start"], s["start"] + s["count"] + LENGTH - 1, 16)
                yield pa.record_batch({
                    "anchor": s["anchor"].view(np.int64), "segment": pa.array(digests, pa.binary()), "doc_id": ids[row + s["text"]],
                    "start": s["start"] - offsets[s["text"]] + at, "count": s["count"].astype(np.int32),
                })

    with workspace(docs.sparkSession) as keep:
        found = keep(texts.mapInArrow(segments, "anchor long, segment binary, doc_id long, start long, count int"), "segments")
        firsts = found.groupBy("anchor", "segment").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        firsts = keep(firsts, "first-segments")
        later = materialize(
            found.join(firsts.where("n > 1").select("segment", "anchor", "first"), ["anchor", "segment"])
            .where(F.struct("doc_id", "start") != F.col("first"))
            .select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("count") + LENGTH - 1).alias("high")),
            "repeated-segments",
        )
        differing = keep(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-anchors")
        unsettled = firsts.join(differing.select("anchor"), "anchor").select("first.*")
        wanted = bit_table(unsettled, lambda b: iter([_place(b.column(0).to_numpy(), b.column(1).to_numpy())]), least=1)
        crowded = differing.where(F.col("n") > CROWDED).select("anchor")
        dense = bit_table(crowded, lambda b: iter([b.column(0).to_numpy().view(np.uint64)]), least=1)
    with workspace(docs.sparkSession) as keep:
        return later.unionByName(materialize(_settle(texts, wanted, dense, keep), "repeated-strings"))


def _settle(texts: DataFrame, wanted: Broadcast, dense: Broadcast, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Spans of the repeated strings among segments that share an anchor: those
    that begin at ``wanted`` places, in crowds where the anchor is ``dense``.

    Strings of a crowd are rows of their own: ``key`` is their hash, ``lead`` a
    digest and ``bytes`` null."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets, at in _slices(batch.column(1)):
                s = _segments(data, offsets)
                if not len(s["start"]):
                    continue
                doc, begin = ids[row + s["text"]], s["start"] - offsets[s["text"]] + at
                use = _in_table(wanted.value, _place(doc, begin))
                crowd = _in_table(dense.value, s["anchor"])
                own = np.flatnonzero(use & ~crowd)
                yield pa.record_batch({
                    "key": s["anchor"][own].view(np.int64), "doc_id": doc[own], "start": begin[own], "lead": (s["at"] - s["start"])[own],
                    "bytes": pa.array([data[a:b].tobytes() for a, b in zip(s["start"][own], (s["start"] + s["count"] + LENGTH - 1)[own])], pa.binary()),
                })
                own = np.flatnonzero(use & crowd)
                if len(own):
                    count = s["count"][own]
                    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    place = np.repeat(s["start"][own], count) + step
                    key = rolling.mix(rolling.stretch_hash(rolling.prefix_hashes(data), place, place + LENGTH))
                    yield pa.record_batch({
                        "key": key.view(np.int64), "doc_id": np.repeat(doc[own], count), "start": np.repeat(begin[own], count) + step,
                        "lead": np.frombuffer(b"".join(_digests(data, place, place + LENGTH, 8)), np.int64), "bytes": pa.nulls(len(key), pa.binary()),
                    })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < _SORTED_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            key = table["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1]))  # this anchor may go on in the next batch
            yield strings(table.slice(0, last))
            held = table.slice(last).to_batches()
        if held:
            yield strings(pa.Table.from_batches(held))

    def strings(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        if not len(table):
            return _spans(*[np.zeros(0, np.int64)] * 3)
        flat = table["bytes"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
        data = np.frombuffer(flat.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        key = table["key"].to_numpy()
        group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        which, place = repeated_strings(data, offsets[:-1], offsets[1:], offsets[:-1] + table["lead"].to_numpy(), group)
        place = np.sort(place)  # neighbours in one segment form one span
        first = np.flatnonzero(np.concatenate([[True], np.diff(place) != 1])) if len(place) else place
        last = np.append(first[1:], len(place))[: len(first)] - 1
        row = np.searchsorted(offsets, place[first], "right") - 1
        low = place[first] - offsets[row] + table["start"].to_numpy()[row]
        return _spans(table["doc_id"].to_numpy()[row], low, low + place[last] - place[first] + LENGTH)

    fetched = keep(texts.mapInArrow(fetch, "key long, doc_id long, start long, lead long, bytes binary"), "shared-segments")
    by_anchor = fetched.where("bytes IS NOT NULL").repartition("key").sortWithinPartitions("key", "doc_id", "start")
    single = fetched.where("bytes IS NULL").select("key", "lead", "doc_id", "start")
    first = single.groupBy("key", "lead").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = single.join(first, ["key", "lead"]).where(F.struct("doc_id", "start") != F.col("first"))
    spans = "doc_id long, low long, high long"
    return by_anchor.mapInArrow(compare, spans).unionByName(
        later.select("doc_id", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high"))
    )


def remove_repeats(docs: DataFrame, carry: list[str], as_text: bool = False) -> DataFrame:
    """Per row of ``docs``: its ``carry`` columns in the struct ``doc``, n_bytes,
    n_removed, n_spans (maximal removed runs) and ``kept``, the remaining
    bytes.  These may hold part of a character, which goes too ``as_text``."""
    by_doc = repeated_spans(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct(*carry).alias("doc"), text.alias("text"))
    rows = rows.join(by_doc, "_id", "left").select("doc", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                parts, end, count = [], 0, 0
                if found.is_valid:
                    low, high = (found.values.field(i).to_numpy() for i in (0, 1))
                    for a, b in sorted(zip(low.tolist(), high.tolist())):
                        if a > end or not count:
                            parts.append(text[end:a])
                            count += 1
                        end = max(end, b)
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                runs.append(count)
            yield pa.record_batch({
                "doc": batch.column(0), "n_bytes": pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text else pa.array(kept, pa.binary()),
            })

    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc {doc_type}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the text (``n_chars`` is
    brought up to date); documents of which nothing remains go."""
    cut = remove_repeats(docs, [c for c in docs.columns if c != "text"], as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return cut.where("n_bytes = 0 OR n_removed < n_bytes").select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
