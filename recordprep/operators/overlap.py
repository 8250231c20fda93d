"""How much of each received file already came in an earlier one.

Of all strings of ``GRAM`` bytes in a stretch of ``STRETCH`` bytes, the one with
the smallest hash is its anchor.  Equal stretches have equal anchors at the same
place, wherever they stand, so every common stretch is found around an anchor that
two files share.  Only the bytes around such anchors are compared: no task ever
needs two files at once, and what differs between files is not compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordprep.sources.store import materialize

STRETCH = 1000
GRAM = 500
_REACH = STRETCH - GRAM  # bytes beside an anchor that a stretch around it may have
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, by doubling: the hash of a
    string is that of its first part times a power of the base, plus the rest."""
    parts, size = _VALUES[data], 1
    total, done = np.zeros(len(data) + 1, np.uint64), 0
    while done < length:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        if length & size:  # strings so far of ``done`` bytes, then ``size`` more
            keep = max(len(data) - done - size + 1, 0)
            total, done = total[:keep] * power + parts[done : done + keep], done + size
        parts = parts[:-size] * power + parts[size:] if len(parts) > size else parts[:0]
        size *= 2
    return (total ^ (total >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    low = np.uint64((1 << (_BLOCK + STRETCH).bit_length()) - 1)
    for begin in range(0, max(len(data) - STRETCH + 1, 0), _BLOCK):
        own = _hashes(data[begin : begin + _BLOCK + STRETCH - 1], GRAM)
        # The place in the low bits settles ties: the first of equal strings counts.
        least, span, width = own & ~low | np.arange(len(own), dtype=np.uint64), 1, _REACH + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = np.unique(least & low).astype(np.int64)
        places.append(place + begin)
        hashes.append(own[place])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _surroundings(data: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, bytes, bytes, list[dict]]]:
    """Anchors whose hash is in ``shared``: hash, the bytes on the left and on the
    right, and where such an anchor stands, as runs (first, last) with steps of at
    most ``STRETCH``.  So a long run of one repeated line takes a few rows only."""
    place, anchor = _anchors(data)
    keep = np.isin(anchor, shared)
    place, anchor = place[keep], anchor[keep]
    # Whole surroundings are told apart by their hash, those cut by an end of the file by their place.
    around = place.astype(np.uint64)
    inside = (place >= _REACH) & (place + STRETCH <= len(data))
    for begin in range(0, len(data), _BLOCK):
        here = inside & (place - _REACH >= begin) & (place - _REACH < begin + _BLOCK)
        if here.any():
            around[here] = _hashes(data[begin : begin + _BLOCK + STRETCH + _REACH - 1], STRETCH + _REACH)[place[here] - _REACH - begin]
    order = np.lexsort((place, around, inside))
    place, anchor, around, inside = place[order], anchor[order], around[order], inside[order]
    kind = np.flatnonzero(np.concatenate([[True], (around[1:] != around[:-1]) | (inside[1:] != inside[:-1])])) if len(place) else place
    for a, b in zip(kind, np.append(kind[1:], len(place))):
        at = place[a:b]
        gaps = np.flatnonzero(np.diff(at) > STRETCH)
        runs = [{"first": int(f), "last": int(l)} for f, l in zip(at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)])]
        p = int(at[0])
        yield int(anchor[a : a + 1].view(np.int64)[0]), data[max(p - _REACH, 0) : p].tobytes(), data[p + GRAM : p + STRETCH].tobytes(), runs


def _alike(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)) if a[:n] != b[:n] else ()
    return int(differ[0]) if len(differ) else n


def _reach(left: bytes, right: bytes, other_left: bytes, other_right: bytes) -> tuple[int, int]:
    """How far two surroundings agree before and after their anchor."""
    return _alike(left[::-1], other_left[::-1]), _alike(right, other_right)


def _repeated(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Runs (begin, end) of the bytes of ``later`` in stretches that ``earlier``
    has, for two files at hand."""
    shared, merged = np.intersect1d(_anchors(later)[1], _anchors(earlier)[1]), []
    others = list(_surroundings(earlier, shared))
    pairs = [(runs, *_reach(*sides, *other[1:3])) for anchor, *sides, runs in _surroundings(later, shared) for other in others if other[0] == anchor]
    for begin, end in sorted((r["first"] - a, r["last"] + GRAM + b) for runs, a, b in pairs if a + b >= _REACH for r in runs):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([begin, end])
    return np.array(merged, np.int64).reshape(-1, 2)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of anchors that lie in a common stretch, and how far it goes."""
    for batch in batches:
        sides = [batch.column(k).to_pylist() for k in range(2, 6)]
        reach = np.array([_reach(*row) for row in zip(*sides)], np.int64).reshape(-1, 2)
        found = [batch.column(0), batch.column(1), batch.column(6), pa.array(reach[:, 0]), pa.array(reach[:, 1])]
        yield pa.record_batch(found, ["file_id", "_earlier", "runs", "before", "after"]).filter(pa.array(reach.sum(1) >= _REACH))


def _covered(runs: DataFrame, *keys: str) -> DataFrame:
    """Bytes in the runs (begin, end) of each key, each counted once: a run adds
    what lies beyond the end of those before it."""
    before = Window.partitionBy(*keys).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("begin", F.max("end").over(before))
    return runs.select(*keys, F.greatest(F.col("end") - begin, F.lit(0)).alias("bytes")).groupBy(*keys).agg(F.sum("bytes").alias("bytes"))


def repeated_bytes(files: DataFrame) -> DataFrame:
    """``files``: file_id, received_at, content.  Per file: size_bytes,
    repeated_bytes (in stretches of at least ``STRETCH`` bytes that one earlier
    file holds as well) and closest_file_id, the file that repeats most of them."""
    rows = files.select("file_id", "received_at", "content")
    kind = rows.schema["file_id"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = np.unique(_anchors(np.frombuffer(batch.column(1)[i].as_py() or b"", np.uint8))[1]).view(np.int64)
                yield pa.record_batch([batch.column(0).take(pa.array(np.full(len(found), i))), pa.array(found)], ["file_id", "anchor"])

    holders = rows.select("file_id", "content").mapInArrow(anchors, f"file_id {kind}, anchor long").groupBy("anchor").agg(F.collect_set("file_id").alias("ids"))
    shared = holders.where(F.size("ids") > 1).select("anchor", F.explode("ids").alias("file_id")).groupBy("file_id").agg(F.collect_list("anchor").alias("anchors"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = np.frombuffer(batch.column(2)[i].as_py() or b"", np.uint8)
                found = list(_surroundings(data, np.array(batch.column(3)[i].as_py(), np.int64).view(np.uint64)))
                own = batch.select([0, 1]).take(pa.array(np.full(len(found), i)))
                for n in range(0, len(found), 1000):
                    anchor, left, right, runs = zip(*found[n : n + 1000])
                    yield pa.record_batch({
                        "file_id": own.column(0)[n : n + 1000], "received_at": own.column(1)[n : n + 1000], "anchor": pa.array(anchor, pa.int64()),
                        "left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary()), "runs": pa.array(runs),
                    })

    found = materialize(rows.join(shared, "file_id").mapInArrow(surroundings, (
        f"file_id {kind}, received_at timestamp, anchor long, left binary, right binary, runs array<struct<first:long,last:long>>"
    )), "shared-anchors")
    earlier = found.select("anchor", F.col("file_id").alias("_earlier"), F.col("received_at").alias("_at"), F.col("left").alias("_left"), F.col("right").alias("_right"))
    order = F.struct("_at", "_earlier") < F.struct(F.col("received_at").alias("_at"), F.col("file_id").alias("_earlier"))
    pairs = found.join(earlier, "anchor").where(order).select("file_id", "_earlier", "left", "right", "_left", "_right", "runs")
    runs = pairs.mapInArrow(_compare, f"file_id {kind}, _earlier {kind}, runs array<struct<first:long,last:long>>, before long, after long")
    runs = runs.select("file_id", "_earlier", "before", "after", F.inline("runs")).select(
        "file_id", "_earlier", (F.col("first") - F.col("before")).alias("begin"), (F.col("last") + GRAM + F.col("after")).alias("end"))
    runs = materialize(runs.distinct(), "repeated-runs")
    closest = _covered(runs, "file_id", "_earlier").groupBy("file_id").agg(F.min(F.struct(-F.col("bytes"), "_earlier"))["_earlier"].alias("closest_file_id"))
    every = _covered(runs.select("file_id", "begin", "end").distinct(), "file_id").join(closest, "file_id")
    return rows.select("file_id", F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("size_bytes")).join(every, "file_id", "left").select(
        "file_id", "size_bytes", F.coalesce("bytes", F.lit(0)).alias("repeated_bytes"), "closest_file_id")
