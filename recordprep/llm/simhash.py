"""Near-duplicates by SimHash, found through the anchors of a covering code.

A fingerprint bit is set when more than half of the text's shingle hashes have
it set.  Two fingerprints at most two bits apart have a midpoint at most one
bit from either.  The codewords of the Hamming code of length 63 are the
anchors: every midpoint lies within the covering radius 1 of one of them, so
both fingerprints lie within 1 + 1 = 2 bits of a common anchor.  Each
fingerprint therefore goes to the (at most 32) anchors within two bits, and
fingerprints are compared only where they meet.  The 64th bit takes no part in
the choice of anchors, only in the comparison.

An anchor sees at most 4,034 different fingerprints, because copies collapse
before and the ball around a codeword is finite, so no group grows with the
data.  Each anchor reports a tree of links rather than all pairs.

Defined results: a null or empty text has fingerprint zero and is linked like
any other; rows without a doc_id get a component but never name one; repeated
rows each get their row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.operators.graph import connected_components
from recordprep.sources.store import materialize

MAX_BITS = 2
_HASH = partial(xxhash.xxh64_intdigest, seed=42)
_SLICE = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the shingles of white-space separated words, A-Z in lower
    case; a text of fewer words is one shingle, one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return _HASH(b" ".join(words))
    hashes = np.fromiter(
        map(_HASH, map(b" ".join, zip(*(words[i:] for i in range(shingle))))), np.uint64, len(words) - shingle + 1
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i : i + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) of every row; fp holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            fps = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch({"doc_id": batch.column(0), "fp": fps.view(np.int64)})

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


_PLACES = np.arange(64, dtype=np.uint64)
_FLIPS = np.array([0, *(1 << i for i in range(63))], np.uint64)
# Mask b has the places (1 to 63) whose number has bit b; the parities of a
# word under the six masks spell the place of its single-bit error.
_MASKS = [int(sum(int(_FLIPS[p]) for p in range(1, 64) if p >> b & 1)) for b in range(6)]


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, fingerprint) pairs at most two bits apart over 63 bits."""
    low = fps & np.uint64(2**63 - 1)
    error = np.zeros(len(fps), np.uint64)
    for b, mask in enumerate(_MASKS):
        error |= (np.bitwise_count(low & np.uint64(mask)).astype(np.uint64) & np.uint64(1)) << np.uint64(b)
    other = error[:, None] ^ _PLACES[None, :]
    reached = low[:, None] ^ _FLIPS[None, :] ^ _FLIPS[other]
    # A pair of places appears twice; a codeword reaches only itself.
    use = (_PLACES[None, :] < other) | ((error == 0)[:, None] & (_PLACES == 0)[None, :])
    row, _ = np.nonzero(use)
    return reached[use], fps[row]


def link_within(anchor: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a forest that joins, at every anchor, the fingerprints
    connected by steps of at most ``max_bits``.  Rows come sorted by anchor."""
    pairs_a, pairs_b = [], []
    at = np.arange(len(fps))
    step = 1
    while len(at):
        at = at[at + step < len(fps)]
        at = at[anchor[at] == anchor[at + step]]
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= max_bits]
        pairs_a.append(near)
        pairs_b.append(near + step)
        step += 1
    a, b = np.concatenate(pairs_a or [at]), np.concatenate(pairs_b or [at])
    root = np.arange(len(fps))
    while len(a):
        best = root.copy()
        np.minimum.at(best, a, root[b])
        np.minimum.at(best, b, root[a])
        best = best[best]
        if np.array_equal(best, root):
            break
        root = best
    member = np.flatnonzero(root != np.arange(len(fps)))
    return fps[member], fps[root[member]]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, root) between different fingerprints of column ``fp``
    whose closure joins all that are at most ``max_bits`` (0 to 2) apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS}")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), _SLICE):
                fps = batch.column(0)[i : i + _SLICE].to_numpy(zero_copy_only=False).view(np.uint64)
                anchor, fp = anchors(fps)
                yield pa.record_batch({"anchor": anchor.view(np.int64), "fp": fp.view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            anchor = np.concatenate([rest[0], batch.column(0).to_numpy()])
            fps = np.concatenate([rest[1], batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            rest = (anchor[last:], fps[last:])  # this anchor may go on in the next batch
            yield linked(anchor[:last], fps[:last])
        yield linked(*rest)

    def linked(anchor: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        node, root = link_within(anchor, fps, max_bits)
        return pa.record_batch({"node": node.view(np.int64), "root": root.view(np.int64)})

    near = distinct.select("fp").mapInArrow(spread, "anchor long, fp long")
    met = near.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "node long, root long").distinct()


def group_copies(docs: DataFrame, shingle: int, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id reachable over links
    of at most ``max_bits`` differing bits (its own for a lone document)."""
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = connected_components(links(distinct, max_bits)).select(F.col("node").alias("fp"), "component")
    reached = distinct.join(joined, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    named = reached.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_copies(docs: DataFrame, shingle: int, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest
    doc_id.  Rows without a doc_id stay, as do rows repeated under a kept one."""
    copies = group_copies(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(materialize(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)
