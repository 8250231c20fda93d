"""SentencePiece encoding with the N best segmentations, and exact decoding.

No piece goes on after a word's end or across a line break, so a text falls into
units (a run of spaces with the word after it, or a line break) whose
segmentations are independent; a model with other pieces is refused.  Forward Viterbi scores of all different units of a block are
computed together, with the score of each unit's runner-up.  The N best
segmentations of a text can differ from the best only in the N - 1 units with
the closest runners-up; there, a backward A* search over the piece lattice,
guided by the forward scores as exact heuristic, lists the N best in order.

A character that no piece covers is written as its UTF-8 bytes, a literal
U+2581 too, so ``decode(encode(text)) == text`` for every text.  Defined
results: a null or empty text has no pieces and one segmentation of score 0;
ties go to the longer last piece; repeated rows are encoded each on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from recordprep.llm import rolling

N_BEST = 3
SPACE = "▁"
_BLOCK_CHARS = 1 << 22
_UNITS_AT_ONCE = 1 << 15
_NONE = np.float32(-1e30)


class Pieces:
    """The pieces of a model file with their log-probabilities."""

    def __init__(self, model: bytes):
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [spm.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = lambda i: spm.is_control(i) or spm.is_unknown(i) or spm.is_byte(i) or spm.is_unused(i)
        plain = {spm.id_to_piece(i).replace(SPACE, " "): i for i in range(len(spm)) if not special(i)}
        self.ids = {p: i for p, i in plain.items() if p}
        if across := [p for p in self.ids if " " in p.lstrip(" ") or "\n" in p and len(p) > 1]:
            raise ValueError(f"pieces that run across words or lines: {across[:5]}")
        self.text = {i: p.encode() for p, i in plain.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        scores = {p: spm.get_score(i) for p, i in self.ids.items()}
        if min(scores.values()) < -1000:
            # Merge-based models score a piece by its rank; by Zipf's law the
            # piece of rank r has a probability in proportion to 1 / r.
            scores = {p: -float(np.log(2 - s)) for p, s in scores.items()}
        self.scores = {p: float(np.float32(s)) for p, s in scores.items()}
        self.unknown = float(np.float32(min(self.scores.values()) - 10))
        self.longest = max(map(len, self.ids))
        hashes = _piece_hashes(list(self.ids))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.piece_ids = np.array(list(self.ids.values()), np.int32)[order]
        self.piece_scores = np.array(list(self.scores.values()), np.float32)[order]
        # Where the hashes with the same leading 20 bits begin, and how many
        # share them at most.
        self.bucket = np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1)).astype(np.int32)
        self.fullest = int(np.diff(self.bucket).max())

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and the pieces' rows."""
        lead = hashed >> np.uint64(44)
        row = self.bucket[lead]
        at = np.flatnonzero(row < self.bucket[lead + np.uint64(1)])
        row, hashed = row[at], hashed[at]
        found, rows = [], []
        for _ in range(self.fullest):
            hit = self.hashes[np.minimum(row, len(self.hashes) - 1)] == hashed
            found.append(at[hit])
            rows.append(row[hit])
            at, row, hashed = at[~hit], row[~hit] + 1, hashed[~hit]
        return np.concatenate(found), np.concatenate(rows)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    return Pieces(model)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _hashes(codes: np.ndarray):
    """Prefix sums over characters, and the hash of any stretch of them."""
    up, down = rolling.powers(len(codes) + 1)
    value = rolling.mix(codes.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(value * up[:-1], out=sums[1:])
    return sums, lambda start, end: rolling.mix((sums[end] - sums[start]) * down[start])


def _piece_hashes(texts: list[str]) -> np.ndarray:
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    end = np.cumsum(size)
    return _hashes(_codes("".join(texts)))[1](end - size, end)


def n_best(pieces: Pieces, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations of one unit: (score, piece ids), best first."""
    size = len(unit)
    forward = [0.0] + [-np.inf] * size
    arcs: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    for end in range(1, size + 1):
        for start in range(max(0, end - pieces.longest), end):
            if (piece := unit[start:end]) in pieces.ids:
                arcs[end].append((start, pieces.scores[piece], (pieces.ids[piece],)))
        if not arcs[end] or arcs[end][-1][0] != end - 1:
            arcs[end].append((end - 1, pieces.unknown, tuple(pieces.bytes[b] for b in unit[end - 1].encode())))
        forward[end] = max(forward[start] + score for start, score, _ in arcs[end])
    found, queue, tie = [], [(-forward[size], 0, size, 0.0, ())], 0
    while queue and len(found) < n:
        _, _, at, done, path = heapq.heappop(queue)
        if at == 0:
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((done, tuple(ids)))
            continue
        # Of equal scores the last one pushed, the longest piece, goes on first,
        # so that the many equal ways to cut a long run of spaces don't pile up.
        for start, score, ids in reversed(arcs[at]):
            tie -= 1
            heapq.heappush(queue, (-(done + score + forward[start]), tie, start, done + score, (ids, path)))
    return found


def _gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of the stretches, one after another."""
    end = np.cumsum(length)
    return np.repeat(start - end + length, length) + np.arange(end[-1] if len(end) else 0)


def _viterbi(pieces: Pieces, codes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best segmentation of every unit at once, their characters standing in
    a row in ``codes``: scores, runner-up scores, all piece ids in a row, and
    the number of ids of each unit."""
    units = len(length)
    start = np.cumsum(length) - length
    _, stretch = _hashes(codes)
    left = np.repeat(start + length, length) - np.arange(len(codes))  # characters to the unit's end
    score = np.full((pieces.longest + 1, len(codes)), _NONE, np.float32)
    which = np.zeros((pieces.longest + 1, len(codes)), np.int32)
    which[1] = -1
    score[1] = pieces.unknown
    for size in range(1, pieces.longest + 1):
        at = np.flatnonzero(left >= size)
        hit, row = pieces.find(stretch(at, at + size))
        score[size, at[hit]] = pieces.piece_scores[row]
        which[size, at[hit]] = pieces.piece_ids[row]
    longest_first = np.argsort(-length, kind="stable")
    start_, length_ = start[longest_first], length[longest_first]
    node = start_ + longest_first  # one more node than characters in each unit
    best = np.zeros(len(codes) + units, np.float32)
    second = np.full(len(best), _NONE, np.float32)
    taken = np.zeros(len(best), np.int8)
    reach = np.searchsorted(-length_, -np.arange(int(length_[0]) + 1 if units else 0), "right")
    for end in range(1, len(reach)):
        rows = reach[end]
        first, runner, size_taken = np.full(rows, _NONE, np.float32), np.full(rows, _NONE, np.float32), np.zeros(rows, np.int8)
        for size in range(1, min(end, pieces.longest) + 1):
            arc = score[size, start_[:rows] + (end - size)]
            came = node[:rows] + (end - size)
            total = best[came] + arc
            runner = np.maximum(np.maximum(runner, second[came] + arc), np.minimum(first, total))
            size_taken[total >= first] = size
            first = np.maximum(first, total)
        best[node[:rows] + end], second[node[:rows] + end], taken[node[:rows] + end] = first, runner, size_taken
    last = start + np.arange(units) + length
    at, unit = length.copy(), np.arange(units)
    back_unit, back_id = [], []
    while len(unit):
        size = taken[last[unit] - length[unit] + at]
        at = at - size
        back_unit.append(unit)
        back_id.append(which[size, start[unit] + at])
        unit, at = unit[at > 0], at[at > 0]
    owner = np.concatenate(back_unit or [unit])[::-1]
    order = np.argsort(owner, kind="stable")
    ids, owner = np.concatenate(back_id or [unit])[::-1][order], owner[order]
    for i in np.unique(owner[ids < 0])[::-1]:  # units with characters written as bytes
        low, high = np.searchsorted(owner, [i, i + 1])
        own = n_best(pieces, _text(codes[start[i] : start[i] + length[i]]), 1)[0][1]
        ids, owner = np.concatenate([ids[:low], own, ids[high:]]), np.concatenate([owner[:low], np.full(len(own), i), owner[high:]])
    return best[last], second[last], ids.astype(np.int32), np.bincount(owner, minlength=units)


def encode(pieces: Pieces, texts: list[str], n: int) -> Iterator[tuple[np.ndarray, list[float], list[list[dict]]]]:
    """For each text: the ids of the best segmentation, the scores of the n
    best, and for each further one the stretches of ids that it replaces."""
    codes = _codes("".join(" " + t for t in texts if t))
    size = np.fromiter((len(t) + 1 if t else 0 for t in texts), np.int64, len(texts))
    is_break = codes == 10
    begins = (codes == 32) | is_break
    begins[1:] &= (codes[:-1] != 32) | is_break[1:]
    begins[1:] |= is_break[:-1]
    begins[(np.cumsum(size) - size)[size > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(codes))[: len(start)]
    _, example, unit = np.unique(_hashes(codes)[1](start, end), return_index=True, return_inverse=True)
    start, length = start[example], (end - start)[example]
    parts = []
    for i in range(0, max(len(start), 1), _UNITS_AT_ONCE):
        own = length[i : i + _UNITS_AT_ONCE]
        parts.append(_viterbi(pieces, codes[_gather(start[i : i + _UNITS_AT_ONCE], own)], own))
    best, second, ids, count = (np.concatenate(column) for column in zip(*parts))
    behind, cut = best - second, np.cumsum(count) - count
    listed = lru_cache(maxsize=1 << 14)(lambda u: n_best(pieces, _text(codes[start[u] : start[u] + length[u]]), n))
    of_text = np.searchsorted(np.flatnonzero(begins), np.concatenate([[0], np.cumsum(size)]))
    for i in range(len(texts)):
        own = unit[of_text[i] : of_text[i + 1]]
        ends = np.cumsum(count[own])
        gap = behind[own]
        close = np.argpartition(gap, n - 2)[: n - 1] if 1 < n <= len(own) else np.arange(len(own) if n > 1 else 0)
        options = [listed(u) for u in own[close].tolist()]
        total = float(best[own].sum(dtype=np.float64))
        lost = [[o[0][0] - score for score, _ in o] for o in options]
        ways = heapq.nsmallest(n, ((sum(map(list.__getitem__, lost, way)), way) for way in product(*map(range, map(len, lost)))))
        changes = [
            [
                {"first": int(ends[at] - count[own[at]]), "count": int(count[own[at]]), "ids": list(o[k][1])}
                for at, o, k in zip(close, options, way)
                if k
            ]
            for _, way in ways[1:]
        ]
        yield ids[_gather(cut[own], count[own])], [total - less for less, _ in ways], changes


_CHANGES = pa.list_(pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])))
SCHEMA = "ids array<int>, scores array<double>, changes array<array<struct<first:int,count:int,ids:array<int>>>>"


def encode_documents(docs: DataFrame, model: bytes, n: int = N_BEST) -> DataFrame:
    """doc_id and the encoding of its text (see ``encode``).  The model file's
    bytes, a few hundred KB whatever the data, are sent to every executor."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value)
        for batch in batches:
            texts = batch.column(1)
            sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes) // _BLOCK_CHARS
            for b in np.unique(block):
                low, high = np.searchsorted(block, [b, b + 1])
                coded = list(encode(pieces, texts[low:high].to_pylist(), n))
                ends = np.cumsum([0] + [len(i) for i, _, _ in coded])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([i for i, _, _ in coded]), pa.int32()))
                yield pa.record_batch(
                    [batch.column(0)[low:high], ids, pa.array([s for _, s, _ in coded], pa.list_(pa.float64())), pa.array([c for _, _, c in coded], _CHANGES)],
                    ["doc_id", "ids", "scores", "changes"],
                )

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of ``encode_documents``, from its ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
