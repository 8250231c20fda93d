"""Removal of word passages that occurred earlier, found with compressed
full-text (FM) indexes.

A word goes when some ``WINDOW`` consecutive words around it also start earlier
(in a smaller doc_id, or earlier in the same document).

1. The windows of every document are dealt to shards by content: the anchor of
   a window is its run of ``GRAM`` words with the smallest hash, so equal
   windows have equal anchors.  Neighbouring windows with one anchor form a
   segment.  Anchors that occur once hold nothing repeated.
2. Each shard indexes the different segments of its anchors: the Burrows-Wheeler
   transform of their words in a wavelet matrix.  Every window is streamed
   through backward search, a word at a time; its interval gives the place
   where the window occurs first in the whole corpus.
3. Every occurrence of a segment compares its own place with those.

An anchor in over ``CROWDED`` different surroundings (the edge of a passage that
countless documents share) would fill a shard alone.  Its windows are grouped by
their words over the whole cluster instead, which finds the same first places.

Defined results: null counts as an empty text; a row without a doc_id has no
place in the order, so it neither loses words nor makes others lose any; rows
that share a doc_id count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.llm import rolling
from recordprep.sources.store import materialize, workspace

WINDOW = 20
GRAM = 6
CROWDED = 1000
_SLICE = 4 << 20  # bytes of a long text handled at once
_SHARD_WORDS = 1 << 20


# ------------------------------------------------------------------- segments


def _hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Blocks of texts as (first row, hash of each word, text of each word,
    number of the first word).  Slices of a long text overlap by less than a
    window, so that each window lies in exactly one."""
    for row, data, offsets in rolling.blocks(texts):
        begin, number, size = 0, 0, max(_SLICE, rolling.BLOCK_BYTES)
        while True:
            part, last = data[begin : begin + size], begin + size >= len(data)
            start, end, text = rolling.words(part, offsets if last and not begin else np.array([0, len(part)]), rolling.NON_SPACE)
            usable = len(start) if last else len(start) - 1  # the last word may go on
            if not last and usable < WINDOW:
                size *= 2
                continue
            sums = rolling.prefix_hashes(part)
            yield row, rolling.mix(rolling.stretch_hash(sums, start[:usable], end[:usable])), text[:usable], number
            if last:
                break
            step = usable - WINDOW + 1
            begin, number, size = begin + int(start[step]), number + step, max(_SLICE, rolling.BLOCK_BYTES)


def _segments(words: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of a block: text number, first word, number of windows, and
    hashes of the anchor and of all words."""
    window = np.flatnonzero(text[WINDOW - 1 :] == text[: max(len(text) - WINDOW + 1, 0)])
    if not len(window):
        return {k: window for k in ("text", "start", "count", "anchor", "content")}
    up, down = rolling.powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    grams = rolling.mix((sums[GRAM:] - sums[:-GRAM]) * down[:-GRAM])
    least, span, width = np.arange(len(grams)), 1, WINDOW - GRAM + 1
    while span < width:
        step = min(span, width - span)
        a, b = least[:-step], least[step:]
        least = np.where(grams[a] <= grams[b], a, b)
        span += step
    at = least[window]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)]))
    start, count = window[first], np.diff(np.append(first, len(window)))
    content = rolling.mix((sums[start + count + WINDOW - 1] - sums[start]) * down[start])
    return {"text": text[start], "start": start, "count": count, "anchor": grams[at[first]], "content": content}


# ------------------------------------------------------------------- FM-index


class WordIndex:
    """FM-index of a sequence of word numbers below ``symbols``, for searches of
    up to ``WINDOW`` words.  The sequence ends in 0, a number no search holds."""

    def __init__(self, words: np.ndarray, symbols: int):
        self.order = self._sorted_suffixes(words)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=symbols))])
        self.levels = []
        last = words[self.order - 1]
        for bit in reversed(range(max(int(symbols - 1).bit_length(), 1))):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.origin = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    @staticmethod
    def _sorted_suffixes(words: np.ndarray) -> np.ndarray:
        """Suffixes in the order of their first ``WINDOW`` words, by doubling
        the length that their ranks stand for."""
        rank, length = words.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while length < WINDOW:
            step = min(length, WINDOW - length)
            follow = np.zeros(len(rank), np.int64)
            follow[:-step] = rank[step:] + 1
            pair = rank * (int(rank.max()) + 2) + follow
            order = np.argsort(pair, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(pair[order]) != 0]))
            length += step
        return order

    def _descend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow the words' bits through the wavelet matrix from positions."""
        for bit, packed, before, zeros in self.levels:
            cell = at >> 6
            below = packed[cell] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[cell] + np.bitwise_count(below)
            at = np.where(word >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the intervals once ``word`` stands before them."""
        base = self.first[word] - self.origin[word]
        return base + self._descend(word, low), base + self._descend(word, high)


def first_windows(words: np.ndarray, symbols: int, start: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For the window at each of the positions ``start``, the position of the
    equal window with the least ``place`` (a number for every word)."""
    index = WordIndex(words, symbols)
    out = start.copy()
    end = words[start + WINDOW - 1]
    own, low, high = np.arange(len(start)), index.first[end], index.first[end + 1]
    for back in range(2, WINDOW + 1):
        several = high - low > 1  # a window that is alone in its interval is the first
        own, low, high = own[several], low[several], high[several]
        low, high = index.extend(words[start[own] + WINDOW - back], low, high)
    if len(own):
        # Intervals of windows of one length are equal or apart.
        begin, one, which = np.unique(low, return_index=True, return_inverse=True)
        bounds = np.stack([begin, high[one]], 1).ravel()
        ranked = np.append(place[index.order], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(ranked, bounds)[::2]
        position = np.empty(len(words), np.int64)
        position[place] = np.arange(len(words))
        out[own] = position[least[which]]
    return out


# ------------------------------------------------------------------- on Spark

_FIRSTS = "anchor long, content long, skip int, count int, first_doc long, first_start long"


def _search_shard(table: pa.Table) -> pa.RecordBatch:
    """First places of all windows of a shard's segments, as runs of windows
    whose first places follow each other."""
    table = table.combine_chunks()
    split = pc.split_pattern(table["words"].combine_chunks(), " ")
    coded = split.flatten().dictionary_encode()
    size = np.diff(split.offsets.to_numpy())
    begin = np.cumsum(size + 1) - size - 1  # a separator follows each segment
    segment = np.repeat(np.arange(len(size)), size + 1)
    inner = np.arange(len(segment)) - begin[segment]
    words = np.zeros(len(segment), np.int64)
    words[inner < size[segment]] = coded.indices.to_numpy() + 1
    doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    place = np.empty(len(words), np.int64)
    place[np.lexsort((start[segment] + inner, doc[segment]))] = np.arange(len(words))

    window = np.flatnonzero(inner <= size[segment] - WINDOW)
    found = first_windows(words, len(coded.dictionary) + 1, window, place)
    own, there = segment[window], segment[found]
    first_doc, first_start = doc[there], start[there] + inner[found]
    goes_on = (own[1:] == own[:-1]) & (first_doc[1:] == first_doc[:-1]) & (first_start[1:] == first_start[:-1] + 1)
    run = np.flatnonzero(np.concatenate([[True], ~goes_on]))[: len(window)]
    return pa.record_batch({
        "anchor": table["anchor"].to_numpy()[own[run]], "content": table["content"].to_numpy()[own[run]],
        "skip": inner[window[run]].astype(np.int32), "count": np.diff(np.append(run, len(window))).astype(np.int32),
        "first_doc": first_doc[run], "first_start": first_start[run],
    })


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of whole anchors from rows sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for i in range(0, len(batch), 4096):
            held.append(batch[i : i + 4096])
            if sum(map(len, held)) * (WINDOW + GRAM) < _SHARD_WORDS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table["anchor"].to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # this anchor may go on
            if last:
                yield _search_shard(table.slice(0, last))
            held = table.slice(last).to_batches()
    if any(map(len, held)):
        yield _search_shard(pa.Table.from_batches(held))


def _segments_of(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, words, text, number in _hashed_words(batch.column(1)):
                s = _segments(words, text)
                before = np.searchsorted(text, s["text"])  # words of the block's earlier texts
                yield pa.record_batch({
                    "anchor": s["anchor"].view(np.int64), "content": s["content"].view(np.int64), "doc_id": ids[row + s["text"]],
                    "start": (s["start"] - before + number).astype(np.int64), "count": s["count"].astype(np.int32),
                })

    return texts.mapInArrow(run, "anchor long, content long, doc_id long, start long, count int")


def _with_words(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """``segments`` with their words, joined by spaces.  Segments of crowded
    anchors come apart into windows, each with its number in ``skip``."""
    wanted = segments.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "start", "count", "crowded")).alias("wanted"))
    rows = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, found = (batch.column(1)[i].as_py() or "").encode().split(), batch.column(2)[i].values
                anchor, content, start, count, crowded = (found.field(k) for k in range(5))
                out: list[tuple[int, int, int, bytes]] = []
                for k, (s, n, alone) in enumerate(zip(start.to_pylist(), count.to_pylist(), crowded.to_pylist())):
                    if s + n + WINDOW - 1 <= len(words):
                        steps = range(n) if alone else (0,)
                        size = WINDOW if alone else n + WINDOW - 1
                        out += [(k, s + j, j, b" ".join(words[s + j : s + j + size])) for j in steps]
                own = pa.array([o[0] for o in out], pa.int64())
                yield pa.record_batch({
                    "anchor": anchor.take(own), "content": content.take(own), "crowded": crowded.take(own), "doc_id": pa.array([batch.column(0)[i].as_py()] * len(out), pa.int64()),
                    "start": pa.array([o[1] for o in out], pa.int64()), "skip": pa.array([o[2] for o in out], pa.int32()), "words": pa.array([o[3] for o in out], pa.binary()).cast(pa.string()),
                })

    return rows.mapInArrow(run, "anchor long, content long, crowded boolean, doc_id long, start long, skip int, words string")


def repeated_words(docs: DataFrame) -> DataFrame:
    """(doc_id, low, high): stretches of words to remove; they may overlap."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as keep:
        with workspace(docs.sparkSession) as keep_all:
            every = keep_all(_segments_of(texts), "segments")
            # Stored, so that a join can split an anchor that very many segments have.
            again = keep_all(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared-anchors")
            found = keep(every.join(again, "anchor"), "shared-segments")
        different = found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "count")).alias("first"))
        different = keep(different, "different-segments")
        kinds = keep(different.groupBy("anchor").agg((F.count(F.lit(1)) > CROWDED).alias("crowded")), "anchor-kinds")
        shared = different.join(kinds, "anchor")
        worded = keep(_with_words(texts, shared.select("anchor", "content", "first.*", "crowded")), "segment-words")

        by_anchor = worded.where("NOT crowded").drop("crowded", "skip").repartition("anchor").sortWithinPartitions("anchor")
        crowd = worded.where("crowded")
        first = crowd.groupBy("words").agg(F.min(F.struct("doc_id", "start")).alias("first"))
        crowd = crowd.join(first, "words").select("anchor", "content", "skip", F.lit(1).alias("count"), "first.doc_id", "first.start")
        firsts = keep(by_anchor.mapInArrow(_search, _FIRSTS).union(crowd), "first-places")

        low = F.col("start") + F.col("skip")
        later = F.struct("first_doc", "first_start") < F.struct(F.col("doc_id").alias("first_doc"), low.alias("first_start"))
        spans = found.drop("count").join(firsts, ["anchor", "content"]).where(later)
        return materialize(spans.select("doc_id", low.alias("low"), (low + F.col("count") + WINDOW - 1).alias("high")), "repeated-words")


def remove_repeats(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Per row of ``docs``: its ``carry`` columns in the struct ``doc``, n_words,
    n_removed and ``kept``, the remaining words joined by one space."""
    by_doc = repeated_words(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct(*carry).alias("doc"), "text")
    rows = rows.join(by_doc, "_id", "left").select("doc", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, kept, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if spans.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for field, change in ((0, 1), (1, -1)):
                        np.add.at(gone, np.minimum(spans.values.field(field).to_numpy(), len(words)), change)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                kept.append(len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch({
                "doc": batch.column(0), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(np.subtract(total, kept), pa.int64()),
                "kept": pa.array(texts, pa.binary()).cast(pa.string()),
            })

    return rows.mapInArrow(cut, f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept string")
