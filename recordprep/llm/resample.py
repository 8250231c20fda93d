"""Importance resampling: draw the documents that look most like a target text
collection.

Features are runs of one to three lower-cased words, hashed into ``BUCKETS``
buckets.  A bucket's gain says how much more common it is in the target than
among the documents; a document's weight is the sum of the gains of its
features, looked up in one array.  Random noise of a Gumbel distribution, fixed
by the document's id, is added to the weight, so taking the highest scores
draws without replacement in proportion to importance.

The final order comes from a distributed LSD radix sort.  Every row has a place
in the order so far.  A pass looks at one digit of the key: each block of
``BLOCK`` places counts its digits, prefix sums over all blocks give every
(digit, block) its first destination, and rows move there without changing the
order within a digit.  After the last digit the place is the final rank.

Defined results: null counts as an empty text, which has no features and weight
0; a row without a doc_id gets neither score nor rank; rows that share a doc_id
are drawn one by one, in no particular order among equal scores; an empty table
gives an empty result, and an empty target only changes the gains.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordprep.sources.store import materialize, workspace

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 42
DIGIT_BITS = 11
BLOCK = 1 << 14

# Digits, letters and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def word_runs(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words.

    The checksum of a run continues that of the run without its last word."""
    words = _WORD.findall(text.lower())
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    three = map(crc32, spaced[2:], two)
    size = 3 * len(words) - min(len(words), 1) - min(len(words), 2)
    return len(words), np.fromiter(chain(one, two, three), np.int64, size) % BUCKETS


def _each_text(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for text in texts.cast(pa.large_binary()):
        yield word_runs(text.as_py() or b"")


def bucket_counts(texts: DataFrame) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, runs in _each_text(batch.column(0)):
                total += np.bincount(runs, minlength=BUCKETS)
        own = np.flatnonzero(total)
        yield pa.record_batch({"bucket": own.astype(np.int32), "n": total[own]})

    return texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of every bucket, in thousandths.  Two arrays of ``BUCKETS``
    numbers are all that reaches the driver."""
    counts = []
    for texts in (docs, target):
        counts.append(np.zeros(BUCKETS))
        for bucket, n in bucket_counts(texts).collect():
            counts[-1][bucket] = n
    s, t = counts
    ratio = ((t + 1) * (s.sum() + BUCKETS)) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, carry: list[str]) -> DataFrame:
    """Per row of ``docs``: its ``carry`` columns in the struct ``doc``, key
    (the doc_id), n_words, n_features, weight and score."""
    rows = docs.select(F.struct(*carry).alias("doc"), F.col("doc_id").cast("long").alias("key"), "text")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([(n, len(runs), gains[runs].sum()) for n, runs in _each_text(batch.column(2))], np.int64).reshape(-1, 3)
            yield pa.record_batch({"doc": batch.column(0), "key": batch.column(1), "n_words": found[:, 0], "n_features": found[:, 1], "weight": found[:, 2]})

    weighed = rows.mapInArrow(add_up, f"doc {rows.schema['doc'].dataType.simpleString()}, key long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("key").cast("string")).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))).cast("long"))


# ------------------------------------------------------------------ radix sort


def _digits(rows: DataFrame, key: str) -> list[int]:
    """Shifts of the digits in which the keys of ``rows`` differ."""
    low, high = rows.agg(F.bit_and(key), F.bit_or(key)).first()
    varying = ((low or 0) ^ (high or 0)) & (1 << 64) - 1
    return [shift for shift in range(0, 64, DIGIT_BITS) if varying >> shift & (1 << DIGIT_BITS) - 1]


def counting_pass(rows: DataFrame, key: str, shift: int) -> DataFrame:
    """``rows`` in the order of one digit of ``key``, else as before: ``place``
    becomes the row's new place, counted from 0."""
    digit = F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
    rows = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("place") / BLOCK)})
    counts = rows.groupBy("_block", "_digit").agg(F.count(F.lit(1)).alias("_n"))
    # Places before a block's digit: smaller digits anywhere, then earlier blocks.
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
    smaller = totals.select("_digit", (F.sum("_n").over(Window.orderBy("_digit")) - F.col("_n")).alias("_smaller"))
    earlier = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
    first = counts.withColumn("_earlier", earlier).join(smaller, "_digit").select("_block", "_digit", (F.col("_smaller") + F.col("_earlier")).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("place")) - 1
    moved = rows.withColumn("_within", within).join(first, ["_block", "_digit"])
    return moved.withColumn("place", F.col("_first") + F.col("_within")).drop("_digit", "_block", "_within", "_first")


def radix_sort(rows: DataFrame, keys: list[str], keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``rows`` with their ``place`` in the order of the long columns ``keys``,
    the first of which counts most.  Keys sort as unsigned numbers."""
    rows = keep(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    for key in reversed(keys):
        # One digit at least, as the first places have gaps.
        for shift in _digits(rows, key) or [0]:
            rows = keep(counting_pass(rows, key, shift), "sorted-by-digit")
    return rows


def draw(weighed: DataFrame, percent: int) -> DataFrame:
    """``weighed`` with ``rank``: 1, 2, 3... for the highest scores, ties to the
    smaller key, of so many percent of the rows with ``LEAST_WORDS`` words;
    null for the others."""
    able = (F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull()
    with workspace(weighed.sparkSession) as keep:
        rows = keep(weighed, "weighed-documents")
        n, low, high = rows.where(able).agg(F.count(F.lit(1)), F.min("score"), F.max("score")).first()
        wanted = n * percent // 100
        # Only scores from some step of the range upwards can be drawn.
        step = ((high or 0) - (low or 0)) // (1 << DIGIT_BITS) + 1
        reach, least = 0, high or 0
        steps = rows.where(able).groupBy(F.floor((F.lit(high) - F.col("score")) / step).alias("s")).agg(F.count(F.lit(1)).alias("n")) if n else None
        for s, own in sorted(steps.collect()) if n else []:
            if reach >= wanted:
                break
            reach, least = reach + own, high - (s + 1) * step + 1
        near = able & (F.col("score") >= least)
        keys = {"_score": F.lit(high or 0) - F.col("score"), "_id": F.col("key").bitwiseXOR(F.lit(-(1 << 63)))}
        ordered = radix_sort(rows.where(near).withColumns(keys), list(keys), keep).drop(*keys)
        rank = F.when(F.col("place") < wanted, F.col("place") + 1)
        ranked = ordered.withColumn("rank", rank).drop("place")
        rest = rows.where(~F.coalesce(near, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
        return materialize(ranked.unionByName(rest), "drawn-documents")


def resample(docs: DataFrame, target: DataFrame, percent: int, carry: list[str]) -> DataFrame:
    """Every row of ``docs`` (its ``carry`` columns in the struct ``doc``) with
    n_words, n_features, weight, score and, if drawn, rank."""
    return draw(weigh(docs, bucket_gains(docs, target), carry), percent).drop("key")
