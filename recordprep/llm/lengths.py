"""Token counts for every context limit from one exact length histogram.

Documents are encoded once and counted by their number of tokens.  Running
sums from the longest length down then give, for each length taken as a
context limit: the documents cut by it, the tokens that remain when every
document is truncated there, and the share of documents that fit.  The sums
run within blocks of lengths and over the blocks' totals, so no task needs the
whole histogram.

Defined results: a null or empty text has length 0; repeated rows count each;
an empty table gives an empty histogram.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordprep.sources.store import materialize

# How the vocabulary's texts were split before their bytes were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 1024


@lru_cache(maxsize=2)
def load(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the lines of a rank file (base 64 token, rank)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def encoded_lengths(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and n_tokens of every document; ``ranks`` is the content of the
    vocabulary file, which does not grow with the data."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(shared.value)
        for batch in batches:
            counts = (len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(1))
            yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": np.fromiter(counts, np.int64, len(batch))})

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def histogram(lengths: DataFrame) -> DataFrame:
    """(n_tokens, n_docs) for each length that occurs."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def totals_at(lengths: DataFrame, limits: list[int]) -> DataFrame:
    """context_limit, docs_cut, tokens_kept and tokens_lost for given limits,
    whether or not a document has just that length."""
    limit = F.explode(F.array(*map(F.lit, limits)).cast("array<long>"))
    counts = histogram(lengths).select("*", limit.alias("context_limit"))
    kept = F.least("n_tokens", "context_limit") * F.col("n_docs")
    return counts.groupBy("context_limit").agg(
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)).alias("docs_cut"),
        F.sum(kept).alias("tokens_kept"), F.sum(F.col("n_tokens") * F.col("n_docs") - kept).alias("tokens_lost"),
    )


def context_totals(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs in ``n_tokens``, as context limit:
    n_docs of just this length, docs_cut (longer ones), tokens_kept after
    truncation, tokens_lost by it, and share_fitting."""
    counts = materialize(histogram(lengths), "length-histogram")  # read twice, encoded once
    counts = counts.withColumns({"_block": F.floor(F.col("n_tokens") / _BLOCK), "_tokens": F.col("n_docs") * F.col("n_tokens")})
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("_block").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
    every = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = blocks.select(
        "_block",
        F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_docs_above"),
        F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_tokens_above"),
        F.sum("_d").over(every).alias("_docs"),
        F.sum("_t").over(every).alias("_total"),
    )
    within = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = counts.join(above, "_block").select(
        "n_tokens", "n_docs", "_docs", "_total",
        (F.col("_docs_above") + F.coalesce(F.sum("n_docs").over(within), F.lit(0))).alias("docs_cut"),
        (F.col("_tokens_above") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))).alias("_longer_tokens"),
    )
    return summed.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", "docs_cut",
        (F.col("_total") - F.col("_longer_tokens") + F.col("docs_cut") * F.col("n_tokens")).alias("tokens_kept"),
        (F.col("_longer_tokens") - F.col("docs_cut") * F.col("n_tokens")).alias("tokens_lost"),
        (1 - F.col("docs_cut") / F.col("_docs")).alias("share_fitting"),
    )
