"""Incremental loading: fingerprints, known-hash anti-join, lineage and counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.hashing import row_hash


def with_record_hash(df: DataFrame, columns=profile.SOURCE_COLUMNS, nan_as_text: bool = False) -> DataFrame:
    """Add ``record_hash``: the fingerprint of the source columns.  Absent
    source columns count as null."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    return df.withColumn("record_hash", row_hash(columns, nan_as_text))


def known_hashes(*histories: DataFrame) -> DataFrame:
    """Distinct stored fingerprints of one or more histories; only the hash
    column is read from each."""
    parts = [h.select("record_hash") for h in histories]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("record_hash").isNotNull()).distinct()


def new_rows(df: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose fingerprint is not known.  Repeats within the batch all stay.

    A shuffle anti-join on the hash: history grows without bound, so it is
    never forced into a broadcast; adaptive execution may still pick one when
    it is small, and splits a hot probe-side hash."""
    return df.join(known, "record_hash", "left_anti")


def stamp_lineage(df: DataFrame, files: DataFrame, run_instant: datetime, version: str = profile.DEFAULT_VERSION) -> DataFrame:
    """Add ``ingested_at`` (one instant for the whole run), ``source_file``
    (the file name of the row's file, null when unknown) and
    ``pipeline_version``."""
    names = files.select("file_id", F.col("file_name").alias("source_file"))
    stamped = df.join(names, "file_id", "left")
    return stamped.withColumns({
        "ingested_at": F.lit(run_instant).cast("timestamp"),
        "pipeline_version": F.lit(version),
    })


def run_counts(hashed: DataFrame, known: DataFrame) -> DataFrame:
    """One row: rows_loaded, rows_skipped (already known), rows_new,
    rows_written and distinct_new_hashes, in a single pass."""
    flagged = hashed.select("record_hash").join(
        known.withColumn("_known", F.lit(True)), "record_hash", "left"
    )
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(is_known).alias("rows_skipped"),
        F.count_distinct(F.when(~is_known, F.col("record_hash"))).alias("distinct_new_hashes"),
    )
    return agg.select(
        "rows_loaded",
        "rows_skipped",
        (F.col("rows_loaded") - F.col("rows_skipped")).alias("rows_new"),
        (F.col("rows_loaded") - F.col("rows_skipped")).alias("rows_written"),
        "distinct_new_hashes",
    )
