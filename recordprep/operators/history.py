"""Building versions across exports: latest snapshot, change capture,
validity-interval history and late-arriving files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.text import collapse_whitespace
from recordprep.operators.common import building_id, latest_by
from recordprep.operators.incremental import with_record_hash


def identified(rows: DataFrame, with_hash: bool = True) -> DataFrame:
    """Rows with a real building id (``building_id``: trimmed, not null, ''
    or the placeholder), fingerprinted unless ``with_hash`` is false."""
    hashed = rows if not with_hash or "record_hash" in rows.columns else with_record_hash(rows)
    return hashed.withColumn("building_id", building_id(F.col("identifiant_batiment"))).where(
        F.col("building_id").isNotNull()
    )


def _with_files(rows: DataFrame, files: DataFrame, *cols: str) -> DataFrame:
    return rows.join(files.select("file_id", *cols), "file_id", "left")


def latest_snapshot(rows: DataFrame, files: DataFrame, payload: tuple[str, ...] = (),
                    with_hash: bool = True) -> DataFrame:
    """Per building id, its row from the most recently exported file (ties:
    greater file_id, then greater line_no): building_id, file_id, line_no,
    exported_at, record_hash (unless ``with_hash`` is false: a field inside
    the reduced struct cannot be pruned, so callers that do not need the
    fingerprint skip computing it) and the ``payload`` columns."""
    df = _with_files(identified(rows, with_hash), files, "exported_at")
    order = ["exported_at", "file_id", "line_no"]
    carried = ["record_hash", *payload] if with_hash else list(payload)
    best = latest_by(df, "building_id", order, carried)
    return best.select("building_id", *[F.col(f"latest.{c}").alias(c) for c in (*order, *carried)])


def change_capture(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per (file, building): 'new' in the building's first file, 'unchanged'
    when its fingerprint equals the one in its previous file, else 'changed'.
    Within a file the row with the smallest line number stands for the
    building, so repeated lines collapse."""
    per_file = (
        identified(rows)
        .groupBy("file_id", "building_id")
        .agg(F.min(F.struct("line_no", "record_hash")).alias("first"))
        .select("file_id", "building_id", F.col("first.record_hash").alias("record_hash"))
    )
    df = _with_files(per_file, files, "exported_at")
    w = Window.partitionBy("building_id").orderBy("exported_at", "file_id")
    prev = F.lag("record_hash").over(w)
    first = F.row_number().over(w) == 1
    change = F.when(first, F.lit("new")).when(prev == F.col("record_hash"), F.lit("unchanged")).otherwise(F.lit("changed"))
    return df.select("file_id", "building_id", "record_hash", change.alias("change"))


def version_history(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Validity intervals of each building's source versions.

    Rows are ordered per id by (exported_at, file_id, line_no); a version
    starts where the fingerprint differs from the previous row's.  Copies of a
    line are pre-aggregated first (same file, line and fingerprint), so the
    per-id window sorts distinct lines only."""
    lines = (
        identified(rows)
        .groupBy("building_id", "file_id", "line_no", "record_hash")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    df = _with_files(lines, files, "exported_at")
    w = Window.partitionBy("building_id").orderBy("exported_at", "file_id", "line_no")
    starts = F.coalesce(F.lag("record_hash").over(w) != F.col("record_hash"), F.lit(True))
    numbered = df.withColumn("_start", starts.cast("int")).withColumn(
        "version_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = numbered.groupBy("building_id", "version_no").agg(
        F.min(F.struct("exported_at", "file_id", "line_no", "record_hash")).alias("first"),
        F.sum("copies").alias("n_rows"),
    )
    wv = Window.partitionBy("building_id").orderBy("version_no")
    valid_to = F.lead("first.exported_at").over(wv)
    return versions.select(
        "building_id",
        F.col("first.record_hash").alias("record_hash"),
        F.col("first.exported_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.col("n_rows").cast("bigint"),
    )


def field_changes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per source field that a version of a building changed against
    the version before, with the raw old and new value.

    ``cosmetic`` changes differ in white space only, or in null against ''.
    Rows of unknown files have no place in the order and are left out."""
    columns = list(profile.SOURCE_COLUMNS)
    df = identified(rows).join(files.select("file_id", "exported_at"), "file_id")
    w = Window.partitionBy("building_id").orderBy("exported_at", "file_id", "line_no")
    df = df.withColumn("before", F.lag(F.struct("record_hash", *columns)).over(w))
    df = df.where(F.col("before.record_hash") != F.col("record_hash"))
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in columns
    ])
    changes = F.filter(changes, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    changed = df.select("file_id", "line_no", "building_id", F.col("exported_at").alias("changed_at"), F.inline(changes))

    def spaced(c: str) -> Column:
        return collapse_whitespace(F.coalesce(F.col(c), F.lit("")))

    return changed.withColumn("cosmetic", spaced("old_value") == spaced("new_value"))


def late_files(files: DataFrame) -> DataFrame:
    """file_id and ``is_late``: some other file has a greater exported_at but
    an earlier landed_at.

    Exact without comparing every pair of files: per export day, the smallest
    landed_at of later days (a running minimum over the few day rows) and,
    within the day, of later exports (a window per day)."""
    df = files.select("file_id", "exported_at", "landed_at").withColumn("_day", F.to_date("exported_at"))
    days = df.groupBy("_day").agg(F.min("landed_at").alias("_day_min"))
    later_days = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_after_day", F.min("_day_min").over(later_days)).select("_day", "_after_day")
    within = Window.partitionBy("_day").orderBy(F.unix_micros("exported_at")).rangeBetween(1, Window.unboundedFollowing)
    df = df.withColumn("_after_in_day", F.min("landed_at").over(within))
    df = df.join(days, "_day", "left")
    earliest_later = F.least(F.col("_after_in_day"), F.col("_after_day"))
    return df.select("file_id", F.coalesce(earliest_later < F.col("landed_at"), F.lit(False)).alias("is_late"))


def late_reprocessing(rows: DataFrame, files: DataFrame) -> DataFrame:
    """For ids seen in at least one late file: the fingerprint of the row
    from the latest export (``record_hash``, ``latest_file_id``) against the
    fingerprint of the row that arrived last (``arrival_hash``)."""
    flagged = files.join(late_files(files), "file_id")
    df = _with_files(identified(rows), flagged, "exported_at", "landed_at", "is_late")
    per_id = df.groupBy("building_id").agg(
        F.max("is_late").alias("touched"),
        F.max(F.struct("exported_at", "file_id", "line_no", "record_hash")).alias("by_export"),
        F.max(F.struct("landed_at", "file_id", "line_no", "record_hash")).alias("by_arrival"),
    ).where("touched")
    return per_id.select(
        "building_id",
        F.col("by_export.record_hash").alias("record_hash"),
        F.col("by_export.file_id").alias("latest_file_id"),
        F.col("by_arrival.record_hash").alias("arrival_hash"),
        (F.col("by_export.record_hash") != F.col("by_arrival.record_hash")).alias("changed_by_order"),
    )
