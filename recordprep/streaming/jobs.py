"""Streaming loads over files that keep arriving.

Each job reads a file source with ``readStream``, keeps its progress and its
aggregation state in a checkpoint folder, and writes every micro-batch with
``foreachBatch`` into a stage table.  Writes are keyed by fingerprint or by
group, so a micro-batch replayed after a failure changes nothing, and a
restart resumes from the checkpoint without skipping or repeating a file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordprep import profile
from recordprep.operators.common import building_id
from recordprep.operators.incremental import known_hashes, new_rows, with_record_hash
from recordprep.session import scratch_dir
from recordprep.sources import inbox as ib
from recordprep.sources import store
from recordprep.sources.tables import read_table, table_path

SOURCE = list(profile.SOURCE_COLUMNS)
DEFAULT_RUN_INSTANT = datetime(2026, 7, 1)
# Bytes of files that a micro-batch takes, at least one file.
BATCH_BYTES = 512 << 20
# Snapshots of a streamed table from which a run merges them.
MANY_SNAPSHOTS = 16


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 batch_bytes: int | None = None, landing_dir: str | None = None) -> DataFrame:
    """A stream of the Parquet files of table ``name`` in ``tables_dir`` (one
    file, or a folder of part files) as they appear, or of every Parquet file arriving in ``landing_dir`` when
    given.

    A micro-batch takes about ``batch_bytes`` (by default ``BATCH_BYTES``) of files.
    Each one costs a fixed time for its plan, its checkpoint and its snapshot, so
    their number follows the amount of data, not how many files it came in."""
    folder = landing_dir or (table_path(tables_dir, name) if store.is_dir(spark, table_path(tables_dir, name)) else None)
    glob = "*.parquet" if folder else f"{name}.parquet"
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
        .parquet(folder or tables_dir)
    )


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# --- inbox files --------------------------------------------------------------

def inbox_batch_writer(raw: store.StageTable, history: DataFrame, run_instant: datetime,
                       version: str = profile.DEFAULT_VERSION):
    """foreachBatch function: decode and parse the batch's files, keep per
    fingerprint the row of the earliest received file (ties: smaller file
    id), drop fingerprints already stored or in the history, append."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_record_hash(ib.source_rows(ib.file_records(ib.with_encoding(batch))))
        first = rows.groupBy("record_hash").agg(
            F.min(F.struct("received_at", "file_id", "record_no", "file_name", *SOURCE)).alias("r")
        ).select("record_hash", "r.*")
        known = known_hashes(history, *([] if raw.is_empty() else [raw.read()]))
        fresh = new_rows(first, known).select(
            "record_hash", *SOURCE, F.col("file_name").alias("source_file"), "received_at", "file_id",
            F.lit(run_instant).cast("timestamp").alias("ingested_at"), F.lit(version).alias("pipeline_version"),
        )
        raw.write(fresh)
    return write


def streaming_inbox_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
                           run_instant: datetime = DEFAULT_RUN_INSTANT) -> DataFrame:
    """Load received files continuously; every fingerprint is stored once."""
    root = root or scratch_dir(spark, "inbox-stream")
    schema = read_table(spark, tables_dir, "inbox_files").schema
    history = read_table(spark, tables_dir, "ingested_records")
    raw = store.StageTable(spark, f"{root}/raw")
    stream = table_stream(spark, tables_dir, "inbox_files", schema)
    _run(stream.writeStream.foreachBatch(inbox_batch_writer(raw, history, run_instant)), f"{root}/_checkpoint")
    out = raw.read() if not raw.is_empty() else None
    if out is None:
        return spark.createDataFrame([], "record_hash string, identifiant_batiment string, nom_historique string, "
                                         "voie string, arrondissement string, historique_sommaire string, source_file string")
    return out.select("record_hash", "identifiant_batiment", "nom_historique", "voie", "arrondissement",
                      "historique_sommaire", "source_file")


# --- landed rows --------------------------------------------------------------

def _landed_stream(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    schema = read_table(spark, tables_dir, "building_export_rows").schema
    files = read_table(spark, tables_dir, "export_files").select("file_id", "exported_at", "landed_at")
    rows = table_stream(spark, tables_dir, "building_export_rows", schema, landing_dir=landing_dir)
    return rows.join(files, "file_id", "left")


def append_writer(table: store.StageTable):
    """foreachBatch function for update-mode aggregates: append the batch's
    updated groups as a new snapshot.  Only changed groups are written, so a
    batch costs what it changed, not the size of the table; readers reduce
    the snapshots per group, and a replayed batch appends the same values."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)
    return write


def streaming_landing_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                             late_hours: float = 48.0, landing_dir: str | None = None) -> DataFrame:
    """Daily counts of landed rows by landing day, late files included.

    The streaming state holds one row per (landing day, file) with its row
    and late-row counts; no watermark is set, so no row is ever dropped for
    lateness.  Each batch appends the groups it updated; the counts of a
    group only grow, so its current counts are the largest appended.  The
    daily figures are summed from that table."""
    root = root or scratch_dir(spark, "landing-stream")
    table = store.StageTable(spark, f"{root}/day_file_counts")
    rows = _landed_stream(spark, tables_dir, landing_dir)
    late = (F.unix_micros("landed_at") - F.unix_micros("exported_at")) > F.lit(int(late_hours * 3_600_000_000))
    agg = rows.groupBy(F.date_trunc("day", "landed_at").alias("day_start"), "file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late_rows")
    )
    _run(agg.writeStream.outputMode("update").foreachBatch(append_writer(table)), f"{root}/_checkpoint")

    def latest(counts: DataFrame) -> DataFrame:
        return counts.groupBy("day_start", "file_id").agg(F.max("n_rows").alias("n_rows"), F.max("n_late_rows").alias("n_late_rows"))

    table.compact(latest, MANY_SNAPSHOTS)
    return latest(table.read()).groupBy("day_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("n_late_rows").cast("bigint").alias("n_late_rows"),
    )


def latest_writer(table: store.StageTable):
    """foreachBatch function: append the greatest version that the batch has of
    each building."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_record_hash(batch).withColumn("building_id", building_id(F.col("identifiant_batiment")))
        version = F.struct("exported_at", "file_id", "line_no", "record_hash")
        table.write(rows.where(F.col("building_id").isNotNull()).groupBy("building_id").agg(F.max(version).alias("latest")))
    return write


def streaming_current_state(spark: SparkSession, tables_dir: str, root: str | None = None,
                            landing_dir: str | None = None) -> DataFrame:
    """Latest raw version of each building, maintained from the stream of
    landed files whatever their arrival order: the greatest (exported_at,
    file_id, line_no) wins.  Each batch appends its own greatest versions, and
    reading keeps the greatest per building.  The table is all the state there is,
    so a batch costs what it holds, however many buildings came before."""
    root = root or scratch_dir(spark, "state-stream")
    table = store.StageTable(spark, f"{root}/current_state")
    rows = _landed_stream(spark, tables_dir, landing_dir)
    _run(rows.writeStream.foreachBatch(latest_writer(table)), f"{root}/_checkpoint")

    def current(states: DataFrame) -> DataFrame:
        return states.groupBy("building_id").agg(F.max("latest").alias("latest"))

    table.compact(current, MANY_SNAPSHOTS)
    return current(table.read()).select("building_id", "latest.file_id", "latest.line_no", "latest.exported_at", "latest.record_hash")
