"""Named jobs over a folder of register tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder, and returns a DataFrame.  Jobs that store results write them into a
fresh folder under the session's checkpoint root and return what they wrote,
read back.  Parameters keep the defaults of the register profile and can be
passed by keyword.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions import text as tx
from recordprep.functions.entities import extract_entities as entity_struct, model_entities
from recordprep.functions.geo import with_wgs84
from recordprep.functions.hashing import map_hash
from recordprep.functions.labelling import shared_labeller
from recordprep.functions.normalize import (
    borough_key,
    cast_year,
    format_address as address_line,
    in_box,
    normalize_direction as direction_word,
    normalize_street_type as street_type_word,
    parse_decimal,
    unicode_trim,
)
from recordprep.operators import analytics, audits, contracts, graph, history, learning, similarity, spatial
from recordprep.operators.boroughs import flag_known, split_by_borough
from recordprep.operators.common import building_id
from recordprep.operators.incremental import known_hashes, new_rows, run_counts, stamp_lineage, with_record_hash
from recordprep.operators.positions import boxed, positions, raw_position, with_coord_system
from recordprep.operators.quality import quality_report
from recordprep.plans import load, stages
from recordprep.session import scratch_dir
from recordprep.sources import inbox as ib
from recordprep.sources import store
from recordprep.sources.store import materialize, workspace
from recordprep.sources.tables import Tables

# Run instant used when a job is not given one, so that re-runs are
# reproducible.
DEFAULT_RUN_INSTANT = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

SOURCE = list(profile.SOURCE_COLUMNS)
KEYS = ["file_id", "line_no"]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- fingerprints and incremental loads -----------------------------------

def row_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every exported row."""
    return with_record_hash(_t(spark, tables_dir).building_export_rows).select(*KEYS, "record_hash")


def incremental_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows whose fingerprint is not stored yet."""
    t = _t(spark, tables_dir)
    fresh = new_rows(with_record_hash(t.building_export_rows), known_hashes(t.ingested_records))
    return fresh.select(*KEYS, "record_hash")


def known_hashes_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored fingerprints (only the hash column is read)."""
    return known_hashes(_t(spark, tables_dir).ingested_records)


def ingest_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded, already known, new and written, and distinct new hashes."""
    t = _t(spark, tables_dir)
    return run_counts(with_record_hash(t.building_export_rows), known_hashes(t.ingested_records))


def lineage_metadata(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                     version: str = profile.DEFAULT_VERSION) -> DataFrame:
    """Run instant, source file name and job version of every row."""
    t = _t(spark, tables_dir)
    stamped = stamp_lineage(t.building_export_rows.select(*KEYS), t.export_files, run_instant, version)
    return stamped.select(*KEYS, "ingested_at", "source_file", "pipeline_version")


RAW_COLUMNS = [*KEYS, *SOURCE, "record_hash", "ingested_at", "source_file", "pipeline_version"]


def _landed(t: Tables, run_instant: datetime, version: str) -> DataFrame:
    return stages.ingest(t.building_export_rows, t.export_files, known_hashes(t.ingested_records),
                         run_instant, version).select(*RAW_COLUMNS)


def incremental_load_landed_rows(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                                 version: str = profile.DEFAULT_VERSION, root: str | None = None) -> DataFrame:
    """Append the new rows of the landed exports to the raw store (behind the
    raw contract gate) and return them.  Run counts are stored beside."""
    t = _t(spark, tables_dir)
    root = root or scratch_dir(spark, "landed-load")
    run = load.StagedLoad(spark, root, t.export_files, t.district_names, t.ingested_records, run_instant, version)
    written = run.ingest(t.building_export_rows, dedupe=False)
    counts = spark.createDataFrame([(
        run.report["rows_loaded"],
    )], "rows_loaded bigint").crossJoin(
        written.agg(F.count(F.lit(1)).alias("rows_new"), F.count_distinct("record_hash").alias("distinct_new_hashes"))
    )
    store.StageTable(spark, f"{root}/run_counts").write(counts.select(
        "rows_loaded", (F.col("rows_loaded") - F.col("rows_new")).alias("rows_skipped"), "rows_new",
        F.col("rows_new").alias("rows_written"), "distinct_new_hashes"))
    return written.select(*RAW_COLUMNS)


def contract_raw(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT) -> DataFrame:
    """Violations of the raw contract by the rows a load would write."""
    landed = _landed(_t(spark, tables_dir), run_instant, profile.DEFAULT_VERSION)
    contracts.require_columns(landed, profile.RAW_PRESENT, "raw")
    return contracts.violations(landed, KEYS, contracts.raw_rules())


def contract_typed_record(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT) -> DataFrame:
    """Typed numeric fields, values lost by the cast and missing required
    fields of the rows a load would write."""
    typed = contracts.typed_record(_landed(_t(spark, tables_dir), run_instant, profile.DEFAULT_VERSION))
    return typed.select(*KEYS, "debut_des_travaux", "fin_des_travaux", "centro_x", "centro_y", "lost", "missing")


# --- received files --------------------------------------------------------

def detect_file_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding of each received file, decided from its bytes."""
    inbox = _t(spark, tables_dir).inbox_files
    return inbox.select("file_id", "file_name", ib.detect_encoding(F.col("content")).alias("encoding"))


def file_checksum_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and SHA-256 of each received file."""
    inbox = _t(spark, tables_dir).inbox_files
    return inbox.select(
        "file_id", "file_name",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def csv_scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every received file, keyed by its header text."""
    records = ib.file_records(ib.with_encoding(_t(spark, tables_dir).inbox_files))
    return ib.raw_values(records)


def header_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns of each file, normalized, with collisions flagged."""
    cols = ib.header_columns(ib.with_encoding(_t(spark, tables_dir).inbox_files))
    same = F.count(F.lit(1)).over(Window.partitionBy("file_id", "name"))
    return cols.select(
        "file_id", "position", "raw_name", "name",
        F.col("name").isin(*SOURCE).alias("is_source"),
        (same > 1).alias("collides"),
    )


def strip_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns of each received file with outer whitespace trimmed;
    inner spaces and case are kept."""
    cols = ib.header_columns(ib.with_encoding(_t(spark, tables_dir).inbox_files))
    return cols.select("file_id", "position", "raw_name", unicode_trim(F.col("raw_name")).alias("name"))


def lowercase_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns of each received file lowercased, nothing else changed
    (no trimming, no snake-casing)."""
    cols = ib.header_columns(ib.with_encoding(_t(spark, tables_dir).inbox_files))
    return cols.select("file_id", "position", "raw_name", F.lower(F.col("raw_name")).alias("name"))


def missing_source_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns absent from each file's header."""
    files = ib.with_encoding(_t(spark, tables_dir).inbox_files)
    cols = ib.header_columns(files).groupBy("file_id").agg(F.collect_set("name").alias("names"))
    every = files.select("file_id").join(cols, "file_id", "left")
    missing = F.array_except(F.array(*[F.lit(c) for c in SOURCE]), F.coalesce(F.col("names"), F.array().cast("array<string>")))
    return every.select("file_id", F.explode(missing).alias("column_name"))


_MOJIBAKE = r"Ã[\x{80}-\x{BF}]|â€"


def inbox_encoding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: detected encoding, data rows still showing
    mis-decoded accents, and whether the file looks suspicious."""
    files = ib.with_encoding(_t(spark, tables_dir).inbox_files)
    records = ib.file_records(files)
    bad = records.groupBy("file_id").agg(F.count_if(F.col("record").rlike(_MOJIBAKE)).alias("mojibake_rows"))
    out = files.select("file_id", "encoding").join(bad, "file_id", "left")
    n = F.coalesce(F.col("mojibake_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "encoding", n.alias("mojibake_rows"),
        ((n > 0) | F.col("encoding").isin(ib.LATIN1, ib.WINDOWS_1252)).alias("suspicious"),
    )


INBOX_RAW = [*SOURCE, "record_hash", "ingested_at", "source_file", "pipeline_version"]


def ingest_inbox_files(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                       version: str = profile.DEFAULT_VERSION, root: str | None = None) -> DataFrame:
    """Decode, parse, fingerprint and load the received files: rows not yet
    stored are appended to the raw store behind the raw gate."""
    t = _t(spark, tables_dir)
    root = root or scratch_dir(spark, "inbox-load")
    raw = store.StageTable(spark, f"{root}/raw")
    rows = ib.source_rows(ib.file_records(ib.with_encoding(t.inbox_files)))
    hashed = with_record_hash(rows)
    known_parts = [t.ingested_records] + ([] if raw.is_empty() else [raw.read()])
    fresh = new_rows(hashed, known_hashes(*known_parts))
    stamped = fresh.withColumns({
        "ingested_at": F.lit(run_instant).cast("timestamp"),
        "source_file": F.col("file_name"),
        "pipeline_version": F.lit(version),
    }).select("file_id", F.col("record_no").alias("line_no"), *INBOX_RAW)
    contracts.require_columns(stamped, profile.RAW_PRESENT, "raw")
    written = load.stage_write(spark, raw, stamped, contracts.raw_rules(), "raw")
    counts = run_counts(hashed, known_hashes(*known_parts))
    store.StageTable(spark, f"{root}/run_counts").write(counts)
    return written.select(*INBOX_RAW)


def csv_folder_load(spark: SparkSession, folder: str, null_values: tuple[str, ...] = ib.NULL_VALUES,
                    required: tuple[str, ...] = (), strict: bool = False, root: str | None = None) -> DataFrame:
    """Load a folder of CSV files with any headers and encodings.

    Every record gets the fingerprint that a history written from pandas
    frames has for it.  Records that lack a value in one of the ``required``
    columns go to the table ``rejected`` with the columns they lack, the others
    to ``loaded``; with ``strict`` the first such record raises instead and
    nothing is written.  Returns all records."""
    records = ib.named_values(ib.file_records(ib.with_encoding(ib.folder_files(spark, folder))), null_values)
    rules = [contracts.Rule(c, "not_null", F.try_element_at("values", F.lit(c)).isNull()) for c in required]
    if strict:
        contracts.stop_at_first_failure(records, rules, "csv folder")
    rows = records.select(F.col("file_name").alias("source_file"), "record_no", "values", map_hash(F.col("values")).alias("record_hash"))
    rows = materialize(rows.withColumn("missing", contracts.failure_list(rules).cast("array<string>")), "csv-records")
    root = root or scratch_dir(spark, "csv-folder")
    store.StageTable(spark, f"{root}/rejected").write(rows.where(F.size("missing") > 0))
    store.StageTable(spark, f"{root}/loaded").write(rows.where(F.size("missing") == 0).drop("missing"))
    return rows.drop("missing")


# --- sinks -------------------------------------------------------------------

def parquet_stage_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace-write the exported rows as a stage table and read them back."""
    rows = _t(spark, tables_dir).building_export_rows
    table = store.StageTable(spark, root or scratch_dir(spark, "parquet-sink"))
    table.write(rows, mode="replace")
    return table.read()


def jsonl_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the published records as JSON lines and read the lines back."""
    curated = _t(spark, tables_dir).curated_buildings
    path = root or scratch_dir(spark, "jsonl-sink")
    store.write_jsonl(curated, path)
    return store.read_jsonl(spark, path, curated.schema)


# --- cleaning functions over the exported rows -------------------------------

def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, tx.strip_html(F.col("historique_sommaire")).alias("text"))


def fix_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, *[tx.fix_encoding(F.col(c)).alias(c) for c in profile.REPAIRED_COLUMNS])


def french_typography(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, *[tx.french_typography(F.col(c)).alias(c) for c in profile.TYPOGRAPHY_COLUMNS])


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, *[tx.collapse_whitespace(F.col(c)).alias(c) for c in SOURCE])


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, *[tx.empty_to_null(F.col(c)).alias(c) for c in SOURCE])


# --- normalization functions ---------------------------------------------------

def normalize_street_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, street_type_word(F.col("type_de_voie")).alias("type_de_voie"))


def normalize_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, direction_word(F.col("est_ouest")).alias("est_ouest"))


def cast_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, cast_year(F.col("debut_des_travaux")).alias("debut_travaux"),
                       cast_year(F.col("fin_des_travaux")).alias("fin_travaux"))


def cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree coordinates kept only as a pair inside the box; rows of
    Lambert files get nulls."""
    t = _t(spark, tables_dir)
    df = boxed(raw_position(with_coord_system(t.building_export_rows, t.export_files), lambert_only_as="null"))
    wgs = F.coalesce(F.col("coord_system") == profile.WGS84, F.lit(False))
    return df.select(*KEYS, F.when(wgs, F.col("latitude")).alias("latitude"), F.when(wgs, F.col("longitude")).alias("longitude"))


def lambert_to_wgs84(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of Lambert files converted to degrees (no box check)."""
    t = _t(spark, tables_dir)
    df = with_coord_system(t.building_export_rows, t.export_files).where(F.col("coord_system") == profile.QUEBEC_LAMBERT)
    df = with_wgs84(df, parse_decimal(F.col("centro_x")), parse_decimal(F.col("centro_y")))
    return df.select(*KEYS, "latitude", "longitude")


def in_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each degree-coordinate row lies inside the city box."""
    t = _t(spark, tables_dir)
    df = with_coord_system(t.building_export_rows, t.export_files).where(F.col("coord_system") == profile.WGS84)
    inside = in_box(parse_decimal(F.col("centro_y")), parse_decimal(F.col("centro_x")))
    return df.select(*KEYS, inside.alias("inside"))


def is_known_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return flag_known(t.building_export_rows.select(*KEYS, "arrondissement"), t.district_names).select(*KEYS, "known")


def reject_unknown_borough(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Tolerant borough match; kept and rejected rows are written apart."""
    t = _t(spark, tables_dir)
    split = split_by_borough(t.building_export_rows.select(*KEYS, "arrondissement"), t.district_names)
    written = load.write_split(spark, root or scratch_dir(spark, "boroughs"), "boroughs", stages.with_reasons(split), None, "boroughs")
    return written[0].unionByName(written[1]).select(*KEYS, "arrondissement", "district_id", "status")


def format_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir).building_export_rows
    return rows.select(*KEYS, address_line(F.col("no_civique"), F.col("type_de_voie"), F.col("voie"), F.col("est_ouest")).alias("adresse"))


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, organizations, dates and places in each stripped summary."""
    rows = _t(spark, tables_dir).building_export_rows
    ents = rows.select(*KEYS, entity_struct(tx.strip_html(F.col("historique_sommaire"))).alias("e"))
    return ents.select(*KEYS, "e.persons", "e.orgs", "e.dates", "e.locations")


def entity_model_enrichment(spark: SparkSession, tables_dir: str, load_model=None) -> DataFrame:
    """Persons, organizations and places that a model finds in each stripped
    and repaired summary; dates by the year rule.

    The model is the table ``entity_model`` (see ``functions.labelling``), or
    whatever ``load_model`` gives (see ``functions.entities.model_entities``)."""
    t = _t(spark, tables_dir)
    text = tx.fix_encoding(tx.strip_html(F.col("historique_sommaire")))
    found = model_entities(F.col("text"), load_model or shared_labeller(t.entity_model))
    ents = t.building_export_rows.select(*KEYS, text.alias("text")).select(*KEYS, found.alias("e"))
    return ents.select(*KEYS, "e.persons", "e.orgs", "e.dates", "e.locations")


# --- stages ------------------------------------------------------------------

CLEAN_COLUMNS = [*KEYS, *SOURCE, "record_hash", "status", "reasons"]


def stage_clean(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean every exported row; kept rows go to the clean table behind the
    clean gate, rejected rows to the rejects table with reasons."""
    cleaned = stages.clean(_t(spark, tables_dir).building_export_rows).select(*CLEAN_COLUMNS)
    written = load.write_split(spark, root or scratch_dir(spark, "clean"), "clean", cleaned, contracts.clean_rules(), "clean")
    return written[0].unionByName(written[1]).select(*CLEAN_COLUMNS)


def contract_clean(spark: SparkSession, tables_dir: str, strict: bool = False, root: str | None = None) -> DataFrame:
    """Per cleaned row: the required fields that are null, and validity.

    Valid and rejected rows are stored apart; with ``strict`` the first row
    that fails raises instead and nothing is written."""
    cleaned = stages.clean(_t(spark, tables_dir).building_export_rows)
    if strict:
        contracts.stop_at_first_failure(cleaned, contracts.clean_rules(), "clean")
    failures = contracts.failure_list(contracts.clean_rules())
    checked = materialize(cleaned.select(*KEYS, "record_hash", failures.alias("failures")), "clean-contract")
    checked = checked.withColumn("valid", F.size("failures") == 0)
    root = root or scratch_dir(spark, "clean-contract")
    store.StageTable(spark, f"{root}/valid").write(checked.where("valid"))
    store.StageTable(spark, f"{root}/rejected").write(checked.where("NOT valid"))
    return checked.select(*KEYS, "failures", "valid")


def _clean_kept(t: Tables) -> DataFrame:
    return stages.clean_kept(t.building_export_rows)


def contract_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the normalized contract before the box check."""
    t = _t(spark, tables_dir)
    df = with_coord_system(_clean_kept(t), t.export_files)
    lam = F.coalesce(F.col("coord_system") == profile.QUEBEC_LAMBERT, F.lit(False))
    df = df.withColumns({
        "_x": contracts.parse_decimal_keep_special(F.col("centro_x")),
        "_y": contracts.parse_decimal_keep_special(F.col("centro_y")),
        "_lambert": lam,
    })
    df = with_wgs84(df, F.when(F.col("_lambert"), F.col("_x")), F.when(F.col("_lambert"), F.col("_y")), "_lat", "_lon")
    df = df.withColumns({
        "latitude": F.when(F.col("_lambert"), F.col("_lat")).otherwise(F.col("_y")),
        "longitude": F.when(F.col("_lambert"), F.col("_lon")).otherwise(F.col("_x")),
    })
    return contracts.violations(df, KEYS, contracts.normalized_rules())


def stage_normalize(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Normalize the clean rows; kept rows go to the normalized table behind
    its gate, unknown boroughs to rejects; the quality report is stored."""
    t = _t(spark, tables_dir)
    root = root or scratch_dir(spark, "normalize")
    with workspace(spark) as keep:
        kept = stages.clean_kept(t.building_export_rows, keep)
        store.StageTable(spark, f"{root}/quality_report").write(quality_report(kept, t.export_files, t.district_names))
        norm = stages.with_reasons(stages.normalize(kept, t.export_files, t.district_names))
        written = load.write_split(spark, root, "normalized", norm, contracts.normalized_rules(), "normalized")
    return written[0].unionByName(written[1]).select(*stages.NORMALIZED_COLUMNS)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality_report(_clean_kept(t), t.export_files, t.district_names)


def _normalized_kept(t: Tables) -> DataFrame:
    return stages.normalize(_clean_kept(t), t.export_files, t.district_names).where(F.col("status") == "kept")


def build_enriched_record(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                          version: str = profile.DEFAULT_VERSION) -> DataFrame:
    """Retrieval records of the normalized rows (no write)."""
    return stages.enrich(_normalized_kept(_t(spark, tables_dir)), run_instant, version)


def stage_enrich(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                 version: str = profile.DEFAULT_VERSION, root: str | None = None) -> DataFrame:
    """Retrieval records behind the enriched gate, written as JSON lines."""
    root = root or scratch_dir(spark, "enrich")
    records = stages.enrich(_normalized_kept(_t(spark, tables_dir)), run_instant, version)
    written = load.stage_write(spark, store.StageTable(spark, f"{root}/enriched"), records,
                               contracts.enriched_rules(), "enriched")
    store.write_jsonl(written, f"{root}/jsonl")
    return written


def contract_enriched(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT) -> DataFrame:
    """Failed required fields of the retrieval records."""
    records = build_enriched_record(spark, tables_dir, run_instant)
    v = contracts.violations(records, ["record_hash"], contracts.enriched_rules())
    return v.select("record_hash", F.col("column_name").alias("field"))


def export_to_retrieval_records(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                                version: str = profile.DEFAULT_VERSION, root: str | None = None) -> DataFrame:
    """The whole staged load, ingest to JSON lines, one record per distinct
    new source row."""
    t = _t(spark, tables_dir)
    run = load.StagedLoad(spark, root or scratch_dir(spark, "pipeline"), t.export_files, t.district_names,
                          t.ingested_records, run_instant, version)
    return run.run(t.building_export_rows).select(*stages.ENRICHED_COLUMNS)


def resume_after_stop(spark: SparkSession, tables_dir: str, stop_after: str = "clean",
                      run_instant: datetime = DEFAULT_RUN_INSTANT, root: str | None = None) -> DataFrame:
    """The staged load stopped after ``stop_after`` and started again with
    the same run instant; returns the final retrieval records."""
    t = _t(spark, tables_dir)
    root = root or scratch_dir(spark, "resume")

    def attempt() -> load.StagedLoad:
        return load.StagedLoad(spark, root, t.export_files, t.district_names, t.ingested_records, run_instant)

    try:
        attempt().run(t.building_export_rows, stop_after=stop_after)
    except load.StoppedAfter:
        pass
    out = attempt().run(t.building_export_rows)
    return out.select("id", "adresse", "arrondissement", "latitude", "longitude", "debut_travaux", "fin_travaux",
                      "text", "record_hash")


CURATED_COLUMNS = ["building_id", "nom_historique", "typologie", "adresse", "arrondissement", "latitude", "longitude",
                   "debut_travaux", "fin_travaux", "text", "record_hash", "updated_at", "is_active"]


def merge_into_curated(spark: SparkSession, tables_dir: str, run_instant: datetime = DEFAULT_RUN_INSTANT,
                       root: str | None = None) -> DataFrame:
    """Upsert the latest record of each building into the published table;
    the new table replaces the old one atomically, with counts stored."""
    t = _t(spark, tables_dir)
    # Each building's latest kept row first, so that no other summary is cleaned.
    dated = _normalized_kept(t).join(t.export_files.select("file_id", "exported_at"), "file_id", "left")
    last = dated.groupBy("identifiant_batiment").agg(F.max(F.struct("exported_at", *KEYS)).alias("last")).select("last.file_id", "last.line_no")
    cleaned = stages.clean(t.building_export_rows.join(last, KEYS, "left_semi"))
    records = stages.enrich(stages.normalize(cleaned, t.export_files, t.district_names), run_instant, keep=("file_id", "line_no"))
    records = records.where(F.col("id").isNotNull() & (F.col("id") != profile.PLACEHOLDER_ID))
    records = records.join(t.export_files.select("file_id", "exported_at"), "file_id", "left")
    payload = ["nom_historique", "typologie", "adresse", "arrondissement", "latitude", "longitude",
               "debut_travaux", "fin_travaux", "text", "record_hash"]
    latest = records.groupBy(F.col("id").alias("building_id")).agg(
        F.max(F.struct("exported_at", "file_id", "line_no", *payload)).alias("s")
    ).select("building_id", *[F.col(f"s.{c}").alias(f"src_{c}") for c in payload])
    target = t.curated_buildings.select(*CURATED_COLUMNS)
    merged = target.join(latest, "building_id", "full_outer")
    has_src = F.col("src_record_hash").isNotNull()
    has_tgt = F.col("record_hash").isNotNull()
    replace = has_src & (~has_tgt | (F.col("record_hash") != F.col("src_record_hash")))
    action = F.when(~has_tgt, F.lit("inserted")).when(replace, F.lit("updated")).otherwise(F.lit("unchanged"))
    out = merged.select(
        "building_id",
        *[F.when(replace, F.col(f"src_{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        F.when(replace, F.lit(run_instant).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(replace, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        action.alias("_action"),
    )
    root = root or scratch_dir(spark, "curated")
    published = store.StageTable(spark, f"{root}/curated_buildings")
    staged = f"{root}/_work/merge"
    out.write.parquet(staged)
    out = spark.read.parquet(staged)
    published.write(out.select(*CURATED_COLUMNS), mode="replace")
    store.StageTable(spark, f"{root}/merge_counts").write(
        out.groupBy(F.col("_action").alias("action")).agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return published.read().select(*CURATED_COLUMNS)


# --- versions across exports ---------------------------------------------------

def latest_building_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    snap = history.latest_snapshot(t.building_export_rows, t.export_files)
    return snap.select("building_id", "file_id", "line_no", "exported_at", "record_hash")


def export_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.change_capture(t.building_export_rows, t.export_files)


def building_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.version_history(t.building_export_rows, t.export_files)


def late_file_reprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.late_reprocessing(t.building_export_rows, t.export_files)


# --- audits ------------------------------------------------------------------------

def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.file_load_audit(t.building_export_rows, t.export_files)


def placeholder_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.placeholder_id_report(_t(spark, tables_dir).building_export_rows)


def hash_history_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.hash_reconciliation(t.building_export_rows, t.ingested_records)


def id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.id_name_conflicts(_t(spark, tables_dir).building_export_rows)


def shared_address_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.shared_address_groups(_t(spark, tables_dir).building_export_rows)


# --- summaries ---------------------------------------------------------------------

def district_heritage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.district_summary(_normalized_kept(t), t.district_names)


def construction_decade_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.decade_histogram(_t(spark, tables_dir).building_export_rows)


def _current_rows(t: Tables) -> DataFrame:
    """Each building's latest raw row, with its source columns."""
    snap = history.latest_snapshot(t.building_export_rows, t.export_files, payload=tuple(SOURCE), with_hash=False)
    return snap.drop("exported_at")


def typology_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    kept = stages.clean_kept(_current_rows(t))
    norm = stages.normalize(kept, t.export_files, t.district_names).where(F.col("status") == "kept")
    return analytics.typology_by_district(norm.withColumn("identifiant_batiment", F.col("building_id")))


def _current_clean(t: Tables) -> DataFrame:
    return stages.clean_kept(_current_rows(t))


def year_mentions_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current_clean(_t(spark, tables_dir))
    dated = cur.select("building_id", entity_struct(F.col("historique_sommaire")).alias("e")).select("building_id", "e.dates")
    return analytics.year_index(dated)


def entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of person names named in the same current building summary,
    with the number of buildings naming both."""
    cur = _current_clean(_t(spark, tables_dir))
    ents = cur.select("building_id", entity_struct(F.col("historique_sommaire")).alias("entities"))
    return analytics.person_cooccurrence(ents)


def approx_distinct_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_ids(_t(spark, tables_dir).building_export_rows)


def approx_year_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.approx_year_quantiles(t.building_export_rows, t.district_names)


# --- spatial -----------------------------------------------------------------------

def current_positions(t: Tables) -> DataFrame:
    """building_id, latitude, longitude of each building's latest row that
    has a position inside the box.

    Positions are computed on the rows and carried through the latest-row
    reduction, so the filter on them stays above the aggregate instead of
    being pushed into (and copying) the coordinate arithmetic."""
    located = positions(t.building_export_rows.select("file_id", "line_no", "identifiant_batiment", "centro_x", "centro_y"),
                        t.export_files)
    snap = history.latest_snapshot(located, t.export_files, payload=("latitude", "longitude"), with_hash=False)
    return snap.where(F.col("latitude").isNotNull()).select("building_id", "latitude", "longitude")


def nearby_heritage_pairs(spark: SparkSession, tables_dir: str, distance_m: float = 50.0) -> DataFrame:
    return spatial.pairs_within(current_positions(_t(spark, tables_dir)), distance_m)


def nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return spatial.nearest_neighbours(current_positions(_t(spark, tables_dir)), k)


def grid_density(spark: SparkSession, tables_dir: str, cell: float = 0.01) -> DataFrame:
    return spatial.grid_density(current_positions(_t(spark, tables_dir)), cell)


# --- graphs --------------------------------------------------------------------------

def _clean_name(name: F.Column) -> F.Column:
    """A name as the clean stage leaves it."""
    return tx.empty_to_null(tx.collapse_whitespace(tx.french_typography(tx.fix_encoding(name))))


def duplicate_building_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids linked by a shared address, or by the same cleaned name in the
    same borough, grouped into connected components."""
    rows = _t(spark, tables_dir).building_export_rows
    df = rows.select(
        building_id(F.col("identifiant_batiment")).alias("node"),
        audits.address_key(rows).alias("adresse_key"),
        F.lower(_clean_name(F.col("nom_historique"))).alias("name_key"),
        borough_key(F.col("arrondissement")).alias("borough_key"),
    ).where(F.col("node").isNotNull())
    by_address = df.where(F.col("adresse_key").isNotNull()).select(
        F.struct(F.col("adresse_key").alias("name"), F.lit(None).cast("string").alias("borough")).alias("group"), "node")
    by_name = df.where(F.col("name_key").isNotNull() & F.col("borough_key").isNotNull() & (F.col("borough_key") != "")).select(
        F.struct(F.col("name_key").alias("name"), F.col("borough_key").alias("borough")).alias("group"), "node")
    comps = graph.connected_components(graph.star_edges(by_address.unionByName(by_name)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("building_id"), F.col("component").alias("cluster_id"), "cluster_size")


def building_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of buildings linked when their latest rows share street name
    and start year."""
    t = _t(spark, tables_dir)
    snap = history.latest_snapshot(t.building_export_rows, t.export_files, payload=("voie", "debut_des_travaux"), with_hash=False)
    street = F.lower(unicode_trim(F.col("voie")))
    year = cast_year(F.col("debut_des_travaux"))
    group = F.when((street != "") & year.isNotNull(), F.struct(street.alias("street"), year.alias("year")))
    nodes = snap.select(F.col("building_id").alias("node"), group.alias("group"))
    return graph.group_link_rank(nodes).select(F.col("node").alias("building_id"), "rank")


# --- similarity and learning -----------------------------------------------------------

def near_duplicate_summaries(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    t = _t(spark, tables_dir)
    snap = history.latest_snapshot(t.building_export_rows, t.export_files, payload=("historique_sommaire",), with_hash=False)
    texts = snap.select("building_id", F.lower(tx.strip_html(F.col("historique_sommaire"))).alias("text"))
    docs = texts.select("building_id", similarity.shingles(F.col("text")).alias("shingles"))
    return similarity.near_duplicates(docs, threshold)


def _typology_docs(t: Tables) -> DataFrame:
    """Surveyed buildings, and each building's latest export row: the cleaned
    typology as label (null when missing), name plus stripped summary as text.
    Stored once because model fitting reads it several times."""
    columns = ("nom_historique", "typologie", "historique_sommaire")
    latest = history.latest_snapshot(t.building_export_rows, t.export_files, payload=columns, with_hash=False)
    rows = t.surveyed_buildings.select("survey_id", *columns).unionByName(latest.select("building_id", *columns), allowMissingColumns=True)
    return materialize(rows.select(
        "survey_id", "building_id", audits.cleaned_name(F.col("typologie")).alias("label_text"),
        F.concat_ws(" ", tx.fix_encoding(F.col("nom_historique")), tx.strip_html(tx.fix_encoding(F.col("historique_sommaire")))).alias("features_text"),
    ), "typology-docs")


def typology_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted typology of surveyed and exported buildings without one, and
    of the survey's held-out test rows, from a naive Bayes model of names and
    summaries that the survey teaches."""
    predictions, _ = learning.classify_typology(_typology_docs(_t(spark, tables_dir)))
    return predictions


def typology_model_quality(spark: SparkSession, tables_dir: str) -> dict:
    """Test accuracy and majority-class rate of the typology model."""
    return learning.classify_typology(_typology_docs(_t(spark, tables_dir)), evaluate=True)[1]


def _borough_sets(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(training, targets) for the borough model.  Training: rows kept by
    cleaning and normalization with a position in the box.  Targets: rows
    with a position whose borough is unknown or null.  The normalized
    positions are stored once, because model fitting reads its input several
    times."""
    cleaned = stages.clean(t.building_export_rows)
    norm = stages.normalize(cleaned.withColumn("_clean_status", F.col("status")), t.export_files, t.district_names)
    norm = materialize(norm.select("file_id", "line_no", "latitude", "longitude", "district_id", "status", "_clean_status"),
                       "borough-positions").where(F.col("latitude").isNotNull())
    training = norm.where((F.col("_clean_status") == "kept") & (F.col("status") == "kept"))
    targets = norm.where(F.col("district_id").isNull())
    return training, targets


def borough_from_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted official borough of rows with a position but no known
    borough, from a model of the rows whose borough is known."""
    training, targets = _borough_sets(_t(spark, tables_dir))
    predictions, _ = learning.borough_from_position(training, targets)
    return predictions


def borough_model_quality(spark: SparkSession, tables_dir: str) -> dict:
    """Holdout accuracy of the borough model (20% of training rows, chosen
    by a hash of file and line)."""
    training, targets = _borough_sets(_t(spark, tables_dir))
    return learning.borough_from_position(training, targets, evaluate=True)[1]
