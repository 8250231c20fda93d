"""The four load stages as DataFrame transforms.

* ingest    - fingerprint each row, keep rows whose fingerprint is not stored,
              stamp lineage;
* clean     - HTML to text, encoding repair, typography, whitespace, empty to
              null; reject rows missing required fields;
* normalize - street type, direction, borough spelling, coordinates, years;
              reject unknown boroughs;
* enrich    - address line, entity lists and lineage into retrieval records.

Each function here is pure: it returns rows with a ``status`` (and reasons)
and leaves writing, gates and restarts to ``plans.load``.  No stage shuffles
except for the small-table joins of the borough vocabulary and file metadata.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions import text as tx
from recordprep.functions.entities import extract_entities
from recordprep.functions.normalize import (
    cast_year,
    format_address,
    normalize_direction,
    normalize_street_type,
)
from recordprep.operators.boroughs import split_by_borough
from recordprep.operators.incremental import new_rows, stamp_lineage, with_record_hash
from recordprep.operators.positions import positions
from recordprep.sources.store import materialize

SOURCE = list(profile.SOURCE_COLUMNS)


def ingest(rows: DataFrame, files: DataFrame, known: DataFrame, run_instant: datetime,
           version: str = profile.DEFAULT_VERSION) -> DataFrame:
    """New raw rows: hashed, not among ``known`` fingerprints, stamped."""
    hashed = with_record_hash(rows)
    fresh = new_rows(hashed, known)
    return stamp_lineage(fresh, files, run_instant, version)


def clean_text(df: DataFrame, columns=SOURCE) -> DataFrame:
    """The cleaning steps in order, one projection per step so that each
    expression stays small."""
    df = df.withColumn("historique_sommaire", tx.remove_tags(F.col("historique_sommaire")))
    df = df.withColumn("historique_sommaire", tx.decode_entities(F.col("historique_sommaire")))
    df = df.withColumns({c: tx.fix_encoding(F.col(c)) for c in columns})
    typed = [c for c in columns if c not in ("identifiant_batiment", "lien")]
    df = df.withColumns({c: tx.french_typography(F.col(c)) for c in typed})
    df = df.withColumns({c: tx.collapse_whitespace(F.col(c)) for c in columns})
    return df.withColumns({c: tx.empty_to_null(F.col(c)) for c in columns})


def clean(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``status`` ('kept' or 'rejected') and ``reasons``
    ('missing_<column>' for each required column that is null after
    cleaning).  ``record_hash`` is the raw row's fingerprint, added when the
    input does not carry it."""
    if "record_hash" not in raw.columns:
        raw = with_record_hash(raw)
    cleaned = clean_text(raw)
    reasons = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in profile.CLEAN_REQUIRED
    ]))
    return cleaned.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("kept")).otherwise(F.lit("rejected"))
    )


def clean_kept(raw: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """The rows that ``clean`` keeps, stored by ``keep`` before they are filtered.

    Spark would move the filter below the cleaning and so repeat all steps for the
    required columns inside its condition, many times over."""
    return keep(clean(raw), "cleaned-rows").where(F.col("status") == "kept")


def normalize(cleaned: DataFrame, files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Typed, validated rows with ``status`` and ``district_id``.

    Street type lowercased, direction spelled out, borough matched to its
    official spelling (else 'rejected'), coordinates converted and
    box-checked, years cast.  ``centro_x``/``centro_y`` give way to
    ``latitude``/``longitude``."""
    df = cleaned.drop("status", "reasons")
    df = df.withColumns({
        "type_de_voie": normalize_street_type(F.col("type_de_voie")),
        "est_ouest": normalize_direction(F.col("est_ouest")),
        "debut_des_travaux": cast_year(F.col("debut_des_travaux")),
        "fin_des_travaux": cast_year(F.col("fin_des_travaux")),
    })
    df = positions(df, files).drop("coord_system", "centro_x", "centro_y")
    return split_by_borough(df, vocabulary)


def with_reasons(normalized: DataFrame) -> DataFrame:
    """``normalized`` with the ``reasons`` for which rows were rejected."""
    return normalized.withColumn("reasons", F.when(F.col("status") == "rejected", F.array(F.lit("unknown_borough"))))


NORMALIZED_COLUMNS = [
    "file_id", "line_no", "identifiant_batiment", "nom_historique", "typologie", "no_civique",
    "civique_max", "type_de_voie", "voie", "est_ouest", "arrondissement", "debut_des_travaux",
    "fin_des_travaux", "historique_sommaire", "lien", "latitude", "longitude", "record_hash", "status",
]

ENRICHED_COLUMNS = [
    "id", "nom_historique", "typologie", "adresse", "arrondissement", "latitude", "longitude",
    "debut_travaux", "fin_travaux", "text", "entities", "record_hash", "ingested_at", "pipeline_version",
]


def enrich(normalized: DataFrame, run_instant: datetime, version: str = profile.DEFAULT_VERSION,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Retrieval records: renamed, nested, with the address line and entity
    lists.  ``keep`` carries extra input columns (such as file keys) along."""
    text = F.coalesce(F.col("historique_sommaire"), F.lit(""))
    return normalized.select(
        F.col("identifiant_batiment").alias("id"),
        "nom_historique",
        "typologie",
        format_address(F.col("no_civique"), F.col("type_de_voie"), F.col("voie"), F.col("est_ouest")).alias("adresse"),
        "arrondissement",
        "latitude",
        "longitude",
        F.col("debut_des_travaux").alias("debut_travaux"),
        F.col("fin_des_travaux").alias("fin_travaux"),
        text.alias("text"),
        extract_entities(text).alias("entities"),
        "record_hash",
        F.lit(run_instant).cast("timestamp").alias("ingested_at"),
        F.lit(version).alias("pipeline_version"),
        *keep,
    )
