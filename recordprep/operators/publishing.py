"""What search and editing build on the published table: consolidated records,
withdrawal candidates, a keyword index and retrieval passages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.entities import extract_entities
from recordprep.functions.normalize import format_address, unicode_trim
from recordprep.functions.text import without_accents
from recordprep.operators.common import building_id
from recordprep.sources.store import materialize

# BM25: how soon further occurrences stop counting, and how much long texts
# are marked down.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def consolidate(normalized: DataFrame, files: DataFrame) -> DataFrame:
    """One record per building with each field's most recent value that is not
    null, so that a later export without a value never removes a known one.

    ``carried`` names the fields taken from an earlier row than the last.  Each
    field is a ``max`` over a struct, so one pass with map-side aggregation
    finds all of them."""
    order = ("exported_at", "file_id", "line_no")
    rows = normalized.join(files.select("file_id", "exported_at").distinct(), "file_id").where(
        F.col("identifiant_batiment") != profile.PLACEHOLDER_ID
    ).select(
        F.col("identifiant_batiment").alias("building_id"), F.struct(*order).alias("at"), "nom_historique",
        format_address(F.col("no_civique"), F.col("type_de_voie"), F.col("voie"), F.col("est_ouest")).alias("adresse"),
        "arrondissement", "typologie", F.when(F.col("latitude").isNotNull(), F.struct("latitude", "longitude")).alias("latitude"),
        F.col("debut_des_travaux").alias("debut_travaux"), F.col("fin_des_travaux").alias("fin_travaux"),
        F.col("historique_sommaire").alias("text"),
    )
    kept = ("typologie", "latitude", "debut_travaux", "fin_travaux", "text")
    latest = rows.groupBy("building_id").agg(
        F.max(F.struct("at", "nom_historique", "arrondissement", "adresse")).alias("last"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value")))).alias(c) for c in kept],
    )
    carried = F.array_compact(F.array(*[F.when(F.col(f"{c}.at") != F.col("last.at"), F.lit(c)) for c in kept]))
    return latest.select(
        "building_id", "last.nom_historique", F.col("typologie.value").alias("typologie"), "last.adresse", "last.arrondissement",
        "latitude.value.latitude", "latitude.value.longitude", F.col("debut_travaux.value").alias("debut_travaux"),
        F.col("fin_travaux.value").alias("fin_travaux"), F.col("text.value").alias("text"), carried.alias("carried"),
    )


def withdrawals(curated: DataFrame, rows: DataFrame, files: DataFrame, since: datetime) -> DataFrame:
    """Active published buildings that no file exported at or after ``since``
    holds, with the instant of the last export that did."""
    exported = (
        rows.select("file_id", building_id(F.col("identifiant_batiment")).alias("_id"))
        .where("_id IS NOT NULL")
        .join(files.select("file_id", "exported_at"), "file_id")
        .groupBy("_id").agg(F.max("exported_at").alias("last_exported_at"))
    )
    active = curated.where("is_active").select(
        "building_id", "nom_historique", "arrondissement", "updated_at", unicode_trim(F.col("building_id")).alias("_id")
    ).distinct()
    gone = F.col("last_exported_at").isNull() | (F.col("last_exported_at") < F.lit(since).cast("timestamp"))
    return active.join(exported, "_id", "left").where(gone).drop("_id")


def search_terms(text: Column) -> Column:
    """Lower-case runs of letters and digits, without accents."""
    return F.regexp_extract_all(without_accents(F.lower(text)), F.lit(r"[\p{L}\p{N}]+"), 0)


def keyword_index(curated: DataFrame) -> DataFrame:
    """(term, building_id, occurrences, weight) with BM25 weights.

    Terms are counted per building before any shuffle by term, and a term's
    number of buildings is joined back, so a word that nearly every text has
    never gathers its postings in one task."""
    text = F.concat_ws(" ", "nom_historique", "text")
    docs = materialize(curated.where("is_active").select("building_id", search_terms(text).alias("terms")), "search-terms")
    n_docs, mean = docs.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    postings = docs.select("building_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
    postings = materialize(
        postings.groupBy("building_id", "length", "term").agg(F.count(F.lit(1)).alias("occurrences")), "postings"
    )
    holding = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("occurrences") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    return postings.join(holding, "term").select(
        "term", "building_id", "occurrences", (rarity * F.col("occurrences") * (SATURATION + 1) / damped).alias("weight")
    )


def passages(curated: DataFrame, length: int, overlap: int) -> DataFrame:
    """Active buildings' texts as passages of ``length`` words, each sharing
    ``overlap`` words with the one before, with the building's facts and the
    entities that the passage names.  A text without words has none."""
    if not 0 <= overlap < length:
        raise ValueError("the overlap must be shorter than a passage")
    step = length - overlap
    facts = ["nom_historique", "adresse", "arrondissement", "latitude", "longitude"]
    words = curated.where("is_active").select(
        "building_id", *facts, F.regexp_extract_all("text", F.lit(r"[^\p{IsWhite_Space}]+"), 0).alias("words")
    ).where(F.size("words") > 0)
    last = F.greatest(F.lit(0), F.ceil((F.size("words") - length) / step)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i * step + 1, length))
    out = words.select("building_id", *facts, F.posexplode(cut).alias("passage_no", "words"))
    out = out.withColumn("passage", F.array_join("words", " "))
    return out.withColumn("e", extract_entities(F.col("passage"))).select(
        "building_id", "passage_no", "passage", F.size("words").alias("n_words"), *facts, "e.dates", "e.persons", "e.orgs", "e.locations"
    )
