"""Default profile: the column layout, bounds and vocabularies of the
heritage-building register.  Every operator takes these as parameters, so a
different register only needs a different profile."""

from __future__ import annotations

# The 15 source columns of a register export, in file order.
SOURCE_COLUMNS = (
    "identifiant_batiment",
    "nom_historique",
    "typologie",
    "no_civique",
    "civique_max",
    "type_de_voie",
    "voie",
    "est_ouest",
    "arrondissement",
    "debut_des_travaux",
    "fin_des_travaux",
    "historique_sommaire",
    "lien",
    "centro_x",
    "centro_y",
)

# Text columns repaired for mis-decoded UTF-8.
REPAIRED_COLUMNS = (
    "nom_historique",
    "typologie",
    "voie",
    "arrondissement",
    "historique_sommaire",
)

# Columns that receive French typography.
TYPOGRAPHY_COLUMNS = ("nom_historique", "voie", "historique_sommaire")

# Placeholder id the register writes when a building has no real id.
PLACEHOLDER_ID = "0000-00-0000-00"

# City bounding box in degrees, edges included.
LAT_MIN, LAT_MAX = 45.3, 45.8
LON_MIN, LON_MAX = -74.1, -73.4

# Plausible construction years, inclusive.
YEAR_MIN, YEAR_MAX = 1600, 2030

# Coordinate systems a file may declare.
WGS84 = "EPSG:4326"
QUEBEC_LAMBERT = "EPSG:32198"

# Fields required non-null at the raw stage.
RAW_REQUIRED = ("record_hash", "ingested_at", "source_file", "pipeline_version")
RAW_PRESENT = (
    "identifiant_batiment",
    "nom_historique",
    "voie",
    "arrondissement",
    "record_hash",
    "ingested_at",
    "source_file",
    "pipeline_version",
)
# Fields required non-null once cleaned.
CLEAN_REQUIRED = ("identifiant_batiment", "nom_historique", "voie", "arrondissement")

DEFAULT_VERSION = "0.1.0"
