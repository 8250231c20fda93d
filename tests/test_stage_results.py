"""What the stages and summaries return for a few made-up export rows; every
expected value is written out."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from recordprep.plans import jobs, stages
from recordprep.profile import SOURCE_COLUMNS
from recordprep.session import scratch_dir

RUN = datetime(2026, 7, 1, tzinfo=timezone.utc)
FILES = "file_id long, file_name string, coord_system string, exported_at timestamp, landed_at timestamp"
HISTORY = "record_hash string, ingested_at timestamp, source_file string, pipeline_version string"


def line(file_id: int, line_no: int, **values) -> tuple:
    row = dict.fromkeys(SOURCE_COLUMNS) | {"nom_historique": "Maison", "voie": "McGill", "arrondissement": "Ville-Marie"} | values
    return (file_id, line_no, *[row[c] for c in SOURCE_COLUMNS])


ROWS = [
    line(1, 1, identifiant_batiment="A", nom_historique=" Maison  Roy ", typologie="Maison", no_civique="365", type_de_voie="Rue", est_ouest="E",
         arrondissement="ville-marie", debut_des_travaux="1846.0", fin_des_travaux="1599", centro_x="-73.55", centro_y="45.5",
         historique_sommaire="<p>B&acirc;tie en 1846 pour le notaire Jean Roy.</p> Acquis par Anne Roy, juge, en 1846."),
    line(1, 2, identifiant_batiment="B", arrondissement="Atlantide", debut_des_travaux="vers 1900"),
    line(1, 3, identifiant_batiment="C", voie=" "),
    line(2, 1, identifiant_batiment="D", nom_historique="Gare", typologie="Gare", arrondissement="Ville–Marie", debut_des_travaux="1850", centro_x="abc",
         centro_y="45.5", est_ouest="nord", historique_sommaire="Le notaire Jean Roy et le juge Anne Roy, en 1700 et 1846."),
    line(2, 2, identifiant_batiment="E", arrondissement="Lachine", debut_des_travaux="9999", centro_x="-99", centro_y="45.5"),
    line(2, 3, identifiant_batiment="A", nom_historique="Maison Roy", typologie="Maison", debut_des_travaux="1846"),
    line(2, 4, identifiant_batiment=None, nom_historique=None),
]


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = scratch_dir(spark, "made-tables")
    put = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    put("building_export_rows", ROWS, "file_id long, line_no int, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    put("export_files", [(i, f"{i}.csv", "EPSG:4326", datetime(2026, i, 1, tzinfo=timezone.utc), RUN) for i in (1, 2)], FILES)
    put("district_names", [(1, "Ville-Marie", "VM"), (2, "Lachine", "LA"), (3, "Anjou", "AN")], "district_id long, official_name string, short_code string")
    put("ingested_records", [], HISTORY)
    header = "identifiant_batiment, Nom_historique,voie"
    files = [(1, "a.csv", RUN, f"{header}\nX,MontrÃ©al,b\nY,ok,b\n".encode()), (2, "b.csv", RUN, f"{header}\nX,\xe9,b\n".encode("latin-1"))]
    put("inbox_files", files, "file_id long, file_name string, received_at timestamp, content binary")
    return folder


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stage_normalize(spark, tables):
    got = {(r.file_id, r.line_no): r for r in jobs.stage_normalize(spark, tables).collect()}
    assert {k: r.status for k, r in got.items()} == {(1, 1): "kept", (1, 2): "rejected", (2, 1): "kept", (2, 2): "kept", (2, 3): "kept"}
    r = got[1, 1]
    assert (r.nom_historique, r.type_de_voie, r.est_ouest, r.arrondissement) == ("Maison Roy", "rue", "Est", "Ville-Marie")
    assert (r.debut_des_travaux, r.fin_des_travaux, r.latitude, r.longitude) == (1846, None, 45.5, -73.55)
    assert (got[1, 2].arrondissement, got[1, 2].debut_des_travaux) == ("Atlantide", None)
    assert (got[2, 1].arrondissement, got[2, 1].est_ouest, got[2, 1].latitude) == ("Ville-Marie", "nord", None)
    assert (got[2, 2].debut_des_travaux, got[2, 2].latitude) == (None, None)


def test_data_quality_report(spark, tables):
    assert rows(jobs.data_quality_report(spark, tables)) == [
        ("arrondissement", "known_borough", 1, 5), ("centro_x", "coordinate", 2, 5), ("debut_des_travaux", "year", 2, 5),
        ("est_ouest", "direction", 1, 5), ("fin_des_travaux", "year", 1, 5),
    ]


@pytest.mark.parametrize("job", [jobs.stage_enrich, jobs.build_enriched_record])
def test_enriched_records(spark, tables, job):
    got = {(r.id, r.debut_travaux, r.latitude): r for r in job(spark, tables, run_instant=RUN).collect()}
    assert set(got) == {("A", 1846, 45.5), ("A", 1846, None), ("D", 1850, None), ("E", None, None)}
    r = got["A", 1846, 45.5]
    assert (r.adresse, r.text) == ("365, rue McGill Est", "Bâtie en 1846 pour le notaire Jean Roy. Acquis par Anne Roy, juge, en 1846.")
    assert r.entities.asDict() == {"persons": ["Jean Roy", "Anne Roy"], "orgs": [], "dates": ["1846"], "locations": []}
    assert (len(r.record_hash), r.pipeline_version) == (64, "0.1.0")
    assert got["E", None, None].text == ""


def test_contracts(spark, tables):
    typed = {(r.file_id, r.line_no): r for r in jobs.contract_typed_record(spark, tables).collect()}
    assert len(typed) == len(ROWS)
    assert (typed[1, 1].debut_des_travaux, typed[1, 1].fin_des_travaux, typed[1, 1].centro_x, typed[1, 1].lost) == (1846, 1599, -73.55, [])
    assert (typed[1, 2].lost, typed[2, 1].lost) == (["debut_des_travaux"], ["centro_x"])
    assert set(typed[2, 4].missing) == {"identifiant_batiment", "nom_historique"} and typed[2, 1].missing == []
    assert jobs.contract_enriched(spark, tables).count() == 0
    assert jobs.contract_raw(spark, tables).count() == 0 and jobs.contract_normalized(spark, tables).count() == 1


def test_summaries(spark, tables):
    assert rows(jobs.district_heritage_summary(spark, tables)) == [
        (1, "Ville-Marie", 3, 2, 1 / 3, 1846, 1846), (2, "Lachine", 1, 1, 0.0, None, None), (3, "Anjou", 0, 0, None, None, None),
    ]
    assert rows(jobs.typology_by_district(spark, tables)) == [("Lachine", None, 1, 1.0), ("Ville-Marie", "Gare", 1, 0.5), ("Ville-Marie", "Maison", 1, 0.5)]
    assert rows(jobs.year_mentions_index(spark, tables)) == [("1700", 1, ["D"]), ("1846", 1, ["D"])]  # A's latest row has no summary
    assert rows(jobs.entity_cooccurrence(spark, tables)) == [("Anne Roy", "Jean Roy", 1)]
    assert rows(jobs.id_name_conflicts(spark, tables)) == []


def test_received_files(spark, tables):
    assert rows(jobs.missing_source_columns(spark, tables)) == sorted(
        (i, c) for i in (1, 2) for c in SOURCE_COLUMNS if c not in ("identifiant_batiment", "nom_historique", "voie"))
    assert rows(jobs.inbox_encoding_audit(spark, tables)) == [(1, "UTF-8", 1, True), (2, "ISO-8859-1", 0, True)]


def test_merge_takes_the_latest_version(spark, tables):
    columns = ", ".join(f"{c} string" for c in ("building_id", "nom_historique", "typologie", "adresse", "arrondissement"))
    schema = f"{columns}, latitude double, longitude double, debut_travaux int, fin_travaux int, text string, record_hash string, updated_at timestamp, is_active boolean"
    old = datetime(2020, 1, 1, tzinfo=timezone.utc)
    curated = [("A", "old", None, "x", "y", None, None, None, None, "", "h1", old, False), ("Z", "kept", None, "x", "y", None, None, None, None, "", "h2", old, True)]
    spark.createDataFrame(curated, schema).write.parquet(f"{tables}/curated_buildings.parquet")
    got = {r.building_id: r for r in jobs.merge_into_curated(spark, tables, run_instant=RUN).collect()}
    assert set(got) == {"A", "D", "E", "Z"}
    assert (got["A"].nom_historique, got["A"].latitude, got["A"].text, got["A"].is_active) == ("Maison Roy", None, "", True)  # of file 2, not file 1
    assert got["A"].updated_at.date() == date(2026, 7, 1) and got["Z"].nom_historique == "kept" and got["Z"].updated_at.year == 2020


def test_kept_rows_are_cleaned_once(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/building_export_rows.parquet")
    kept = stages.clean_kept(rows)
    assert "regexp" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert kept.count() == sum(r.status == "kept" for r in stages.clean(rows).select("status").collect())
