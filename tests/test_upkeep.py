"""Jobs around the staged load, on small tables that each test makes up."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

import pytest

from recordprep import profile
from recordprep.operators import contracts, publishing
from recordprep.plans import jobs
from recordprep.session import scratch_dir
from recordprep.sources.store import StageTable

SOURCE = list(profile.SOURCE_COLUMNS)
FILES = "file_id long, file_name string, coord_system string, exported_at timestamp, landed_at timestamp"


def day(n: int) -> datetime:
    return datetime(2026, 1, n, tzinfo=timezone.utc)


def line(file_id: int, line_no: int, building: str | None, **values) -> dict:
    full = dict.fromkeys(SOURCE) | {"nom_historique": "Maison", "voie": "Rue X", "arrondissement": "Ville-Marie"}
    return {"file_id": file_id, "line_no": line_no} | full | {"identifiant_batiment": building} | values


def row_hash(row: dict) -> str:
    return hashlib.sha256(json.dumps({c: row[c] for c in SOURCE}, sort_keys=True, ensure_ascii=False).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    return [
        line(1, 1, "A", typologie="Église", debut_des_travaux="1900", historique_sommaire="vieux"),
        line(1, 2, "B", arrondissement="Atlantide"),
        line(1, 3, "0000-00-0000-00"),
        line(2, 1, " A ", typologie=None, debut_des_travaux="1901", historique_sommaire="vieux"),
        line(2, 1, " A ", typologie=None, debut_des_travaux="1901", historique_sommaire="vieux"),  # repeated
        line(2, 2, "C", nom_historique=None, voie=None),
        line(3, 1, "A", typologie="", debut_des_travaux="1", historique_sommaire="vieux "),
        line(9, 1, "A", typologie="Gare"),  # of an unknown file
    ]


@pytest.fixture(scope="module")
def tables(spark, rows) -> str:
    folder = scratch_dir(spark, "made-tables")
    schema = "file_id long, line_no int, " + ", ".join(f"{c} string" for c in SOURCE)
    put = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    put("building_export_rows", [tuple(r.values()) for r in [{k: r[k] for k in ("file_id", "line_no", *SOURCE)} for r in rows]], schema)
    put("export_files", [(i, f"{i}.csv", "wgs84", day(i), day(10 - i)) for i in (1, 2, 3)], FILES)
    put("district_names", [(1, "Ville-Marie", "VM")], "district_id long, official_name string, short_code string")
    known = [(row_hash(rows[0]), "0.0.9"), (row_hash(rows[1]), "0.0.9"), ("gone", "0.0.9"), (row_hash(rows[5]), "0.1.0"), (row_hash(rows[5]), "0.0.9")]
    put("ingested_records", [(h, day(1), "f", v) for h, v in known], "record_hash string, ingested_at timestamp, source_file string, pipeline_version string")
    return folder


def test_passages_cover_every_word(spark):
    texts = {"a": " ".join(f"w{i}" for i in range(23)), "b": "", "c": "one two", "d": " ".join("x" * 10)}
    schema = "building_id string, text string, is_active boolean, nom_historique string, adresse string, arrondissement string, latitude double, longitude double"
    curated = spark.createDataFrame([(k, v, True, "n", None, "b", None, None) for k, v in texts.items()], schema)
    found = {(r.building_id, r.passage_no): r for r in publishing.passages(curated, 10, 2).collect()}
    assert {k: r.n_words for k, r in found.items()} == {("a", 0): 10, ("a", 1): 10, ("a", 2): 7, ("c", 0): 2, ("d", 0): 10}
    assert found["a", 2].passage == " ".join(f"w{i}" for i in range(16, 23)) and found["a", 0].persons == []


def test_csv_folder_loads_mixed_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes('Nom , B\nÉglise,NA\n"NA",\nshort\nx,y\n'.encode())
    (tmp_path / "2.csv").write_bytes('b,nom\r\n" v ","caf\xe9 ""q"""\r\n'.encode("latin-1"))
    found = {(r.source_file, r.record_no): r for r in jobs.csv_folder_load(spark, str(tmp_path)).collect()}
    expected = {
        ("1.csv", 1): {"nom": "Église", "b": None}, ("1.csv", 2): {"nom": None, "b": None}, ("1.csv", 3): {"nom": "short", "b": None},
        ("1.csv", 4): {"nom": "x", "b": "y"}, ("2.csv", 1): {"nom": 'café "q"', "b": " v "},
    }
    assert {k: r["values"] for k, r in found.items()} == expected
    for key, values in expected.items():
        text = json.dumps({k: "nan" if v is None else v for k, v in values.items()}, sort_keys=True, ensure_ascii=False)
        assert found[key].record_hash == hashlib.sha256(text.encode()).hexdigest()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.csv_folder_load(spark, str(tmp_path / "absent"))


def test_strict_mode_writes_nothing(spark, tables, tmp_path):
    (tmp_path / "1.csv").write_text("nom,b\nx,\n")
    root = scratch_dir(spark, "strict-test")
    with pytest.raises(contracts.ContractViolation):
        jobs.csv_folder_load(spark, str(tmp_path), required=("b",), strict=True, root=root)
    with pytest.raises(contracts.ContractViolation):
        jobs.contract_clean(spark, tables, strict=True, root=root)
    assert StageTable(spark, f"{root}/loaded").is_empty() and StageTable(spark, f"{root}/valid").is_empty()
    jobs.contract_clean(spark, tables, root=root)
    assert StageTable(spark, f"{root}/rejected").read().count() == 1
