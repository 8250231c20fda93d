"""The staged load on storage: gates, restarts, idempotent re-runs, the
published-table merge and the stage-table replace."""

from __future__ import annotations

import collections
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from recordprep.operators import contracts
from recordprep.plans import jobs
from recordprep.sources import store

R = datetime(2026, 7, 1, tzinfo=timezone.utc)


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="recordprep-test-")


def test_missing_column_fails_whole_table(spark):
    df = spark.createDataFrame([("x",)], "record_hash string")
    with pytest.raises(contracts.ContractViolation):
        contracts.require_columns(df, ["record_hash", "ingested_at"], "raw")


def test_normalized_gate_on_out_of_range(spark):
    df = spark.createDataFrame([("i", "n", "v", "b", "h", None, None), ("i", "n", "v", "b", "h", 43.6532, -73.6)],
                               "identifiant_batiment string, nom_historique string, voie string, arrondissement string, "
                               "record_hash string, latitude double, longitude double")
    assert contracts.violations(df.limit(1), ["record_hash"], contracts.normalized_rules()).count() == 0
    with pytest.raises(contracts.ContractViolation):
        contracts.gate(df, contracts.normalized_rules(), "normalized")


@pytest.mark.parametrize("stop_after", ["ingest", "clean", "normalize"])
def test_restart_after_stop_equals_one_run(spark, sf0001, stop_after):
    t = jobs._t(spark, sf0001)
    whole = jobs.export_to_retrieval_records(spark, sf0001, root=fresh_root())
    resumed = jobs.resume_after_stop(spark, sf0001, stop_after=stop_after, root=fresh_root())
    cols = resumed.columns
    assert collections.Counter(map(tuple, resumed.collect())) == collections.Counter(map(tuple, whole.select(*cols).collect()))
    assert resumed.count() == resumed.select("record_hash").distinct().count()
    del t


def test_clean_split_keeps_every_row(spark, sf0001):
    rows = jobs._t(spark, sf0001).building_export_rows
    out = jobs.stage_clean(spark, sf0001, root=fresh_root())
    assert out.count() == rows.count()
    rejected = out.where("status = 'rejected'")
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert out.where("status = 'kept'").where(F.size("reasons") > 0).count() == 0


def test_merge_into_curated(spark, sf001):
    t = jobs._t(spark, sf001)
    before = {r.building_id: r for r in t.curated_buildings.collect()}
    after = {r.building_id: r for r in jobs.merge_into_curated(spark, sf001, root=fresh_root()).collect()}
    assert set(before) <= set(after)
    for b, old in before.items():
        new = after[b]
        if new.updated_at != R.replace(tzinfo=None):
            assert tuple(new) == tuple(old)
        else:
            assert new.is_active and new.record_hash != old.record_hash
    for b in set(after) - set(before):
        assert after[b].is_active and after[b].updated_at == R.replace(tzinfo=None)


def test_stage_table_replace_and_append(spark, sf0001):
    rows = jobs._t(spark, sf0001).building_export_rows
    table = store.StageTable(spark, fresh_root() + "/t")
    table.write(rows, "replace")
    table.write(rows.limit(5), "append")
    assert table.read().count() == rows.count() + 5
    table.write(rows.limit(3), "replace")
    assert table.read().count() == 3


def test_jsonl_round_trip(spark, sf001):
    got = jobs.jsonl_sink(spark, sf001, root=fresh_root() + "/j")
    src = jobs._t(spark, sf001).curated_buildings
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, src.collect()))
