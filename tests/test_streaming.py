"""Streaming loads end in the same state as their batch counterparts and
survive restarts."""

from __future__ import annotations

import collections
import tempfile

import pytest

from recordprep.plans import jobs
from recordprep.streaming import jobs as streaming


def test_current_state_equals_snapshot(spark, sf001):
    root = tempfile.mkdtemp(prefix="recordprep-stream-")
    streamed = streaming.streaming_current_state(spark, sf001, root=root)
    batch = jobs.latest_building_snapshot(spark, sf001)
    assert collections.Counter(map(tuple, streamed.collect())) == collections.Counter(map(tuple, batch.collect()))
    again = streaming.streaming_current_state(spark, sf001, root=root)
    assert again.count() == batch.count()


def test_inbox_stream_stores_each_hash_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="recordprep-stream-")
    first = streaming.streaming_inbox_ingest(spark, sf001, root=root)
    second = streaming.streaming_inbox_ingest(spark, sf001, root=root)
    assert first.count() == second.count() == first.select("record_hash").distinct().count()
    batch = jobs.ingest_inbox_files(spark, sf001, root=tempfile.mkdtemp(prefix="recordprep-stream-"))
    assert {r.record_hash for r in batch.collect()} == {r.record_hash for r in first.collect()}


def test_landing_counts(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    expected = con.sql(f"""
        SELECT date_trunc('day', f.landed_at) AS d, count(*) AS n, count(DISTINCT r.file_id) AS nf,
               count(*) FILTER (WHERE epoch_us(f.landed_at) - epoch_us(f.exported_at) > 48 * 3600000000) AS late
        FROM read_parquet('{sf001}/building_export_rows.parquet') r
        JOIN read_parquet('{sf001}/export_files.parquet') f USING (file_id) GROUP BY 1""").fetchall()
    got = streaming.streaming_landing_counts(spark, sf001, root=tempfile.mkdtemp(prefix="recordprep-stream-")).collect()
    def norm(rows):
        return sorted((r[0].replace(tzinfo=None), r[1], r[2], r[3]) for r in rows)

    assert norm(got) == norm(expected)


@pytest.mark.parametrize("many", [16, 2])
def test_streams_over_files_arriving_in_several_batches(spark, sf001, monkeypatch, many):
    monkeypatch.setattr(streaming, "MANY_SNAPSHOTS", many)
    monkeypatch.setattr(streaming, "BATCH_BYTES", 1)  # one file in each batch
    rows = spark.read.parquet(f"{sf001}/building_export_rows.parquet")
    ids = sorted(r.file_id for r in rows.select("file_id").distinct().collect())
    landing = tempfile.mkdtemp(prefix="recordprep-landing-")
    # Files land out of order: the newest exports first, then the older ones.
    groups = [ids[len(ids) // 2:], ids[: len(ids) // 4], ids[len(ids) // 4: len(ids) // 2]]
    for n, group in enumerate(groups):
        rows.where(rows.file_id.isin(group)).coalesce(1).write.parquet(f"{landing}/arrival-{n}")
    flat = tempfile.mkdtemp(prefix="recordprep-landing-flat-")
    import glob
    import shutil

    for n in range(len(groups)):
        part = glob.glob(f"{landing}/arrival-{n}/*.parquet")[0]
        shutil.copy(part, f"{flat}/arrival-{n}.parquet")
    root = tempfile.mkdtemp(prefix="recordprep-stream-")
    state = streaming.streaming_current_state(spark, sf001, root=root, landing_dir=flat)
    batch = jobs.latest_building_snapshot(spark, sf001)
    assert collections.Counter(map(tuple, state.collect())) == collections.Counter(map(tuple, batch.collect()))
    again = streaming.streaming_current_state(spark, sf001, root=root, landing_dir=flat)
    assert collections.Counter(map(tuple, again.collect())) == collections.Counter(map(tuple, batch.collect()))
    counts = streaming.streaming_landing_counts(spark, sf001, root=tempfile.mkdtemp(prefix="recordprep-stream-"),
                                                landing_dir=flat)
    single = streaming.streaming_landing_counts(spark, sf001, root=tempfile.mkdtemp(prefix="recordprep-stream-"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, single.collect()))


def test_current_state_lies_in_its_table_only(spark, sf0001):
    root = tempfile.mkdtemp(prefix="recordprep-stream-")
    assert streaming.streaming_current_state(spark, sf0001, root=root).count() > 0
    assert "offsets" in streaming.store.list_dirs(spark, f"{root}/_checkpoint")
    assert "state" not in streaming.store.list_dirs(spark, f"{root}/_checkpoint")


@pytest.mark.parametrize("size, batches", [(1 << 30, 1), (1, 4)])
def test_batches_follow_the_amount_of_data(spark, sf0001, monkeypatch, size, batches):
    monkeypatch.setattr(streaming, "BATCH_BYTES", size)
    landing, root = (tempfile.mkdtemp(prefix="recordprep-stream-") for _ in range(2))
    rows = spark.read.parquet(f"{sf0001}/building_export_rows.parquet")
    rows.repartition(4).write.mode("append").parquet(landing)
    counts = streaming.streaming_landing_counts(spark, sf0001, root=root, landing_dir=landing)
    assert sum(r.n_rows for r in counts.collect()) == rows.count()
    assert len(streaming.store.StageTable(spark, f"{root}/day_file_counts").snapshots()) == batches
