"""The history of stored fingerprints, kept in buckets.

Finding new rows joins them with every fingerprint ever stored.  The history
lies on storage in buckets of the fingerprint's hash, as Spark's shuffle would
deal it, so the join shuffles only the incoming rows, however long the history
has grown.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from recordprep.sources.store import list_dirs

BUCKETS = 200


class HashHistory:
    """Fingerprints under ``path``.  ``buckets`` counts only for a new history;
    aim at some million fingerprints in each."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        stored = [int(name.rpartition("-")[2]) for name in list_dirs(spark, path) if name.startswith("buckets-")]
        self.buckets = stored[0] if stored else buckets
        location = f"{path.rstrip('/')}/buckets-{self.buckets}"
        self.table = f"hash_history_{sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (record_hash STRING) USING parquet "
            f"CLUSTERED BY (record_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def add(self, rows: DataFrame) -> None:
        """Store the fingerprints of ``rows``, one file for each bucket.  Storing
        one again does no harm."""
        hashes = rows.select("record_hash").where("record_hash IS NOT NULL").distinct()
        hashes.repartition(self.buckets, "record_hash").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def hashes(self) -> DataFrame:
        """All stored fingerprints; some may come twice."""
        return self.spark.table(self.table)
