"""Access to a folder of register tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordprep.session import exact_unions

# Tables with one row per exported line, stored fingerprint, published record
# or received file: they grow with the register and carry the row-wise work.
ROW_TABLES = frozenset({"building_export_rows", "ingested_records", "curated_buildings", "inbox_files"})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Session setting: partitions over which row tables are dealt after the scan.
SCAN_PARTITIONS = "spark.recordprep.scanPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.  The path must exist, so a
    missing source fails before any work starts.

    ``partitions`` deals the rows out anew.  That is worth its shuffle where a
    table lies in one file with one row group, which a single task would read
    and process; tables of many files need none."""
    exact_unions(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df


class Tables:
    """The register tables of one folder, read lazily by name.  Row tables are
    dealt over ``partitions``, by default those that the session setting
    ``SCAN_PARTITIONS`` asks for, if any."""

    def __init__(self, spark: SparkSession, tables_dir: str, partitions: int | None = None):
        self.spark = spark
        self.dir = tables_dir
        self.partitions = partitions or int(spark.conf.get(SCAN_PARTITIONS, "0"))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name, self.partitions if name in ROW_TABLES else None)
