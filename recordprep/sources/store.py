"""Stage tables on shared storage.

A stage table is a folder of snapshot sub-folders, each written by one Spark
job and named by number, mode and a unique mark: ``00001-replace-1f3a``,
``00002-append-77c0`` and so on.  Two writers at once may take the same number,
never the same folder.  A snapshot counts only once Spark has committed it (its
``_SUCCESS`` marker exists), so readers never see a partial write, and a replace
becomes visible all at once: readers take the last committed replace and every
committed append after it.  Earlier rows are never overwritten in place.

Many small appends are merged by ``compact``.  A merged snapshot stands in for
exactly the snapshots that it lists, from the moment that list exists.
"""

from __future__ import annotations

import gc
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from recordprep.session import scratch_dir

_SNAPSHOT = re.compile(r"^(\d{5,})-(replace|append|merged)(?:-[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in the folder ``path`` (none when it does not exist);
    names that begin with a dot are still being written."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see only when it is whole."""
    folder, _, name = path.rpartition("/")
    fs, hidden = _fs(spark, f"{folder}/.{name}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(hidden, _fs(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


class StageTable:
    """A Parquet stage table with append and all-or-nothing replace."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def snapshots(self) -> list[str]:
        """Names of the snapshots that hold the visible rows, unmerged."""
        found = []
        for name in list_dirs(self.spark, self.path):
            m = _SNAPSHOT.match(name)
            if m and m.group(2) != "merged" and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append((int(m.group(1)), m.group(2), name))
        found.sort()
        start = max((i for i, (_, mode, _) in enumerate(found) if mode == "replace"), default=0)
        return [name for _, _, name in found[start:]]

    def _visible(self) -> list[str]:
        names = self.snapshots()
        for merged in sorted(list_files(self.spark, f"{self.path}/_merged")):
            covered = set(json.loads(read_text(self.spark, f"{self.path}/_merged/{merged}")))
            if covered <= set(names):  # otherwise a replace has hidden them
                names = [merged, *[n for n in names if n not in covered]]
        return [f"{self.path}/{name}" for name in names]

    def new_snapshot(self, mode: str) -> str:
        """Path of a snapshot still to be written, after all others."""
        numbers = [int(m.group(1)) for n in list_dirs(self.spark, self.path) if (m := _SNAPSHOT.match(n))]
        return f"{self.path}/{max(numbers, default=0) + 1:05d}-{mode}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, mode: str = "append") -> str:
        """Write ``df`` as a new snapshot (Snappy Parquet); returns its path.
        ``mode`` is 'append' or 'replace'."""
        if mode not in ("append", "replace"):
            raise ValueError(f"unknown mode {mode!r}")
        target = self.new_snapshot(mode)
        df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
        return target

    def adopt(self, folder: str, schema: StructType) -> DataFrame:
        """Make a folder of Parquet files that the caller has just written a new
        snapshot, without copying it.  Without such a folder there were no rows,
        and the snapshot is empty.  Returns its rows."""
        target = self.new_snapshot("append")
        if exists(self.spark, folder):
            fs, jfolder = _fs(self.spark, folder)
            fs.mkdirs(_fs(self.spark, self.path)[1])
            if not fs.rename(jfolder, _fs(self.spark, target)[1]):
                raise OSError(f"could not commit {folder} to {target}")
            if not exists(self.spark, f"{target}/_SUCCESS"):
                write_text(self.spark, f"{target}/_SUCCESS", "")
        else:
            self.spark.createDataFrame([], schema).write.parquet(target)
        return self.spark.read.schema(schema).parquet(target)

    def compact(self, reduce: Callable[[DataFrame], DataFrame] | None = None, least: int = 2) -> bool:
        """Merge the visible snapshots into one, if there are at least ``least``.

        ``reduce`` may drop rows that readers no longer need, such as outdated
        states of a group.  Readers see the old snapshots until the merged one is
        whole; those stay in place, so queries already planned go on.  Snapshots
        that other writers add meanwhile stay visible.  Returns whether it merged."""
        covered = self._visible()
        if len(covered) < least:
            return False
        rows = self.spark.read.schema(self.schema).parquet(*covered) if self.schema else self.spark.read.parquet(*covered)
        target = self.new_snapshot("merged")
        (reduce(rows) if reduce else rows).write.mode("errorifexists").option("compression", "snappy").parquet(target)
        names = json.dumps([path.rpartition("/")[2] for path in covered])
        write_text(self.spark, f"{self.path}/_merged/{target.rpartition('/')[2]}", names)
        return True

    def is_empty(self) -> bool:
        return not self._visible()

    def read(self) -> DataFrame:
        """The visible rows; an empty table with the declared schema when
        nothing has been committed."""
        paths = self._visible()
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"stage table {self.path} has no committed data and no schema")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a fresh Parquet folder under the session's
    checkpoint root and return the stored rows.

    Later steps that read the result several times (self-joins, loops) then
    read files instead of recomputing the lineage, the lineage is cut, and a
    lost executor costs a re-read rather than a recomputation.  Unlike
    ``DataFrame.checkpoint`` the rows are computed only once."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``materialize`` whose folders are deleted at the end.

    Results that outlive the block must be stored by other means inside it.
    Shuffle files go as well: Spark removes them when the plans that made them
    are garbage collected, which a quiet driver may not do for hours."""
    made: list[str] = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        made.append(scratch_dir(spark, purpose))
        df.write.mode("errorifexists").option("compression", "snappy").parquet(made[-1])
        return spark.read.parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)
        gc.collect()
        spark._jvm.System.gc()


def iso_utc(ts: Column) -> Column:
    """ISO 8601 UTC text ending in 'Z', with a fraction only when nonzero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    trimmed = F.regexp_replace(F.regexp_replace(full, "0+$", ""), "\\.$", "")
    return F.concat(trimmed, F.lit("Z"))


def _timestamps_as_text(df: DataFrame) -> DataFrame:
    cols = [
        iso_utc(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, UTF-8: every field present (nulls written as null) and
    timestamps as ISO 8601 UTC ending in 'Z' (fraction only when nonzero)."""
    (
        _timestamps_as_text(df)
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines written by ``write_jsonl`` back to ``schema``."""
    text_schema = StructType([
        StructField(f.name, StringType(), f.nullable) if isinstance(f.dataType, TimestampType) else f
        for f in schema.fields
    ])
    raw = spark.read.schema(text_schema).json(path)
    return raw.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in schema.fields
    ])
