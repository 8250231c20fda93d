"""Session and scratch-space helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "recordprep", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned like the cluster profile: AQE on, UTC clock,
    Arrow transfers, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.recordprep.scanPartitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def exact_unions(spark: SparkSession) -> None:
    """Keep Spark from taking a union of equally partitioned inputs as
    partitioned.  With adaptive execution it joins partitions of different keys
    (seen in 4.1.2), and aggregates after the union come out wrong."""
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def configure(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC instants, and a checkpoint
    folder (kept when the cluster names one, created only when unset)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    exact_unions(spark)
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one (a test run on one machine) gets a fresh
    temporary folder.  A cluster session without one is refused: executors
    must share the folder, and a machine-local path would not survive the loss
    of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="recordprep-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/recordprep/{purpose}-{uuid.uuid4().hex[:12]}"
