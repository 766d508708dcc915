"""Session settings and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting, and runtime conversion of small join sides to
# broadcasts (the size check happens on measured shuffle statistics).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timelines grow many times wider while they are worked on, so a task starts from little.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows that lie together by league are joined by league and team where they are.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "touchline") -> SparkSession:
    """A session configured for the library; cluster runs pass their own master."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TOUCHLINE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the library's SQL settings on an existing session (only UTC is forced)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.session.timeZone":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:  # a static or locked setting keeps its cluster value
            pass


# Landed Parquet bytes for each part of a shuffle; about 75,000 lines.
BYTES_PER_PART = 2 << 20


def fit_shuffles(spark: SparkSession, landed_bytes: int) -> None:
    """Let shuffles start from as many parts as the landed data needs, so that tasks sort in memory at any size.

    Adaptive execution joins parts that turn out small.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-landed_bytes // BYTES_PER_PART))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a machine-local folder would vanish with
    its executor).  In local mode, when unset, a fresh folder is created once
    per session and registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="touchline-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
