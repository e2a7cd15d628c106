"""Session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import config

# Settings every job expects: UTC wall clock, adaptive execution with skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Plans here derive many columns from others; inferring constraints over all of them
    # costs more planning time than the filters it could add save.
    "spark.sql.constraintPropagation.enabled": "false",
    # An object that repeats a key is valid JSON; the last of its values stands.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Checkpoints cut lineage inside jobs; remove their files once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "airledger", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings of ``SESSION_DEFAULTS``."""
    builder = (SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps are UTC; month labels and ISO weeks are read in the session zone.

    Also turns off constraint propagation and allows repeated JSON keys (see ``SESSION_DEFAULTS``).
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.constraintPropagation.enabled", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key) != SESSION_DEFAULTS[key]:
            spark.conf.set(key, SESSION_DEFAULTS[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it must be set.
    Only a local session (as in tests) without it gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="airledger-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so retries do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = config.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it holds at most ``limit`` rows.

    Otherwise the join stays a shuffle join, which adaptive execution may still turn into a
    broadcast at run time from measured sizes.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job itself wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_table(df: DataFrame, name: str):
    """Store ``df`` as a compressed table in the shared checkpoint folder while the block runs.

    For large intermediate results that several queries read; the folder is removed after it,
    so nothing lazy may leave the block.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_folder(df.sparkSession, path)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` under the checkpoint folder and read it back with its real size.

    For loops that join their own results: a checkpoint keeps the size estimated for its plan,
    and such estimates multiply with every join until planning takes longer than running. The
    files stay until the checkpoint folder is cleared.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
