"""Session set-up, table loading and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "millstone", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, UTC, no web UI.

    Adaptive execution re-plans joins at run time (a shuffled side that
    turns out small becomes a broadcast, a skewed partition is split),
    which is how the jobs keep hot keys from stalling one task.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for one block of code."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write intermediate tables and outputs below it")
    # Local mode only: the one machine is the whole cluster.
    root = tempfile.mkdtemp(prefix="millstone-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first in local mode if unset."""
    return _checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, shared folder for one run of job ``name``.

    It lies below the cluster's checkpoint folder, so every executor can
    read what another wrote, and a new name is taken per call so reruns
    never see the output of an earlier run.  The folder is not created:
    writers create it, and refuse to write into an existing path.
    """
    root = _checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return f"{root}/millstone-work/{name}-{uuid.uuid4().hex[:12]}"
