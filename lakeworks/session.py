"""Session settings and per-run working folders.

Jobs never depend on launch options beyond what they read here: the session time zone is pinned to
UTC, and every folder a job writes lives under the shared folder named by ``spark.checkpoint.dir``,
so that a lost executor or a restarted driver finds the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so timestamps and windows do not depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session; a job refuses to run without it rather than fall back to a
    machine-local folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-process session: its own scratch folder is reachable by all of its tasks.
        import tempfile

        root = tempfile.mkdtemp(prefix="lakeworks-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return f"{shared_root(spark)}/lakeworks/{label}-{uuid.uuid4().hex[:12]}"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
