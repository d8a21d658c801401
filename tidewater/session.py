"""Session helpers: a tuned SparkSession for local use and the shared work folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the package.  AQE re-plans joins and coalesces
# partitions at runtime, and splits skewed partitions of sort-merge joins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A local SparkSession with the package defaults (for tests, notebooks and timing runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TIDEWATER_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
    with no setting gets a fresh private folder (registered as its checkpoint folder); on a
    cluster the setting is required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    base = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(base)
    return base


def source_path(spark: SparkSession, name: str, root: str) -> str:
    """The path under the shared work folder that every run over the tables below ``root`` uses for ``name``."""
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
