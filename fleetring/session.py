"""Session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results: UTC day and hour boundaries, and JSON objects
# whose repeated keys resolve to the last value instead of failing the parse.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only change the physical plan: adaptive execution re-plans
# joins from measured sizes, splits skewed join partitions and coalesces
# small shuffle partitions.
PLAN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every fleetring job needs to the given session."""
    for key, value in {**PLAN_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    _importable_by_local_workers(spark)
    return spark


def _importable_by_local_workers(spark: SparkSession) -> None:
    """Let the Python workers of a local session import this package.

    Local workers inherit the driver's environment when they start; on a
    cluster the package is shipped with ``--py-files`` or installed instead.
    """
    if not spark.sparkContext.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def build_session(master: str = "local[*]", app_name: str = "fleetring", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for fleetring."""
    builder = SparkSession.builder.master(master).appName(app_name)
    base = {"spark.ui.enabled": "false", **PLAN_CONF, **REQUIRED_CONF}
    base.update(conf)
    for key, value in base.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors for snapshots and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh private folder, since there every task sees the
    same file system.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fleetring-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, kind: str) -> str:
    """A new, never used folder path under the shared folder."""
    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)
