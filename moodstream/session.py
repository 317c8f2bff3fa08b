"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: times are read and printed in UTC, JSON is
# parsed strictly, and AQE re-plans joins and partition counts at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "moodstream", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB, on disk.

    Queries that resume keep the provider that their checkpoint names.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, SESSION_DEFAULTS[key])


def use_utc(spark: SparkSession) -> None:
    """Jobs bucket and print times in UTC whatever the caller's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without that setting gets a fresh temporary
    folder, since every executor then shares the one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="moodstream-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (``mapInPandas``) need it there.
    When the checkpoint folder is on a local file system, a zip of the
    package is written there once per application and added with
    ``addPyFile``.  With remote storage the package is expected to be
    installed on the executors (or passed with ``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local_path(root), "_pyfiles", sc.applicationId)
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "moodstream"), "zip",
                                  root_dir=os.path.dirname(package),
                                  base_dir=os.path.basename(package))
    sc.addPyFile(archive)
