"""Spark session and scratch-location helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC for any date rendering, adaptive execution for
#: runtime re-planning (partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "reckon",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor can
    reach).  Only a local-mode session without it gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="reckon-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


#: Bytes of texts that a Python worker gets at a time, so that long texts do not fill its memory.
PYTHON_BATCH_BYTES = 4 << 20
#: Allocator settings of Python workers: arrays over 1 MB go back to the system once they are freed.
#: Workers live on between tasks, and would keep the most that any of them took.
WORKER_MEMORY = {"MALLOC_MMAP_THRESHOLD_": str(1 << 20), "MALLOC_TRIM_THRESHOLD_": str(16 << 20), "MALLOC_ARENA_MAX": "2"}


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package, and bound the batches that they get.

    Workers find the package where the driver has it.  That is enough in local mode and where all
    machines share an installation; elsewhere it is installed on the workers or sent with
    ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    known = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *known])
    for name, value in WORKER_MEMORY.items():
        environment.setdefault(name, value)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PYTHON_BATCH_BYTES)


_scratch: set[str] = set()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root.rstrip("/"), "reckon", purpose, uuid.uuid4().hex)
    _scratch.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_dir` named in this run, once nothing reads it any more."""
    if path not in _scratch:
        raise ValueError(f"not a scratch folder of this run: {path}")
    _scratch.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
