"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or keep state between runs write into the folder named
by ``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, object store); it is never replaced by a machine-local folder there.
Only a local-mode session without a setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_KEY = "lakeforge.local.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new temporary folder is created once per
    session; on a cluster a missing setting is an error. DataFrame
    checkpoints are registered under ``<root>/checkpoints``.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get(_LOCAL_KEY, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        base = tempfile.mkdtemp(prefix="lakeforge-")
        spark.conf.set(_LOCAL_KEY, base)
    base = base.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable per-job, per-input folder under the shared work folder.

    The same job over the same input path always maps to the same folder,
    which is what lets an interrupted job resume where it stopped.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/state/{job}-{digest}"


_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def folder_lock(folder: str) -> threading.RLock:
    """A lock per state folder, so threads of one process never apply the same unit twice.

    Writers in separate processes are not coordinated; a state folder has one
    writing process at a time.
    """
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(folder, threading.RLock())
