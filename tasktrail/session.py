"""Session helpers: building a session and finding the shared work folder.

Jobs that materialize intermediate tables (crawl levels, index versions,
stream checkpoints) write them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster must be shared storage
that every executor can reach.  Each run takes a fresh sub-folder, so no job
ever overwrites a path another run is reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tasktrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialized tables, from ``spark.checkpoint.dir``.

    A local-mode session without the setting (a single machine, as in tests)
    gets a fresh temporary folder; any other session must name shared storage.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by every executor")
        root = tempfile.mkdtemp(prefix="tasktrail-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
