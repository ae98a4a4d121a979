"""Session settings the loads rely on, and the shared work folder.

* Every load reads and writes times as UTC, so the session time zone is pinned to UTC.
* Lineage is cut with reliable ``checkpoint()`` into the folder the cluster names in
  ``spark.checkpoint.dir``; scratch tables (stream state, sinks of self-checking runs) go
  beside it.  The setting is read from the session; only when it is unset (a local run or
  a test) is a private local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pins the settings the loads depend on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When it is unset, a fresh local folder is used in local mode; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach (for example on "
                "HDFS or an object store); a driver-local folder cannot hold checkpoints on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="martkit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique scratch folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/martkit-work/{name}-{uuid.uuid4().hex[:12]}"
