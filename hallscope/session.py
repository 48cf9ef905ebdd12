"""Spark session settings and the shared work folder used by jobs that write.

The settings here are the ones every job in the package relies on:

* a fixed UTC session time zone, so ``DATE``/``TIMESTAMP`` arithmetic is the
  same on every executor;
* adaptive query execution, so join strategy (broadcast vs. sort-merge),
  shuffle partition coalescing and skew splitting are decided at run time
  from real sizes instead of guesses;
* ``LAST_WIN`` map-key deduplication, which the page parser relies on when it
  zips table headers with cells (a repeated header keeps its last cell).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the package expects; applied by :func:`configure`.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to an existing session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "hallscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the package settings.

    On a cluster leave ``master`` as None so the launcher decides; the
    shuffle partition count should then be sized so one partition of the
    largest shuffle (unit rows) stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh folder for one job run below the cluster's shared folder.

    The shared folder is ``spark.checkpoint.dir`` as the cluster names it.
    Only when it is unset and the session runs in local mode (tests, a
    laptop) is a private temporary folder created and registered; on a
    cluster an unset folder is an error, because a machine-local folder is
    not visible to other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) before running jobs that write")
        base = tempfile.mkdtemp(prefix="hallscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return os.path.join(base.rstrip("/"), "hallscope", f"{name}-{uuid.uuid4().hex[:12]}")
