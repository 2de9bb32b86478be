"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "quarterbook", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and partition counts from runtime sizes and splits skewed
    partitions; the session time zone is pinned to UTC so dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local
    session without that setting gets a private folder; elsewhere executors could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a shared folder: tasks on {master} keep tables there")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root for one run of one job (not created here)."""
    return f"{work_root(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"
