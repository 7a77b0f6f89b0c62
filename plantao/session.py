"""Spark session settings for the jobs, and the shared working folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# skew-join splitting, and Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "plantao",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Snapshots, archives, logs and stream checkpoints live below it, so they
    survive the loss of any executor.  The setting must be present: a
    machine-local fallback would not be visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not path:
        path = context_dir
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_dir(spark), "plantao", *parts)


def state_dir(spark: SparkSession, name: str, root: str) -> str:
    """Where a job keeps its tables, archives and logs for one input folder."""
    folder = root.rstrip("/")
    return job_dir(spark, name, f"{os.path.basename(folder)}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}")
