"""Spark session settings and the shared scratch location of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session, adaptive execution with
# skew-join splitting and partition coalescing, Arrow transfer, and letting
# the JIT compile the large generated methods of the wide cleaning projections
# (HotSpot otherwise interprets methods above 8000 bytecodes).
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"
RECOMMENDED_CONF = {
    "spark.driver.extraJavaOptions": JIT_OPTIONS,
    "spark.executor.extraJavaOptions": JIT_OPTIONS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "marketlake", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When none is configured and Spark runs in local mode, a fresh temporary
    folder is set as the checkpoint folder; on a cluster an unset folder is an
    error, because machine-local folders are not shared between executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for the jobs' scratch data")
    folder = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
