"""Session helpers: the shared work folder and a session builder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder that jobs may write intermediate tables to.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh temporary folder of
    its own; a cluster session without it is an error, because a folder on one
    machine is invisible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every "
        "executor can reach (HDFS, object store or shared mount)"
    )


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/tablewright/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A table name that no other run of the same job will pick."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def job_session(app_name: str) -> SparkSession:
    """Session for a submitted job: adaptive execution with skew splitting on.

    Tables are kept in the cluster's persistent catalog, so that a later job finds
    what this one stored.
    """
    return (
        SparkSession.builder.appName(app_name)
        .enableHiveSupport()
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
