"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "clinstream", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with settings suited to these jobs.

    On a cluster the session normally exists already (spark-submit); the
    builder only fills in what is unset.  Session time zone is pinned to UTC
    so arrival dates are UTC calendar days.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it.  On a
    cluster it must be set to a folder every executor can reach.  In local
    mode, when nothing is set, a fresh temporary folder is created and
    registered, which is what tests rely on.
    """
    conf = spark.sparkContext.getConf()
    current = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that keep state")
    path = tempfile.mkdtemp(prefix="clinstream-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` itself, for results that later applications reuse.

    Spark gives each application its own folder below it, which :func:`shared_dir` returns.
    """
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
