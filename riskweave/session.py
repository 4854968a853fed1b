"""Session helpers: where a job may write intermediate and output tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their intermediate tables (cut lineage), model stores and
    outputs below it, so every executor can reach them. The folder comes from
    the session (``spark.checkpoint.dir`` or the context's checkpoint dir);
    a job never invents a machine-local folder.
    """
    path = None
    try:
        path = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        path = None
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir on the session "
            "(or SparkContext.setCheckpointDir) to a location every executor can reach."
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, so that what led to it is not computed again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, name: str, *, fresh: bool = False) -> str:
    """A folder for one job's tables below the shared folder.

    With ``fresh=True`` the folder name is unique to this call, so concurrent
    or repeated runs never read each other's partial output.
    """
    base = f"{shared_dir(spark)}/riskweave/{name}"
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base


def source_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A job's output folder for one data source: reruns on the same source share it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, f"{name}/{tag}")
