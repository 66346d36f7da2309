"""Session settings the operators rely on, and shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def require_utc(spark: SparkSession) -> None:
    """Labels, dates and day arithmetic are defined in UTC.

    The session time zone decides how Spark renders and truncates
    timestamps, so every job pins it to UTC before building its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so
    the files survive the loss of any executor.  The setting must be made
    by whoever starts the session; the library never picks a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return "/".join([shared_dir(spark), "learnlake", *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has the shared folder to write to."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
