"""Writing job results: new table versions, ledger appends, rejects.

Tables are never overwritten in place.  A job writes each new table to a
fresh folder, appends ledger rows, and only then marks the run as
committed, so a reader of the latest committed run never sees half a job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from learnlake.operators.changes import Outcome

COMMIT_MARKER = "_COMMITTED"


def new_run_id() -> str:
    """Sortable, unique run folder name: start time in ms plus a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def mark_committed(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """The newest run folder below ``root`` that carries the commit marker."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    runs = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for name in runs:
        folder = f"{root.rstrip('/')}/{name}"
        marker_fs, marker = _fs(spark, f"{folder}/{COMMIT_MARKER}")
        if marker_fs.exists(marker):
            return folder
    return None


def write_outcome(outcome: Outcome, out_root: str, run_id: str | None = None) -> str:
    """Write result, new tables, appends and rejects below ``out_root/<run>``; return the run folder."""
    spark = outcome.result.sparkSession
    run = f"{out_root.rstrip('/')}/{run_id or new_run_id()}"
    for name, df in outcome.tables.items():
        df.write.mode("errorifexists").parquet(f"{run}/tables/{name}")
    for name, df in outcome.appends.items():
        df.write.mode("errorifexists").parquet(f"{run}/appends/{name}")
    if outcome.rejects is not None:
        outcome.rejects.write.mode("errorifexists").parquet(f"{run}/rejects")
    outcome.result.write.mode("errorifexists").parquet(f"{run}/result")
    mark_committed(spark, run)
    return run


def append_to(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a ledger folder (created on first use)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_result(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(f"{run}/result")
