"""The XP ledger: the at-least-once feed turned into one row per event id.

The ledger is partitioned by the event's UTC date.  Each run appends only
ids the ledger does not hold yet, so rerunning over the same or a grown
feed never adds a second row for an id, and a run that failed before its
commit leaves nothing behind (Spark commits a write as a whole).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.operators.xp import xp_ledger
from learnlake.plans.publish import append_to

LEDGER_COLUMNS = ["id", "student_id", "amount", "reason", "created_at"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    if not _exists(spark, ledger_path):
        return None
    schema = schemas.table("xp_events").schema.add("event_date", schemas.DATE)
    return spark.read.schema(schema).parquet(ledger_path).select(*LEDGER_COLUMNS)


# Aim for files of about this many rows in each day folder.
ROWS_PER_FILE = 2_000_000


def ingest_xp_feed(feed: DataFrame, ledger_path: str) -> DataFrame:
    """Append the feed's new event ids to the ledger and return the whole ledger.

    Rows are shuffled by day and a hash of the id before the write, so each
    day folder gets a few large files instead of one small file per task,
    and a busy day is still written by several tasks.
    """
    spark = feed.sparkSession
    fresh = xp_ledger(feed).select(*LEDGER_COLUMNS).withColumn("event_date", F.to_date("created_at"))
    current = read_ledger(spark, ledger_path)
    if current is not None:
        fresh = fresh.join(current.select("id"), "id", "left_anti")
    busiest = fresh.groupBy("event_date").count().agg(F.max("count")).first()[0] or 0
    files_per_day = max(1, -(-busiest // ROWS_PER_FILE))
    laid_out = fresh.repartition("event_date", F.pmod(F.xxhash64("id"), F.lit(files_per_day)))
    append_to(laid_out, ledger_path, ["event_date"])
    return read_ledger(spark, ledger_path)
