"""Files in storage that no row names any more.

Files are uploaded before the request that names them and never removed, so
replaced and rejected submissions leave theirs behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions import body as B
from learnlake.sources.requests import of_action


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path below ``folder`` and size of every file in a store; contents aren't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    below = F.substring_index(F.col("path"), f"{root}/", -1)
    return found.select(below.alias("path"), F.col("length").alias("n_bytes"))


def named_files(requests: DataFrame) -> DataFrame:
    """(seq, path) of the files that submissions in the request log name, accepted or not."""
    return of_action(requests, "submit_assignment").select("seq", B.text("v", "file_url").alias("path")).where("path <> ''")


def _paths(table: DataFrame, column: str) -> DataFrame:
    return table.select(F.col(column).alias("path")).where("path <> ''")


def unused_files(listing: DataFrame, assignments: DataFrame, before: DataFrame, after: DataFrame, named: DataFrame, rejected: DataFrame) -> DataFrame:
    """Each listed path that is no longer in use, and whether it was 'replaced', 'rejected' or never named ('unknown').

    ``before`` and ``after`` are the submissions around the requests that
    ``named`` files (see ``named_files``); ``rejected`` holds the ``seq`` of
    those refused.  All sources are cut to (path, flag) and gathered in one
    aggregation by path, which a path named a million times can't unbalance.
    """
    refused = rejected.select("seq", F.lit(True).alias("refused")).distinct()
    sources = [
        (_paths(listing, "path"), "listed"), (_paths(assignments, "attachment_url"), "used"), (_paths(after, "file_url"), "used"),
        (_paths(before, "file_url"), "submitted"), (named.join(refused, "seq", "left_anti").select("path"), "submitted"),
        (named.join(refused, "seq", "left_semi").select("path"), "refused"),
    ]
    flagged = None
    for paths, flag in sources:
        part = paths.select("path", F.lit(flag).alias("flag"))
        flagged = part if flagged is None else flagged.unionByName(part)
    has = lambda flag: F.coalesce(F.bool_or(F.col("flag") == flag), F.lit(False)).alias(flag)
    cause: Column = F.when(F.col("submitted"), "replaced").when(F.col("refused"), "rejected").otherwise("unknown")
    return (flagged.groupBy("path").agg(*[has(flag) for flag in ("listed", "used", "submitted", "refused")])
            .where("listed and not used").select("path", cause.alias("cause")))
