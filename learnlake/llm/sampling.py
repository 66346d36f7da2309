"""Bounded, repeatable samples of labelled rows for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir


def remainder(key: Column | str, parts: int) -> Column:
    """crc32 of the key as text, modulo ``parts``: a split that every engine can repeat."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % parts


def quotas(counts: list[int], size: int) -> list[int]:
    """How many rows of each label go into a sample of ``size``: half dealt evenly, the rest by frequency.

    No label is left without a row, even if there are more labels than ``size``.
    """
    even = max(1, size // max(2 * len(counts), 1))
    first = [min(n, even) for n in counts]
    more = sum(counts) - sum(first)
    left = min(max(size - sum(first), 0), more)
    return [a + (n - a) * left // max(more, 1) for a, n in zip(first, counts, strict=True)]


def sample_of_each_label(documents: DataFrame, labels: DataFrame, key: str, label: str, size: int, having: str = r"\p{L}") -> DataFrame:
    """Documents, as (text, label, weight), with some of every label that any of them carries.

    Only texts in which the pattern ``having`` is found count (by default, a
    letter).  Labels are counted over all documents.  Each gives as many keys
    as ``quotas`` says, those with the smallest hashes, so the sample is the
    same on every run.  ``weight`` tells how many documents a row stands for.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    readable = documents.where(F.col("text").rlike(having)).select(F.col(key).alias("_key"))
    known = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).alias("_label"))
        .join(readable, "_key", "left_semi")
        .distinct()
        .withColumn("_hash", F.xxhash64("_key"))
        .checkpoint()
    )
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    left = dict(zip(counts, quotas(list(counts.values()), size), strict=True))
    weight = {name: counts[name] / n for name, n in left.items()}
    # hashes are spread evenly: below this limit are a few more rows than needed, and only those are sorted
    share = {name: (n + 10 * n**0.5 + 30) / counts[name] for name, n in left.items()}
    limits = [(name, int(part * 2**64) - 2**63 if part < 0.99 else 2**63 - 1) for name, part in share.items()]
    limit = spark.createDataFrame(limits, known.select("_label", F.col("_hash").alias("_limit")).schema)
    near = known.join(F.broadcast(limit), "_label").where("_hash <= _limit").select(*known.columns).collect()
    chosen = []
    for row in sorted(near, key=lambda row: (row["_hash"], row["_key"], row["_label"])):
        if left[row["_label"]] > 0:
            left[row["_label"]] -= 1
            chosen.append((row["_key"], row["_label"], weight[row["_label"]]))
    schema = known.select("_key", "_label", F.lit(1.0).alias("_weight")).schema
    return (
        documents.select(F.col(key).alias("_key"), "text")
        .join(F.broadcast(spark.createDataFrame(chosen, schema)), "_key")
        .select("text", F.col("_label").alias("label"), F.col("_weight").alias("weight"))
    )
