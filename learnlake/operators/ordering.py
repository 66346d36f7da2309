"""Positions and ranks over whole tables without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  For tables that grow with the data these helpers compute the same
numbers in a distributed way:

* ``global_position`` sorts with range partitioning, numbers rows inside
  each sorted partition, and adds the row counts of all earlier partitions.
  The numbered frame is checkpointed to the shared folder first, so a retried
  task can never see other partition bounds than the offsets were built from.
* ``sorted_rank`` ranks by a score with ties sharing a rank, from the same kind
  of sort.  A score that many rows share may run over several partitions; the
  rank at which it began is carried on to the later ones.
* ``rank_desc`` gives the same ranks without running anything beforehand, for
  use in views.  It counts rows per distinct score (map-side combined, so a hot
  score is cheap), ranks the distinct scores in value buckets of bounded width,
  and joins the rank back by score.

Small catalog tables use plain windows: their size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir

# At most this many distinct integer scores fall into one ranking task.
RANK_BUCKET_WIDTH = 1 << 20


def _numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add 1-based ``name`` following ``order``, and ``_pid``, the sorted partition of each row."""
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = (partition index << 33) + row index in partition
    numbered = numbered.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # one row per partition of the sort: bounded by the partition count
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint")
    )
    return out.drop("_mid", "_idx", "_off")


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based ``name`` following ``order``, which must be a total order."""
    return _numbered(df, order, name).drop("_pid")


def group_position(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based ``name`` within each ``group`` following ``order``.

    Rows are numbered in one global sort on (group, order), and each row's
    number is taken relative to the first row of its group.  Rows meet that
    number by group and sorted partition, so a hot group stays spread over
    many tasks.
    """
    keyed = _numbered(df, [*[F.asc(g) for g in group], *order], "_gpos")
    # at most one row a group and sorted partition
    parts = keyed.groupBy("_pid", *group).agg(F.min("_gpos").alias("_first"))
    starts = parts.select("_pid", *group, F.min("_first").over(Window.partitionBy(*group)).alias("_gstart"))
    out = keyed.join(starts, ["_pid", *group]).withColumn(name, (F.col("_gpos") - F.col("_gstart") + 1).cast("int"))
    return out.select(*df.columns, name)


def small_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Row number in one window: only for inputs of bounded size (catalogs, top-k rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def score_ranks(scores: DataFrame, score: str, rank: str = "rank") -> DataFrame:
    """Distinct ``score`` values with 1 + the number of rows holding a larger score.

    ``scores`` has one row per ranked subject.  Returns (score, rank).
    """
    hist = scores.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    hist = hist.withColumn("_bucket", F.floor(F.col(score) / F.lit(RANK_BUCKET_WIDTH)).cast("bigint"))
    buckets = hist.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    # rows in all buckets above this one; one row per non-empty value bucket
    above = buckets.select(
        "_bucket",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_above"),
    )
    inner = Window.partitionBy("_bucket").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_within", F.coalesce(F.sum("_n").over(inner), F.lit(0)))
    return ranked.join(above, "_bucket").select(
        score, (F.lit(1) + F.col("_above") + F.col("_within")).cast("bigint").alias(rank)
    )


def rank_desc(df: DataFrame, score: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: 1 + the number of rows of ``df`` with a strictly larger ``score``."""
    return df.join(score_ranks(df.select(score), score, rank), score, "left")


def sorted_rank(df: DataFrame, score: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: 1 + the number of rows of ``df`` with a strictly larger ``score``; NULL for a NULL score.

    Rows with one score are told apart by their hash in the sort, so a score
    that most rows share is spread over many tasks.
    """
    rows = _numbered(df, [F.desc(score), F.xxhash64(*df.columns)], "_pos")
    # one row a sorted partition: the scores at both ends, and where the last one begins
    edges = rows.groupBy("_pid").agg(
        F.min("_pos").alias("_begin"), F.max(F.struct(score))[score].alias("_top"), F.min(F.struct(score, "_pos")).alias("_last"))
    edges = edges.select("_pid", "_begin", "_top", F.struct(
        F.col("_last")[score].alias("score"), F.min("_last._pos").over(Window.partitionBy(F.col("_last")[score])).alias("start")).alias("_run"))
    before = F.lag("_run").over(Window.orderBy("_pid"))
    goes_on = before.isNotNull() & before["score"].eqNullSafe(F.col("_top"))
    edges = edges.select("_pid", "_begin", F.when(goes_on, before["start"]).otherwise(F.col("_begin")).alias("_first"))
    within = F.rank().over(Window.partitionBy("_pid").orderBy(F.desc(score)))
    ranked = rows.withColumn("_within", within).join(F.broadcast(edges), "_pid")
    place = F.when(F.col("_within") == 1, F.col("_first")).otherwise(F.col("_begin") + F.col("_within") - 1)
    return ranked.select(*df.columns, F.when(F.col(score).isNotNull(), place).cast("bigint").alias(rank))


def last_so_far(rows: DataFrame, group: str, order: str, columns: list[str], width: int = 1 << 16) -> DataFrame:
    """Replace each of ``columns`` by its last value in the ``group``, up to and including the row, that isn't NULL.

    ``order`` is a column of unique whole numbers.  Rows are taken in chunks
    of ``width`` numbers, and the last values of earlier chunks are carried
    on, so a hot group is spread over many tasks.  Rows without a group
    are kept, but nothing is carried on to them.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col(order) / width))
    ends = rows.groupBy(group, "_chunk").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}") for c in columns])
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(group, "_chunk", *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.join(carried, [group, "_chunk"], "left").withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_before_{c}")) for c in columns})
    return out.drop("_chunk", *[f"_before_{c}" for c in columns])
