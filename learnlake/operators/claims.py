"""Who gets a value that only one may hold at a time, such as a phone number or a slug.

Requests claim values one after the other.  A claim fails while another owner
holds the value, and a granted one gives up what its owner held before, so
each decision depends on earlier ones.  All are first taken as granted; then
every pass decides anew who held what before each claim.  A pass settles at
least the earliest open decision, in practice nearly all of them, and the
passes end once nothing changes.  Only owners that compete for a value take
part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir

_BEFORE = (Window.unboundedPreceding, -1)


def _decide(events: DataFrame) -> DataFrame:
    """The events with ``granted`` as it follows from the present ``granted`` of earlier ones."""
    by_owner = Window.partitionBy("owner").orderBy(F.asc_nulls_first("seq")).rowsBetween(*_BEFORE)
    held = F.last(F.when(F.col("granted"), F.struct("value")), ignorenulls=True).over(by_owner)["value"]
    before = events.withColumn("held", held)
    moves = F.col("granted") & ~F.col("value").eqNullSafe(F.col("held"))
    row = lambda value, change, asks: F.struct(value.alias("of"), change.cast("int").alias("change"), F.lit(asks).alias("asks"))
    both = F.array(row(F.col("value"), moves, True), row(F.when(moves, F.col("held")), F.lit(-1), False))
    steps = before.withColumn("step", F.explode(both)).select("*", "step.*").where("asks or of is not null")
    by_value = Window.partitionBy("of").orderBy(F.asc_nulls_first("seq")).rowsBetween(*_BEFORE)
    others = F.coalesce(F.sum("change").over(by_value), F.lit(0)) - F.col("value").eqNullSafe(F.col("held")).cast("int")
    free = F.col("seq").isNull() | F.col("value").isNull() | (others <= 0)
    return (steps.withColumn("free", free).where("asks")
            .select("seq", "owner", "value", F.col("free").alias("granted"), (F.col("free") != F.col("granted")).alias("changed")))


def denied_claims(claims: DataFrame, stored: DataFrame) -> DataFrame:
    """``seq`` of the claims (seq, owner, value) that fail, applied in order to the ``stored`` (owner, value).

    A claim of NULL gives up the owner's value and always succeeds.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    events = claims.select("seq", "owner", "value").unionByName(
        stored.where("value is not null").select(F.lit(None).cast("bigint").alias("seq"), "owner", "value"))
    wanted = claims.select("value").where("value is not null").distinct()
    contested = (events.join(wanted, "value", "left_semi").groupBy("value")
                 .agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a <> b").select("value"))
    rivals = events.join(contested, "value", "left_semi").select("owner").distinct()
    decided = events.join(rivals, "owner", "left_semi").withColumn("granted", F.lit(True)).checkpoint()
    while True:
        decided = _decide(decided).checkpoint()
        if decided.where("changed").isEmpty():
            return decided.where("not granted").select("seq")
        decided = decided.drop("changed")
