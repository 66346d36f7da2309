"""How many students stay active after they join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.time import as_of_lit
from learnlake.operators.people import students_only


def student_retention(profiles: DataFrame, xp_events: DataFrame, submissions: DataFrame, results: DataFrame, as_of=None) -> DataFrame:
    """Per month in which students joined and month since, up to the last one that ended by ``as_of``: how many were active.

    A student is active in a month with any XP event, submission or
    assessment attempt.  Each source is cut to one row a student and month
    where it is read, so a very active student weighs no more than others.
    """
    last = F.add_months(F.trunc(as_of_lit(as_of).cast("date"), "month"), -1)
    month = lambda time: F.trunc(F.col(time).cast("date"), "month")
    joined = students_only(profiles).select(F.col("id").alias("student_id"), month("created_at").alias("joined_month")).where(
        F.col("joined_month") <= last).distinct()
    active = None
    for events, time in ((xp_events, "created_at"), (submissions, "submitted_at"), (results, "attempted_at")):
        months = events.where(F.col(time).isNotNull()).select("student_id", month(time).alias("month")).distinct()
        active = months if active is None else active.unionByName(months)
    since = F.months_between("month", "joined_month").cast("int").alias("months_since")
    counts = (active.where(F.col("month") <= last).distinct().join(joined, "student_id").where("month >= joined_month")
              .groupBy("joined_month", since).agg(F.count("*").alias("active")))
    cohorts = joined.groupBy("joined_month").agg(F.count("*").alias("students"))
    grid = cohorts.select("joined_month", "students", F.explode(F.sequence(F.lit(0), F.months_between(last, "joined_month").cast("int"))).alias("months_since"))
    return grid.join(counts, ["joined_month", "months_since"], "left").select(
        "joined_month", "months_since", "students", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
