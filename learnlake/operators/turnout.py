"""Who said they would come to a live session, and who came."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.time import as_of_lit
from learnlake.operators.catalog import broadcast_checked
from learnlake.operators.changes import Outcome


def session_turnout(sessions: DataFrame, rsvps: DataFrame, attendance: DataFrame, as_of=None) -> Outcome:
    """Per session that started before ``as_of``: RSVPs, check-ins, no-shows and walk-ins.

    ``rsvps`` and ``attendance`` have one row a session and student.  In the
    new ``session_rsvps`` table everyone who checked in has the status
    'attended', with the time of the RSVP or, without one, of the check-in.
    """
    past = sessions.where(F.col("starts_at") < as_of_lit(as_of)).select(F.col("id").alias("session_id"), F.lit(True).alias("past"))
    pair = ["session_id", "student_id"]
    met = rsvps.join(attendance, pair, "full").join(broadcast_checked(past), "session_id", "left")
    said, came = F.col("status").isNotNull(), F.col("checked_in_at").isNotNull()
    counts = met.where("past").groupBy("session_id").agg(
        F.count_if(said).alias("rsvps"), F.count_if(came).alias("checked_in"),
        F.count_if(said & ~came).alias("no_shows"), F.count_if(came & ~said).alias("walk_ins"))
    names = ["rsvps", "checked_in", "no_shows", "walk_ins"]
    result = past.join(counts, "session_id", "left").select("session_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])
    attended = came & F.coalesce("past", F.lit(False))
    table = met.where(said | attended).select(
        *pair, F.when(attended, F.lit("attended")).otherwise(F.col("status")).alias("status"), F.coalesce("created_at", "checked_in_at").alias("created_at"))
    return Outcome(result=result, tables={"session_rsvps": table})
