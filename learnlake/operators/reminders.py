"""Reminders of deadlines and live sessions, over the channels each student chose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.time import as_of_lit
from learnlake.operators.catalog import broadcast_checked
from learnlake.operators.people import students_only

AHEAD_DAYS = 2
KEY = ["student_id", "kind", "item_id", "channel"]
CHANNELS = {"Email + WhatsApp": ("email", "whatsapp"), "Email only": ("email",)}


def due_reminders(profiles: DataFrame, auth_users: DataFrame, assignments: DataFrame, submissions: DataFrame, sessions: DataFrame,
                  rsvps: DataFrame, as_of=None, ahead_days: int = AHEAD_DAYS) -> DataFrame:
    """One row a student, item and channel for everything that happens in the next ``ahead_days``.

    Assignments concern every student who hasn't handed them in, sessions
    those with an RSVP.  The few items due are gathered into one list, which
    each student's row then filters, so students and items are never joined.
    """
    now = as_of_lit(as_of)
    soon = lambda time: (F.col(time) >= now) & (F.col(time) < now + F.make_dt_interval(F.lit(ahead_days)))
    due = assignments.where(F.col("published") & soon("due_at")).select(F.col("id").alias("item_id"), F.col("due_at").alias("happens_at"))
    coming = sessions.where(soon("starts_at")).select(F.col("id").alias("session_id"), F.col("starts_at").alias("happens_at"))

    by_preference = F.create_map(*[part for pref, names in CHANNELS.items() for part in (F.lit(pref), F.array(*map(F.lit, names)))])
    students = students_only(profiles).where(~F.col("blocked")).select(
        F.col("id").alias("student_id"), "phone", F.try_element_at(by_preference, F.col("reminder_pref")).alias("channels")).where("channels is not null")

    handed_in = (submissions.where(F.col("status").isin("submitted", "graded")).withColumnRenamed("assignment_id", "item_id")
                 .join(broadcast_checked(due.select("item_id")), "item_id", "left_semi").groupBy("student_id").agg(F.collect_set("item_id").alias("done")))
    items = due.agg(F.coalesce(F.collect_list(F.struct("item_id", "happens_at")), F.array())).scalar()
    left = students.join(handed_in, "student_id", "left").withColumn("due", items).select(
        "student_id", "phone", "channels", F.lit("assignment").alias("kind"),
        F.explode(F.filter("due", lambda i: ~F.coalesce(F.array_contains("done", i["item_id"]), F.lit(False)))).alias("item")
    ).select("student_id", "phone", "channels", "kind", "item.*")
    attending = rsvps.join(broadcast_checked(coming), "session_id").join(students, "student_id").select(
        "student_id", "phone", "channels", F.lit("session").alias("kind"), F.col("session_id").alias("item_id"), "happens_at")

    emails = auth_users.select(F.col("id").alias("student_id"), "email")
    each = left.unionByName(attending).join(emails, "student_id", "left").select("*", F.explode("channels").alias("channel"))
    address = F.when(F.col("channel") == "email", F.col("email")).otherwise(F.col("phone"))
    return each.select(*KEY, address.alias("address"), "happens_at").where("address <> ''")


def queue_reminders(reminders: DataFrame, outbox: str, written: bool) -> DataFrame:
    """Append the reminders that the table ``outbox`` doesn't hold yet; returns those of this run that are now queued.

    ``written`` tells whether the table exists.
    """
    spark = reminders.sparkSession
    new = reminders.join(spark.read.parquet(outbox).select(*KEY), KEY, "left_anti").select(reminders.columns) if written else reminders
    new.write.mode("append").parquet(outbox)
    return spark.read.schema(reminders.schema).parquet(outbox).join(reminders.select(*KEY), KEY, "left_semi")
