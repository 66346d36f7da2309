"""Replay a day of the request log against all tables.

The result equals applying the requests one by one in ``seq`` order.  Every
request is first judged by the role and block state its actor had when it
came.  Kinds of change that touch the same rows are then folded together:
work graded earlier that day takes no new submission, module progress needs
an enrollment made before it, and the last plan change wins, whether staff or
a payment asked for it.  The other kinds don't meet.  Requests can't name
rows that the same day creates, other than by student and roadmap.

Only changed tables and new rows are written, each once.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.operators import changes as C
from learnlake.operators.rosters import mark_attendance
from learnlake.plans.publish import append_to, mark_committed, new_run_id
from learnlake.sources.tables import Catalog


def day_of_requests(requests: DataFrame, day: str) -> DataFrame:
    start = F.lit(day).cast("timestamp")
    return requests.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))


def fold_profiles(reqs: DataFrame, t) -> dict[str, C.Outcome]:
    """Access changes and profile edits; ``updated_at`` is the time of the later one."""
    access = C.set_access(reqs, t.profiles)
    edits = C.update_profiles(reqs, access.tables["profiles"])
    changed = access.result.select("id", F.col("updated_at").alias("_access_at"))
    latest = edits.tables["profiles"].join(changed, "id", "left").withColumn("updated_at", F.greatest("updated_at", "_access_at"))
    return {"set_access": access, "update_profiles": replace(edits, tables={"profiles": latest.select(t.profiles.columns)})}


def fold_progress(reqs: DataFrame, t) -> dict[str, C.Outcome]:
    """Enrollments and the module progress that may follow them."""
    new, _ = C.new_enrollments(reqs, t.profiles, t.enrollments, t.roadmaps)
    known = t.enrollments.withColumn("seq", F.lit(C.BEFORE_ALL)).unionByName(new)
    return {"enroll_students": C.enroll_students(reqs, t.profiles, t.enrollments, t.roadmaps),
            "set_module_status": C.set_module_status(reqs, t.profiles, known, t.module_progress)}


def fold_coursework(reqs: DataFrame, t) -> dict[str, C.Outcome]:
    """Submissions up to the first grade, then the grades."""
    grades, _ = C.checked_grades(reqs, t.profiles, t.assignment_submissions)
    first = grades.groupBy("assignment_id", "student_id").agg(F.min("seq").alias("seq"))
    sent = C.submit_assignments(reqs, t.profiles, t.assignment_submissions, t.assignments, first_grades=first)
    return {"submit_assignments": sent,
            "grade_submissions": C.grade_submissions(reqs, t.profiles, sent.tables["assignment_submissions"])}


def fold_plans(reqs: DataFrame, t) -> dict[str, C.Outcome]:
    """Plan changes by staff and by payments, the last one winning."""
    columns = ["seq", "received_at", "student_id", "plan", "status", "_renews_present", "renews_at"]
    staff, _ = C.staff_plans(reqs, t.profiles)
    paid, _ = C.paid_plans(C.payment_rows(reqs)[0])
    merged = C.plan_changes(staff.select(columns).unionByName(paid.select(columns)), t.subscriptions)
    table = C.replace_rows(t.subscriptions, merged, ["student_id"])
    return {"set_subscriptions": C.set_subscriptions(reqs, t.profiles, t.subscriptions),
            "apply_payments": replace(C.apply_payments(reqs, t.subscriptions), tables={"subscriptions": table})}


# What each group of changes consumes; a group with none of it in the day is skipped.
GROUPS = [
    (("set_role", "set_blocked", "update_profile"), fold_profiles),
    (("enroll", "set_module_status"), fold_progress),
    (("submit_assignment", "grade_submission"), fold_coursework),
    (("set_subscription", "payment"), fold_plans),
    (("award_xp",), lambda r, t: {"award_xp": C.award_xp(r, t.profiles)}),
    (("rsvp",), lambda r, t: {"upsert_rsvps": C.upsert_rsvps(r, t.profiles, t.live_sessions)}),
    (("patch_session",), lambda r, t: {"patch_sessions": C.patch_sessions(r, t.profiles, t.live_sessions)}),
    (("create_assignment",), lambda r, t: {"create_assignments": C.create_assignments(r, t.profiles, t.roadmaps)}),
    (("issue_letter",), lambda r, t: {"issue_letters": C.issue_letters(r, t.profiles, t.roadmaps, t.recognition_letters)}),
    (("mark_read",), lambda r, t: {"mark_read": C.mark_read(r)}),
]


def replay(reqs: DataFrame, t, run: str) -> DataFrame:
    """Apply ``reqs`` to the tables ``t`` and write to the new folder ``run``.

    ``run/tables`` gets the new versions of changed tables, ``run/appends``
    the rows that others gain, and ``run/rejects`` the requests that failed.
    Returns each step with its accepted and rejected counts.
    """
    spark = reqs.sparkSession
    C.judged_in_order(reqs, t.profiles).write.parquet(f"{run}/requests")
    reqs = spark.read.parquet(f"{run}/requests")
    # the set of action names in the day (at most one row per kind of request)
    present = {r.action for r in reqs.select("action").distinct().collect()}
    counted = lambda df, step: df.agg(F.count(F.lit(1)).alias("accepted")).select(F.lit(step).alias("step"), "accepted")
    scans, attendance = mark_attendance(reqs, t.profiles, t.live_sessions)
    attendance.write.parquet(f"{run}/tables/attendance")
    accepted = counted(scans, "mark_attendance")
    rejects = spark.createDataFrame([], "seq bigint, action string, reason string, step string")
    for actions, fold in GROUPS:
        if not present.intersection(actions):
            continue
        tables = {}
        for step, out in fold(reqs, t).items():
            tables |= out.tables  # a later step starts from the table of an earlier one
            for name, rows in out.appends.items():
                append_to(rows, f"{run}/appends/{name}")
            accepted = accepted.unionByName(counted(out.result, step))
            rejects = rejects.unionByName(out.rejects.withColumn("step", F.lit(step)))
        for name, df in tables.items():
            df.write.parquet(f"{run}/tables/{name}")
    rejects.write.parquet(f"{run}/rejects")
    mark_committed(spark, run)
    rejected = spark.read.parquet(f"{run}/rejects").groupBy("step").agg(F.count(F.lit(1)).alias("rejected"))
    return accepted.join(rejected, "step", "left").select(
        "step", "accepted", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


def apply_request_log(spark: SparkSession, tables_root: str, out_root: str, day=None) -> DataFrame:
    """Replay the requests of one day, by default 2025-11-01, into a new folder below ``out_root``."""
    tables = Catalog(spark, tables_root)
    day = (day.isoformat() if isinstance(day, _dt.date) else str(day or "2025-11-01"))[:10]
    return replay(day_of_requests(tables.api_requests, day), tables, f"{out_root.rstrip('/')}/day={day}/{new_run_id()}")
