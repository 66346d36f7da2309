"""Dashboard figures for every user at once, the shared session summary and
the staff console counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.time import as_of_lit
from learnlake.operators.ordering import rank_desc, small_position, sorted_rank
from learnlake.operators.xp import xp_figures, xp_ledger


def upcoming_sessions(sessions: DataFrame, as_of=None) -> DataFrame:
    """Sessions starting at or after ``as_of`` (one starting exactly then counts), in start order."""
    up = sessions.where(F.col("starts_at") >= as_of_lit(as_of)).select(
        F.col("id").alias("session_id"), "title", "instructor_name", "starts_at"
    )
    return small_position(up, [F.asc("starts_at"), F.asc("session_id")])


def upcoming_count(sessions: DataFrame, as_of=None) -> DataFrame:
    """One row: the number of sessions with ``starts_at >= as_of`` (0 when none)."""
    return sessions.agg(F.count_if(F.col("starts_at") >= as_of_lit(as_of)).cast("bigint").alias("upcoming_sessions"))


def next_session(sessions: DataFrame, as_of=None) -> DataFrame:
    """One row: the earliest upcoming session (smaller id on ties), all NULL when none.

    A global aggregate keeps exactly one row even on empty input.
    """
    up = sessions.where(F.col("starts_at") >= as_of_lit(as_of))
    best = F.min_by(
        F.struct(F.col("id").alias("session_id"), "title", "instructor_name", "starts_at"),
        F.struct("starts_at", "id"),
    )
    return up.agg(best.alias("s")).select("s.session_id", "s.title", "s.instructor_name", "s.starts_at")


def session_summary(sessions: DataFrame, as_of=None) -> DataFrame:
    """One row with the upcoming count and the next session, from one scan."""
    ts = as_of_lit(as_of)
    upcoming = F.col("starts_at") >= ts
    best = F.min_by(
        F.struct("title", "instructor_name", "starts_at"),
        F.when(upcoming, F.struct("starts_at", "id")),
    )
    return sessions.agg(
        F.count_if(upcoming).cast("bigint").alias("upcoming_sessions"),
        best.alias("_next"),
    ).select(
        "upcoming_sessions",
        F.col("_next.title").alias("next_session_title"),
        F.col("_next.instructor_name").alias("next_session_instructor"),
        F.col("_next.starts_at").alias("next_session_starts_at"),
    )


def session_actions(sessions: DataFrame, as_of=None) -> DataFrame:
    """The action a session offers. A session in progress already counts as past."""
    upcoming = F.col("starts_at") >= as_of_lit(as_of)
    has_meeting = F.col("meeting_url").isNotNull() & (F.col("meeting_url") != "")
    has_recording = F.col("recording_url").isNotNull() & (F.col("recording_url") != "")
    action = (
        F.when(upcoming & has_meeting, F.lit("Join"))
        .when(upcoming, F.lit("Add to calendar"))
        .when(has_recording, F.lit("Watch recording"))
        .otherwise(F.lit("Completed"))
    )
    return sessions.select(F.col("id").alias("session_id"), upcoming.alias("upcoming"), action.alias("action"))


def pending_counts(profiles: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per profile, stored submissions whose status is exactly 'pending' (0 when none)."""
    pend = submissions.where(F.col("status") == "pending").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("pending_count")
    )
    return profiles.select(F.col("id").alias("student_id")).join(pend, "student_id", "left").select(
        "student_id", F.coalesce("pending_count", F.lit(0).cast("bigint")).alias("pending_count")
    )


def xp_standing(xp_events: DataFrame, as_of=None, stored: bool = True) -> DataFrame:
    """Per user with XP: total, rolling-week sum and rank among all XP holders (staff included).

    The ledger is read once: the per-user figures are sorted into the shared
    folder (one row per user, far smaller than the ledger) and ranked there.
    Without ``stored`` nothing runs before the result is used, so it can stand
    in a view.
    """
    figs = xp_figures(xp_ledger(xp_events), as_of)
    return sorted_rank(figs, "total_xp") if stored else rank_desc(figs, "total_xp")


def dashboard_stats(profiles: DataFrame, xp_events: DataFrame, submissions: DataFrame,
                    sessions: DataFrame, as_of=None, stored: bool = True) -> DataFrame:
    """Per profile, every role: XP figures, rank, pending work and the shared session figures."""
    standing = xp_standing(xp_events, as_of, stored)
    pend = submissions.where(F.col("status") == "pending").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("pending_assignments")
    )
    # one-row summary, evaluated once as a scalar subquery
    summary = session_summary(sessions, as_of).select(F.struct("*").alias("s")).scalar()
    out = (
        profiles.select(F.col("id").alias("student_id"))
        .join(standing, "student_id", "left")
        .join(pend, "student_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "student_id",
        F.coalesce("total_xp", zero).alias("total_xp"),
        F.coalesce("xp_this_week", zero).alias("xp_this_week"),
        F.col("rank").cast("bigint").alias("rank"),
        F.coalesce("pending_assignments", zero).alias("pending_assignments"),
        summary.getField("upcoming_sessions").alias("upcoming_sessions"),
        summary.getField("next_session_title").alias("next_session_title"),
        summary.getField("next_session_instructor").alias("next_session_instructor"),
        summary.getField("next_session_starts_at").alias("next_session_starts_at"),
    )


def admin_overview(profiles: DataFrame, submissions: DataFrame, sessions: DataFrame,
                   roadmaps: DataFrame, as_of=None) -> DataFrame:
    """Exactly one row of four counts: students, submissions awaiting grading,
    upcoming sessions and published roadmaps."""
    waiting = submissions.agg(F.count_if(F.col("status") == "submitted").cast("bigint")).scalar()
    upcoming = upcoming_count(sessions, as_of).scalar()
    published = roadmaps.agg(F.count_if(F.col("published")).cast("bigint")).scalar()
    return profiles.agg(F.count_if(F.col("role") == "student").cast("bigint").alias("students")).select(
        "students",
        waiting.alias("submitted_submissions"),
        upcoming.alias("upcoming_sessions"),
        published.alias("published_roadmaps"),
    )
