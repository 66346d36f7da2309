"""Ready-to-run jobs: one function per report or change job, each taking a
session and the folder that holds the tables (``<root>/<table>.parquet``).

Reads return their DataFrame lazily.  Jobs that change tables write their
new tables, appends and rejects below the shared folder named by
``spark.checkpoint.dir`` and return their result as read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.operators import access, catalog, catalog_changes, changes, coursework, dashboard, feed, integrity, people, rosters
from learnlake.operators import reminders, retention, scanning, signups, turnout, xp
from learnlake.plans import ledger, refresh, replay, sql_functions
from learnlake.plans.publish import exists, mark_committed, read_result, write_outcome
from learnlake.session import scratch_path
from learnlake.sources import requests as req
from learnlake.sources.tables import Catalog, ingest_snapshot as _ingest_snapshot
from learnlake.streaming import cooldown, jobs


def _publish(spark: SparkSession, name: str, outcome: changes.Outcome) -> DataFrame:
    return read_result(spark, write_outcome(outcome, scratch_path(spark, name)))


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


# ---------------------------------------------------------------- XP

def xp_totals(spark, root):
    return xp.xp_totals(_cat(spark, root).xp_events, with_count=True)


def xp_this_week(spark, root, as_of=None):
    return xp.xp_this_week(_cat(spark, root).xp_events, as_of)


def xp_rank(spark, root):
    return xp.xp_rank(_cat(spark, root).xp_events).select("student_id", "total_xp", "rank")


def leaderboard(spark, root, limit=xp.LEADERBOARD_SIZE):
    c = _cat(spark, root)
    return xp.leaderboard(c.profiles, c.xp_events, limit)


def roster_with_xp(spark, root):
    c = _cat(spark, root)
    return xp.roster_with_xp(c.profiles, c.xp_events)


def ingest_xp_feed(spark, root, out: str | None = None):
    return ledger.ingest_xp_feed(_cat(spark, root).xp_events, out or scratch_path(spark, "xp_ledger"))


# ---------------------------------------------------------------- dashboards

def dashboard_stats(spark, root, as_of=None):
    c = _cat(spark, root)
    return dashboard.dashboard_stats(c.profiles, c.xp_events, c.assignment_submissions, c.live_sessions, as_of)


def pending_counts(spark, root):
    c = _cat(spark, root)
    return dashboard.pending_counts(c.profiles, c.assignment_submissions)


def upcoming_count(spark, root, as_of=None):
    return dashboard.upcoming_count(_cat(spark, root).live_sessions, as_of)


def next_session(spark, root, as_of=None):
    return dashboard.next_session(_cat(spark, root).live_sessions, as_of)


def upcoming_sessions(spark, root, as_of=None):
    return dashboard.upcoming_sessions(_cat(spark, root).live_sessions, as_of)


def session_actions(spark, root, as_of=None):
    return dashboard.session_actions(_cat(spark, root).live_sessions, as_of)


def admin_overview(spark, root, as_of=None):
    c = _cat(spark, root)
    return dashboard.admin_overview(c.profiles, c.assignment_submissions, c.live_sessions, c.roadmaps, as_of)


def profile_summary(spark, root):
    c = _cat(spark, root)
    return people.profile_summary(c.profiles, c.auth_users, c.enrollments, c.roadmaps, c.xp_events,
                                  c.recognition_letters, c.subscriptions)


def report_functions(spark, root, student_id: int | None = None, as_of=None):
    """Make the three reports callable from SQL, and call them for one student."""
    return sql_functions.called_reports(_cat(spark, root), student_id, as_of)


# ---------------------------------------------------------------- courses and coursework

def roadmap_progress(spark, root):
    c = _cat(spark, root)
    return coursework.roadmap_progress(c.enrollments, c.roadmaps, c.module_progress)


def roadmap_catalog(spark, root):
    c = _cat(spark, root)
    return coursework.roadmap_catalog(c.profiles, c.roadmaps, c.enrollments, c.module_progress)


def assignment_board(spark, root, as_of=None):
    c = _cat(spark, root)
    return coursework.assignment_board(c.profiles, c.assignments, c.assignment_submissions, c.roadmaps, as_of)


def open_assignments(spark, root):
    c = _cat(spark, root)
    return coursework.open_assignments(c.profiles, c.assignments, c.assignment_submissions)


def up_next(spark, root, as_of=None):
    c = _cat(spark, root)
    return coursework.up_next(c.profiles, c.live_sessions, c.assignments, c.assignment_submissions, as_of)


def visible_catalog(spark, root):
    c = _cat(spark, root)
    return catalog.visible_catalog(c.roadmaps, c.assignments, c.live_sessions)


def with_roadmap_title(spark, root):
    c = _cat(spark, root)
    return catalog.titled_catalog(c.assignments, c.live_sessions, c.roadmaps).select(
        "catalog", "id", "roadmap_id", "staff_title", "student_title"
    )


def ordered_listings(spark, root):
    c = _cat(spark, root)
    return catalog.ordered_listings(
        {n: c.get(n) for n in ("roadmaps", "assignments", "live_sessions", "recognition_letters", "profiles")}
    )


def generate_modules(spark, root):
    return catalog.generate_modules(_cat(spark, root).roadmaps).select("roadmap_id", "position", "title")


def delete_roadmap_cascade(spark, root, roadmap_ids: DataFrame | None = None):
    c = _cat(spark, root)
    names = ("roadmaps", "enrollments", "module_progress", "assignments", "assignment_submissions",
             "live_sessions", "recognition_letters")
    tables = {n: c.get(n) for n in names}
    ids = roadmap_ids if roadmap_ids is not None else c.roadmaps.where(~F.col("published")).select("id")
    new_tables, report = integrity.delete_cascade(tables, "roadmaps", ids)
    out = scratch_path(spark, "delete_roadmap_cascade")
    report.write.parquet(f"{out}/report")
    for n, df in new_tables.items():
        df.write.parquet(f"{out}/tables/{n}")
    mark_committed(spark, out)
    return spark.read.parquet(f"{out}/report")


def erase_accounts(spark, root, user_ids: DataFrame | None = None):
    """Erase closed accounts (by default those of blocked profiles) from all stored tables; rows deleted and kept in each."""
    c = _cat(spark, root)
    names = ("auth_users", "profiles", "enrollments", "module_progress", "assignment_submissions", "assessment_results",
             "xp_events", "subscriptions", "recognition_letters")
    tables = {n: c.get(n) for n in names}
    ids = user_ids if user_ids is not None else c.profiles.where("blocked").select("id")
    out = scratch_path(spark, "erase_accounts")
    report = []
    for name, table in integrity.without_accounts(tables, ids).items():
        table.write.parquet(f"{out}/tables/{name}")
        kept = spark.read.parquet(f"{out}/tables/{name}").count()
        report.append((name, tables[name].count() - kept, kept))
    mark_committed(spark, out)
    return spark.createDataFrame(report, "table_name string, deleted bigint, kept bigint")


def validate_constraints(spark, root):
    c = _cat(spark, root)
    names = ("profiles", "auth_users", "roadmaps", "assignments", "live_sessions", "enrollments", "module_progress",
             "assignment_submissions", "xp_events", "recognition_letters", "subscriptions")
    return integrity.validate_constraints({n: c.get(n) for n in names})


# ---------------------------------------------------------------- people, letters, checks

def students_only(spark, root):
    return people.student_cohort(_cat(spark, root).profiles)


def student_directory(spark, root):
    c = _cat(spark, root)
    return people.student_directory(c.profiles, c.auth_users)


def actor_lookup(spark, root):
    c = _cat(spark, root)
    return people.actor_lookup(c.api_requests, c.profiles)


def grading_queue(spark, root, assignment_ids: DataFrame | None = None):
    c = _cat(spark, root)
    return rosters.grading_queue(c.assignment_submissions, c.profiles, assignment_ids)


def letter_register(spark, root):
    c = _cat(spark, root)
    return rosters.letter_register(c.recognition_letters, c.profiles, c.roadmaps)


def latest_letter(spark, root):
    c = _cat(spark, root)
    return rosters.latest_letter(c.recognition_letters, c.roadmaps)


def verify_letters(spark, root):
    c = _cat(spark, root)
    return rosters.verify_letters(c.api_requests, c.recognition_letters, c.profiles, c.roadmaps)


def verify_students(spark, root):
    c = _cat(spark, root)
    return rosters.verify_students(c.api_requests, c.profiles)


def badge_manifest(spark, root, base_url=rosters.DEFAULT_BASE_URL):
    c = _cat(spark, root)
    return rosters.badge_manifest(c.profiles, c.recognition_letters, base_url)


def storage_manifest(spark, root):
    c = _cat(spark, root)
    return rosters.storage_manifest(c.assignment_submissions, c.assignments)


def rsvp_roster(spark, root):
    c = _cat(spark, root)
    rsvps = changes.upsert_rsvps(c.api_requests, c.profiles, c.live_sessions).result
    return rosters.rsvp_roster(rsvps, c.profiles)


def mark_attendance(spark, root, stored: DataFrame | None = None):
    c = _cat(spark, root)
    out = scratch_path(spark, "mark_attendance")
    # one pass over the scans; the attendance table is then cut from the written outcomes
    rosters.scan_outcomes(c.api_requests, c.profiles, c.live_sessions, stored).write.parquet(f"{out}/scans")
    scans = spark.read.parquet(f"{out}/scans")
    rosters.attendance_from_outcomes(scans, stored).write.parquet(f"{out}/tables/attendance")
    mark_committed(spark, out)
    return scans.select("seq", "session_id", "student_id", "outcome")


def attendance_roster(spark, root):
    c = _cat(spark, root)
    _, attendance = rosters.mark_attendance(c.api_requests, c.profiles, c.live_sessions)
    return rosters.attendance_roster(attendance, c.profiles)


def session_turnout(spark, root, as_of=None):
    c = _cat(spark, root)
    rsvps = changes.upsert_rsvps(c.api_requests, c.profiles, c.live_sessions).result
    _, attendance = rosters.mark_attendance(c.api_requests, c.profiles, c.live_sessions)
    return _publish(spark, "session_turnout", turnout.session_turnout(c.live_sessions, rsvps, attendance, as_of))


def student_retention(spark, root, as_of=None):
    c = _cat(spark, root)
    return retention.student_retention(c.profiles, c.xp_events, c.assignment_submissions, c.assessment_results, as_of)


def send_reminders(spark, root, as_of=None, ahead_days=reminders.AHEAD_DAYS, out: str | None = None):
    """Queue reminders in the table ``out``/outbox; a later run with the same ``out`` queues none twice."""
    c = _cat(spark, root)
    rsvps = changes.upsert_rsvps(c.api_requests, c.profiles, c.live_sessions).result
    due = reminders.due_reminders(c.profiles, c.auth_users, c.assignments, c.assignment_submissions, c.live_sessions, rsvps, as_of, ahead_days)
    outbox = f"{(out or scratch_path(spark, 'reminders')).rstrip('/')}/outbox"
    return reminders.queue_reminders(due, outbox, exists(spark, outbox))


def scan_cooldown(spark, root, cooldown_seconds=scanning.COOLDOWN_SECONDS):
    return scanning.scan_cooldown(scanning.scanner_requests(_cat(spark, root).api_requests), cooldown_seconds)


# ---------------------------------------------------------------- request log

def parse_requests(spark, root):
    c = _cat(spark, root)
    out = scratch_path(spark, "parse_requests")
    req.quarantine(c.api_requests).write.parquet(f"{out}/quarantine")
    return req.parse_requests(c.api_requests)


def authorize_requests(spark, root):
    c = _cat(spark, root)
    return access.authorize_requests(c.api_requests, c.profiles)


def check_column_grants(spark, root):
    return access.check_column_grants(_cat(spark, root).api_requests)


def authorize_writes(spark, root):
    c = _cat(spark, root)
    return access.authorize_writes(c.api_requests, c.assignment_submissions, c.enrollments)


def visible_owned(spark, root):
    c = _cat(spark, root)
    viewers = c.profiles.select(F.col("id").alias("student_id"))
    names = ("profiles", "enrollments", "assignment_submissions", "xp_events", "subscriptions", "recognition_letters")
    return access.owned_rows({n: c.get(n) for n in names}, viewers)


def visible_progress(spark, root):
    c = _cat(spark, root)
    return access.visible_progress(c.module_progress, c.enrollments).select(
        "viewer_id", F.col("id").alias("progress_id"), "status"
    )


def submit_assignments(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "submit_assignments", changes.submit_assignments(
        c.api_requests, c.profiles, c.assignment_submissions, c.assignments))


def grade_submissions(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "grade_submissions", changes.grade_submissions(
        c.api_requests, c.profiles, c.assignment_submissions))


def award_xp(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "award_xp", changes.award_xp(c.api_requests, c.profiles))


def upsert_rsvps(spark, root, stored: DataFrame | None = None):
    c = _cat(spark, root)
    return _publish(spark, "upsert_rsvps", changes.upsert_rsvps(c.api_requests, c.profiles, c.live_sessions, stored))


def patch_sessions(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "patch_sessions", changes.patch_sessions(c.api_requests, c.profiles, c.live_sessions))


def create_assignments(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "create_assignments", changes.create_assignments(c.api_requests, c.profiles, c.roadmaps))


def set_subscriptions(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "set_subscriptions", changes.set_subscriptions(c.api_requests, c.profiles,
                                                                          c.subscriptions))


def apply_payments(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "apply_payments", changes.apply_payments(c.api_requests, c.subscriptions))


def billing_statement(spark, root):
    return changes.billing_statement(_cat(spark, root).api_requests)


def issue_letters(spark, root):
    """Issue letters; whoever knows the salt can compute codes, so give the session a secret ``learnlake.letters.salt``."""
    c = _cat(spark, root)
    salt = spark.conf.get("learnlake.letters.salt", "")
    return _publish(spark, "issue_letters", changes.issue_letters(c.api_requests, c.profiles, c.roadmaps, c.recognition_letters, salt=salt))


def update_profiles(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "update_profiles", changes.update_profiles(c.api_requests, c.profiles))


def set_access(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "set_access", changes.set_access(c.api_requests, c.profiles))


def enroll_students(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "enroll_students", changes.enroll_students(c.api_requests, c.profiles, c.enrollments,
                                                                      c.roadmaps))


def set_module_status(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "set_module_status", changes.set_module_status(c.api_requests, c.profiles,
                                                                          c.enrollments, c.module_progress))


def mark_read(spark, root, stored: DataFrame | None = None):
    return _publish(spark, "mark_read", changes.mark_read(_cat(spark, root).api_requests, stored))


def signup_provisioning(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "signup_provisioning", signups.signup_provisioning(c.auth_users, c.profiles,
                                                                              c.subscriptions))


def default_subscriptions(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "default_subscriptions", signups.default_subscriptions(c.profiles, c.subscriptions))


def apply_request_log(spark, root, day=None):
    return replay.apply_request_log(spark, root, scratch_path(spark, "apply_request_log"), day)


def ingest_snapshot(spark, root):
    return _ingest_snapshot(spark, root, scratch_path(spark, "snapshot"))


# ---------------------------------------------------------------- feed

def notification_feed(spark, root, as_of=None):
    c = _cat(spark, root)
    return feed.notification_feed(c.assignments, c.live_sessions, as_of)


def unread_notifications(spark, root, as_of=None):
    c = _cat(spark, root)
    return feed.unread_notifications(c.profiles, c.assignments, c.live_sessions, c.api_requests, as_of)


def new_notifications(spark, root, as_of=None, previous=None):
    c = _cat(spark, root)
    return feed.new_notifications(c.profiles, c.assignments, c.live_sessions, c.api_requests, as_of, previous)


# ---------------------------------------------------------------- published snapshots

def nightly_student_refresh(spark, root, as_of=None, out: str | None = None):
    return refresh.nightly_student_refresh(spark, root, out or scratch_path(spark, "student_pages"), as_of)


def export_student_home(spark, root, as_of=None):
    return refresh.export_student_home(spark, root, scratch_path(spark, "student_home"), as_of)


# ---------------------------------------------------------------- streams over the table folder

def _stream_dirs(spark, name, out):
    """State and progress of a stream: below ``out`` to go on where an earlier run stopped, else in a new folder."""
    base = out.rstrip("/") if out else scratch_path(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def live_leaderboard(spark, root, out: str | None = None):
    state, ckpt = _stream_dirs(spark, "live_leaderboard", out)
    return jobs.live_leaderboard(spark, root, _cat(spark, root).profiles, state, ckpt, file_glob="xp_events.parquet")


def payment_stream(spark, root, out: str | None = None):
    state, ckpt = _stream_dirs(spark, "payment_stream", out)
    return jobs.payment_stream(spark, root, _cat(spark, root).subscriptions, state, ckpt,
                               file_glob="api_requests.parquet")


def signup_stream(spark, root, out: str | None = None):
    c = _cat(spark, root)
    state, ckpt = _stream_dirs(spark, "signup_stream", out)
    return jobs.signup_stream(spark, root, c.profiles, c.subscriptions, state, ckpt, file_glob="auth_users.parquet")


def checkin_stream(spark, root, out: str | None = None):
    c = _cat(spark, root)
    state, ckpt = _stream_dirs(spark, "checkin_stream", out)
    return jobs.checkin_stream(spark, root, c.profiles, c.live_sessions, state, ckpt,
                               file_glob="api_requests.parquet")


def notification_stream(spark, root, as_of=None, out: str | None = None, keep_running: bool = False):
    """Poll for new items and read requests once a minute; unless kept running, stop after the first poll."""
    state, ckpt = _stream_dirs(spark, "notification_stream", out)
    return jobs.notification_stream(spark, root, root, root, _cat(spark, root).profiles, state, ckpt, as_of,
                                    assignments_glob="assignments.parquet", sessions_glob="live_sessions.parquet",
                                    requests_glob="api_requests.parquet", trigger=jobs.POLL_TRIGGER, one_poll=not keep_running)


def scan_cooldown_stream(spark, root, cooldown_seconds=scanning.COOLDOWN_SECONDS, out: str | None = None):
    state, ckpt = _stream_dirs(spark, "scan_cooldown_stream", out)
    return cooldown.scan_cooldown_stream(spark, root, state, ckpt, cooldown_seconds, file_glob="api_requests.parquet")


# ---------------------------------------------------------------- courses and their staff log

def course_report(spark, root):
    c = _cat(spark, root)
    return coursework.course_report(c.roadmaps, c.enrollments, c.module_progress, c.assignments, c.assignment_submissions,
                                    c.assessments, c.assessment_results, c.recognition_letters)


def assessment_board(spark, root):
    c = _cat(spark, root)
    return coursework.assessment_board(c.profiles, c.assessments, c.assessment_results, c.roadmaps)


def record_results(spark, root):
    c = _cat(spark, root)
    batch = changes.result_requests(c.staff_requests, c.profiles, c.assessments)
    return _publish(spark, "record_results", changes.record_results(c.assessment_results, batch))


def apply_catalog_changes(spark, root):
    c = _cat(spark, root)
    return _publish(spark, "apply_catalog_changes", catalog_changes.apply_catalog_changes(
        c.staff_requests, c.profiles, c.roadmaps, c.assessments, c.content_items))


def content_library(spark, root):
    c = _cat(spark, root)
    return catalog.content_library(c.content_items, c.roadmaps)


def import_catalog(spark, root, as_of=None):
    c = _cat(spark, root)
    return catalog.import_catalog(catalog.import_rows(c.staff_requests), c.roadmaps, as_of)
