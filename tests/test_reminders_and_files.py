"""Reminders are queued once, attendance is recorded, and unused files are told from those in use."""

import os

from pyspark.sql import functions as F

from learnlake import reports
from learnlake.operators import reminders, stored_files, turnout
from tests.tables import requests, table, ts

NOW = "2025-03-01 00:00:00"


def test_channels_addresses_and_what_is_done(spark, scratch):
    # people made up for this test
    people = [(1, "Email + WhatsApp", "+1"), (2, "Email only", "+2"), (3, "Off", "+3"), (4, "Email + WhatsApp", None), (5, "Email only", "+5"), (6, "Carrier pigeon", "+6")]
    profiles = table(spark, "profiles", [{"id": i, "role": "student", "reminder_pref": p, "phone": t, "blocked": i == 5} for i, p, t in people])
    users = table(spark, "auth_users", [{"id": 1, "email": "a@x.example"}, {"id": 2, "email": ""}, {"id": 4, "email": "D@x.example"}])
    assignments = table(spark, "assignments", [{"id": 10, "published": True, "due_at": ts(NOW)}, {"id": 11, "published": True, "due_at": ts("2025-03-03")},
                                               {"id": 12, "published": False, "due_at": ts("2025-03-02")}])
    submissions = table(spark, "assignment_submissions", [{"id": 1, "assignment_id": 10, "student_id": 4, "status": "submitted"},
                                                          {"id": 2, "assignment_id": 10, "student_id": 1, "status": "pending"}])
    sessions = table(spark, "live_sessions", [{"id": 20, "starts_at": ts("2025-03-02")}])
    rsvps = table(spark, "session_rsvps", [{"session_id": 20, "student_id": s, "status": "interested"} for s in (2, 4)])
    due = reminders.due_reminders(profiles, users, assignments, submissions, sessions, rsvps, NOW)
    want = {(1, "assignment", 10, "email", "a@x.example"), (1, "assignment", 10, "whatsapp", "+1"), (4, "session", 20, "email", "D@x.example")}
    assert {tuple(r)[:5] for r in due.collect()} == want
    outbox = os.path.join(scratch, "outbox")
    first = due.where("student_id = 1")
    assert reminders.queue_reminders(first, outbox, False).count() == 2
    assert reminders.queue_reminders(due, outbox, True).count() == 3
    assert spark.read.parquet(outbox).count() == 3


def test_who_came_is_recorded(spark):
    sessions = table(spark, "live_sessions", [{"id": 1, "starts_at": ts("2025-02-01")}, {"id": 2, "starts_at": ts("2025-04-01")}, {"id": 3, "starts_at": ts("2025-02-02")}])
    rsvps = table(spark, "session_rsvps", [{"session_id": s, "student_id": p, "status": "attending"} for s, p in [(1, 7), (1, 8), (2, 7)]])
    came = table(spark, "attendance", [{"session_id": s, "student_id": p, "checked_in_at": ts("2025-02-01 10:00")} for s, p in [(1, 8), (1, 9), (2, 7), (2, 9)]])
    out = turnout.session_turnout(sessions, rsvps, came, NOW)
    assert {tuple(r) for r in out.result.collect()} == {(1, 2, 2, 1, 1), (3, 0, 0, 0, 0)}
    assert {tuple(r)[:3] for r in out.tables["session_rsvps"].collect()} == {(1, 7, "attending"), (1, 8, "attended"), (1, 9, "attended"), (2, 7, "attending")}


def test_files_without_a_row(spark, scratch):
    store = os.path.join(scratch, "files", "1", "10")
    os.makedirs(store)
    names = ["kept.pdf", "old é.pdf", "refused.pdf", "stray.pdf"]
    for name in names:
        with open(os.path.join(store, name), "w") as file:
            file.write("12345")
    listing = stored_files.list_files(spark, os.path.join(scratch, "files"))
    assert {(r.path, r.n_bytes) for r in listing.collect()} == {(f"1/10/{name}", 5) for name in names}
    submission = {"id": 1, "assignment_id": 10, "student_id": 1}
    before = table(spark, "assignment_submissions", [submission | {"file_url": "1/10/old é.pdf"}])
    after = table(spark, "assignment_submissions", [submission | {"file_url": "1/10/kept.pdf"}])
    log = requests(spark, [{"seq": i, "action": "submit_assignment", "body": f'{{"file_url": "1/10/{n}"}}'} for i, n in enumerate(["kept.pdf", "refused.pdf"])])
    unused = stored_files.unused_files(listing, table(spark, "assignments", []), before, after, stored_files.named_files(log),
                                       spark.createDataFrame([(1,)], "seq long"))
    assert {tuple(r) for r in unused.collect()} == {("1/10/old é.pdf", "replaced"), ("1/10/refused.pdf", "rejected"), ("1/10/stray.pdf", "unknown")}


def test_a_second_run_queues_nothing_new(spark, sf_dir, scratch):
    first = reports.send_reminders(spark, sf_dir, out=scratch).count()
    assert first > 0 and reports.send_reminders(spark, sf_dir, out=scratch).count() == first
    assert spark.read.parquet(os.path.join(scratch, "outbox")).agg(F.count("*")).first()[0] == first
