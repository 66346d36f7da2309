"""Change jobs on hand-worked batches: each result equals applying the requests one by one."""

import datetime as dt
import decimal
import json

import numpy as np

from pyspark.sql import functions as F

from learnlake.operators import catalog, changes, integrity, scanning, signups
from tests.tables import requests, table, ts

# made-up people for the tests
STAFF = {"id": 90, "full_name": "Tutor", "role": "instructor"}
ADMIN = {"id": 91, "full_name": "Admin", "role": "admin"}
ALICE = {"id": 1, "full_name": "Alice", "role": "student", "attendance_code": "A"}
BOB = {"id": 2, "full_name": "Bob", "role": "student", "attendance_code": "B"}


def profiles(spark, *extra):
    return table(spark, "profiles", [STAFF, ADMIN, ALICE, BOB, *extra])


def j(obj):
    return json.dumps(obj)


def test_signup_phones(spark):
    users = table(spark, "auth_users", [
        {"id": 11, "raw_user_meta_data": j({"full_name": "P", "phone": ""}), "created_at": ts("2024-01-01 00:00:01")},
        {"id": 12, "raw_user_meta_data": j({"full_name": "Q", "phone": ""}), "created_at": ts("2024-01-01 00:00:02")},
        {"id": 13, "raw_user_meta_data": j({"full_name": None}), "created_at": ts("2024-01-01 00:00:03")},
        {"id": 14, "raw_user_meta_data": None, "created_at": ts("2024-01-01 00:00:04")},
    ])
    out = signups.signup_provisioning(users, profiles(spark), table(spark, "subscriptions", []))
    got = {r.id: (r.full_name, r.phone, r.outcome) for r in out.result.collect()}
    assert got == {11: ("P", "", "created"), 12: ("Q", "", "rejected"), 13: ("", None, "created"),
                   14: ("", None, "created")}
    assert out.appends["subscriptions"].count() == 3


def test_resubmitting_graded_work_is_refused(spark):
    subs = table(spark, "assignment_submissions", [
        {"id": 5, "assignment_id": 7, "student_id": 1, "status": "graded", "score": 80},
        {"id": 6, "assignment_id": 8, "student_id": 1, "status": "submitted", "file_url": "1/8/1-old.pdf"},
    ])
    assignments = table(spark, "assignments", [{"id": 7, "title": "a"}, {"id": 8, "title": "b"}])
    reqs = requests(spark, [
        {"seq": 1, "actor_id": 1, "action": "submit_assignment", "body": j({"assignment_id": 7, "content": "x"})},
        {"seq": 2, "actor_id": 1, "action": "submit_assignment", "body": j({"assignment_id": 8, "content": "note"})},
        {"seq": 3, "actor_id": 1, "action": "submit_assignment", "body": j({"assignment_id": 8})},
    ])
    out = changes.submit_assignments(reqs, profiles(spark), subs, assignments)
    rows = {(r.assignment_id, r.student_id): r for r in out.result.collect()}
    assert list(rows) == [(8, 1)]
    assert rows[(8, 1)].content == "note" and rows[(8, 1)].file_url == "1/8/1-old.pdf"
    assert {r.seq: r.reason for r in out.rejects.collect()} == {1: "graded", 3: "empty submission"}


def test_grades_and_xp(spark):
    subs = table(spark, "assignment_submissions", [{"id": 5, "assignment_id": 7, "student_id": 1, "status": "submitted"}])
    path = "/api/assignments/submissions/5/grade"
    reqs = requests(spark, [
        {"seq": 1, "actor_id": 90, "action": "grade_submission", "path": path, "body": j({"score": 70, "xp_award": 10})},
        {"seq": 2, "actor_id": 90, "action": "grade_submission", "path": path, "body": j({"score": "90", "xp_award": "10"})},
        {"seq": 3, "actor_id": 90, "action": "grade_submission", "path": path, "body": j({"score": 90, "xp_award": -5})},
        {"seq": 4, "actor_id": 90, "channel": "console", "action": "grade_submission", "path": path,
         "body": j({"score": 90, "xp_award": -5})},
        {"seq": 5, "actor_id": 90, "action": "grade_submission", "path": path, "body": j({"score": None})},
        {"seq": 6, "actor_id": 1, "action": "grade_submission", "path": path, "body": j({"score": 100})},
    ])
    out = changes.grade_submissions(reqs, profiles(spark), subs)
    (final,) = out.result.collect()
    assert final.score == decimal.Decimal("90") and final.status == "graded"
    xp = sorted((r.amount, r.reason) for r in out.appends["xp_events"].collect())
    assert xp == [(-5, "Assignment graded"), (10, "Assignment graded (score 70)"), (10, "Assignment graded (score 90)")]
    assert {r.seq: r.reason for r in out.rejects.collect()} == {5: "score not a number", 6: "role"}


def test_plan_changes_keep_or_clear_the_renewal_date(spark):
    subs = table(spark, "subscriptions", [
        {"id": 1, "student_id": 1, "plan": "free", "status": "cancelled", "renews_at": dt.date(2024, 6, 1)},
        {"id": 2, "student_id": 2, "plan": "free", "status": "cancelled", "renews_at": dt.date(2024, 6, 1)},
    ])
    reqs = requests(spark, [
        {"seq": 1, "actor_id": 90, "action": "set_subscription", "path": "/api/subscriptions/1", "body": j({"plan": "pro"})},
        {"seq": 2, "actor_id": 90, "action": "set_subscription", "path": "/api/subscriptions/2",
         "body": j({"plan": "pro", "renews_at": None})},
        {"seq": 3, "actor_id": 90, "action": "set_subscription", "path": "/api/subscriptions/2", "body": j({"plan": "gold"})},
    ])
    out = changes.set_subscriptions(reqs, profiles(spark), subs)
    got = {r.student_id: (r.plan, r.status, r.renews_at) for r in out.result.collect()}
    assert got == {1: ("pro", "active", dt.date(2024, 6, 1)), 2: ("pro", "active", None)}


def test_payments_bill_every_request(spark):
    subs = table(spark, "subscriptions", [{"id": 1, "student_id": 1, "plan": "free", "status": "active"}])
    body = j({"student_id": 1, "amount": "499.00", "plan": "pro"})
    reqs = requests(spark, [
        {"seq": 1, "action": "payment", "channel": "webhook", "body": body},
        {"seq": 2, "action": "payment", "channel": "webhook", "body": body},
        {"seq": 3, "action": "payment", "channel": "webhook", "body": j({"student_id": 2, "amount": 10, "plan": "gold"})},
        {"seq": 4, "action": "payment", "channel": "webhook", "body": j({"student_id": 2, "amount": 0})},
    ])
    out = changes.apply_payments(reqs, subs)
    assert sorted(r.seq for r in out.result.collect()) == [1, 2, 3]
    assert {r.student_id: r.plan for r in out.tables["subscriptions"].collect()} == {1: "pro"}
    assert {r.seq: r.reason for r in out.rejects.collect()} == {3: "bad plan", 4: "zero amount"}


def test_scanner_cooldown(spark):
    base = dt.datetime(2024, 1, 1)
    offsets = [0, 1.0, 2.0, 2.4, 3.6]
    scans = spark.createDataFrame(
        [(i + 1, "d", base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)] + [(9, "e", base)],
        "seq long, device_id string, received_at timestamp",
    )
    got = {r.seq: r.accepted for r in scanning.scan_cooldown(scans, 1.5).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True, 9: True}


def test_delete_roadmap_cascades(spark):
    tables = {
        "roadmaps": table(spark, "roadmaps", [{"id": 1, "slug": "a"}, {"id": 2, "slug": "b"}]),
        "enrollments": table(spark, "enrollments", [{"id": 10, "student_id": 1, "roadmap_id": 1},
                                                    {"id": 11, "student_id": 1, "roadmap_id": 2}]),
        "module_progress": table(spark, "module_progress", [{"id": 20, "enrollment_id": 10, "module_id": 1},
                                                            {"id": 21, "enrollment_id": 11, "module_id": 1}]),
        "assignments": table(spark, "assignments", [{"id": 30, "roadmap_id": 1}, {"id": 31, "roadmap_id": None}]),
        "assignment_submissions": table(spark, "assignment_submissions", [
            {"id": 40, "assignment_id": 30, "student_id": 1}, {"id": 41, "assignment_id": 31, "student_id": 1}]),
        "live_sessions": table(spark, "live_sessions", [{"id": 50, "roadmap_id": 1}, {"id": 51, "roadmap_id": 2}]),
        "recognition_letters": table(spark, "recognition_letters", [{"id": 60, "student_id": 1, "roadmap_id": 1}]),
    }
    new, report = integrity.delete_cascade(tables, "roadmaps", spark.createDataFrame([(1,)], "id long"))
    assert {r.table_name: (r.deleted, r.nulled) for r in report.collect()} == {
        "roadmaps": (1, 0), "enrollments": (1, 0), "module_progress": (1, 0), "assignments": (1, 0),
        "assignment_submissions": (1, 0), "live_sessions": (0, 1), "recognition_letters": (0, 1)}
    assert {r.id: r.roadmap_id for r in new["live_sessions"].collect()} == {50: None, 51: 2}
    assert integrity.validate_constraints(
        {k: v for k, v in new.items() if k != "assignment_submissions"}).where(F.col("rule").startswith("foreign")).count() == 0


def test_hidden_roadmap_titles(spark):
    roadmaps = table(spark, "roadmaps", [{"id": 1, "title": "Hidden", "published": False}])
    assignments = table(spark, "assignments", [{"id": 5, "roadmap_id": 1, "title": "t", "published": True}])
    sessions = table(spark, "live_sessions", [])
    (row,) = catalog.titled_catalog(assignments, sessions, roadmaps).collect()
    assert row.student_title is None and row.staff_title == "Hidden"


def test_access_changes(spark):
    reqs = requests(spark, [
        {"seq": 1, "actor_id": 91, "action": "set_role", "path": "/api/admin/students/2/role", "body": j({"role": "instructor"})},
        {"seq": 2, "actor_id": 90, "action": "set_role", "path": "/api/admin/students/2/role", "body": j({"role": "admin"})},
        {"seq": 3, "actor_id": 90, "action": "set_blocked", "path": "/api/admin/students/2/block", "body": j({"blocked": "true"})},
        {"seq": 4, "actor_id": 90, "action": "set_blocked", "path": "/api/admin/students/2/block", "body": j({"blocked": True})},
        {"seq": 5, "actor_id": 91, "action": "set_role", "path": "/api/admin/students/2/role", "body": j({"role": "owner"})},
    ])
    out = changes.set_access(reqs, profiles(spark))
    (row,) = out.result.collect()
    assert (row.id, row.role, row.blocked) == (2, "instructor", True)
    assert {r.seq: r.reason for r in out.rejects.collect()} == {2: "role", 3: "bad blocked", 5: "bad role"}


def test_letter_codes_are_unique_and_repeatable(spark):
    letters = table(spark, "recognition_letters", [{"id": 1, "student_id": 1, "recognition_code": "RL-00000000"}])
    reqs = requests(spark, [
        {"seq": s, "actor_id": 90, "action": "issue_letter", "body": j({"student_id": 1})} for s in range(1, 40)
    ])
    roadmaps = table(spark, "roadmaps", [])
    a = changes.issue_letters(reqs, profiles(spark), roadmaps, letters).result.collect()
    b = changes.issue_letters(reqs, profiles(spark), roadmaps, letters).result.collect()
    codes = [r.recognition_code for r in a]
    assert len(codes) == 39 and len(set(codes)) == 39 and "RL-00000000" not in codes
    assert all(c.startswith("RL-") and len(c) == 11 and c[3:] == c[3:].upper() for c in codes)
    assert sorted((r.seq, r.recognition_code) for r in a) == sorted((r.seq, r.recognition_code) for r in b)


def test_catalog_inserts_take_defaults_and_require_fields(spark):
    from learnlake.operators import catalog_changes
    from learnlake.sources.requests import with_body

    reqs = with_body(requests(spark, [
        {"seq": 1, "action": "create_roadmap", "body": j({"slug": "py", "title": "Python", "published": None})},
        {"seq": 2, "action": "create_roadmap", "body": j({"title": "No slug"})},
        {"seq": 3, "action": "create_roadmap", "body": j({"slug": "sql", "title": "  ", "total_modules": "8"})},
    ]))
    out = catalog_changes.create_catalog_rows(reqs, "roadmaps")
    (row,) = out.result.collect()
    assert (row.slug, row.title, row.icon, row.total_modules, row.published) == ("py", "Python", "route", 0, None)
    assert {r.seq: r.reason for r in out.rejects.collect()} == {2: "missing slug", 3: "missing title"}


def test_generic_patch_keeps_missing_keys(spark):
    from learnlake.operators import catalog_changes
    from learnlake.sources.requests import with_body

    sessions = table(spark, "live_sessions", [
        {"id": 70, "title": "Old", "meeting_url": "https://meet.example/a", "starts_at": ts("2024-01-01 10:00:00")}])
    reqs = with_body(requests(spark, [
        {"seq": 1, "action": "patch_session", "path": "/api/sessions/70", "body": j({"title": "New"})},
        {"seq": 2, "action": "patch_session", "path": "/api/sessions/70",
         "body": j({"meeting_url": None, "starts_at": "2024-02-01T09:30:00Z"})},
        {"seq": 3, "action": "patch_session", "path": "/api/sessions/71", "body": j({"title": "x"})},
    ]))
    out = catalog_changes.patch_rows(reqs, sessions, "live_sessions")
    (row,) = out.result.collect()
    assert (row.title, row.meeting_url, row.starts_at) == ("New", None, ts("2024-02-01 09:30:00"))
    assert {r.seq: r.reason for r in out.rejects.collect()} == {3: "unknown id"}


def test_upload_paths(spark):
    from learnlake.operators import catalog_changes

    uploads = spark.createDataFrame(
        [(1, 7, "my work.pdf", ts("2024-01-01 00:00:01")), (None, None, "brief.pdf", ts("2024-01-01 00:00:02"))],
        "student_id long, assignment_id long, file_name string, ts timestamp",
    )
    got = [r.path for r in catalog_changes.upload_paths(uploads).orderBy("ts").collect()]
    assert got == ["1/7/1704067201000-my_work.pdf", "assignment-materials/new/1704067202000-brief.pdf"]


def test_api_resubmission_reopens_graded_work(spark):
    subs = table(spark, "assignment_submissions", [
        {"id": 5, "assignment_id": 7, "student_id": 1, "status": "graded", "score": 80}])
    assignments = table(spark, "assignments", [{"id": 7, "title": "a"}])
    reqs = requests(spark, [
        {"seq": 1, "actor_id": 1, "action": "submit_assignment", "body": j({"assignment_id": 7, "content": "v2"})}])
    (row,) = changes.submit_assignments(reqs, profiles(spark), subs, assignments, path="api").result.collect()
    assert (row.status, row.score, row.content) == ("submitted", decimal.Decimal("80"), "v2")


def test_console_letter_code(spark):
    df = spark.createDataFrame([(ts("2024-01-01 00:00:00"),)], "t timestamp")
    (code,) = df.select(changes.console_letter_code("RL-", F.col("t"))).first()
    assert code == "RL-" + np.base_repr(1704067200000, 36)


def test_scanner_cooldown_matches_a_plain_loop_with_a_hot_scanner(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(1, 4001):
        # scanner 'hot' sends most scans, in bursts a fraction of a second apart
        dev = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        rows.append((seq, dev, base + dt.timedelta(milliseconds=rng.randrange(0, 3_600_000))))
    scans = spark.createDataFrame(rows, "seq long, device_id string, received_at timestamp").repartition(7)
    for cooldown in (0.5, 1.5, 30.0):
        want = {}
        for dev in {r[1] for r in rows}:
            until = None
            for seq, _, at in sorted((r for r in rows if r[1] == dev), key=lambda r: (r[2], r[0])):
                ok = until is None or at >= until
                want[seq] = ok
                if ok:
                    until = at + dt.timedelta(seconds=cooldown)
        got = {r.seq: r.accepted for r in scanning.scan_cooldown(scans, cooldown).collect()}
        assert got == want


def test_one_bad_value_leaves_the_other_requests_applied(spark):
    roadmaps = table(spark, "roadmaps", [{"id": 7, "slug": "a"}])
    lines = [{"seq": i, "kind": "session", "slug": "a", "title": "t", "day_offset": d, "hour_offset": h}
             for i, (d, h) in enumerate([(10**18, 0), (1, 2**63 - 1), (-(2**63), None), (1, 1), (None, None)])]
    rows = spark.createDataFrame([tuple(line.values()) for line in lines], "seq long, kind string, slug string, title string, day_offset long, hour_offset long")
    times = [r.scheduled_at for r in catalog.import_catalog(rows, roadmaps, "2025-11-01").orderBy("scheduled_at").collect()]
    assert times == [None] * 4 + [ts("2025-11-02 01:00")]

    seen = [-(2**63), 2**63 - 1, 1_000]
    log = requests(spark, [{"seq": i, "action": "mark_read", "actor_id": i, "body": json.dumps({"seen_at": ms})} for i, ms in enumerate(seen)])
    out = changes.mark_read(log)
    assert [(r.student_id, r.seen_at) for r in out.result.collect()] == [(2, ts("1970-01-01 00:00:01"))] and out.rejects.count() == 2

    profiles = table(spark, "profiles", [{"id": 1, "role": "admin"}])
    bodies = ['{"title": "a"}', '{"title": "b", "max_score": "many"}', '{"title": "c", "max_score": null}', '{"title": "d", "max_score": "7.5"}']
    log = requests(spark, [{"seq": i, "action": "create_assignment", "actor_id": 1, "body": b} for i, b in enumerate(bodies)])
    out = changes.create_assignments(log, profiles, roadmaps)
    assert {r.title: float(r.max_score) for r in out.result.collect()} == {"a": 100.0, "d": 7.5}
    assert {r.reason for r in out.rejects.collect()} == {"bad max_score"}
