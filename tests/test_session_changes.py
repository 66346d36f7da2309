"""Staff changes to live sessions equal applying them one by one."""

import json

import numpy as np
from pyspark.sql import functions as F

from learnlake.operators.ordering import last_so_far
from learnlake.operators.session_changes import apply_session_changes
from tests.tables import requests, table, ts


def tables(spark):
    profiles = table(spark, "profiles", [{"id": 1, "role": "admin"}, {"id": 2, "role": "student"}, {"id": 3, "role": "instructor", "blocked": True}])
    roadmaps = table(spark, "roadmaps", [{"id": 7, "slug": "a"}])
    sessions = table(spark, "live_sessions", [
        {"id": 10, "title": "Old", "starts_at": ts("2025-01-01"), "meeting_url": "u", "roadmap_id": 7}, {"id": 11, "title": "Other", "starts_at": ts("2025-02-01")}])
    rsvps = table(spark, "session_rsvps", [{"session_id": s, "student_id": p, "status": "attending"} for s, p in [(10, 1), (10, 2), (11, 2)]])
    return profiles, roadmaps, sessions, rsvps


# Requests made up for this test: (action, target, actor, body, applied, title, meeting_url).
CASES = [
    ("patch_session", 10, 1, '{"title": "New"}', True, "New", "u"),
    ("patch_session", 10, 1, '{"meeting_url": null}', True, "New", None),
    ("patch_session", 10, 2, '{"title": "By a student"}', False, None, None),
    ("patch_session", 10, 3, '{"title": "By blocked staff"}', False, None, None),
    ("patch_session", 10, None, '{"title": "By nobody"}', False, None, None),
    ("patch_session", 10, 1, '{"title": null}', False, None, None),
    ("patch_session", 10, 1, '{"starts_at": "soon"}', False, None, None),
    ("patch_session", 10, 1, '{"seats": 5}', False, None, None),
    ("patch_session", 10, 1, '{"roadmap_id": 8}', False, None, None),
    ("patch_session", 99, 1, '{"title": "Unknown"}', False, None, None),
    ("patch_session", 10, 1, '{"title": "Cut', False, None, None),
    ("patch_session", 10, 1, None, False, None, None),
    ("patch_session", 10, 1, '{"title": " Last "}', True, " Last ", None),
    ("create_session", None, 1, '{"title": " A talk\\u00a0", "starts_at": "2025-03-01T10:00:00Z", "roadmap_id": 7}', True, "A talk", None),
    ("create_session", None, 1, '{"title": "  ", "starts_at": "2025-03-01T10:00:00Z"}', False, None, None),
    ("create_session", None, 1, '{"title": "No time", "starts_at": null}', False, None, None),
]


def test_each_change_and_the_new_tables(spark):
    profiles, roadmaps, sessions, rsvps = tables(spark)
    log = requests(spark, [{"seq": i, "action": a, "path": f"/sessions/{t or ''}", "actor_id": by, "body": b} for i, (a, t, by, b, *_) in enumerate(CASES)])
    gone = spark.createDataFrame([(11,), (11,), (55,)], "id long")
    out = apply_session_changes(log, profiles, roadmaps, sessions, rsvps, gone)
    rows = {(r.action, r.ref): r for r in out.result.collect()}
    assert len(rows) == len(CASES) + 2
    for i, (action, *_, applied, title, url) in enumerate(CASES):
        row = rows[action.split("_")[0], i]
        assert (row.applied, row.title, row.meeting_url, row.rsvps_removed) == (applied, title, url, 0), CASES[i]
    assert [(rows["delete", i].applied, rows["delete", i].rsvps_removed) for i in (11, 55)] == [(True, 1), (True, 0)]
    assert out.rejects.count() == sum(not c[4] for c in CASES)
    stored = {r.title: r for r in out.tables["live_sessions"].collect()}
    assert set(stored) == {" Last ", "A talk"} and stored[" Last "].id == 10 and stored[" Last "].roadmap_id == 7
    assert stored["A talk"].instructor_name == "" and stored["A talk"].created_at is not None
    assert sorted((r.session_id, r.student_id) for r in out.tables["session_rsvps"].collect()) == [(10, 1), (10, 2)]


def test_many_edits_of_one_session(spark):
    profiles, roadmaps, sessions, rsvps = tables(spark)
    rng = np.random.default_rng(2)
    log, want, now = [], {}, {"title": "Old", "meeting_url": "u"}
    for seq in range(300):
        sent = {key: None if key == "meeting_url" and rng.random() < 0.3 else f"{key} {seq}" for key in now if rng.random() < 0.4}
        now |= sent
        want[seq] = (now["title"], now["meeting_url"])
        log.append({"seq": seq, "action": "patch_session", "path": "/sessions/10", "actor_id": 1, "body": json.dumps(sent)})
    out = apply_session_changes(requests(spark, log), profiles, roadmaps, sessions, rsvps, spark.createDataFrame([], "id long"))
    assert {r.ref: (r.title, r.meeting_url) for r in out.result.collect()} == want


def test_last_values_cross_chunks(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.random() < 0.2), None if rng.random() < 0.8 else i) for i in range(400)]
    want, now = {}, {}
    for i, group, value in rows:
        now[group] = value if value is not None else now.get(group)
        want[i] = now[group]
    df = spark.createDataFrame(rows, "at long, team int, value long").withColumn("other", F.lit(1))
    assert {r["at"]: r["value"] for r in last_so_far(df, "team", "at", ["value"], width=16).collect()} == want
