"""Decisions that depend on earlier requests, and jobs that go on from stored tables."""

import json
import random
from datetime import datetime, timedelta

from learnlake import reports
from learnlake.operators import catalog_changes, changes
from learnlake.operators.claims import denied_claims
from learnlake.sources.tables import Catalog
from tests.tables import requests, table

T0 = datetime(2025, 6, 1)


def test_claims_equal_a_plain_loop(spark):
    rng = random.Random(5)
    for _ in range(3):
        stored = [(owner, rng.choice([*"abcd", None])) for owner in range(6)]
        claims = [(seq, rng.randrange(9), rng.choice([*"abcdefg", None])) for seq in range(120)]
        holds, want = dict(stored), set()
        for seq, owner, value in claims:
            if value is not None and any(v == value for o, v in holds.items() if o != owner):
                want.add(seq)
            else:
                holds[owner] = value
        got = denied_claims(spark.createDataFrame(claims, "seq long, owner long, value string"),
                            spark.createDataFrame(stored, "owner long, value string"))
        assert sorted(r.seq for r in got.collect()) == sorted(want)


def test_a_phone_is_taken_until_its_holder_gives_it_up(spark):
    people = table(spark, "profiles", [{"id": i, "role": "student", "phone": p} for i, p in ((1, "11"), (2, "22"), (3, None))])
    edit = lambda seq, who, phone: {"seq": seq, "actor_id": who, "action": "update_profile", "path": f"/profiles/{who}",
                                    "body": json.dumps({"phone": phone})}
    log = requests(spark, [edit(1, 3, "11"), edit(2, 1, "33"), edit(3, 2, "33"), edit(4, 3, "11"), edit(5, 1, None), edit(6, 2, "33")])
    outcome = changes.update_profiles(log, people)
    assert {r.id: r.phone for r in outcome.result.collect()} == {1: None, 2: "33", 3: "11"}
    assert sorted((r.seq, r.reason) for r in outcome.rejects.collect()) == [(1, "phone taken"), (3, "phone taken")]


def test_catalog_changes_follow_the_order_of_requests(spark):
    people = table(spark, "profiles", [{"id": 1, "role": "admin"}, {"id": 2, "role": "student"}, {"id": 3, "role": "admin", "blocked": True}])
    roadmaps = table(spark, "roadmaps", [{"id": 10, "slug": "a", "title": "A"}, {"id": 11, "slug": "b", "title": "B"}])
    content = table(spark, "content_items", [{"id": 20, "title": "old", "type": "pdf"}, {"id": 21, "title": "kept", "type": "doc"}])
    asked = [  # action, target, body, applied, actor
        ("create_roadmap", "", {"slug": "a", "title": "again"}, False, 1),
        ("patch_roadmap", 10, {"slug": "c"}, True, 1),
        ("create_roadmap", "", {"slug": "a", "title": "now free", "total_modules": "12"}, True, 1),
        ("patch_roadmap", 11, {"slug": "a"}, False, 1),
        ("patch_roadmap", 11, {"colour": "red"}, False, 1),
        ("patch_roadmap", 11, {"title": None}, False, 1),
        ("patch_roadmap", 99, {"title": "x"}, False, 1),
        ("create_module", 11, {"position": 1, "title": "m"}, True, 1),
        ("create_module", 11, {"position": "1", "title": "m"}, False, 1),
        ("create_module", 10, {"position": 1, "title": "m"}, True, 1),
        ("create_module", 10, {"position": 0, "title": "m"}, False, 1),
        ("create_assessment", "", {"title": "t", "roadmap_id": 12}, False, 1),
        ("create_assessment", "", {"title": "t", "total_marks": "50", "roadmap_id": None}, True, 1),
        ("create_content", "", {"title": "t", "type": "audio"}, False, 1),
        ("create_content", "", {"title": "t", "type": "video", "duration_minutes": None}, True, 1),
        ("patch_content", 20, {"title": "new"}, True, 1),
        ("delete_content", 20, None, True, 1),
        ("patch_content", 20, {"title": "late"}, False, 1),
        ("delete_content", 20, None, True, 1),
        ("delete_content", 21, None, False, 2),
        ("delete_content", 21, None, False, 3),
        ("delete_content", 21, None, False, None),
        ("patch_content", 21, {"page_count": 12.5}, False, 1),
        ("patch_content", 21, {"page_count": 12}, True, 1),
    ]
    log = table(spark, "staff_requests", [
        {"seq": i, "actor_id": actor, "channel": "api", "action": action, "path": f"/x/{target}", "body": None if body is None else json.dumps(body)}
        for i, (action, target, body, _, actor) in enumerate(asked)])
    out = catalog_changes.apply_catalog_changes(log, people, roadmaps, table(spark, "assessments", []), content)
    assert sorted((r.seq, r.applied) for r in out.result.collect()) == [(i, row[3]) for i, row in enumerate(asked)]
    assert sorted((r.slug, r.title, r.total_modules) for r in out.tables["roadmaps"].collect()) == [("a", "now free", 12), ("b", "B", 0), ("c", "A", 0)]
    assert sorted((r.roadmap_id, r.position) for r in out.tables["roadmap_modules"].collect()) == [(10, 1), (11, 1)]
    assert [float(r.total_marks) for r in out.tables["assessments"].collect()] == [50.0]
    assert sorted((r.title, r.page_count) for r in out.tables["content_items"].collect()) == [("kept", 12), ("t", None)]
    assert out.rejects.count() == sum(not row[3] for row in asked)


def test_erased_accounts_leave_no_rows(spark, odd_dir):
    c = Catalog(spark, odd_dir)
    report = {r.table_name: r for r in reports.erase_accounts(spark, odd_dir).collect()}
    assert len(report) == 9
    gone = {r.id for r in c.profiles.where("blocked").collect()}
    for name, row in report.items():
        rows = c.get(name)
        if name == "module_progress":
            hit = {r.id for r in c.enrollments.collect() if r.student_id in gone}
            want = sum(r.enrollment_id in hit for r in rows.collect())
        else:
            key = "id" if name in ("profiles", "auth_users") else "student_id"
            want = sum(r[0] in gone for r in rows.select(key).collect())
        assert (row.deleted, row.deleted + row.kept) == (want, rows.count())
    assert all(r.deleted == 0 for r in reports.erase_accounts(spark, odd_dir, spark.createDataFrame([(-5,), (-5,)], "id long")).collect())
