"""A random day of requests, replayed at once, leaves the tables that one request after the other leaves."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.plans.replay import replay
from tests.tables import T0, requests, table

PEOPLE = [(90, "instructor"), (91, "admin"), (92, "admin"), (1, "student"), (2, "student"), (3, "student")]
STAFF = ("instructor", "admin")


def random_day(rng, n):
    """Made-up requests that often meet: few people, assignments and courses."""
    ids = [p for p, _ in PEOPLE]
    students = [1, 2, 3]
    kinds = {
        "set_role": lambda: (f"/u/{rng.choice(ids)}", {"role": rng.choice(["student", "instructor", "admin", "owner"])}),
        "set_blocked": lambda: (f"/u/{rng.choice(ids)}", {"blocked": rng.random() < 0.4}),
        "update_profile": lambda: (None, {"full_name": f"name {rng.random()}"}),
        "submit_assignment": lambda: ("/", {"assignment_id": rng.choice([7, 8]), "content": f"text {rng.random()}"}),
        "grade_submission": lambda: (f"/s/{rng.choice([50, 51, 52])}", {"score": rng.randrange(100)}),
        "enroll": lambda: ("/", {"roadmap_id": rng.choice([4, 5])}),
        "set_module_status": lambda: ("/", {"roadmap_id": rng.choice([4, 5]), "module_id": 6, "status": rng.choice(schemas.MODULE_STATUSES)}),
        "set_subscription": lambda: (f"/u/{rng.choice(students)}", {"plan": rng.choice(["free", "pro"])}),
        "payment": lambda: ("/", {"student_id": rng.choice(students), "amount": 5, "plan": rng.choice(["free", "pro", "gold"])}),
    }
    rows = []
    for seq in range(1, n + 1):
        action = rng.choice(list(kinds))
        actor = None if action == "payment" else rng.choice(ids)
        path, body = kinds[action]()
        rows.append({"seq": seq, "actor_id": actor, "action": action, "path": path or f"/u/{actor}", "body": json.dumps(body)})
    return rows


def one_by_one(rows, people, submissions, enrolled):
    """The plain rules, a request at a time: people, work, progress, plans and the requests that took effect."""
    people = {k: dict(v) for k, v in people.items()}
    work, enrolled, progress, plans = {k: dict(v) for k, v in submissions.items()}, set(enrolled), {}, {}
    for r in rows:
        action, actor, body, target = r["action"], r["actor_id"], json.loads(r["body"]), r["path"].rsplit("/", 1)[-1]
        if action == "payment":
            if body["plan"] != "gold":
                plans[body["student_id"]] = body["plan"]
            continue
        me = people[actor]
        if me["blocked"] or (action == "set_role" and me["role"] != "admin"):
            continue
        if action in ("set_blocked", "grade_submission", "set_subscription") and me["role"] not in STAFF:
            continue
        if action == "set_role" and body["role"] != "owner":
            people[int(target)].update(role=body["role"], at=r["seq"])
        elif action == "set_blocked":
            people[int(target)].update(blocked=body["blocked"], at=r["seq"])
        elif action == "update_profile":
            me.update(name=body["full_name"], at=r["seq"])
        elif action == "submit_assignment":
            held = work.setdefault((body["assignment_id"], actor), {"id": None, "status": None, "score": None})
            if held["status"] != "graded":
                held.update(status="submitted", content=body["content"])
        elif action == "grade_submission":
            for held in work.values():
                if held["id"] == int(target):
                    held.update(status="graded", score=body["score"])
        elif action == "enroll":
            enrolled.add((actor, body["roadmap_id"]))
        elif action == "set_module_status" and (actor, body["roadmap_id"]) in enrolled:
            progress[actor, body["roadmap_id"]] = body["status"]
        elif action == "set_subscription":
            plans[int(target)] = body["plan"]
    return people, work, enrolled, progress, plans


def test_a_replayed_day_equals_its_requests_one_by_one(spark, scratch):
    rows = random_day(random.Random(3), 400)
    people = {i: {"role": role, "blocked": False, "name": "", "at": 0} for i, role in PEOPLE}
    work = {(7, 1): {"id": 50, "status": "submitted", "content": "old", "score": None},
            (8, 1): {"id": 51, "status": "graded", "content": "old", "score": 1},
            (7, 2): {"id": 52, "status": "pending", "content": "old", "score": None}}
    small = {
        "profiles": [{"id": i, "role": role} for i, role in PEOPLE],
        "assignment_submissions": [{"assignment_id": a, "student_id": s, **w} for (a, s), w in work.items()],
        "assignments": [{"id": 7}, {"id": 8}], "roadmaps": [{"id": 4}, {"id": 5}],
        "enrollments": [{"id": 30, "student_id": 1, "roadmap_id": 4}],
    }
    names = ["module_progress", "subscriptions", "live_sessions", "recognition_letters"]
    t = SimpleNamespace(**{name: table(spark, name, small.get(name, [])) for name in [*small, *names]})
    run = f"{scratch}/day"
    replay(requests(spark, rows), t, run).collect()

    read = lambda kind, name: spark.read.parquet(f"{run}/{kind}/{name}")
    people, work, enrolled, progress, plans = one_by_one(rows, people, work, {(1, 4)})
    seconds = (F.unix_seconds("updated_at") - F.lit(int(T0.timestamp()))).alias("at")
    assert {r.id: (r.role, r.blocked, r.full_name, r.at) for r in read("tables", "profiles").select("*", seconds).collect()} == {
        i: (p["role"], p["blocked"], p["name"], p["at"]) for i, p in people.items()}
    assert {(r.assignment_id, r.student_id): (r.status, r.content, r.score and int(r.score)) for r in read("tables", "assignment_submissions").collect()} == {
        k: (w["status"], w["content"], w["score"]) for k, w in work.items() if w["status"]}
    new = read("appends", "enrollments")
    assert {(r.student_id, r.roadmap_id) for r in new.collect()} | {(1, 4)} == enrolled
    courses = new.select("id", "student_id", "roadmap_id").unionByName(t.enrollments.select("id", "student_id", "roadmap_id"))
    done = read("tables", "module_progress").join(courses.withColumnRenamed("id", "enrollment_id"), "enrollment_id")
    assert {(r.student_id, r.roadmap_id): r.status for r in done.collect()} == progress
    assert {r.student_id: r.plan for r in read("tables", "subscriptions").collect()} == plans
    written = {p.name for p in Path(f"{run}/tables").iterdir()}
    assert "xp_events" not in written and "live_sessions" not in written
