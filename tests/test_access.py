"""Request verdicts equal those of a loop that takes requests and access changes one by one."""

import random

from pyspark.sql import functions as F

from learnlake.functions.body import text
from learnlake.operators import access
from tests.tables import requests, table

ACTIONS = ["payment", "submit_assignment", "grade", "set_role", "rsvp", "create_assignment"]


def made_log():
    """Made-up people, requests (half of them by one actor, some by nobody) and changes of access."""
    rng = random.Random(4)
    people = {i: {"id": i, "role": rng.choice(["student", "instructor", "admin"]), "blocked": i % 9 == 0} for i in range(1, 30)}
    asked, changes = [], []
    for seq in range(0, 60_000, 20):
        actor = 7 if rng.random() < 0.5 else rng.choice([None, None, *range(1, 35)])
        asked.append((seq, actor, rng.choice(ACTIONS)))
        if rng.random() < 0.05:
            role, blocked = rng.choice([("student", None), ("admin", None), (None, True), (None, False)])
            changes.append((seq, rng.choice([7, *people]), role, blocked))
    return people, asked, changes


def plain_verdicts(people, asked, changes):
    state = {i: [p["role"], p["blocked"]] for i, p in people.items()}
    due = {seq: (who, role, blocked) for seq, who, role, blocked in changes}
    out = {}
    for seq, actor, action in asked:
        role, blocked = state.get(actor, (None, None))
        if action == "payment":
            out[seq] = (200, "public")
        elif actor is None:
            out[seq] = (401, "no actor")
        elif actor not in state:
            out[seq] = (500, "no profile")
        elif blocked:
            out[seq] = (403, "blocked")
        elif action == "set_role" and role != "admin" or action in ("grade", "create_assignment") and role == "student":
            out[seq] = (403, "role")
        else:
            out[seq] = (200, "ok")
        if seq in due:
            who, role, blocked = due[seq]
            state[who] = [state[who][0] if role is None else role, state[who][1] if blocked is None else blocked]
    return out


def test_verdicts_follow_changes_of_access(spark, monkeypatch):
    people, asked, changes = made_log()
    profiles = table(spark, "profiles", list(people.values()))
    log = spark.createDataFrame(asked, "seq long, actor_id long, action string")
    edits = spark.createDataFrame(changes, "seq long, id long, role string, blocked boolean")
    got = access.with_verdict(log, profiles, edits)
    assert {r.seq: (r.status, r.reason) for r in got.collect()} == plain_verdicts(people, asked, changes)

    want = plain_verdicts(people, asked, [])
    for bound in (access.BROADCAST_BYTES, 0):
        monkeypatch.setattr(access, "BROADCAST_BYTES", bound)
        rows = access.authorize_requests(log, profiles).collect()
        assert len(rows) == len(asked) and {r.seq: (r.status, r.reason) for r in rows} == want


def test_request_bodies_survive_the_merge_with_many_profiles(spark, monkeypatch):
    people = table(spark, "profiles", [{"id": 1, "role": "admin"}, {"id": 2, "role": "student"}])
    log = requests(spark, [
        {"seq": 1, "actor_id": 1, "action": "set_role", "body": '{"role": "instructor"}'},
        {"seq": 2, "actor_id": 2, "action": "set_role", "body": '{"role": "admin"}'},
        {"seq": 3, "actor_id": None, "action": "set_role", "body": '{"role": "admin"}'},
        {"seq": 4, "actor_id": 1, "action": "set_role", "body": "{"},
    ])
    monkeypatch.setattr(access, "BROADCAST_BYTES", 0)
    judged = access.considered(log, people, "set_role").select("seq", "refused", text(F.col("v"), "role").alias("role"))
    assert sorted(tuple(r) for r in judged.collect()) == [
        (1, None, "instructor"), (2, "role", "admin"), (3, "no actor", "admin"), (4, "bad body", None)]
