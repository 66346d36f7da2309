"""Access rules as data filters: request verdicts, column grants, row
ownership, and per-student extracts of what row policies let a student see.

These are checks for change batches and extracts, not a security boundary:
whoever can read the files can read every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.functions import body as B
from learnlake.operators.catalog import BROADCAST_BYTES, estimated_bytes
from learnlake.operators.ordering import last_so_far
from learnlake.sources.requests import of_action, with_body

# Actions anyone may call, signed in or not.
PUBLIC_ACTIONS = ("verify_letter", "verify_student", "payment")
# Actions any signed-in, unblocked user may call.
ANY_ROLE_ACTIONS = ("submit_assignment", "update_profile", "rsvp", "mark_read", "enroll", "set_module_status")
# Actions only admins may call.
ADMIN_ACTIONS = ("set_role",)
STAFF_ROLES = ("instructor", "admin")


def _actor_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col("id").alias("actor_id"), F.col("role").alias("_actor_role"),
        F.col("blocked").alias("_actor_blocked"), F.lit(True).alias("_actor_known"),
    )


def verdict_columns(action: Column) -> tuple[Column, Column]:
    """(status, reason) from the joined actor columns, in rule order."""
    role = F.col("_actor_role")
    role_ok = (
        F.when(action.isin(*ADMIN_ACTIONS), role == "admin")
        .when(action.isin(*ANY_ROLE_ACTIONS), F.lit(True))
        .otherwise(role.isin(*STAFF_ROLES))
    )
    known = F.coalesce(F.col("_actor_known"), F.lit(False))
    reason = (
        F.when(action.isin(*PUBLIC_ACTIONS), F.lit("public"))
        .when(F.col("actor_id").isNull(), F.lit("no actor"))
        .when(~known, F.lit("no profile"))
        .when(F.col("_actor_blocked"), F.lit("blocked"))
        .when(~F.coalesce(role_ok, F.lit(False)), F.lit("role"))
        .otherwise(F.lit("ok"))
    )
    status = (
        F.when(reason.isin("public", "ok"), F.lit(200))
        .when(reason == "no actor", F.lit(401))
        .when(reason == "no profile", F.lit(500))
        .otherwise(F.lit(403))
    )
    return status, reason


def _states_then(requests: DataFrame, actors: DataFrame, changes: DataFrame | None) -> DataFrame:
    """The requests with their actor's profile as it was when each came.

    Profiles, changes and requests are put in one order and the last known
    state is carried on, so one actor's requests are spread over many tasks,
    however many they are.  Requests without an actor are treated alike.
    """
    known = actors.where(F.col("actor_id").isNotNull()).withColumn("_at", F.lit(-(1 << 62)))
    steps = requests.withColumns({"_at": F.col("seq") * 2, "_asked": F.lit(True)}).unionByName(known, allowMissingColumns=True)
    if changes is not None:
        # a change counts from the next request on
        steps = steps.unionByName(changes.select(
            F.col("id").alias("actor_id"), F.col("role").alias("_actor_role"), F.col("blocked").alias("_actor_blocked"),
            (F.col("seq") * 2 + 1).alias("_at")), allowMissingColumns=True)
    return last_so_far(steps, "actor_id", "_at", ["_actor_role", "_actor_blocked", "_actor_known"]).where("_asked").drop("_at", "_asked")


def with_verdict(requests: DataFrame, profiles: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Add ``status`` and ``reason`` to each request; judged requests keep theirs.

    With ``changes`` of access (seq, id, role, blocked; NULL: as before), each
    request meets its actor as the changes before it left them.  Without, a
    small table of profiles is sent to the requests instead of sorting them.
    """
    if {"status", "reason"} <= set(requests.columns):
        return requests
    actors = _actor_profiles(profiles)
    if changes is None and estimated_bytes(actors) <= BROADCAST_BYTES:
        met = requests.join(F.broadcast(actors), "actor_id", "left")
    else:
        met = _states_then(requests, actors, changes)
    status, reason = verdict_columns(F.col("action"))
    return met.withColumn("status", status).withColumn("reason", reason).drop(
        "_actor_role", "_actor_blocked", "_actor_known"
    )


def authorize_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """HTTP-style verdict per request: 200, 401 (no actor), 500 (no profile) or 403."""
    return with_verdict(requests.select("seq", "actor_id", "action"), profiles).select(
        "seq", F.col("status").cast("int").alias("status"), "reason"
    )


def authorized(requests: DataFrame, profiles: DataFrame, *actions: str) -> DataFrame:
    """Requests of ``actions`` with a usable body that pass their verdict, plus ``v``/``target_id``.

    The action filter runs before the actor join, so only the requests of
    interest are shuffled.
    """
    reqs = of_action(requests, *actions).where(F.col("v").isNotNull())
    if all(a in PUBLIC_ACTIONS for a in actions):
        return reqs
    return with_verdict(reqs, profiles).where(F.col("status") == 200).drop("status", "reason")


def considered(requests: DataFrame, profiles: DataFrame, *actions: str) -> DataFrame:
    """All requests of ``actions`` with ``v``, ``target_id`` and ``refused``: why the body or the actor rules one out, or NULL."""
    judged = with_verdict(of_action(requests, *actions), profiles)
    refused = F.when(F.col("v").isNull(), F.lit("bad body")).when(F.col("status") != 200, F.col("reason"))
    return judged.withColumn("refused", refused).drop("status", "reason")


def check_column_grants(requests: DataFrame) -> DataFrame:
    """Self-service profile edits: keys outside the editable columns fail the whole change."""
    reqs = of_action(requests, "update_profile").where(F.col("v").isNotNull())
    allowed = F.array(*[F.lit(c) for c in schemas.SELF_EDITABLE_PROFILE_COLUMNS])
    denied = F.array_sort(F.array_except(F.json_object_keys(F.col("body")), allowed))
    return reqs.select("seq", (F.size(denied) == 0).alias("allowed"), denied.alias("denied_keys"))


OWNED_WRITE_ACTIONS = ("update_profile", "submit_assignment", "rsvp", "enroll", "set_module_status")


def authorize_writes(requests: DataFrame, submissions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Row-ownership check for client writes: users change only their own rows; graded work is frozen."""
    reqs = with_body(requests.where(F.col("action").isin(*OWNED_WRITE_ACTIONS) & F.col("actor_id").isNotNull()))
    v = "v"
    reqs = reqs.withColumn("_assignment_id", B.integer(v, "assignment_id")).withColumn(
        "_roadmap_id", B.integer(v, "roadmap_id")
    )
    graded = submissions.where(F.col("status") == "graded").select(
        F.col("assignment_id").alias("_assignment_id"), F.col("student_id").alias("actor_id"),
        F.lit(True).alias("_graded"),
    )
    enrolled = enrollments.select(
        F.col("roadmap_id").alias("_roadmap_id"), F.col("student_id").alias("actor_id"), F.lit(True).alias("_enrolled")
    ).dropDuplicates(["_roadmap_id", "actor_id"])
    j = (
        reqs.join(graded, ["_assignment_id", "actor_id"], "left")
        .join(enrolled, ["_roadmap_id", "actor_id"], "left")
    )
    action = F.col("action")
    reason = (
        F.when(F.col("v").isNull(), F.lit("bad body"))
        .when(action == "update_profile",
              F.when(F.col("target_id") == F.col("actor_id"), F.lit("ok")).otherwise(F.lit("not owner")))
        .when(action == "submit_assignment",
              F.when(F.col("_assignment_id").isNull(), F.lit("bad body"))
              .when(F.coalesce(F.col("_graded"), F.lit(False)), F.lit("graded")).otherwise(F.lit("ok")))
        .when(action == "set_module_status",
              F.when(F.col("_roadmap_id").isNull(), F.lit("bad body"))
              .when(F.coalesce(F.col("_enrolled"), F.lit(False)), F.lit("ok")).otherwise(F.lit("no enrollment")))
        .when(action == "rsvp",
              F.when(B.integer(v, "session_id").isNull(), F.lit("bad body")).otherwise(F.lit("ok")))
        .when(action == "enroll",
              F.when(F.col("_roadmap_id").isNull(), F.lit("bad body")).otherwise(F.lit("ok")))
    )
    return j.select("seq", (reason == "ok").alias("accepted"), reason.alias("reason"))


# Owner column of each table a student reads under row policies.
OWNER_COLUMNS = {
    "profiles": "id",
    "enrollments": "student_id",
    "assignment_submissions": "student_id",
    "xp_events": "student_id",
    "subscriptions": "student_id",
    "recognition_letters": "student_id",
    "session_rsvps": "student_id",
    "billing_history": "student_id",
    "assessment_results": "student_id",
}


def visible_owned(table: DataFrame, name: str, viewers: DataFrame) -> DataFrame:
    """Rows of ``name`` owned by one of ``viewers`` (a frame with ``student_id``), tagged with the viewer.

    Ownership is a plain equality on the owner column, so this is a semi
    join that keeps the table's own partitioning of rows by owner.
    """
    owner = OWNER_COLUMNS[name]
    v = viewers.select(F.col("student_id").alias("_viewer")).distinct()
    return table.join(v, F.col(owner) == F.col("_viewer"), "left_semi").withColumn("viewer_id", F.col(owner))


def visible_progress(module_progress: DataFrame, enrollments: DataFrame, viewers: DataFrame | None = None) -> DataFrame:
    """Module progress rows a viewer may see: those of the viewer's own enrollments.

    Without ``viewers`` every enrollment owner is a viewer; progress of an
    unknown enrollment is visible to no one.
    """
    own = enrollments if viewers is None else visible_owned(enrollments, "enrollments", viewers)
    own = own.select(F.col("id").alias("enrollment_id"), F.col("student_id").alias("viewer_id"))
    return module_progress.join(own, "enrollment_id", "inner")


def owned_rows(tables: dict[str, DataFrame], viewers: DataFrame) -> DataFrame:
    """(viewer_id, table_name, row_id): every row each viewer owns, one per row id.

    An at-least-once table contributes each id once.
    """
    parts = []
    for name, t in tables.items():
        if name not in OWNER_COLUMNS:
            continue
        rows = visible_owned(t, name, viewers).select("viewer_id", F.col("id").alias("row_id"))
        if name in schemas.AT_LEAST_ONCE:
            rows = rows.dropDuplicates(["row_id"])
        parts.append(rows.select("viewer_id", F.lit(name).alias("table_name"), "row_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
