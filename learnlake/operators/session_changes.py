"""The calendar of live sessions: staff create, edit and delete them.

Edits and new sessions come as requests and are applied in ``seq`` order,
deletions after them.  A deleted session takes its RSVPs with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.functions import body as B
from learnlake.operators.access import STAFF_ROLES
from learnlake.operators.catalog import broadcast_checked
from learnlake.operators.catalog_changes import _default
from learnlake.operators.changes import Outcome, _first_failure, _rejects, _typed, new_id, replace_rows
from learnlake.operators.integrity import delete_cascade
from learnlake.operators.ordering import last_so_far
from learnlake.session import ensure_checkpoint_dir
from learnlake.sources.requests import of_action

CREATE, PATCH = "create_session", "patch_session"
_FIELDS = [f for f in schemas.table("live_sessions").schema.fields if f.name != "id"]
_NAMES = [f.name for f in _FIELDS]


def _sent(name: str, dtype: str) -> Column:
    """The value sent for a column, as a struct; NULL when the request doesn't name the column.

    Text of a new session comes from a form and loses the white space around it.
    """
    value = _typed("v", name, dtype)
    if dtype == "string":
        value = F.when(F.col("action") == CREATE, B.trimmed(value)).otherwise(value)
    return F.when(B.present("v", name), F.struct(value.alias("value")))


def _judged(requests: DataFrame, profiles: DataFrame, roadmaps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Creates and edits with the values sent, and the ``reason`` why a request can't be applied (NULL: it can)."""
    staff = profiles.where(F.col("role").isin(*STAFF_ROLES) & ~F.col("blocked")).select(
        F.col("id").alias("actor_id"), F.lit(True).alias("_staff")).distinct()
    named = lambda table, column, flag: broadcast_checked(table.select(F.col("id").alias(column), F.lit(True).alias(flag)).distinct())
    reqs = of_action(requests, CREATE, PATCH).select(
        "seq", "received_at", "actor_id", "action", "target_id", "v", F.json_object_keys("body").alias("_keys"),
        *[B.is_null("v", f.name).alias(f"_null_{f.name}") for f in _FIELDS],
        *[_sent(f.name, f.dataType.simpleString()).alias(f.name) for f in _FIELDS])
    reqs = (reqs.withColumn("_roadmap", F.col("roadmap_id.value")).join(staff, "actor_id", "left")
            .join(named(roadmaps, "_roadmap", "_known"), "_roadmap", "left").join(named(sessions, "target_id", "_stored"), "target_id", "left"))
    creates = F.col("action") == CREATE
    checks = [
        (F.col("_staff").isNull(), "not staff"),
        (F.col("v").isNull(), "bad body"),
        (F.size(F.array_except("_keys", F.array(*[F.lit(n) for n in _NAMES]))) > 0, "unknown column"),
        (~creates & F.col("_stored").isNull(), "unknown session"),
        (F.col("_roadmap").isNotNull() & F.col("_known").isNull(), "unknown roadmap"),
    ]
    for name in schemas.REQUIRED_ON_CREATE["live_sessions"]:
        value = F.col(f"{name}.value")
        checks.append((creates & (value.isNull() | (value.cast("string") == "")), f"missing {name}"))
    for f in _FIELDS:
        unfit = F.col(f.name).isNotNull() & F.col(f"{f.name}.value").isNull()
        checks.append((unfit & ~F.col(f"_null_{f.name}") if f.nullable else unfit, f"bad {f.name}"))
    return reqs.select("seq", "received_at", "action", "target_id", *_NAMES, _first_failure(*checks).alias("reason"))


def apply_session_changes(requests: DataFrame, profiles: DataFrame, roadmaps: DataFrame, sessions: DataFrame, rsvps: DataFrame,
                          delete_ids: DataFrame) -> Outcome:
    """Creates and edits (actions ``CREATE`` and ``PATCH``) in seq order, then the deletion of ``delete_ids`` (column ``id``).

    One result row a change: ``ref`` is the request's seq or the deleted id,
    and title, start and meeting link are those stored right after it.
    Rejected requests change nothing: those by others than unblocked staff,
    with an unusable body, an unknown column, session or roadmap, without a
    required field, or with a value that its column can't hold.  Deleting what
    isn't there is fine.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    judged = _judged(requests, profiles, roadmaps, sessions).checkpoint()
    fine = judged.where("reason is null").drop("reason")

    created = fine.where(F.col("action") == CREATE).select("seq", new_id(F.lit("live_sessions"), "seq").alias("id"), *[
        F.when(F.col(f.name).isNotNull(), F.col(f"{f.name}.value"))
        .otherwise(_default("live_sessions", f.name, f.dataType.simpleString(), F.col("received_at"))).alias(f.name) for f in _FIELDS])

    stored = sessions.select(F.col("id").alias("target_id"), *[F.struct(F.col(n).alias("value")).alias(f"_old_{n}") for n in _NAMES])
    so_far = last_so_far(fine.where(F.col("action") == PATCH).select("seq", "target_id", *_NAMES), "target_id", "seq", _NAMES)
    patched = so_far.join(broadcast_checked(stored), "target_id").select(
        "seq", F.col("target_id").alias("id"), *[F.coalesce(F.col(n), F.col(f"_old_{n}"))["value"].alias(n) for n in _NAMES]).checkpoint()
    last = patched.groupBy("id").agg(F.max_by(F.struct(*_NAMES), "seq").alias("row")).select("id", "row.*")
    calendar = replace_rows(sessions, last, ["id"]).unionByName(created.drop("seq"))

    gone = delete_ids.select("id").distinct()
    tables, _ = delete_cascade({"live_sessions": calendar, "session_rsvps": rsvps}, "live_sessions", gone)
    removed = rsvps.groupBy(F.col("session_id").alias("id")).agg(F.count("*").alias("rsvps_removed"))

    none = {"title": F.lit(None).cast("string"), "starts_at": F.lit(None).cast("timestamp"), "meeting_url": F.lit(None).cast("string")}

    def rows(changes: DataFrame, action: str | Column, ref: str, applied: bool, removed: Column = F.lit(0)) -> DataFrame:
        shown = [F.col(n) if applied and n in changes.columns else value.alias(n) for n, value in none.items()]
        return changes.select((F.lit(action) if isinstance(action, str) else action).alias("action"), F.col(ref).alias("ref"),
                              F.lit(applied).alias("applied"), *shown, removed.cast("bigint").alias("rsvps_removed"))

    rejected = judged.where("reason is not null")
    result = (rows(created, "create", "seq", True).unionByName(rows(patched, "patch", "seq", True))
              .unionByName(rows(rejected, F.when(F.col("action") == CREATE, "create").otherwise("patch"), "seq", False))
              .unionByName(rows(gone.join(removed, "id", "left"), "delete", "id", True, F.coalesce("rsvps_removed", F.lit(0)))))
    return Outcome(result=result, tables=tables, rejects=_rejects([rejected]))
