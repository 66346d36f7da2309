"""Generic inserts and partial updates of catalog tables from staff requests.

A request body names column values.  On insert a missing key takes the
column default and an explicit null stays NULL; on update a missing key
keeps the stored value.  Values are read with the column's type, so text
numbers and ISO times are accepted where the column wants them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.functions import body as B
from learnlake.functions.text import safe_name
from learnlake.functions.time import as_of_lit
from learnlake.operators.access import STAFF_ROLES
from learnlake.operators.catalog import broadcast_checked
from learnlake.operators.changes import Outcome, _first_failure, _rejects, replace_rows, _split, _typed, new_id
from learnlake.operators.claims import denied_claims
from learnlake.session import ensure_checkpoint_dir
from learnlake.sources.requests import of_action


def _default(table: str, column: str, dtype: str, now: Column) -> Column:
    d = schemas.DEFAULTS.get(table, {}).get(column)
    if d == "now":
        return now
    if d == "today":
        return F.to_date(now)
    if d is None:
        return F.lit(None).cast(dtype)
    return F.lit(d).cast(dtype)


def with_defaults(rows: DataFrame, table: str, as_of=None) -> DataFrame:
    """Typed rows of ``table`` from parsed request rows (columns ``v``, ``seq``).

    Every column takes the body's value when its key is present (an explicit
    null writes NULL) and the column default otherwise.  A missing id is
    derived from the request, so reruns produce the same rows.
    """
    now = as_of_lit(as_of) if "received_at" not in rows.columns else F.col("received_at")
    v = "v"
    cols = []
    for name, dtype in [(f.name, f.dataType.simpleString()) for f in schemas.table(table).schema.fields]:
        value = _typed(v, name, dtype)
        if name == "id":
            cols.append(F.coalesce(value, new_id(F.lit(table), "seq")).alias("id"))
            continue
        cols.append(F.when(B.present(v, name), value).otherwise(_default(table, name, dtype, now)).alias(name))
    return rows.select("seq", *cols)


def _required_failures(table: str) -> list:
    checks = []
    v = "v"
    for name in schemas.REQUIRED_ON_CREATE.get(table, ()):
        dtype = schemas.table(table).schema[name].dataType.simpleString()
        value = _typed(v, name, dtype)
        if dtype == "string":
            missing = value.isNull() | (F.trim(value) == "")
        elif dtype in ("int", "bigint"):
            missing = value.isNull() | (value == 0)
        else:
            missing = value.isNull()
        checks.append((missing, f"missing {name}"))
    return checks


def create_catalog_rows(requests: DataFrame, table: str, as_of=None) -> Outcome:
    """Insert catalog rows from already authorized requests with parsed bodies.

    Requests missing a required field are rejected.
    """
    ok, bad = _split(requests, _first_failure(*_required_failures(table)) if schemas.REQUIRED_ON_CREATE.get(table)
                     else F.lit(None).cast("string"), stored=False)
    rows = with_defaults(ok, table, as_of)
    return Outcome(result=rows, appends={table: rows.drop("seq")}, rejects=_rejects([bad]))


def patch_rows(requests: DataFrame, table: DataFrame, name: str) -> Outcome:
    """Partial updates by id (``target_id``): the last present value of each column wins.

    Unknown ids are rejected.
    """
    v = "v"
    dtypes = dict(table.dtypes)
    columns = [c for c in table.columns if c != "id"]
    cols = [F.col("seq"), F.col("action"), F.col("target_id").alias("id")]
    for c in columns:
        cols += [B.present(v, c).alias(f"_p_{c}"), _typed(v, c, dtypes[c]).alias(f"_v_{c}")]
    reqs = requests.select(*cols)
    known = table.select("id", F.lit(True).alias("_known"))
    ok, bad = _split(reqs.join(known, "id", "left"), _first_failure((F.col("_known").isNull(), "unknown id")), stored=False)
    aggs = []
    for c in columns:
        aggs += [F.max(f"_p_{c}").alias(f"_p_{c}"),
                 F.max_by(f"_v_{c}", F.when(F.col(f"_p_{c}"), F.col("seq"))).alias(f"_v_{c}")]
    patch = ok.groupBy("id").agg(*aggs)
    merged = table.alias("c").join(patch, "id", "inner").select(
        "id", *[F.when(F.col(f"_p_{c}"), F.col(f"_v_{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in columns]
    )
    return Outcome(result=merged, tables={name: replace_rows(table, merged, ["id"])}, rejects=_rejects([bad]))


# The table that each staff action changes.
CATALOG_ACTIONS = {
    "create_roadmap": "roadmaps", "patch_roadmap": "roadmaps", "create_module": "roadmap_modules",
    "create_assessment": "assessments", "create_content": "content_items", "patch_content": "content_items",
    "delete_content": "content_items",
}


def _body_failure(action: str) -> Column:
    """Why the body can't be applied by ``action``, or NULL."""
    name = CATALOG_ACTIONS[action]
    t = schemas.table(name)
    # the roadmap of a new module stands in the path
    fields = [f for f in t.schema.fields if f.name != "id" and not (action == "create_module" and f.name == "roadmap_id")]
    checks = [(F.col("v").isNull(), "bad body")]
    if action.startswith("patch"):
        known = F.array(*[F.lit(f.name) for f in fields])
        checks.append((F.size(F.array_except(F.json_object_keys("body"), known)) > 0, "unknown column"))
    for f in fields:
        value = _typed("v", f.name, f.dataType.simpleString())
        if action.startswith("create") and f.name in schemas.REQUIRED_ON_CREATE[name]:
            empty = value == ("" if f.dataType == schemas.TEXT else 0)
            checks.append((value.isNull() | empty, f"missing {f.name}"))
        unfit = B.present("v", f.name) & value.isNull()
        checks.append((unfit & ~B.is_null("v", f.name) if f.nullable else unfit, f"bad {f.name}"))
        if f.name in t.enums:
            checks.append((~value.isin(*t.enums[f.name]), f"bad {f.name}"))
    return _first_failure(*checks)


def _judged(requests: DataFrame, profiles: DataFrame, roadmaps: DataFrame, content: DataFrame) -> DataFrame:
    """The requests with ``reason`` (NULL: fine) as far as it doesn't depend on slugs and positions taken."""
    staff = profiles.where(F.col("role").isin(*STAFF_ROLES) & ~F.col("blocked")).select(
        F.col("id").alias("actor_id"), F.lit(True).alias("_staff")).distinct()
    reqs = of_action(requests, *CATALOG_ACTIONS).join(staff, "actor_id", "left")
    action = F.col("action")
    deleted = reqs.where((action == "delete_content") & F.col("_staff")).groupBy("target_id").agg(F.min("seq").alias("_gone"))
    stored = broadcast_checked(roadmaps.select(F.col("id").alias("_roadmap"), F.lit(True).alias("_known")).distinct())
    items = broadcast_checked(content.select(F.col("id").alias("target_id"), F.lit(True).alias("_item")).distinct())
    of_roadmap = action.isin("patch_roadmap", "create_module")
    reqs = (reqs.withColumn("_roadmap", F.when(of_roadmap, F.col("target_id")).otherwise(B.integer("v", "roadmap_id")))
            .join(stored, "_roadmap", "left").join(items, "target_id", "left").join(deleted, "target_id", "left"))
    body = F.lit(None).cast("string")
    for name in CATALOG_ACTIONS:
        if name != "delete_content":
            body = F.when(action == name, _body_failure(name)).otherwise(body)
    there = F.col("_item") & (F.col("_gone").isNull() | (F.col("seq") < F.col("_gone")))
    reason = F.coalesce(
        F.when(F.col("_staff").isNull(), F.lit("not staff")),
        F.when((action == "patch_content") & ~F.coalesce(there, F.lit(False)), F.lit("unknown id")),
        F.when((of_roadmap | (F.col("_roadmap").isNotNull() & (action != "delete_content"))) & F.col("_known").isNull(), F.lit("unknown roadmap")),
        body)
    return reqs.select("seq", "received_at", "action", "target_id", "body", "v", reason.alias("reason"))


def apply_catalog_changes(requests: DataFrame, profiles: DataFrame, roadmaps: DataFrame, assessments: DataFrame,
                          content: DataFrame) -> Outcome:
    """Staff creates, edits and deletes of roadmaps, modules, assessments and content, as if one by one by seq.

    One result row per request says whether it was ``applied``.  Rejected
    requests change nothing: those by others than unblocked staff, with an
    unusable body, unknown target or unfit value, or with a slug or module
    position that is taken at that moment.  Deleting what isn't there is fine.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    judged = _judged(requests, profiles, roadmaps, content).checkpoint()
    fine = judged.where("reason is null").drop("reason")
    action = F.col("action")
    created = new_id(F.lit("roadmaps"), "seq")
    slugs = fine.where(action.isin("create_roadmap", "patch_roadmap") & B.present("v", "slug")).select(
        "seq", F.when(action == "patch_roadmap", F.col("target_id")).otherwise(created).alias("owner"),
        F.concat(F.lit("slug "), B.text("v", "slug")).alias("value"))
    places = fine.where(action == "create_module").select(
        "seq", new_id(F.lit("roadmap_modules"), "seq").alias("owner"),
        F.concat_ws(" ", F.lit("place"), "target_id", B.integer("v", "position")).alias("value"))
    held = roadmaps.select(F.col("id").alias("owner"), F.concat(F.lit("slug "), "slug").alias("value"))
    denied = denied_claims(slugs.unionByName(places), held)
    ok = fine.join(denied, "seq", "left_anti")
    taken = fine.join(denied, "seq", "left_semi").withColumn("reason", F.lit("taken"))
    rejects = _rejects([judged.where("reason is not null"), taken])

    def added(name: str, rows: DataFrame) -> DataFrame:
        return with_defaults(rows, name).drop("seq")

    of = lambda name: ok.where(action == name)
    modules = with_defaults(of("create_module"), "roadmap_modules")
    modules = modules.drop("roadmap_id").join(of("create_module").select("seq", F.col("target_id").alias("roadmap_id")), "seq")
    kept = content.join(of("delete_content").select(F.col("target_id").alias("id")).distinct(), "id", "left_anti").select(content.columns)
    tables = {
        "roadmaps": patch_rows(of("patch_roadmap"), roadmaps, "roadmaps").tables["roadmaps"].unionByName(added("roadmaps", of("create_roadmap"))),
        "roadmap_modules": modules.select(schemas.table("roadmap_modules").column_names),
        "assessments": assessments.unionByName(added("assessments", of("create_assessment"))),
        "content_items": patch_rows(of("patch_content"), kept, "content_items").tables["content_items"].unionByName(
            added("content_items", of("create_content"))),
    }
    result = ok.select("seq", "action", F.lit(True).alias("applied")).unionByName(
        rejects.select("seq", "action", F.lit(False).alias("applied")))
    return Outcome(result=result, tables=tables, rejects=rejects)


def upload_paths(uploads: DataFrame) -> DataFrame:
    """Storage path per upload: ``student/assignment/millis-name`` for submissions, and
    ``assignment-materials/assignment/millis-name`` for materials (``new`` before the
    assignment has an id).  The name is made safe for storage first."""
    millis = F.unix_millis("ts").cast("string")
    name = F.concat(millis, F.lit("-"), safe_name(F.col("file_name")))
    assignment = F.coalesce(F.col("assignment_id").cast("string"), F.lit("new"))
    path = F.when(
        F.col("student_id").isNotNull(),
        F.concat_ws("/", F.col("student_id").cast("string"), assignment, name),
    ).otherwise(F.concat_ws("/", F.lit("assignment-materials"), assignment, name))
    return uploads.withColumn("path", path)
