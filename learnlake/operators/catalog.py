"""Catalog reads: visibility, roadmap titles, listings, generated modules,
bulk imports and the content library.

Catalog tables (roadmaps, assignments, sessions, content) have a fixed size
that does not grow with the number of students, so they are the sides that
get broadcast.  Every broadcast goes through :func:`broadcast_checked`, which
checks the optimizer's size estimate first and falls back to a shuffled plan
above the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.functions import body as B
from learnlake.functions.time import as_of_lit
from learnlake.operators.ordering import global_position, small_position
from learnlake.sources.requests import of_action

# Largest catalog side, by the optimizer's size estimate, that is shipped to every task.
# The estimate comes from file sizes and only shrinks through filters and projections,
# so it bounds the side without running a job.
BROADCAST_BYTES = 8 << 20


def estimated_bytes(df: DataFrame) -> int:
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def broadcast_checked(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is within ``max_bytes``, else ``df`` unchanged
    (a shuffled join, still re-planned at run time by adaptive execution)."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def per_student(students: DataFrame, catalog: DataFrame, key: str, facts: DataFrame, *sources: DataFrame) -> DataFrame:
    """Every pair of a student and a catalog row, with the student's ``facts`` about that row (NULLs without any).

    Boards that list each catalog row for each student are this size by
    definition, so the pairs are the last thing to be made and are never
    shuffled: each student's facts are gathered in a map by ``key``, at most as
    large as the catalog, before the broadcast catalog is laid against the
    students.  The size check looks at the ``sources`` that the catalog was
    joined from: a join's own estimate is their product, which would turn a
    small catalog down.
    """
    columns = [c for c in facts.columns if c not in ("student_id", key)]
    small = all(estimated_bytes(table) <= BROADCAST_BYTES for table in sources or [catalog])
    mine = (facts.where(F.col(key).isNotNull()).repartition("student_id")
            .groupBy("student_id", key).agg(F.collect_list(F.struct(*columns)).alias("_facts"))
            .groupBy("student_id").agg(F.map_from_entries(F.collect_list(F.struct(key, "_facts"))).alias("_by_key")))
    pairs = students.join(mine, "student_id", "left").crossJoin(F.broadcast(catalog) if small else catalog)
    listed = [*students.columns, *catalog.columns]
    return pairs.select(*listed, F.explode_outer(F.try_element_at("_by_key", F.col(key))).alias("_fact")).select(
        *listed, *[F.col("_fact")[c].alias(c) for c in columns])


def visible_roadmaps(roadmaps: DataFrame) -> DataFrame:
    return roadmaps.where(F.col("published"))


def visible_catalog(roadmaps: DataFrame, assignments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Catalog rows a student may see: published roadmaps and assignments, every live session.

    A parent's flag does not hide a child.
    """
    return (
        roadmaps.where(F.col("published")).select(F.lit("roadmaps").alias("catalog"), "id", "title")
        .unionByName(assignments.where(F.col("published")).select(F.lit("assignments").alias("catalog"), "id", "title"))
        .unionByName(sessions.select(F.lit("live_sessions").alias("catalog"), "id", "title"))
    )


def roadmap_titles(roadmaps: DataFrame, staff: bool) -> DataFrame:
    """(roadmap_id, roadmap_title); students only see titles of published roadmaps."""
    r = roadmaps if staff else roadmaps.where(F.col("published"))
    return r.select(F.col("id").alias("roadmap_id"), F.col("title").alias("roadmap_title"))


def with_roadmap_title(table: DataFrame, roadmaps: DataFrame, staff: bool = False) -> DataFrame:
    """Add ``roadmap_title``; the row stays when the roadmap is hidden or unknown."""
    return table.join(broadcast_checked(roadmap_titles(roadmaps, staff)), "roadmap_id", "left")


def titled_catalog(assignments: DataFrame, sessions: DataFrame, roadmaps: DataFrame) -> DataFrame:
    """Assignments and sessions with the roadmap title as students and as staff see it."""
    parts = []
    for name, t in (("assignments", assignments), ("live_sessions", sessions)):
        base = t.select(F.lit(name).alias("catalog"), "id", "title", "roadmap_id")
        student = with_roadmap_title(base, roadmaps, staff=False).withColumnRenamed("roadmap_title", "student_title")
        both = with_roadmap_title(student, roadmaps, staff=True).withColumnRenamed("roadmap_title", "staff_title")
        parts.append(both)
    out = parts[0].unionByName(parts[1])
    return out.select("catalog", "id", "title", "roadmap_id", "student_title", "staff_title")


LISTINGS = {
    # listing: (table, order before the id tie-break as (column, direction))
    "roadmaps": ("roadmaps", [("title", "asc")]),
    "assignments": ("assignments", [("due_at", "asc_nulls_last")]),
    "sessions_student": ("live_sessions", [("starts_at", "asc")]),
    "sessions_staff": ("live_sessions", [("starts_at", "desc")]),
    "letters": ("recognition_letters", [("issued_at", "desc")]),
    "profiles_api": ("profiles", [("full_name", "asc")]),
    "profiles_console": ("profiles", [("member_since", "desc")]),
}
_CATALOGS = {"roadmaps", "assignments", "live_sessions"}


def ordered_listings(tables: dict[str, DataFrame]) -> DataFrame:
    """Position of every row in each listing the pages show; ties break by id.

    Text sorts by code point (binary collation).  Catalog listings use a
    window over their fixed-size table; listings of growing tables use the
    distributed numbering.
    """
    out = None
    for listing, (name, order) in LISTINGS.items():
        t = tables[name]
        full_order: list[Column] = [getattr(F.col(c), how)() for c, how in order] + [F.asc("id")]
        if name in _CATALOGS:
            numbered = small_position(t.select("id", *_order_cols(name)), full_order)
        else:
            numbered = global_position(t.select("id", *_order_cols(name)), full_order)
        part = numbered.select(F.lit(listing).alias("listing"), "id", F.col("position").cast("bigint").alias("position"))
        out = part if out is None else out.unionByName(part)
    return out


def _order_cols(table: str) -> list[str]:
    return {
        "roadmaps": ["title"],
        "assignments": ["due_at"],
        "live_sessions": ["starts_at"],
        "recognition_letters": ["issued_at"],
        "profiles": ["full_name", "member_since"],
    }[table]


def content_library(content: DataFrame, roadmaps: DataFrame) -> DataFrame:
    """Published content with roadmap title and a label: '48 min' for videos,
    'PDF · 3 pages' for documents, '—' when the figure is NULL or 0."""
    items = with_roadmap_title(content.where(F.col("published")), roadmaps, staff=False)
    minutes = F.col("duration_minutes")
    pages = F.col("page_count")
    label = (
        F.when((F.col("type") == "video") & minutes.isNotNull() & (minutes != 0),
               F.concat(minutes.cast("string"), F.lit(" min")))
        .when((F.col("type") != "video") & pages.isNotNull() & (pages != 0),
              F.concat(F.upper(F.col("type")), F.lit(" · "), pages.cast("string"), F.lit(" pages")))
        .otherwise(F.lit("—"))
    )
    return items.select(
        F.col("id").alias("content_id"), "title", "type", "roadmap_title", label.alias("label"), "url", "created_at"
    )


def generate_modules(roadmaps: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Placeholder modules 'Module 1'..'Module n' per roadmap from ``total_modules``.

    Positions already present in ``existing`` are skipped.  Ids are derived
    from the roadmap id and position, so reruns produce the same ids.
    """
    mods = roadmaps.where(F.col("total_modules") > 0).select(
        F.col("id").alias("roadmap_id"),
        F.explode(F.sequence(F.lit(1), F.col("total_modules"))).alias("position"),
    )
    if existing is not None:
        mods = mods.join(existing.select("roadmap_id", "position"), ["roadmap_id", "position"], "left_anti")
    return mods.select(
        F.xxhash64(F.lit("module"), "roadmap_id", "position").alias("id"),
        "roadmap_id",
        F.col("position").cast("int").alias("position"),
        F.concat(F.lit("Module "), F.col("position").cast("string")).alias("title"),
        F.lit("").alias("description"),
    )


def import_rows(requests: DataFrame) -> DataFrame:
    """The lines of bulk imports in a log of staff requests; missing offsets give no time."""
    rows = of_action(requests, "import_row").where(F.col("v").isNotNull())
    return rows.select("seq", "received_at", *[B.text("v", k).alias(k) for k in ("kind", "slug", "title")],
                       *[B.integer("v", k).alias(k) for k in ("day_offset", "hour_offset")])


def import_catalog(rows: DataFrame, roadmaps: DataFrame, as_of=None) -> DataFrame:
    """New catalog rows from import lines, keyed by roadmap slug, with times relative to the load time.

    A roadmap line adds its slug unless it is stored; of several the first
    counts.  Other lines belong to a stored or imported roadmap of exactly
    that slug; with an unknown slug they add nothing.  A line with neither
    offset, or with more than a century of it, has no time.  Ids are hashes of the line's ``seq``, so a rerun
    yields the same rows and equal lines stay apart.
    """
    load = as_of_lit(as_of)
    new_id = F.xxhash64(F.lit("import"), "seq")
    stored = roadmaps.select(F.col("id").alias("roadmap_id"), "slug")
    added = (rows.where((F.col("kind") == "roadmap") & F.col("slug").isNotNull()).groupBy("slug")
             .agg(F.min_by(F.struct("seq", "title"), "seq").alias("line")).select("slug", "line.*")
             .join(broadcast_checked(stored), "slug", "left_anti").withColumn("roadmap_id", new_id))
    hours = F.try_add(F.try_multiply(F.coalesce("day_offset", F.lit(0)), F.lit(24)), F.coalesce("hour_offset", F.lit(0)))
    near = F.when(F.coalesce("day_offset", "hour_offset").isNotNull() & hours.between(1 - 24 * 36500, 24 * 36500 - 1), hours)
    at = load + F.make_dt_interval(hours=near.cast("int"))
    children = rows.where(F.col("kind").isin("assignment", "assessment", "session", "content")).join(
        stored.unionByName(added.select("roadmap_id", "slug")), "slug")
    return added.select(F.col("roadmap_id").alias("id"), F.lit("roadmap").alias("kind"), F.lit(None).cast("bigint").alias("roadmap_id"),
                        "slug", "title", F.lit(None).cast("timestamp").alias("scheduled_at"), load.alias("created_at")).unionByName(
        children.select(new_id.alias("id"), "kind", "roadmap_id", "slug", "title", at.alias("scheduled_at"), load.alias("created_at")))
