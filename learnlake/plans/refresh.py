"""Nightly recomputation of the student pages and their JSON export.

The refresh builds dashboard figures, course progress and assignment boards
for every student in one Spark application and publishes them as one dated
snapshot.  Each run writes a new run folder under the date and commits it
with a marker; readers take the newest committed run of a date, so a rerun
replaces the date's snapshot atomically and a failed run is never seen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake import DEFAULT_AS_OF
from learnlake.operators.coursework import assignment_board, roadmap_progress
from learnlake.operators.dashboard import dashboard_stats
from learnlake.plans.publish import latest_committed, mark_committed, new_run_id
from learnlake.sources.tables import Catalog

SNAPSHOT_TABLES = ("dashboard_stats", "roadmap_progress", "assignment_board")


def _date_of(as_of) -> str:
    if isinstance(as_of, _dt.datetime):
        return as_of.date().isoformat()
    return str(as_of or DEFAULT_AS_OF)[:10]


def student_pages(c: Catalog, as_of=None) -> dict[str, DataFrame]:
    return {
        "dashboard_stats": dashboard_stats(c.profiles, c.xp_events, c.assignment_submissions, c.live_sessions, as_of),
        "roadmap_progress": roadmap_progress(c.enrollments, c.roadmaps, c.module_progress),
        "assignment_board": assignment_board(c.profiles, c.assignments, c.assignment_submissions, c.roadmaps, as_of),
    }


def nightly_student_refresh(spark: SparkSession, tables_root: str, out_root: str, as_of=None) -> DataFrame:
    """Write the three page tables for ``as_of`` and return (table_name, rows) of the committed run."""
    c = Catalog(spark, tables_root)
    date_dir = f"{out_root.rstrip('/')}/date={_date_of(as_of)}"
    run = f"{date_dir}/{new_run_id()}"
    for name, df in student_pages(c, as_of).items():
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
    mark_committed(spark, run)
    return snapshot_counts(spark, date_dir)


def snapshot_counts(spark: SparkSession, date_dir: str) -> DataFrame:
    run = latest_committed(spark, date_dir)
    parts = [
        spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in SNAPSHOT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot(spark: SparkSession, out_root: str, date: str, table: str) -> DataFrame:
    run = latest_committed(spark, f"{out_root.rstrip('/')}/date={date}")
    if run is None:
        raise FileNotFoundError(f"no committed snapshot for {date}")
    return spark.read.parquet(f"{run}/{table}")


def student_home_documents(c: Catalog, as_of=None) -> DataFrame:
    """(student_id, document): each student's dashboard figures and course progress as JSON.

    Nulls are written explicitly.  A student's courses are one array; its
    length is bounded by the roadmap catalog.
    """
    pages = student_pages(c, as_of)
    dash = pages["dashboard_stats"]
    courses = pages["roadmap_progress"].groupBy("student_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "title", "roadmap_id", "slug", "track_label", "icon", "total_modules", "completed_modules",
            "progress_pct", "enrollment_id",
        ))).alias("courses")
    )
    students = c.profiles.where(F.col("role") == "student").select(F.col("id").alias("student_id"))
    doc = students.join(dash, "student_id", "left").join(courses, "student_id", "left")
    stats = F.struct(
        "total_xp", "xp_this_week", "rank", "pending_assignments", "upcoming_sessions",
        F.struct(
            F.col("next_session_title").alias("title"),
            F.col("next_session_instructor").alias("instructor_name"),
            F.col("next_session_starts_at").alias("starts_at"),
        ).alias("next_session"),
    )
    body = F.struct(
        F.col("student_id"), stats.alias("stats"), F.coalesce(F.col("courses"), F.array()).alias("courses")
    )
    return doc.select("student_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def export_student_home(spark: SparkSession, tables_root: str, out_path: str | None = None, as_of=None) -> DataFrame:
    """Build the documents and, with ``out_path``, write them as JSON lines."""
    docs = student_home_documents(Catalog(spark, tables_root), as_of)
    if out_path is not None:
        # the document itself is the line; it names its student
        docs.select("document").write.mode("errorifexists").text(out_path)
        lines = spark.read.text(out_path)
        return lines.select(F.get_json_object("value", "$.student_id").cast("bigint").alias("student_id"), F.col("value").alias("document"))
    return docs
