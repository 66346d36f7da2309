"""The leaderboard, dashboard and course-progress reports as functions of Spark SQL.

``create_report_functions`` adds three table functions to a session:

* ``get_leaderboard(limit)``: the top students, 50 by default, all with NULL.
* ``get_dashboard_stats(student)``: the figures of one user's dashboard.
* ``get_my_roadmap_progress(student)``: progress in that user's courses.

They can be called in any statement, also once for each row of a table:
``SELECT * FROM members, LATERAL get_my_roadmap_progress(members.id)``.  Each
call reads the tables as they are then.  An unknown id gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnlake.operators import coursework, dashboard, ordering, xp

# Views that the functions read.
BOARD, DASHBOARD, PROGRESS = "learnlake_board", "learnlake_dashboard", "learnlake_progress"

# Students with one total share a rank; their ids decide who comes first.  Lower ranks are left out before anything is sorted.
GET_LEADERBOARD = f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_leaderboard(`limit` INT DEFAULT {xp.LEADERBOARD_SIZE})
RETURNS TABLE (student_id BIGINT, full_name STRING, total_xp BIGINT, rank BIGINT, position INT)
RETURN
  SELECT student_id, full_name, total_xp, rank, CAST(position AS INT)
  FROM (SELECT *, rank - 1 + row_number() OVER (PARTITION BY rank ORDER BY student_id) AS position
        FROM {BOARD} WHERE `limit` IS NULL OR rank <= `limit`)
  WHERE `limit` IS NULL OR position <= `limit`
"""


def _of_student(name: str, view: str, rows: DataFrame) -> str:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(student BIGINT)
RETURNS TABLE ({columns})
RETURN SELECT * FROM {view} WHERE student_id = student
"""


def create_report_functions(tables, as_of=None) -> None:
    """Add the functions to the session of ``tables`` (a ``Catalog``, or anything with the tables as attributes).

    ``as_of`` is the time that dashboards refer to; ``current_timestamp()`` keeps them up to date.
    """
    spark = tables.profiles.sparkSession
    board = ordering.rank_desc(xp.student_scores(xp.xp_totals(tables.xp_events), tables.profiles), "total_xp")
    stats = dashboard.dashboard_stats(tables.profiles, tables.xp_events, tables.assignment_submissions, tables.live_sessions, as_of, stored=False)
    progress = coursework.roadmap_progress(tables.enrollments, tables.roadmaps, tables.module_progress)
    for view, rows in ((BOARD, board), (DASHBOARD, stats), (PROGRESS, progress)):
        rows.createOrReplaceTempView(view)
    spark.sql(GET_LEADERBOARD)
    spark.sql(_of_student("get_dashboard_stats", DASHBOARD, stats))
    spark.sql(_of_student("get_my_roadmap_progress", PROGRESS, progress))


def called_reports(tables, student_id: int | None = None, as_of=None) -> DataFrame:
    """What the three functions return for one student (by default the leader), and the whole leaderboard."""
    create_report_functions(tables, as_of)
    spark = tables.profiles.sparkSession
    if student_id is None:
        leader = spark.sql("SELECT student_id FROM get_leaderboard(1)").first()
        student_id = leader.student_id if leader else None
    return spark.sql("""
        SELECT 'get_leaderboard' AS report, student_id AS id, total_xp, rank, CAST(NULL AS INT) AS progress_pct FROM get_leaderboard(NULL)
        UNION ALL SELECT 'get_dashboard_stats', student_id, total_xp, rank, NULL FROM get_dashboard_stats(:student)
        UNION ALL SELECT 'get_my_roadmap_progress', roadmap_id, NULL, NULL, progress_pct FROM get_my_roadmap_progress(:student)
        """, args={"student": student_id})
