"""Course progress and coursework boards for every student.

Boards that show each catalog row to each student are student x catalog by
definition.  The catalog side is filtered, titled and numbered while it is
still small; each student's facts (submissions, enrollments, progress) are
gathered before the student meets the catalog, so pairs are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.text import or_default, plain_number
from learnlake.functions.time import DASH, as_of_lit, date_label, due_label, progress_pct
from learnlake.operators.catalog import broadcast_checked, per_student, with_roadmap_title
from learnlake.operators.dashboard import next_session
from learnlake.operators.ordering import small_position
from learnlake.operators.people import students_only


def completed_modules(module_progress: DataFrame) -> DataFrame:
    """(enrollment_id, completed_modules): rows with status exactly 'completed'."""
    return module_progress.where(F.col("status") == "completed").groupBy("enrollment_id").agg(
        F.count(F.lit(1)).cast("int").alias("completed_modules")
    )


def roadmap_progress(enrollments: DataFrame, roadmaps: DataFrame, module_progress: DataFrame) -> DataFrame:
    """Per enrollment of a known roadmap: course details, completed modules, percent.

    The percentage divides by the hand-entered ``total_modules`` and may
    exceed 100; a module's own roadmap is not checked.
    """
    r = roadmaps.select(
        F.col("id").alias("roadmap_id"), "slug", "title", "track_label", "icon", "total_modules"
    )
    e = enrollments.select(F.col("id").alias("enrollment_id"), "student_id", "roadmap_id")
    done = completed_modules(module_progress)
    out = e.join(broadcast_checked(r), "roadmap_id", "inner").join(done, "enrollment_id", "left")
    completed = F.coalesce(F.col("completed_modules"), F.lit(0)).cast("int")
    return out.select(
        "enrollment_id", "student_id", "roadmap_id", "slug", "title", "track_label", "icon", "total_modules",
        completed.alias("completed_modules"),
        progress_pct(completed, F.col("total_modules")).alias("progress_pct"),
    )


def roadmap_catalog(profiles: DataFrame, roadmaps: DataFrame, enrollments: DataFrame,
                    module_progress: DataFrame) -> DataFrame:
    """Each published roadmap for each student with progress, or a not-enrolled flag.

    The listing order is the same for every student, so positions are
    numbered once on the catalog side.
    """
    cat = roadmaps.where(F.col("published")).select(
        F.col("id").alias("roadmap_id"), "slug", "title", "track_label", "total_modules"
    )
    cat = small_position(cat, [F.asc("title"), F.asc("roadmap_id")])
    students = students_only(profiles).select(F.col("id").alias("student_id"))
    enrolled = (
        enrollments.select(F.col("id").alias("enrollment_id"), "student_id", "roadmap_id")
        .join(completed_modules(module_progress), "enrollment_id", "left")
        .groupBy("student_id", "roadmap_id")
        .agg(F.sum(F.coalesce("completed_modules", F.lit(0))).cast("int").alias("completed_modules"))
        .withColumn("enrolled", F.lit(True))
    )
    board = per_student(students, cat, "roadmap_id", enrolled, roadmaps)
    enrolled_flag = F.coalesce(F.col("enrolled"), F.lit(False))
    completed = F.coalesce(F.col("completed_modules"), F.lit(0)).cast("int")
    return board.select(
        "student_id", "roadmap_id", "slug", "title", "track_label", "total_modules",
        enrolled_flag.alias("enrolled"),
        completed.alias("completed_modules"),
        F.when(enrolled_flag, progress_pct(completed, F.col("total_modules"))).otherwise(F.lit(0)).cast("int")
        .alias("progress_pct"),
        "position",
    )


def _published_assignments(assignments: DataFrame, roadmaps: DataFrame) -> DataFrame:
    a = assignments.where(F.col("published")).select(
        F.col("id").alias("assignment_id"), "roadmap_id", "title", "due_at", "max_score"
    )
    return with_roadmap_title(a, roadmaps, staff=False)


def assignment_board(profiles: DataFrame, assignments: DataFrame, submissions: DataFrame,
                     roadmaps: DataFrame, as_of=None) -> DataFrame:
    """Each published assignment for each student, enrolled or not, with status,
    score and feedback (graded only), the due label and the subtitle line."""
    ts = as_of_lit(as_of)
    cat = _published_assignments(assignments, roadmaps).withColumn("due_label", due_label(F.col("due_at"), ts))
    students = students_only(profiles).select(F.col("id").alias("student_id"))
    subs = submissions.select(
        "assignment_id", "student_id", F.col("status").alias("_status"),
        F.col("score").alias("_score"), F.col("feedback").alias("_feedback"), "submitted_at",
    )
    board = per_student(students, cat, "assignment_id", subs, assignments, roadmaps)
    status = F.coalesce(F.col("_status"), F.lit("pending"))
    graded = status == "graded"
    score_text = F.coalesce(plain_number(F.col("_score")), F.lit(DASH))
    submitted_text = F.coalesce(date_label(F.col("submitted_at")), F.lit(DASH))
    tail = (
        F.when(graded, F.concat(F.lit("Graded — "), score_text, F.lit("%")))
        .when(status == "submitted", F.concat(F.lit("Submitted "), submitted_text))
        .otherwise(F.col("due_label"))
    )
    return board.select(
        "student_id", "assignment_id",
        status.alias("status"),
        (status != "graded").alias("can_submit"),
        F.when(graded, F.col("_score")).alias("score"),
        F.when(graded, F.col("_feedback")).alias("feedback"),
        "roadmap_title",
        "due_label",
        F.concat(F.coalesce(F.col("roadmap_title"), F.lit("")), F.lit(" · "), tail).alias("subtitle"),
    )


def assessment_board(profiles: DataFrame, assessments: DataFrame, results: DataFrame,
                     roadmaps: DataFrame) -> DataFrame:
    """Each published assessment for each student: the score when attempted,
    else 'Not attempted'; the date is the attempt's, else the scheduled one."""
    cat = with_roadmap_title(
        assessments.where(F.col("published")).select(
            F.col("id").alias("assessment_id"), "roadmap_id", "title", "scheduled_at"
        ),
        roadmaps, staff=False,
    )
    cat = small_position(cat, [F.desc_nulls_first("scheduled_at"), F.asc("assessment_id")])
    students = students_only(profiles).select(F.col("id").alias("student_id"))
    res = results.select("assessment_id", "student_id", F.col("status").alias("_status"),
                         F.col("score").alias("_score"), "attempted_at")
    board = per_student(students, cat, "assessment_id", res, assessments, roadmaps)
    attempted = F.coalesce(F.col("_status") == "attempted", F.lit(False))
    when_at = F.coalesce(F.col("attempted_at"), F.col("scheduled_at"))
    return board.select(
        "student_id", "assessment_id", "title",
        F.coalesce("roadmap_title", F.lit(DASH)).alias("roadmap_title"),
        attempted.alias("attempted"),
        F.when(attempted, F.col("_score")).alias("score"),
        F.when(attempted, F.concat(F.coalesce(plain_number(F.col("_score")), F.lit("null")), F.lit("%")))
        .otherwise(F.lit("Not attempted")).alias("score_label"),
        F.coalesce(date_label(when_at), F.lit(DASH)).alias("date_label"),
        "position",
    )


def finished_submissions(submissions: DataFrame) -> DataFrame:
    """(assignment_id, student_id) pairs that are submitted or graded."""
    return submissions.where(F.col("status").isin("submitted", "graded")).select("assignment_id", "student_id")


def open_assignments(profiles: DataFrame, assignments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Published assignments a student has neither submitted nor had graded.

    No due date is compared with any time: overdue and undated work is open.
    """
    cat = assignments.where(F.col("published")).select(F.col("id").alias("assignment_id"), "title", "due_at")
    students = students_only(profiles).select(F.col("id").alias("student_id"))
    finished = finished_submissions(submissions).distinct().withColumn("_finished", F.lit(True))
    return per_student(students, cat, "assignment_id", finished, assignments).where(F.col("_finished").isNull()).select("student_id", "assignment_id", "title", "due_at")


def up_next(profiles: DataFrame, sessions: DataFrame, assignments: DataFrame, submissions: DataFrame,
            as_of=None) -> DataFrame:
    """Per student: the next live session (shared) and the first open assignment by due date.

    The first open assignment is found without pairing students with the
    catalog: assignments are numbered once in due order, each student's
    finished numbers are sorted, and the first number missing from that
    sorted list is the student's first open assignment.  Work per student is
    proportional to what the student has finished.
    """
    ts = as_of_lit(as_of)
    cat = assignments.where(F.col("published")).select(F.col("id").alias("assignment_id"), "title", "due_at")
    cat = small_position(cat, [F.asc_nulls_last("due_at"), F.asc("assignment_id")], "slot")
    students = students_only(profiles).select(F.col("id").alias("student_id"))
    done = (
        finished_submissions(submissions)
        .join(broadcast_checked(cat.select("assignment_id", "slot")), "assignment_id")
        .groupBy("student_id")
        .agg(F.array_sort(F.collect_set("slot")).alias("_done"))
    )
    # first gap in 1..n: the smallest k with done[k-1] != k, else size + 1
    gaps = F.filter(F.transform(F.col("_done"), lambda x, i: F.when(x != i + 1, i + 1)), lambda g: g.isNotNull())
    first_open = F.coalesce(F.try_element_at(gaps, F.lit(1)), F.size(F.col("_done")) + 1)
    firsts = students.join(done, "student_id", "left").select(
        "student_id", F.when(F.col("_done").isNull(), F.lit(1)).otherwise(first_open).alias("slot")
    )
    nxt = next_session(sessions, ts).select(F.struct("*").alias("s")).scalar()
    out = firsts.join(broadcast_checked(cat), "slot", "left")
    return out.select(
        "student_id",
        nxt.getField("session_id").alias("session_id"),
        nxt.getField("title").alias("session_title"),
        nxt.getField("starts_at").alias("session_starts_at"),
        F.when(nxt.getField("session_id").isNotNull(), or_default(nxt.getField("instructor_name"), "TBA"))
        .alias("instructor_label"),
        "assignment_id",
        F.col("title").alias("assignment_title"),
        F.when(F.col("assignment_id").isNotNull(), due_label(F.col("due_at"), ts)).alias("due_label"),
    )


def _mean_pct(work: DataFrame, catalog: DataFrame, key: str, maximum: str, done: str, name: str) -> DataFrame:
    """Per roadmap: the mean percentage of the finished work, and how much waits for grading."""
    items = catalog.where(F.col("roadmap_id").isNotNull()).select(F.col("id").alias(key), "roadmap_id", F.col(maximum).alias("_max"))
    pct = F.when((F.col("status") == done) & (F.col("_max") > 0), F.col("score").cast("double") * 100 / F.col("_max").cast("double"))
    return work.join(broadcast_checked(items), key).groupBy("roadmap_id").agg(
        F.avg(pct).alias(name), F.count(F.when(F.col("status") == "submitted", 1)).alias("awaiting_grading"))


def course_report(roadmaps: DataFrame, enrollments: DataFrame, module_progress: DataFrame, assignments: DataFrame,
                  submissions: DataFrame, assessments: DataFrame, results: DataFrame, letters: DataFrame) -> DataFrame:
    """Per roadmap: enrollments and their progress, mean results, open grading and certified students.

    Roadmaps without activity are listed too, with counts of 0 and NULL means.
    """
    pct = F.col("progress_pct")
    reach = roadmap_progress(enrollments, roadmaps, module_progress).groupBy("roadmap_id").agg(
        F.count("*").alias("enrolled"), F.avg(pct).alias("avg_progress_pct"), F.count(F.when(pct >= 100, 1)).alias("completed"))
    graded = _mean_pct(submissions, assignments, "assignment_id", "max_score", "graded", "avg_assignment_pct")
    tested = _mean_pct(results, assessments, "assessment_id", "total_marks", "attempted", "avg_assessment_pct").drop("awaiting_grading")
    certified = letters.select("roadmap_id", "student_id").distinct().groupBy("roadmap_id").agg(F.count("student_id").alias("certified"))
    out = roadmaps.select(F.col("id").alias("roadmap_id"))
    for part in (reach, graded, tested, certified):
        out = out.join(part, "roadmap_id", "left")
    return out.fillna(0, ["enrolled", "completed", "awaiting_grading", "certified"]).select(
        "roadmap_id", "enrolled", "avg_progress_pct", "completed", "awaiting_grading", "avg_assignment_pct", "avg_assessment_pct", "certified")
