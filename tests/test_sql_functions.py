"""The report functions give what the jobs give, wherever SQL calls them."""

from learnlake import reports
from learnlake.plans.sql_functions import create_report_functions
from learnlake.sources.tables import Catalog


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_functions_equal_the_jobs(spark, sf_dir):
    create_report_functions(Catalog(spark, sf_dir))
    board = reports.leaderboard(spark, sf_dir, None).cache()
    whole = spark.sql("SELECT * FROM get_leaderboard(NULL)")
    assert whole.columns == board.columns and rows(whole) == rows(board)
    assert rows(spark.sql("SELECT * FROM get_leaderboard()")) == rows(board.where("position <= 50"))
    # a limit that cuts through students with equal totals
    tied = board.where("position <> rank").agg({"position": "min"}).first()[0]
    for limit in (1, tied - 1, tied):
        assert rows(spark.sql(f"SELECT * FROM get_leaderboard({limit})")) == rows(board.where(f"position <= {limit}"))
    some = [r.student_id for r in board.where("position in (1, 7, 90)").collect()]
    wanted = f"student_id in ({', '.join(map(str, some))})"
    spark.sql(f"SELECT explode(array({', '.join(map(str, some))})) AS id").createOrReplaceTempView("members")
    for function, job in (("get_dashboard_stats", reports.dashboard_stats), ("get_my_roadmap_progress", reports.roadmap_progress)):
        want = job(spark, sf_dir).where(wanted)
        assert rows(spark.sql(f"SELECT * FROM {function}({some[0]})")) == rows(want.where(f"student_id = {some[0]}"))
        assert rows(spark.sql(f"SELECT r.* FROM members, LATERAL {function}(members.id) r")) == rows(want)
        assert spark.sql(f"SELECT * FROM {function}(-1)").count() == 0


def test_one_named_student(spark, sf_dir):
    student = reports.enroll_students(spark, sf_dir).first().student_id
    found = reports.report_functions(spark, sf_dir, student).where("report <> 'get_leaderboard'").collect()
    assert [r.id for r in found if r.report == "get_dashboard_stats"] == [student]
