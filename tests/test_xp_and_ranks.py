"""XP totals, the rolling week and the two different ranks on a hand-worked cohort."""

from pyspark.sql import functions as F

from learnlake.operators import dashboard
from learnlake.operators.ordering import global_position, group_position, rank_desc, sorted_rank
from tests.tables import table, ts

AS_OF = "2024-01-20 00:00:00"


def cohort(spark):
    # made-up people for the test
    profiles = table(spark, "profiles", [
        {"id": 1, "full_name": "Asha", "role": "student"},
        {"id": 2, "full_name": "", "role": "student"},
        {"id": 3, "full_name": "Ben", "role": "student", "blocked": True},
        {"id": 4, "full_name": "Chen", "role": "student"},
        {"id": 5, "full_name": "Dev", "role": "instructor"},
        {"id": 6, "full_name": "Eli", "role": "student"},
        {"id": 7, "full_name": "Fay", "role": "student"},
    ])
    events = table(spark, "xp_events", [
        {"id": 10, "student_id": 1, "amount": 100, "created_at": ts("2024-01-13 00:00:00")},
        {"id": 11, "student_id": 2, "amount": 60, "created_at": ts("2024-01-12 23:59:59")},
        {"id": 12, "student_id": 2, "amount": 40, "created_at": ts("2024-01-21 00:00:00")},
        {"id": 12, "student_id": 2, "amount": 40, "created_at": ts("2024-01-21 00:00:00")},  # a repeated delivery
        {"id": 13, "student_id": 3, "amount": 50, "created_at": ts("2024-01-01 00:00:00")},
        {"id": 14, "student_id": 5, "amount": 500, "created_at": ts("2024-01-19 00:00:00")},
        {"id": 15, "student_id": 6, "amount": -10, "created_at": ts("2024-01-19 00:00:00")},
        {"id": 16, "student_id": 7, "amount": 20, "created_at": ts("2024-01-02 00:00:00")},
        {"id": 17, "student_id": 7, "amount": -20, "created_at": ts("2024-01-19 00:00:00")},
    ])
    return profiles, events


def test_totals_week_and_dashboard_rank(spark):
    profiles, events = cohort(spark)
    subs = table(spark, "assignment_submissions", [])
    sessions = table(spark, "live_sessions", [])
    got = {r.student_id: (r.total_xp, r.xp_this_week, r.rank, r.upcoming_sessions, r.next_session_title)
           for r in dashboard.dashboard_stats(profiles, events, subs, sessions, AS_OF).collect()}
    assert got == {
        1: (100, 100, 2, 0, None), 2: (100, 40, 2, 0, None), 3: (50, 0, 4, 0, None), 4: (0, 0, None, 0, None),
        5: (500, 500, 1, 0, None), 6: (-10, -10, 6, 0, None), 7: (0, -20, 5, 0, None),
    }


def test_distributed_rank_and_positions_match_windows(spark):
    df = spark.range(0, 3000).select(
        F.col("id"), (F.col("id") % 37 - 18).alias("score"), (F.col("id") % 7).alias("grp")
    ).repartition(5)
    expect = df.selectExpr("id", "rank() over (order by score desc) as rank")
    for ranked in (rank_desc(df, "score"), sorted_rank(df, "score")):
        assert sorted(ranked.select("id", "rank").collect()) == sorted(expect.collect())
    pos = global_position(df, [F.desc("score"), F.asc("id")]).select("id", "position")
    expect = df.selectExpr("id", "row_number() over (order by score desc, id) as position")
    assert sorted(pos.collect()) == sorted(expect.collect())
    gpos = group_position(df, ["grp"], [F.asc("score"), F.desc("id")]).select("id", "position")
    expect = df.selectExpr("id", "row_number() over (partition by grp order by score, id desc) as position")
    assert sorted(gpos.collect()) == sorted(expect.collect())


def test_wide_scores_rank_across_buckets(spark):
    scores = [5, 5, 3_000_000, -7_000_000, 0, 1 << 40, 3_000_000]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id long, score long")
    want = {i: 1 + sum(1 for t in scores if t > s) for i, s in enumerate(scores)}
    for ranked in (rank_desc(df, "score"), sorted_rank(df, "score")):
        assert dict((r.id, r.rank) for r in ranked.collect()) == want


def test_a_score_that_most_rows_share_is_ranked_in_many_tasks(spark):
    score = F.when(F.col("id") % 10 > 0, 7).when(F.col("id") < 20_000, F.col("id") % 50).otherwise(F.lit(None))
    df = spark.range(0, 40_000, 1, 4).select("id", score.cast("long").alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = sorted_rank(df, "score")
        holders = ranked.where("score = 7").select(F.spark_partition_id()).distinct().count()
        expect = df.selectExpr("id", "if(score is null, null, rank() over (order by score desc)) as rank")
        assert ranked.select("id", "rank").exceptAll(expect).isEmpty() and ranked.count() == 40_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert holders > 2


def test_ranks_of_no_rows_and_of_equal_rows(spark):
    none = spark.createDataFrame([], "id long, score long")
    assert sorted_rank(none, "score").collect() == []
    same = spark.createDataFrame([(1, 5), (1, 5), (2, 4)], "id long, score long")
    assert sorted((r.id, r.rank) for r in sorted_rank(same, "score").collect()) == [(1, 1), (1, 1), (2, 3)]
