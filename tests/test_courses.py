"""Course jobs over the staff log, body parsing, and scanner decisions that don't depend on the layout of the data."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from learnlake import reports
from learnlake.functions.body import parse_body
from learnlake.operators import catalog, changes, scanning
from learnlake.sources.tables import Catalog

REQUEST = "seq long, received_at timestamp, actor_id long, channel string, action string, path string, body string"


def test_exactly_one_object_counts_as_a_body(spark):
    good = ['{"a":1}', ' {"a":"}]"} ', "{}"]
    bad = ['{"a":1}{"b":2}', '{"a":1} }', '{"a":1},{"b":2}', '{"a":1}] {"b":2}', '{"a":1}} {"b":2}', "[1]", "3", "", None, '{"a":']
    rows = spark.createDataFrame([(b, b in good) for b in good + bad], "body string, good boolean")
    assert rows.where(parse_body(F.col("body")).isNotNull() != F.col("good")).collect() == []


def test_scanner_decisions_equal_a_plain_loop(spark):
    rng = random.Random(3)
    t0, scans, clock = datetime(2025, 5, 1), [], {}
    for seq in range(3000):
        device = rng.choice("aaab")
        clock[device] = clock.get(device, 0) + rng.choice([0, 100, 400, 900, 1600, 9000])
        scans.append((seq, device, t0 + timedelta(milliseconds=clock[device])))
    want, until = {}, {}
    for seq, device, at in scans:
        want[seq] = device not in until or at >= until[device]
        if want[seq]:
            until[device] = at + timedelta(seconds=3)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.createDataFrame(scans, "seq long, device_id string, received_at timestamp").repartition(7)
        got = {r.seq: r.accepted for r in scanning.scan_cooldown(rows, 3).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want


def test_numbers_out_of_range_reject_their_own_request_only(spark, sf_dir):
    c = Catalog(spark, sf_dir)
    staff = c.profiles.where("role = 'admin' and not blocked").first().id
    done = [r.id for r in c.assignment_submissions.limit(4).collect()]
    now = datetime(2025, 6, 1)
    ask = lambda seq, channel, target, body: (seq, now, staff, channel, "grade_submission", f"/x/{target}", body)
    log = spark.createDataFrame([
        ask(1, "api", done[0], '{"score": 90.5}'), ask(2, "api", done[1], '{"score": 99999999999999999}'),
        ask(3, "api", done[2], '{"score": 5, "xp_award": 99999999999}'), ask(4, "console", done[3], '{"score": null}'),
        ask(5, "api", done[0], '{"score": null}')], REQUEST)
    outcome = changes.grade_submissions(log, c.profiles, c.assignment_submissions)
    assert {r.submission_id: r.score and float(r.score) for r in outcome.result.collect()} == {done[0]: 90.5, done[3]: None}
    assert sorted(r.seq for r in outcome.rejects.collect()) == [2, 3, 5]
    reads = spark.createDataFrame([(1, now, 7, "client", "mark_read", "/x", '{"seen_at": 9000000000000000000}'),
                                   (2, now, 8, "client", "mark_read", "/x", '{"seen_at": 1000}')], REQUEST)
    assert [r.student_id for r in changes.mark_read(reads).result.collect()] == [8]


def test_import_lines_keep_their_own_ids(spark):
    line = lambda seq, kind, slug, day=None, hour=None: (seq, kind, slug, "T", day, hour)
    rows = spark.createDataFrame([line(1, "roadmap", "new"), line(2, "roadmap", "new"), line(3, "roadmap", "old"), line(4, "session", "new", 1, 2),
                                  line(5, "session", "new", 1, 2), line(6, "content", "old"), line(7, "content", "OLD"), line(8, "content", "old", 10**15)],
                                 "seq long, kind string, slug string, title string, day_offset long, hour_offset long")
    out = catalog.import_catalog(rows, spark.createDataFrame([(9, "old")], "id long, slug string"), datetime(2025, 1, 1)).toPandas()
    assert len(out) == out.id.nunique() == 5
    assert set(out.scheduled_at.dropna()) == {datetime(2025, 1, 2, 2)}
    assert (out.roadmap_id[out.slug == "old"] == 9).all()


def test_results_and_boards_use_stored_assessments(spark, sf_dir):
    c = Catalog(spark, sf_dir)
    known = c.assessments.select(F.col("id").alias("assessment_id"))
    results = reports.record_results(spark, sf_dir)
    assert results.count() > 100 and results.join(known, "assessment_id", "left_anti").count() == 0
    board = reports.assessment_board(spark, sf_dir)
    assert board.count() == c.profiles.where("role = 'student'").count() * c.assessments.where("published").count()
    # the catalog side is the one sent to every task
    plan = board._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BuildLeft" not in plan.split("BroadcastNestedLoopJoin")[1][:20]
    labels = reports.content_library(spark, sf_dir)
    assert labels.where(~F.col("label").rlike("^([0-9]+ min|(PDF|DOC) · [0-9]+ pages|—)$")).count() == 0 < labels.count()
