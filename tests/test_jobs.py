"""Table care and publishing jobs: constraint reports, strict schemas, the
rerun-safe XP ledger, atomic snapshots and JSON export with explicit nulls."""

import json
import os

import pytest
from pyspark.sql import functions as F

from learnlake.operators import integrity
from learnlake.plans import ledger, refresh
from learnlake.sources.tables import Catalog, SchemaMismatch, ingest_snapshot
from tests.tables import table


def test_constraint_report_finds_each_kind(spark):
    tables = {
        "roadmaps": table(spark, "roadmaps", [{"id": 1, "slug": "a"}, {"id": 2, "slug": "a"}]),
        "profiles": table(spark, "profiles", [{"id": 5, "role": "owner"}, {"id": 5, "role": "student"}]),
        "enrollments": table(spark, "enrollments", [{"id": 9, "student_id": 5, "roadmap_id": 3}]),
        "xp_events": table(spark, "xp_events", [{"id": 1, "student_id": 5, "amount": 1},
                                                {"id": 1, "student_id": 5, "amount": 1},
                                                {"id": 2, "student_id": 5, "amount": 1},
                                                {"id": 2, "student_id": 5, "amount": 2}]),
    }
    rules = {(r.table_name, r.rule, r.key) for r in integrity.validate_constraints(tables).collect()}
    assert ("roadmaps", "unique slug", "a") in rules
    assert ("profiles", "enum role", "5") in rules
    assert ("profiles", "primary key", "5") in rules
    assert ("enrollments", "foreign key roadmap_id -> roadmaps", "9") in rules
    assert ("xp_events", "primary key (copies differ)", "2") in rules
    assert not any(t == "xp_events" and k == "1" for t, _, k in rules)


def test_strict_schema_rejects_other_types(spark, sf_dir, scratch):
    bad_root = os.path.join(scratch, "tables")
    for name in ("profiles", "auth_users", "roadmaps", "assignments", "live_sessions", "enrollments",
                 "module_progress", "assignment_submissions", "xp_events", "recognition_letters",
                 "subscriptions", "api_requests"):
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        if name == "xp_events":
            df = df.withColumn("amount", F.col("amount").cast("double"))
        df.write.parquet(f"{bad_root}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_snapshot(spark, bad_root)


def test_ledger_rerun_adds_nothing(spark, sf_dir, scratch):
    feed = Catalog(spark, sf_dir).xp_events
    path = os.path.join(scratch, "ledger")
    first = ledger.ingest_xp_feed(feed, path).count()
    second = ledger.ingest_xp_feed(feed.unionByName(feed), path)
    assert first == second.count() == feed.select("id").distinct().count()
    assert second.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_snapshot_rerun_replaces_the_date(spark, sf_dir, scratch):
    out = os.path.join(scratch, "pages")
    a = {r.table_name: r.rows for r in refresh.nightly_student_refresh(spark, sf_dir, out).collect()}
    b = {r.table_name: r.rows for r in refresh.nightly_student_refresh(spark, sf_dir, out).collect()}
    assert a == b and set(a) == {"dashboard_stats", "roadmap_progress", "assignment_board"}
    runs = [d for d in os.listdir(os.path.join(out, "date=2025-11-01")) if not d.startswith(".")]
    assert len(runs) == 2
    latest = refresh.read_snapshot(spark, out, "2025-11-01", "dashboard_stats")
    assert latest.count() == a["dashboard_stats"]


def test_home_documents_keep_nulls(spark, sf_dir):
    docs = refresh.student_home_documents(Catalog(spark, sf_dir))
    doc = json.loads(docs.where(F.col("document").contains('"rank":null')).first().document)
    assert doc["stats"]["rank"] is None and "next_session" in doc["stats"] and isinstance(doc["courses"], list)
