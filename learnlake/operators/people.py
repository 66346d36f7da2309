"""Profiles: the student cohort, the staff directory, actor lookups and the
profile page summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.text import short_id
from learnlake.operators.catalog import broadcast_checked


def students_only(profiles: DataFrame) -> DataFrame:
    """Profiles whose role is exactly 'student'; blocked students stay in."""
    return profiles.where(F.col("role") == "student")


def student_cohort(profiles: DataFrame) -> DataFrame:
    """(id, full_name, blocked) of every student."""
    return students_only(profiles).select("id", "full_name", "blocked")


def student_directory(profiles: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Every profile with its sign-in email (case kept), ordered by name then id; no cap."""
    from learnlake.operators.ordering import global_position

    users = auth_users.select(F.col("id").alias("_uid"), "email")
    d = profiles.join(users, profiles["id"] == users["_uid"], "left").select(
        "id", "full_name", "email", "phone", "role", "blocked", "member_since"
    )
    return global_position(d, [F.asc("full_name"), F.asc("id")]).withColumn("position", F.col("position").cast("int"))


def lookup(keys: DataFrame, key: str, table: DataFrame, table_key: str = "id") -> DataFrame:
    """Bulk key lookup: each distinct key with its match count and a verdict.

    ``single`` callers need exactly one match, ``maybe`` callers at most one:
    verdict is 'one', 'none' or 'many'.  Matches are counted on the table side
    first, so the join meets one row per key.
    """
    counts = table.groupBy(F.col(table_key).alias(key)).agg(F.count(F.lit(1)).alias("matches"))
    out = keys.select(key).where(F.col(key).isNotNull()).distinct().join(counts, key, "left")
    matches = F.coalesce(F.col("matches"), F.lit(0))
    return out.select(
        key, matches.cast("int").alias("matches"),
        F.when(matches == 0, F.lit("none")).when(matches == 1, F.lit("one")).otherwise(F.lit("many")).alias("verdict"),
    )


def actor_lookup(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per distinct request actor: request count, whether a profile matches, its role and block flag.

    Requests are counted per actor before the join, so a very active actor
    costs one row in the join instead of all its requests.
    """
    per_actor = requests.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("requests")
    )
    p = profiles.select(F.col("id").alias("actor_id"), "role", "blocked", F.lit(1).alias("_hit"))
    return per_actor.join(p, "actor_id", "left").select(
        "actor_id",
        F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("matches"),
        "role",
        "blocked",
        "requests",
    )


def profile_summary(profiles: DataFrame, auth_users: DataFrame, enrollments: DataFrame, roadmaps: DataFrame,
                    xp_events: DataFrame, letters: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per profile: classes, XP, certificate flag, verification, plan and renewal.

    Each fact table is aggregated per user before it meets the profiles,
    so every join is one row per user on both sides.
    """
    from learnlake.operators.xp import xp_totals

    classes = (
        enrollments.join(broadcast_checked(roadmaps.select(F.col("id").alias("roadmap_id"))), "roadmap_id", "left_semi")
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("classes"))
    )
    certs = letters.select("student_id").distinct().withColumn("_cert", F.lit(1))
    subs = subscriptions.groupBy("student_id").agg(
        F.max(F.col("plan") == "pro").alias("_pro"),
        F.max(F.when(F.col("plan") == "pro", F.col("renews_at"))).alias("renews_at"),
    )
    users = auth_users.select(F.col("id").alias("student_id"), "email_confirmed_at")
    base = profiles.select(F.col("id").alias("student_id"), "phone_verified")
    out = (
        base.join(classes, "student_id", "left")
        .join(xp_totals(xp_events), "student_id", "left")
        .join(certs, "student_id", "left")
        .join(users, "student_id", "left")
        .join(subs, "student_id", "left")
    )
    pro = F.coalesce(F.col("_pro"), F.lit(False))
    return out.select(
        "student_id",
        F.coalesce("classes", F.lit(0).cast("bigint")).alias("classes"),
        F.coalesce("total_xp", F.lit(0).cast("bigint")).alias("total_xp"),
        F.coalesce("_cert", F.lit(0)).cast("int").alias("certificates"),
        F.col("email_confirmed_at").isNotNull().alias("email_verified"),
        "phone_verified",
        F.when(pro, F.lit("Pro")).otherwise(F.lit("Free")).alias("plan"),
        F.when(pro, F.col("renews_at")).alias("renews_on"),
        short_id(F.col("student_id")).alias("short_id"),
    )
