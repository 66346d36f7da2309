"""Profile provisioning from signups and default subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions import body as B
from learnlake.operators.changes import Outcome, new_id

# Column defaults of a new profile.
PROFILE_DEFAULTS = {
    "phone_verified": False,
    "role": "student",
    "preferred_language": "English",
    "time_zone": "IST (GMT+5:30)",
    "reminder_pref": "Email + WhatsApp",
    "blocked": False,
}


def signup_rows(auth_users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Signups that have no profile yet, with the name and phone from their metadata."""
    meta = "_meta"
    new = auth_users.join(profiles.select("id"), "id", "left_anti").withColumn(
        "_meta", B.parse_once(F.col("raw_user_meta_data"))
    )
    return new.select(
        "id", "created_at",
        F.coalesce(B.text(meta, "full_name"), F.lit("")).alias("full_name"),
        B.text(meta, "phone").alias("phone"),
    )


def decide_signups(signups: DataFrame, taken_phones: DataFrame) -> DataFrame:
    """Outcome per signup: rejected when its phone is already taken or an
    earlier signup (by created_at, then id) claims it first."""
    first = signups.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min_by("id", F.struct("created_at", "id")).alias("id")
    ).select("id", F.lit(True).alias("_first"))
    stored = taken_phones.select("phone").distinct().withColumn("_stored", F.lit(True))
    j = signups.join(first, "id", "left").join(stored, "phone", "left")
    rejected = F.col("phone").isNotNull() & (F.col("_stored").isNotNull() | F.col("_first").isNull())
    return j.select(
        "id", "created_at", "full_name", "phone",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("created")).alias("outcome"),
    )


def profiles_from_signups(decided: DataFrame) -> DataFrame:
    """Profile rows for created signups, with the column defaults."""
    created = decided.where(F.col("outcome") == "created")
    return created.select(
        "id", "full_name", "phone",
        F.lit(PROFILE_DEFAULTS["phone_verified"]).alias("phone_verified"),
        F.lit(PROFILE_DEFAULTS["role"]).alias("role"),
        F.lit(PROFILE_DEFAULTS["preferred_language"]).alias("preferred_language"),
        F.lit(PROFILE_DEFAULTS["time_zone"]).alias("time_zone"),
        F.lit(PROFILE_DEFAULTS["reminder_pref"]).alias("reminder_pref"),
        F.to_date("created_at").alias("member_since"),
        "created_at",
        F.col("created_at").alias("updated_at"),
        F.lit(PROFILE_DEFAULTS["blocked"]).alias("blocked"),
        F.lit(None).cast("string").alias("attendance_code"),
    )


def default_subscription_rows(profile_ids: DataFrame, subscriptions: DataFrame, created_at=None) -> DataFrame:
    """A free, active subscription for each profile id without one; existing rows never change."""
    missing = profile_ids.select(F.col("id").alias("student_id"), *(
        [F.col("created_at")] if "created_at" in profile_ids.columns else [])).join(
        subscriptions.select("student_id"), "student_id", "left_anti"
    )
    when = F.col("created_at") if "created_at" in missing.columns else F.lit(created_at).cast("timestamp")
    return missing.select(
        new_id(F.lit("subscription"), "student_id").alias("id"),
        "student_id",
        F.lit("free").alias("plan"),
        F.lit("active").alias("status"),
        F.lit(None).cast("date").alias("renews_at"),
        when.alias("created_at"),
    )


def default_subscriptions(profiles: DataFrame, subscriptions: DataFrame) -> Outcome:
    rows = default_subscription_rows(profiles.select("id", "created_at"), subscriptions)
    return Outcome(
        result=rows.select("student_id", "plan", "status", "renews_at"),
        appends={"subscriptions": rows},
    )


def signup_provisioning(auth_users: DataFrame, profiles: DataFrame, subscriptions: DataFrame) -> Outcome:
    """Profiles for signups without one, plus a default subscription for each created profile."""
    decided = decide_signups(signup_rows(auth_users, profiles), profiles.where(F.col("phone").isNotNull()))
    new_profiles = profiles_from_signups(decided)
    subs = default_subscription_rows(new_profiles.select("id", "created_at"), subscriptions)
    rejects = decided.where(F.col("outcome") == "rejected").select(
        F.col("id").alias("seq"), F.lit("signup").alias("action"), F.lit("phone taken").alias("reason")
    )
    return Outcome(
        result=decided.select("id", "full_name", "phone", "outcome"),
        appends={"profiles": new_profiles, "subscriptions": subs},
        rejects=rejects,
    )
