"""One registry of every table: columns, types, nullability, enums, keys and
foreign keys with their delete actions.

The registry drives typed loading, constraint reports and delete cascades,
so a rule is stated once.  Ids are opaque 64-bit numbers, times are UTC
timestamps, money and scores are DECIMAL(18,4).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
TS = T.TimestampType()
DATE = T.DateType()
BOOL = T.BooleanType()
INT = T.IntegerType()
MONEY = T.DecimalType(18, 4)

CASCADE = "cascade"
SET_NULL = "set null"
NO_ACTION = "no action"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str
    on_delete: str
    ref_column: str = "id"


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple  # (name, type, nullable)
    key: tuple = ("id",)
    unique: tuple = ()  # tuples of column names
    foreign: tuple = ()
    enums: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, nl) for n, t, nl in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [n for n, _, nl in self.columns if not nl]


# Allowed values of the enum-like text columns.
ROLES = ("student", "instructor", "admin")
REMINDER_PREFS = ("Email + WhatsApp", "Email only", "Off")
MODULE_STATUSES = ("not_started", "in_progress", "completed")
SUBMISSION_STATUSES = ("pending", "submitted", "graded")
RSVP_STATUSES = ("interested", "attending", "attended")
PLANS = ("free", "pro")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "past_due")
CHANNELS = ("api", "console", "client", "webhook", "public", "scanner")

# Columns a user may set on their own profile.
SELF_EDITABLE_PROFILE_COLUMNS = ("full_name", "phone", "preferred_language", "time_zone", "reminder_pref")

TABLES: dict[str, Table] = {}


def _register(t: Table) -> Table:
    TABLES[t.name] = t
    return t


_register(Table(
    "auth_users",
    (("id", ID, False), ("email", TEXT, True), ("email_confirmed_at", TS, True),
     ("raw_user_meta_data", TEXT, True), ("created_at", TS, False)),
))

_register(Table(
    "profiles",
    (("id", ID, False), ("full_name", TEXT, False), ("phone", TEXT, True),
     ("phone_verified", BOOL, False), ("role", TEXT, False), ("preferred_language", TEXT, False),
     ("time_zone", TEXT, False), ("reminder_pref", TEXT, False), ("member_since", DATE, False),
     ("created_at", TS, False), ("updated_at", TS, False), ("blocked", BOOL, False),
     ("attendance_code", TEXT, True)),
    unique=(("phone",), ("attendance_code",)),
    foreign=(ForeignKey("id", "auth_users", CASCADE),),
    enums={"role": ROLES, "reminder_pref": REMINDER_PREFS},
))

_register(Table(
    "roadmaps",
    (("id", ID, False), ("slug", TEXT, False), ("title", TEXT, False), ("track_label", TEXT, False),
     ("description", TEXT, False), ("icon", TEXT, False), ("total_modules", INT, False),
     ("published", BOOL, False), ("created_at", TS, False)),
    unique=(("slug",),),
))

_register(Table(
    "roadmap_modules",
    (("id", ID, False), ("roadmap_id", ID, False), ("position", INT, False), ("title", TEXT, False),
     ("description", TEXT, False), ("created_at", TS, True)),
    unique=(("roadmap_id", "position"),),
    foreign=(ForeignKey("roadmap_id", "roadmaps", CASCADE),),
))

_register(Table(
    "enrollments",
    (("id", ID, False), ("student_id", ID, False), ("roadmap_id", ID, False),
     ("enrolled_at", TS, False), ("last_module_id", ID, True)),
    unique=(("student_id", "roadmap_id"),),
    foreign=(ForeignKey("student_id", "profiles", CASCADE), ForeignKey("roadmap_id", "roadmaps", CASCADE),
             ForeignKey("last_module_id", "roadmap_modules", NO_ACTION)),
))

_register(Table(
    "module_progress",
    (("id", ID, False), ("enrollment_id", ID, False), ("module_id", ID, False),
     ("status", TEXT, False), ("updated_at", TS, False)),
    unique=(("enrollment_id", "module_id"),),
    foreign=(ForeignKey("enrollment_id", "enrollments", CASCADE), ForeignKey("module_id", "roadmap_modules", CASCADE)),
    enums={"status": MODULE_STATUSES},
))

_register(Table(
    "assignments",
    (("id", ID, False), ("roadmap_id", ID, True), ("module_id", ID, True), ("title", TEXT, False),
     ("description", TEXT, False), ("due_at", TS, True), ("max_score", MONEY, False),
     ("published", BOOL, False), ("created_at", TS, False), ("attachment_url", TEXT, True),
     ("attachment_name", TEXT, True)),
    foreign=(ForeignKey("roadmap_id", "roadmaps", CASCADE), ForeignKey("module_id", "roadmap_modules", SET_NULL)),
))

_register(Table(
    "assignment_submissions",
    (("id", ID, False), ("assignment_id", ID, False), ("student_id", ID, False), ("status", TEXT, False),
     ("content", TEXT, True), ("file_url", TEXT, True), ("submitted_at", TS, True),
     ("score", MONEY, True), ("feedback", TEXT, True), ("graded_at", TS, True)),
    unique=(("assignment_id", "student_id"),),
    foreign=(ForeignKey("assignment_id", "assignments", CASCADE), ForeignKey("student_id", "profiles", CASCADE)),
    enums={"status": SUBMISSION_STATUSES},
))

_register(Table(
    "xp_events",
    (("id", ID, False), ("student_id", ID, False), ("amount", INT, False), ("reason", TEXT, False),
     ("created_at", TS, False)),
    foreign=(ForeignKey("student_id", "profiles", CASCADE),),
))

_register(Table(
    "live_sessions",
    (("id", ID, False), ("roadmap_id", ID, True), ("title", TEXT, False), ("instructor_name", TEXT, False),
     ("starts_at", TS, False), ("ends_at", TS, True), ("meeting_url", TEXT, True),
     ("recording_url", TEXT, True), ("created_at", TS, False)),
    foreign=(ForeignKey("roadmap_id", "roadmaps", SET_NULL),),
))

_register(Table(
    "session_rsvps",
    (("session_id", ID, False), ("student_id", ID, False), ("status", TEXT, False), ("created_at", TS, False)),
    key=("session_id", "student_id"),
    foreign=(ForeignKey("session_id", "live_sessions", CASCADE), ForeignKey("student_id", "profiles", CASCADE)),
    enums={"status": RSVP_STATUSES},
))

_register(Table(
    "recognition_letters",
    (("id", ID, False), ("student_id", ID, False), ("roadmap_id", ID, True), ("recognition_code", TEXT, False),
     ("duration_label", TEXT, False), ("completed_on", DATE, True), ("director_name", TEXT, False),
     ("issued_at", TS, False)),
    unique=(("recognition_code",),),
    foreign=(ForeignKey("student_id", "profiles", CASCADE), ForeignKey("roadmap_id", "roadmaps", SET_NULL)),
))

_register(Table(
    "subscriptions",
    (("id", ID, False), ("student_id", ID, False), ("plan", TEXT, False), ("status", TEXT, False),
     ("renews_at", DATE, True), ("created_at", TS, False)),
    unique=(("student_id",),),
    foreign=(ForeignKey("student_id", "profiles", CASCADE),),
    enums={"plan": PLANS, "status": SUBSCRIPTION_STATUSES},
))

_register(Table(
    "billing_history",
    (("seq", ID, False), ("student_id", ID, False), ("amount", MONEY, False), ("currency", TEXT, False),
     ("billed_on", DATE, False)),
    key=("seq",),
    foreign=(ForeignKey("student_id", "profiles", CASCADE),),
))

_register(Table(
    "attendance",
    (("session_id", ID, False), ("student_id", ID, False), ("checked_in_at", TS, False)),
    key=("session_id", "student_id"),
    foreign=(ForeignKey("session_id", "live_sessions", CASCADE), ForeignKey("student_id", "profiles", CASCADE)),
))

_register(Table(
    "notification_cursors",
    (("student_id", ID, False), ("seen_at", TS, False)),
    key=("student_id",),
))

_register(Table(
    "api_requests",
    (("seq", ID, False), ("received_at", TS, False), ("actor_id", ID, True), ("channel", TEXT, False),
     ("action", TEXT, False), ("path", TEXT, False), ("device_id", TEXT, True), ("body", TEXT, True)),
    key=("seq",),
    enums={"channel": CHANNELS},
))

_register(Table(
    "assessments",
    (("id", ID, False), ("roadmap_id", ID, True), ("title", TEXT, False), ("total_marks", MONEY, False),
     ("scheduled_at", TS, True), ("published", BOOL, False), ("created_at", TS, False)),
    foreign=(ForeignKey("roadmap_id", "roadmaps", CASCADE),),
))

_register(Table(
    "assessment_results",
    (("id", ID, False), ("assessment_id", ID, False), ("student_id", ID, False), ("status", TEXT, False),
     ("score", MONEY, True), ("attempted_at", TS, True)),
    unique=(("assessment_id", "student_id"),),
    foreign=(ForeignKey("assessment_id", "assessments", CASCADE), ForeignKey("student_id", "profiles", CASCADE)),
    enums={"status": ("not_attempted", "attempted")},
))

_register(Table(
    "content_items",
    (("id", ID, False), ("roadmap_id", ID, True), ("title", TEXT, False), ("type", TEXT, False),
     ("duration_minutes", INT, True), ("page_count", INT, True), ("url", TEXT, True), ("published", BOOL, False),
     ("created_at", TS, False)),
    foreign=(ForeignKey("roadmap_id", "roadmaps", SET_NULL),),
    enums={"type": ("video", "pdf", "doc")},
))

_register(Table(
    "staff_requests",
    (("seq", ID, False), ("received_at", TS, False), ("actor_id", ID, True), ("channel", TEXT, False),
     ("action", TEXT, False), ("path", TEXT, False), ("body", TEXT, True)),
    key=("seq",),
))

# The tables delivered as raw files, in load order.
RAW_TABLES = (
    "profiles", "auth_users", "roadmaps", "assignments", "live_sessions", "enrollments",
    "module_progress", "assignment_submissions", "xp_events", "recognition_letters",
    "subscriptions", "api_requests",
)

# Tables whose key may repeat in the raw feed (copies identical in every column).
AT_LEAST_ONCE = {"xp_events"}


def table(name: str) -> Table:
    return TABLES[name]


# Column defaults on insert (a missing key takes these; an explicit null stays NULL).
# "now" and "today" take the load time.
DEFAULTS = {
    "profiles": {"full_name": "", "phone_verified": False, "role": "student", "preferred_language": "English",
                 "time_zone": "IST (GMT+5:30)", "reminder_pref": "Email + WhatsApp", "member_since": "today",
                 "created_at": "now", "updated_at": "now", "blocked": False},
    "roadmaps": {"track_label": "", "description": "", "icon": "route", "total_modules": 0, "published": True,
                 "created_at": "now"},
    "roadmap_modules": {"description": "", "created_at": "now"},
    "enrollments": {"enrolled_at": "now"},
    "module_progress": {"status": "not_started", "updated_at": "now"},
    "assignments": {"description": "", "max_score": 100, "published": True, "created_at": "now"},
    "assignment_submissions": {"status": "pending"},
    "assessments": {"total_marks": 100, "published": True, "created_at": "now"},
    "assessment_results": {"status": "not_attempted"},
    "content_items": {"published": True, "created_at": "now"},
    "xp_events": {"reason": "", "created_at": "now"},
    "live_sessions": {"instructor_name": "", "created_at": "now"},
    "session_rsvps": {"status": "interested", "created_at": "now"},
    "subscriptions": {"plan": "free", "status": "active", "created_at": "now"},
    "billing_history": {"currency": "INR", "billed_on": "today"},
    "recognition_letters": {"duration_label": "", "issued_at": "now"},
}

# Fields a new catalog row must carry, per table (non-empty text, or a non-zero number).
REQUIRED_ON_CREATE = {
    "roadmaps": ("slug", "title"),
    "roadmap_modules": ("roadmap_id", "position", "title"),
    "assignments": ("title",),
    "live_sessions": ("title", "starts_at"),
    "assessments": ("title",),
    "content_items": ("title", "type"),
}
