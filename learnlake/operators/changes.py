"""Change batches from the request log, applied to tables.

Every job takes the current tables and the request log and returns an
:class:`Outcome`: the job's result rows, the new versions of the
tables it changes, rows to append to ledgers, and the rejected requests with
a reason.  Nothing is updated in place; :func:`learnlake.plans.publish.write_outcome`
writes the new tables.

The result of a batch equals applying its requests one by one in ``seq``
order.  Each job validates every request first, then reduces the accepted
ones per key: the last present value of a column wins (``max_by`` over
``seq``), and a key that is missing keeps the stored value while an explicit
null writes NULL.  Per-key reduction is a partial aggregation, so a very
active user costs one row per map task in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.functions import body as B
from learnlake.functions.text import plain_number
from learnlake.operators.access import authorized, considered, with_verdict
from learnlake.operators.catalog import broadcast_checked
from learnlake.operators.claims import denied_claims
from learnlake.operators.ordering import group_position
from learnlake.session import ensure_checkpoint_dir
from learnlake.sources.requests import of_action

DEFAULT_DIRECTOR = "Programme Director"
DEFAULT_CURRENCY = "INR"
LETTER_PREFIX = "RL-"
# A seq below that of every request.
BEFORE_ALL = -(1 << 63)


@dataclass
class Outcome:
    result: DataFrame
    tables: dict = field(default_factory=dict)   # name -> full new table
    appends: dict = field(default_factory=dict)  # name -> rows to append
    rejects: DataFrame | None = None              # seq, action, reason


def _rejects(parts: list[DataFrame]) -> DataFrame:
    out = parts[0].select("seq", "action", "reason")
    for p in parts[1:]:
        out = out.unionByName(p.select("seq", "action", "reason"))
    return out


def _split(df: DataFrame, reason: Column, stored: bool = True) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``reason``) for a NULL-when-fine reason.

    Requests already ``refused`` are rejected for that.  The decided rows are
    written to the shared folder once, unless ``stored`` is false, and every
    output of the job is derived from them.
    """
    if "refused" in df.columns:
        reason = F.coalesce("refused", reason)
    tagged = df.withColumn("reason", reason).drop("refused")
    if stored:
        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint()
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, why in checks:
        expr = F.when(failed, F.lit(why)) if expr is None else expr.when(failed, F.lit(why))
    return expr


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name)).distinct()


def new_id(*parts: Column | str) -> Column:
    """A deterministic 64-bit id from the request key, so reruns write the same rows."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(*cols)


def replace_rows(table: DataFrame, updated: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with the rows of ``updated`` replacing those of the same key (and new keys added)."""
    cols = table.columns
    return table.join(updated.select(*key), key, "left_anti").unionByName(updated.select(*cols))


# ---------------------------------------------------------------- submissions

def submit_assignments(requests: DataFrame, profiles: DataFrame, submissions: DataFrame, assignments: DataFrame,
                       path: str = "client", first_grades: DataFrame | None = None) -> Outcome:
    """Submissions as upserts on (assignment, student).

    Accepted: status 'submitted', submitted_at = received_at, content as sent
    (a missing note clears it), file_url as sent when present, else kept.
    Score, feedback and graded_at are kept.  On the client path graded work
    is refused; the api path resubmits it (back to 'submitted', old score kept).
    ``first_grades`` (assignment_id, student_id, seq) are grades of the same
    batch: later submissions meet graded work.
    """
    reqs = considered(requests, profiles, "submit_assignment")
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", F.col("actor_id").alias("student_id"),
        B.integer(v, "assignment_id").alias("assignment_id"),
        B.text(v, "content").alias("content"),
        B.present(v, "file_url").alias("_file_present"),
        B.text(v, "file_url").alias("file_url"),
    )
    known = _ids(assignments, "assignment_id").withColumn("_known", F.lit(True))
    graded = submissions.where(F.col("status") == "graded").select(
        "assignment_id", "student_id", F.lit(BEFORE_ALL).alias("_graded")
    )
    if first_grades is not None:
        graded = graded.unionByName(first_grades.withColumnRenamed("seq", "_graded")).groupBy(
            "assignment_id", "student_id").agg(F.min("_graded").alias("_graded"))
    j = reqs.join(broadcast_checked(known), "assignment_id", "left").join(
        graded, ["assignment_id", "student_id"], "left"
    )
    has_content = F.col("content").isNotNull() & (F.col("content") != "")
    has_file = F.col("file_url").isNotNull()
    ok, bad = _split(j, _first_failure(
        (F.col("_known").isNull(), "unknown assignment"),
        ((F.col("_graded") < F.col("seq")) & F.lit(path == "client"), "graded"),
        (~has_content & ~has_file, "empty submission"),
    ))
    last = ok.groupBy("assignment_id", "student_id").agg(
        F.max_by(F.struct("content", "received_at"), "seq").alias("_last"),
        F.max_by(F.struct("file_url"), F.when(F.col("_file_present"), F.col("seq"))).alias("_file"),
        F.max(F.col("_file_present")).alias("_any_file"),
    )
    cur = submissions.alias("c")
    merged = last.join(cur, ["assignment_id", "student_id"], "left").select(
        F.coalesce(F.col("c.id"), new_id(F.lit("submission"), "assignment_id", "student_id")).alias("id"),
        "assignment_id", "student_id",
        F.lit("submitted").alias("status"),
        F.col("_last.content").alias("content"),
        F.when(F.col("_any_file"), F.col("_file.file_url")).otherwise(F.col("c.file_url")).alias("file_url"),
        F.col("_last.received_at").alias("submitted_at"),
        F.col("c.score").alias("score"),
        F.col("c.feedback").alias("feedback"),
        F.col("c.graded_at").alias("graded_at"),
    )
    result = merged.select("assignment_id", "student_id", "status", "content", "file_url", "submitted_at", "score")
    return Outcome(
        result=result,
        tables={"assignment_submissions": replace_rows(submissions, merged, ["assignment_id", "student_id"])},
        rejects=_rejects([bad]),
    )


def checked_grades(requests: DataFrame, profiles: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted grades with the submission's assignment and student, rejected ones)."""
    reqs = considered(requests, profiles, "grade_submission")
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", "channel", F.col("target_id").alias("id"),
        B.present(v, "score").alias("_score_present"),
        B.number(v, "score").alias("_score"),
        B.text(v, "feedback").alias("feedback"),
        B.integer(v, "xp_award").alias("xp_award"),
        (B.is_null(v, "score") & (F.col("channel") == "console")).alias("_cleared"),
    )
    owners = submissions.select("id", "assignment_id", "student_id")
    j = reqs.join(owners, "id", "left")
    ok, bad = _split(j, _first_failure(
        (F.col("student_id").isNull(), "unknown submission"),
        (~F.col("_score_present"), "missing score"),
        (F.col("_score").try_cast(schemas.MONEY).isNull() & ~F.col("_cleared"), "score not a number"),
        (F.col("xp_award").isNotNull() & F.col("xp_award").try_cast("int").isNull(), "xp_award out of range"),
    ))
    return ok.withColumn("score", F.col("_score").try_cast(schemas.MONEY)), bad


def grade_submissions(requests: DataFrame, profiles: DataFrame, submissions: DataFrame) -> Outcome:
    """Grades by submission id (from the path); the last accepted grade wins.

    A null score is taken on the console, where it clears the score, and
    rejected elsewhere.  Every accepted request, regrades included, may award XP: an integer
    ``xp_award`` > 0 on the api channel, or any non-zero one on the console.
    """
    ok, bad = checked_grades(requests, profiles, submissions)
    last = ok.groupBy("id").agg(F.max_by(F.struct("score", "feedback", "received_at"), "seq").alias("_g"))
    cur = submissions.alias("c")
    merged = cur.join(last, "id", "inner").select(
        "id", "assignment_id", "student_id",
        F.lit("graded").alias("status"),
        "content", "file_url", "submitted_at",
        F.col("_g.score").alias("score"),
        F.col("_g.feedback").alias("feedback"),
        F.col("_g.received_at").alias("graded_at"),
    )
    api = F.col("channel") == "api"
    award = F.when(api, F.col("xp_award") > 0).otherwise(F.col("xp_award") != 0)
    xp = ok.where(F.col("xp_award").isNotNull() & award).select(
        new_id(F.lit("grade-xp"), "seq").alias("id"),
        "student_id",
        F.col("xp_award").try_cast("int").alias("amount"),
        F.when(api, F.concat(F.lit("Assignment graded (score "), plain_number(F.col("score")), F.lit(")")))
        .otherwise(F.lit("Assignment graded")).alias("reason"),
        F.col("received_at").alias("created_at"),
    )
    return Outcome(
        result=merged.select(F.col("id").alias("submission_id"), "status", "score", "feedback", "graded_at"),
        tables={"assignment_submissions": replace_rows(submissions, merged, ["id"])},
        appends={"xp_events": xp},
        rejects=_rejects([bad]),
    )


# ---------------------------------------------------------------- XP

def award_xp(requests: DataFrame, profiles: DataFrame) -> Outcome:
    """Staff awards appended to the ledger; zero, missing or fractional amounts reject.

    A retried request is a separate award.
    """
    reqs = considered(requests, profiles, "award_xp")
    v = "v"
    amount = B.integer(v, "amount")
    reqs = reqs.select(
        "seq", "action", "refused", "received_at",
        B.integer(v, "student_id").alias("student_id"),
        amount.try_cast("int").alias("amount"),
        F.coalesce(B.text(v, "reason"), F.lit("")).alias("_xp_reason"),
    )
    known = _ids(profiles, "student_id").withColumn("_known", F.lit(True))
    j = reqs.join(known, "student_id", "left")
    ok, bad = _split(j, _first_failure(
        (F.col("student_id").isNull(), "missing student"),
        (F.col("_known").isNull(), "unknown student"),
        (F.col("amount").isNull(), "bad amount"),
        (F.col("amount") == 0, "zero amount"),
    ))
    rows = ok.select("seq", "student_id", "amount", F.col("_xp_reason").alias("reason"),
                     F.col("received_at").alias("created_at"))
    ledger_rows = rows.select(new_id(F.lit("award"), "seq").alias("id"), "student_id", "amount", "reason", "created_at")
    return Outcome(
        result=rows,
        appends={"xp_events": ledger_rows},
        rejects=_rejects([bad]),
    )


# ---------------------------------------------------------------- sessions

def upsert_rsvps(requests: DataFrame, profiles: DataFrame, sessions: DataFrame, stored: DataFrame | None = None) -> Outcome:
    """One RSVP per session and student: the last accepted status wins, the first time is kept.

    With the ``stored`` RSVPs of earlier runs, the new table holds those too.
    """
    reqs = considered(requests, profiles, "rsvp")
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", F.col("actor_id").alias("student_id"),
        B.integer(v, "session_id").alias("session_id"), B.text(v, "status").alias("status"),
    )
    known = _ids(sessions, "session_id").withColumn("_known", F.lit(True))
    j = reqs.join(broadcast_checked(known), "session_id", "left")
    ok, bad = _split(j, _first_failure(
        (F.col("_known").isNull(), "unknown session"),
        (~F.coalesce(F.col("status").isin(*schemas.RSVP_STATUSES), F.lit(False)), "bad status"),
    ))
    rsvps = ok.groupBy("session_id", "student_id").agg(
        F.max_by("status", "seq").alias("status"), F.min_by("received_at", "seq").alias("created_at")
    )
    table = rsvps
    if stored is not None:
        known = stored.select("session_id", "student_id", F.col("created_at").alias("_first"))
        rsvps = rsvps.join(known, ["session_id", "student_id"], "left").select(
            "session_id", "student_id", "status", F.coalesce("_first", "created_at").alias("created_at"))
        table = replace_rows(stored, rsvps, ["session_id", "student_id"])
    return Outcome(
        result=rsvps,
        tables={"session_rsvps": table},
        rejects=_rejects([bad]),
    )


def patch_sessions(requests: DataFrame, profiles: DataFrame, sessions: DataFrame) -> Outcome:
    """Partial updates of live sessions by id; present keys overwrite, an explicit null writes NULL.

    Columns that are never null reject the request instead.
    """
    reqs = considered(requests, profiles, "patch_session")
    v = "v"
    patchable = [c for c in sessions.columns if c != "id"]
    dtypes = dict(sessions.dtypes)
    cols = [F.col("seq"), F.col("action"), F.col("refused"), F.col("target_id").alias("id")]
    for c in patchable:
        cols.append(B.present(v, c).alias(f"_p_{c}"))
        cols.append(_typed(v, c, dtypes[c]).alias(f"_v_{c}"))
    reqs = reqs.select(*cols)
    known = _ids(sessions, "id").withColumn("_known", F.lit(True))
    j = reqs.join(broadcast_checked(known), "id", "left")
    required = [c for c in schemas.table("live_sessions").not_null if c in patchable]
    ok, bad = _split(j, _first_failure(
        (F.col("_known").isNull(), "unknown session"),
        *[(F.col(f"_p_{c}") & F.col(f"_v_{c}").isNull(), f"bad {c}") for c in required]))
    aggs = []
    for c in patchable:
        aggs.append(F.max(F.col(f"_p_{c}")).alias(f"_p_{c}"))
        aggs.append(F.max_by(F.col(f"_v_{c}"), F.when(F.col(f"_p_{c}"), F.col("seq"))).alias(f"_v_{c}"))
    patch = ok.groupBy("id").agg(*aggs)
    cur = sessions.alias("c")
    merged = cur.join(patch, "id", "inner").select(
        "id", *[F.when(F.col(f"_p_{c}"), F.col(f"_v_{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in patchable]
    )
    return Outcome(
        result=merged.select(F.col("id").alias("session_id"), "meeting_url", "recording_url"),
        tables={"live_sessions": replace_rows(sessions, merged, ["id"])},
        rejects=_rejects([bad]),
    )


def _typed(v: Column, key: str, dtype: str) -> Column:
    if dtype == "string":
        return B.text(v, key)
    if dtype == "timestamp":
        return B.timestamp(v, key)
    if dtype == "date":
        return B.date(v, key)
    if dtype == "boolean":
        return B.boolean(v, key)
    if dtype in ("bigint", "int"):
        return B.integer(v, key).try_cast(dtype)
    if dtype.startswith("decimal"):
        return B.number(v, key).try_cast(dtype)
    return B.text(v, key)


def create_assignments(requests: DataFrame, profiles: DataFrame, roadmaps: DataFrame) -> Outcome:
    """New assignments from staff requests; omitted fields take their defaults.

    A ``max_score`` that is no number the column can hold rejects the request.
    """
    reqs = considered(requests, profiles, "create_assignment")
    v = "v"
    title = B.text(v, "title")
    max_score = F.when(B.present(v, "max_score"), B.number(v, "max_score").try_cast(schemas.MONEY)).otherwise(
        F.lit(100).cast(schemas.MONEY)
    )
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", title.alias("title"),
        B.integer(v, "roadmap_id").alias("_roadmap_id"),
        B.timestamp(v, "due_at").alias("due_at"),
        max_score.alias("max_score"),
    )
    known = _ids(roadmaps, "_roadmap_id").withColumn("_known", F.lit(True))
    j = reqs.join(broadcast_checked(known), "_roadmap_id", "left")
    ok, bad = _split(j, _first_failure(
        (F.col("title").isNull() | (F.trim(F.col("title")) == ""), "missing title"),
        (F.col("max_score").isNull(), "bad max_score"),
    ))
    rows = ok.select(
        "seq", "title",
        F.when(F.col("_known"), F.col("_roadmap_id")).alias("roadmap_id"),
        "due_at", "max_score",
        F.lit(True).alias("published"),
        F.col("received_at").alias("created_at"),
    )
    new_rows = rows.select(
        new_id(F.lit("assignment"), "seq").alias("id"), "roadmap_id", F.lit(None).cast("bigint").alias("module_id"),
        "title", F.lit("").alias("description"), "due_at", "max_score", "published", "created_at",
        F.lit(None).cast("string").alias("attachment_url"), F.lit(None).cast("string").alias("attachment_name"),
    )
    return Outcome(
        result=rows,
        appends={"assignments": new_rows},
        rejects=_rejects([bad]),
    )


# ---------------------------------------------------------------- subscriptions and payments

def plan_changes(reqs: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Merge accepted plan changes (student_id, seq, plan, status, _renews_present, renews_at)
    into the stored rows; one row per touched student, final state."""
    last = reqs.groupBy("student_id").agg(
        F.max_by(F.struct("plan", "status", "received_at"), "seq").alias("_last"),
        F.max(F.col("_renews_present")).alias("_any_renews"),
        F.max_by(F.col("renews_at"), F.when(F.col("_renews_present"), F.col("seq"))).alias("_renews"),
    )
    cur = subscriptions.alias("c")
    return last.join(cur, "student_id", "left").select(
        F.coalesce(F.col("c.id"), new_id(F.lit("subscription"), "student_id")).alias("id"),
        "student_id",
        F.col("_last.plan").alias("plan"),
        F.col("_last.status").alias("status"),
        F.when(F.col("_any_renews"), F.col("_renews")).otherwise(F.col("c.renews_at")).alias("renews_at"),
        F.coalesce(F.col("c.created_at"), F.col("_last.received_at")).alias("created_at"),
    )


def staff_plans(requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) plan changes that staff ask for."""
    reqs = considered(requests, profiles, "set_subscription")
    v = "v"
    status_present = B.present(v, "status")
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", F.col("target_id").alias("student_id"),
        B.text(v, "plan").alias("plan"),
        status_present.alias("_status_present"),
        F.when(status_present, B.text(v, "status")).otherwise(F.lit("active")).alias("status"),
        B.present(v, "renews_at").alias("_renews_present"),
        B.date(v, "renews_at").alias("renews_at"),
    )
    return _split(reqs, _first_failure(
        (F.col("student_id").isNull(), "missing student"),
        (~F.coalesce(F.col("plan").isin(*schemas.PLANS), F.lit(False)), "bad plan"),
        (~F.coalesce(F.col("status").isin(*schemas.SUBSCRIPTION_STATUSES), F.lit(False)), "bad status"),
    ))


def set_subscriptions(requests: DataFrame, profiles: DataFrame, subscriptions: DataFrame) -> Outcome:
    """Staff plan changes by student (from the path) as keyed partial updates.

    An omitted status resets to 'active'; an omitted renewal date is kept and
    an explicit null clears it.  A student without a row gets one.
    """
    ok, bad = staff_plans(requests, profiles)
    merged = plan_changes(ok, subscriptions)
    return Outcome(
        result=merged.select("student_id", "plan", "status", "renews_at"),
        tables={"subscriptions": replace_rows(subscriptions, merged, ["student_id"])},
        rejects=_rejects([bad]),
    )


def payment_rows(requests: DataFrame, stored: bool = True) -> tuple[DataFrame, DataFrame]:
    """(accepted payments, rejected payments) from webhook requests.

    Payments carry no idempotency key, so a repeated request bills again.
    """
    reqs = of_action(requests, "payment")
    v = "v"
    parsed = reqs.select(
        "seq", "action", "received_at", "v",
        B.integer(v, "student_id").alias("student_id"),
        B.number(v, "amount").alias("_amount"),
        F.coalesce(B.text(v, "currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        B.present(v, "plan").alias("_plan_present"),
        B.text(v, "plan").alias("plan"),
        B.present(v, "renews_at").alias("_renews_present"),
        B.date(v, "renews_at").alias("renews_at"),
    )
    ok, bad = _split(parsed, _first_failure(
        (F.col("v").isNull(), "bad body"),
        (F.col("student_id").isNull(), "missing student"),
        (F.col("_amount").try_cast(schemas.MONEY).isNull(), "bad amount"),
        (F.col("_amount") == 0, "zero amount"),
    ), stored)
    ok = ok.withColumn("amount", F.col("_amount").try_cast(schemas.MONEY)).withColumn(
        "billed_on", F.to_date(F.col("received_at"))
    )
    return ok, bad


def paid_plans(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plan changes, failed ones) that accepted payments ask for."""
    with_plan = payments.where(F.col("_plan_present"))
    good_plan = F.coalesce(F.col("plan").isin(*schemas.PLANS), F.lit(False))
    changes = with_plan.where(good_plan).select(
        "seq", "received_at", "student_id", "plan", F.lit("active").alias("status"), "_renews_present", "renews_at"
    )
    return changes, with_plan.where(~good_plan).select("seq", "action", F.lit("bad plan").alias("reason"))


def apply_payments(requests: DataFrame, subscriptions: DataFrame) -> Outcome:
    """Bill every accepted payment; a payment naming 'free' or 'pro' also activates that plan.

    Any other plan still bills, leaves the subscription unchanged and is
    reported as a failed plan change.
    """
    ok, bad = payment_rows(requests)
    bills = ok.select("seq", "student_id", "amount", "currency", "billed_on")
    changes, failed = paid_plans(ok)
    merged = plan_changes(changes, subscriptions)
    return Outcome(
        result=bills,
        tables={"subscriptions": replace_rows(subscriptions, merged, ["student_id"])},
        appends={"billing_history": bills},
        rejects=_rejects([bad, failed]),
    )


def billing_statement(requests: DataFrame) -> DataFrame:
    """Each student's bills, newest first; nothing is totalled."""
    ok, _ = payment_rows(requests, stored=False)
    bills = ok.select(
        "seq", "student_id", "amount", "currency", "billed_on", "received_at",
        F.concat(F.lit("₹"), plain_number(F.col("amount"))).alias("label"),
    )
    return group_position(bills, ["student_id"], [F.desc("received_at"), F.desc("seq")]).drop("received_at")


# ---------------------------------------------------------------- letters

def issue_letters(requests: DataFrame, profiles: DataFrame, roadmaps: DataFrame, letters: DataFrame,
                  director_name: str = DEFAULT_DIRECTOR, salt: str = "") -> Outcome:
    """Issue letters with codes 'RL-' + 8 upper-case hex digits, unique among all letters.

    A code is a hash of the salt, the request and an attempt number, so a
    rerun gives the same codes.  Collisions with stored codes, or between two
    new letters, move the later request to its next attempt; a few rounds
    of this resolve every code (32-bit codes collide rarely).
    """
    reqs = considered(requests, profiles, "issue_letter")
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at",
        B.integer(v, "student_id").alias("student_id"),
        B.integer(v, "roadmap_id").alias("_roadmap_id"),
        F.coalesce(B.text(v, "duration_label"), F.lit("")).alias("duration_label"),
        B.date(v, "completed_on").alias("completed_on"),
    )
    known = _ids(profiles, "student_id").withColumn("_known", F.lit(True))
    rkeys = _ids(roadmaps, "_roadmap_id").withColumn("_rknown", F.lit(True))
    j = reqs.join(known, "student_id", "left").join(broadcast_checked(rkeys), "_roadmap_id", "left")
    ok, bad = _split(j, _first_failure(
        (F.col("student_id").isNull(), "missing student"),
        (F.col("_known").isNull(), "unknown student"),
    ))
    ok = ok.withColumn("roadmap_id", F.when(F.col("_rknown"), F.col("_roadmap_id")))
    coded = assign_codes(ok.select("seq"), letters.select("recognition_code"), salt)
    rows = ok.join(coded, "seq").select(
        "seq", "student_id", "roadmap_id", "duration_label", "completed_on",
        F.col("received_at").alias("issued_at"), "recognition_code",
    )
    new_letters = rows.select(
        new_id(F.lit("letter"), "seq").alias("id"), "student_id", "roadmap_id", "recognition_code",
        "duration_label", "completed_on", F.lit(director_name).alias("director_name"), "issued_at",
    )
    return Outcome(
        result=rows,
        appends={"recognition_letters": new_letters},
        rejects=_rejects([bad]),
    )


def console_letter_code(prefix: str, issued_at: Column) -> Column:
    """The console's code style: a prefix plus the issue time in milliseconds, base 36, upper case."""
    return F.concat(F.lit(prefix), F.upper(F.conv(F.unix_millis(issued_at).cast("string"), 10, 36)))


def letter_code(salt: str, key: Column, attempt: Column) -> Column:
    h = F.sha2(F.concat_ws(":", F.lit(salt), key.cast("string"), attempt.cast("string")), 256)
    return F.concat(F.lit(LETTER_PREFIX), F.upper(F.substring(h, 1, 8)))


def assign_codes(keys: DataFrame, existing: DataFrame, salt: str) -> DataFrame:
    """(seq, recognition_code) unique against ``existing`` codes and each other; fails once all codes are used up."""
    ensure_checkpoint_dir(keys.sparkSession)
    taken = existing.select("recognition_code")
    pending = keys.withColumn("_attempt", F.lit(0))
    done = None
    for attempt in count(1):
        cand = pending.withColumn("recognition_code", letter_code(salt, F.col("seq"), F.col("_attempt")))
        free = cand.join(taken, "recognition_code", "left_anti")
        # between new letters, the smallest seq keeps a shared code
        winner = free.groupBy("recognition_code").agg(F.min("seq").alias("seq"))
        won = winner.select("seq", "recognition_code")
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("recognition_code"))
        pending = cand.join(won.select("seq"), "seq", "left_anti").select(
            "seq", (F.col("_attempt") + 1).alias("_attempt")
        )
        if pending.limit(1).count() == 0:
            return done
        if attempt % 16 == 0 and taken.distinct().count() >= 16**8:
            raise RuntimeError("all letter codes are used up")
        pending = pending.checkpoint(eager=True)


# ---------------------------------------------------------------- profiles

def update_profiles(requests: DataFrame, profiles: DataFrame) -> Outcome:
    """Self-service profile edits that pass ownership and column rules.

    Present text values overwrite and missing keys keep.  An explicit null
    clears the phone; on any other column, which are all NOT NULL, it rejects
    the edit, as does a reminder preference outside the allowed values.  So
    does a phone that another profile holds at that moment, earlier edits included.
    """
    reqs = considered(requests, profiles, "update_profile")
    v = "v"
    allowed = F.array(*[F.lit(c) for c in schemas.SELF_EDITABLE_PROFILE_COLUMNS])
    denied = F.size(F.array_except(F.json_object_keys(F.col("body")), allowed)) > 0
    editable = list(schemas.SELF_EDITABLE_PROFILE_COLUMNS)
    nulled = reduce(or_, [B.is_null(v, c) for c in editable if c != "phone"])
    cols = [F.col("seq"), F.col("action"), F.col("refused"), F.col("received_at"), F.col("actor_id"), F.col("target_id").alias("id"),
            denied.alias("_denied"), nulled.alias("_nulled"), B.present(v, "reminder_pref").alias("_pref_present")]
    for c in editable:
        writes = B.text(v, c).isNotNull()
        if c == "phone":
            writes = writes | B.is_null(v, c)
        cols.append(writes.alias(f"_p_{c}"))
        cols.append(B.text(v, c).alias(f"_v_{c}"))
    reqs = reqs.select(*cols)
    fine, bad = _split(reqs, _first_failure(
        (F.col("id").isNull() | (F.col("id") != F.col("actor_id")), "not owner"),
        (F.col("_denied"), "column not allowed"),
        (F.col("_nulled"), "null not allowed"),
        (F.col("_pref_present") & ~F.coalesce(F.col("_v_reminder_pref").isin(*schemas.REMINDER_PREFS), F.lit(False)),
         "bad reminder_pref"),
    ))
    claims = fine.where("_p_phone").select("seq", F.col("id").alias("owner"), F.col("_v_phone").alias("value"))
    denied = denied_claims(claims, profiles.select(F.col("id").alias("owner"), F.col("phone").alias("value")))
    ok = fine.join(denied, "seq", "left_anti")
    taken = fine.join(denied, "seq", "left_semi").withColumn("reason", F.lit("phone taken"))
    aggs = [F.max_by("received_at", "seq").alias("_updated_at")]
    for c in editable:
        aggs.append(F.max(F.col(f"_p_{c}")).alias(f"_p_{c}"))
        aggs.append(F.max_by(F.col(f"_v_{c}"), F.when(F.col(f"_p_{c}"), F.col("seq"))).alias(f"_v_{c}"))
    patch = ok.groupBy("id").agg(*aggs)
    cur = profiles.alias("c")
    merged = cur.join(patch, "id", "inner").select(
        *[
            (F.when(F.col(f"_p_{c}"), F.col(f"_v_{c}")).otherwise(F.col(f"c.{c}")) if c in editable else
             F.col("_updated_at") if c == "updated_at" else F.col(f"c.{c}")).alias(c)
            for c in profiles.columns
        ]
    )
    return Outcome(
        result=merged.select("id", *editable, "updated_at"),
        tables={"profiles": replace_rows(profiles, merged, ["id"])},
        rejects=_rejects([bad, taken]),
    )


def _checked_access(reqs: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) role and block changes, whoever asks for them."""
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", "actor_id", F.col("target_id").alias("id"),
        F.when(F.col("action") == "set_role", B.text(v, "role")).alias("_role"),
        F.when(F.col("action") == "set_blocked", B.boolean(v, "blocked")).alias("_blocked"),
    )
    known = _ids(profiles, "id").withColumn("_known", F.lit(True))
    j = reqs.join(known, "id", "left")
    return _split(j, _first_failure(
        (F.col("_known").isNull(), "unknown profile"),
        ((F.col("action") == "set_role") & ~F.coalesce(F.col("_role").isin(*schemas.ROLES), F.lit(False)), "bad role"),
        ((F.col("action") == "set_blocked") & F.col("_blocked").isNull(), "bad blocked"),
    ))


def judged_in_order(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """The requests with the verdict each got when it came: ``status`` and ``reason``.

    An actor's role and block state change with the requests before.  Whether
    those took effect depends on still earlier ones, so all are first taken
    as granted and judged anew until nothing changes; every pass settles at
    least the earliest open one.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    actions = ("set_role", "set_blocked")
    usable = of_action(requests, *actions).where(F.col("v").isNotNull())
    valid, _ = _checked_access(usable.withColumn("refused", F.lit(None).cast("string")), profiles)
    edits = valid.select("seq", "action", "actor_id", "id", F.col("_role").alias("role"), F.col("_blocked").alias("blocked"),
                         F.lit(True).alias("granted")).checkpoint()
    while True:
        judged = with_verdict(edits, profiles, edits.where("granted")).withColumn("now", F.col("status") == 200).checkpoint()
        settled = judged.where("now <> granted").isEmpty()
        edits = judged.select(*[c for c in edits.columns if c != "granted"], F.col("now").alias("granted"))
        if settled:
            return with_verdict(requests, profiles, edits.where("granted"))


def set_access(requests: DataFrame, profiles: DataFrame) -> Outcome:
    """Admin role changes and staff block/unblock requests, by profile id from the path."""
    ok, bad = _checked_access(considered(requests, profiles, "set_role", "set_blocked"), profiles)
    patch = ok.groupBy("id").agg(
        F.max_by("_role", F.when(F.col("_role").isNotNull(), F.col("seq"))).alias("_role"),
        F.max_by("_blocked", F.when(F.col("_blocked").isNotNull(), F.col("seq"))).alias("_blocked"),
        F.max_by("received_at", "seq").alias("_updated_at"),
    )
    cur = profiles.alias("c")
    merged = cur.join(patch, "id", "inner").select(
        *[
            (F.coalesce(F.col("_role"), F.col("c.role")) if c == "role" else
             F.coalesce(F.col("_blocked"), F.col("c.blocked")) if c == "blocked" else
             F.col("_updated_at") if c == "updated_at" else F.col(f"c.{c}")).alias(c)
            for c in profiles.columns
        ]
    )
    return Outcome(
        result=merged.select("id", "role", "blocked", "updated_at"),
        tables={"profiles": replace_rows(profiles, merged, ["id"])},
        rejects=_rejects([bad]),
    )


# ---------------------------------------------------------------- learning state

def new_enrollments(requests: DataFrame, profiles: DataFrame, enrollments: DataFrame,
                    roadmaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new enrollment rows with the ``seq`` of their request, rejected requests)."""
    reqs = considered(requests, profiles, "enroll")
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", F.col("actor_id").alias("student_id"),
        B.integer(v, "roadmap_id").alias("roadmap_id"),
    )
    known = _ids(roadmaps, "roadmap_id").withColumn("_known", F.lit(True))
    j = reqs.join(broadcast_checked(known), "roadmap_id", "left")
    ok, bad = _split(j, _first_failure((F.col("_known").isNull(), "unknown roadmap")))
    first = ok.groupBy("student_id", "roadmap_id").agg(
        F.min_by("received_at", "seq").alias("enrolled_at"), F.min("seq").alias("seq"))
    new = first.join(enrollments.select("student_id", "roadmap_id"), ["student_id", "roadmap_id"], "left_anti")
    return new.select(
        new_id(F.lit("enrollment"), "student_id", "roadmap_id").alias("id"), "student_id", "roadmap_id",
        "enrolled_at", F.lit(None).cast("bigint").alias("last_module_id"), "seq",
    ), bad


def enroll_students(requests: DataFrame, profiles: DataFrame, enrollments: DataFrame, roadmaps: DataFrame) -> Outcome:
    """Client enrollments, once per student and roadmap; existing ones and repeats change nothing."""
    new, bad = new_enrollments(requests, profiles, enrollments, roadmaps)
    return Outcome(
        result=new.select("student_id", "roadmap_id", "enrolled_at"),
        appends={"enrollments": new.drop("seq")},
        rejects=_rejects([bad]),
    )


def set_module_status(requests: DataFrame, profiles: DataFrame, enrollments: DataFrame,
                      module_progress: DataFrame) -> Outcome:
    """Module progress upserts; the last status per enrollment and module wins.

    The module's own roadmap is not checked.  Where ``enrollments`` has a
    ``seq``, that row counts for later requests only.
    """
    reqs = considered(requests, profiles, "set_module_status")
    v = "v"
    reqs = reqs.select(
        "seq", "action", "refused", "received_at", F.col("actor_id").alias("student_id"),
        B.integer(v, "roadmap_id").alias("roadmap_id"),
        B.integer(v, "module_id").alias("module_id"),
        B.text(v, "status").alias("status"),
    )
    since = F.col("seq") if "seq" in enrollments.columns else F.lit(None).cast("bigint")
    enr = enrollments.select(F.col("id").alias("enrollment_id"), "student_id", "roadmap_id", since.alias("_since"))
    j = reqs.join(enr, ["student_id", "roadmap_id"], "left")
    ok, bad = _split(j, _first_failure(
        (F.col("enrollment_id").isNull() | (F.col("_since") > F.col("seq")), "no enrollment"),
        (F.col("module_id").isNull(), "missing module"),
        (~F.coalesce(F.col("status").isin(*schemas.MODULE_STATUSES), F.lit(False)), "bad status"),
    ))
    last = ok.groupBy("enrollment_id", "module_id").agg(
        F.max_by(F.struct("status", "received_at"), "seq").alias("_l")
    )
    cur = module_progress.alias("c")
    merged = last.join(cur, ["enrollment_id", "module_id"], "left").select(
        F.coalesce(F.col("c.id"), new_id(F.lit("progress"), "enrollment_id", "module_id")).alias("id"),
        "enrollment_id", "module_id",
        F.col("_l.status").alias("status"),
        F.col("_l.received_at").alias("updated_at"),
    )
    return Outcome(
        result=merged.select("enrollment_id", "module_id", "status", "updated_at"),
        tables={"module_progress": replace_rows(module_progress, merged, ["enrollment_id", "module_id"])},
        rejects=_rejects([bad]),
    )


# 9999-12-31, the last day that timestamps hold, in ms since 1970.
LAST_MILLIS = 253_402_214_400_000


def read_cursors(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(student_id, seq, seen_at) of each student's last valid read request by seq, and the invalid requests."""
    reqs = of_action(requests, "mark_read").where(F.col("actor_id").isNotNull() & F.col("v").isNotNull())
    reqs = reqs.select("seq", "action", "actor_id", B.integer("v", "seen_at").alias("_ms"))
    ok, bad = _split(reqs, _first_failure((~F.coalesce(F.col("_ms").between(-LAST_MILLIS, LAST_MILLIS), F.lit(False)), "bad seen_at")), stored=False)
    rows = ok.select(F.col("actor_id").alias("student_id"), "seq", F.timestamp_millis("_ms").alias("seen_at"))
    return last_cursors(rows), bad


def last_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy("student_id").agg(F.max("seq").alias("seq"), F.max_by("seen_at", "seq").alias("seen_at"))


def mark_read(requests: DataFrame, stored: DataFrame | None = None) -> Outcome:
    """Each student's read cursor: ``seen_at`` of the student's last request by seq.

    Students without a new request keep their ``stored`` cursor.
    """
    last, bad = read_cursors(requests)
    cursors = last.select("student_id", "seen_at")
    table = cursors if stored is None else replace_rows(stored, cursors, ["student_id"])
    return Outcome(result=cursors, tables={"notification_cursors": table}, rejects=_rejects([bad]))


# ---------------------------------------------------------------- assessments

def result_requests(requests: DataFrame, profiles: DataFrame, assessments: DataFrame) -> DataFrame:
    """The ``record_results`` batch in a log of staff requests: results by unblocked staff for known
    assessments and people.  A score that isn't a number counts as missing; only the api awards XP."""
    reqs = authorized(requests, profiles, "record_result")
    score = B.number("v", "score")
    batch = reqs.select(
        "seq", "received_at", F.col("target_id").alias("assessment_id"), B.integer("v", "student_id").alias("student_id"),
        (score.isNotNull() | B.is_null("v", "score")).alias("score_present"), score.alias("score"),
        F.when(F.col("channel") == "api", B.integer("v", "xp_award")).alias("xp_award"),
    )
    people = profiles.select(F.col("id").alias("student_id"))
    return batch.join(broadcast_checked(_ids(assessments, "assessment_id")), "assessment_id", "left_semi").join(
        people, "student_id", "left_semi")


def record_results(results: DataFrame, batch: DataFrame, path: str = "api") -> Outcome:
    """Assessment results as upserts on (assessment, student); the last attempt wins.

    ``batch`` has seq, received_at, assessment_id, student_id, score_present,
    score and xp_award.  The score must be present but may be NULL.  On the
    api path a positive ``xp_award`` appends an XP event; the console writes
    results only.
    """
    ok, bad = _split(batch.withColumn("action", F.lit("record_result")), _first_failure(
        (F.col("student_id").isNull(), "missing student"),
        (~F.coalesce(F.col("score_present"), F.lit(False)), "missing score"),
        (F.col("score").isNotNull() & F.col("score").try_cast(schemas.MONEY).isNull(), "score out of range"),
        (F.col("xp_award").isNotNull() & F.col("xp_award").try_cast("int").isNull(), "xp_award out of range"),
    ))
    last = ok.groupBy("assessment_id", "student_id").agg(
        F.max_by(F.struct("score", "received_at"), "seq").alias("_r")
    )
    cur = results.alias("c")
    merged = last.join(cur, ["assessment_id", "student_id"], "left").select(
        F.coalesce(F.col("c.id"), new_id(F.lit("result"), "assessment_id", "student_id")).alias("id"),
        "assessment_id", "student_id",
        F.lit("attempted").alias("status"),
        F.col("_r.score").try_cast(schemas.MONEY).alias("score"),
        F.col("_r.received_at").alias("attempted_at"),
    )
    appends = {}
    if path == "api":
        appends["xp_events"] = ok.where(F.col("xp_award") > 0).select(
            new_id(F.lit("result-xp"), "seq").alias("id"), "student_id",
            F.col("xp_award").try_cast("int").alias("amount"),
            F.concat(F.lit("Assessment result recorded (score "),
                     F.coalesce(plain_number(F.col("score")), F.lit("null")), F.lit(")")).alias("reason"),
            F.col("received_at").alias("created_at"),
        )
    return Outcome(
        result=merged.select("assessment_id", "student_id", "status", "score", "attempted_at"),
        tables={"assessment_results": replace_rows(results, merged, ["assessment_id", "student_id"])},
        appends=appends,
        rejects=_rejects([bad]),
    )
