"""Time arithmetic and day-first labels (UTC session zone, English month names)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnlake import DEFAULT_AS_OF

_DAY_US = 86_400_000_000
DASH = "—"


def as_of_lit(as_of=None) -> Column:
    """The reference time as a TIMESTAMP literal (text is read as UTC)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp")


def days_before(ts: Column, days: int) -> Column:
    return ts - F.make_dt_interval(F.lit(days))


def rounded_days(due: Column, as_of: Column) -> Column:
    """(due - as_of) in days, rounded half up (toward +infinity)."""
    diff = F.unix_micros(due) - F.unix_micros(as_of)
    return F.floor((diff + F.lit(_DAY_US // 2)) / F.lit(_DAY_US)).cast("bigint")


def _in_zone(ts: Column, zone: str | None) -> Column:
    # labels read the wall time in ``zone``; the session zone is UTC
    return ts if zone in (None, "UTC") else F.from_utc_timestamp(ts, zone)


def date_label(ts: Column, zone: str | None = None) -> Column:
    """'19 Jan 2024' (in ``zone``, a region id such as 'Asia/Kolkata'; UTC by default)."""
    return F.date_format(_in_zone(ts, zone), "dd MMM yyyy")


def datetime_label(ts: Column, zone: str | None = None) -> Column:
    """'19 Jan, 9:05'."""
    return F.date_format(_in_zone(ts, zone), "dd MMM, H:mm")


def long_date_label(ts: Column, zone: str | None = None) -> Column:
    """'19 January 2024', as certificates print it."""
    return F.date_format(_in_zone(ts, zone), "dd MMMM yyyy")


def due_label(due: Column, as_of: Column) -> Column:
    d = rounded_days(due, as_of)
    return (
        F.when(due.isNull(), F.lit(DASH))
        .when(d > 1, F.concat(F.lit("Due in "), d.cast("string"), F.lit(" days")))
        .when(d == 1, F.lit("Due tomorrow"))
        .when(d == 0, F.lit("Due today"))
        .otherwise(F.concat(F.lit("Was due "), date_label(due)))
    )


def int_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative integers, exactly (no floating rounding)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def progress_pct(done: Column, total: Column) -> Column:
    """100 * done / total rounded half up in exact integer arithmetic; 0 unless total > 0."""
    d = F.coalesce(done.cast("bigint"), F.lit(0))
    t = total.cast("bigint")
    return F.when(t > 0, int_div(F.lit(200) * d + t, F.lit(2) * t)).otherwise(F.lit(0)).cast("int")
