"""The raw request log as typed change rows.

Each request row carries a JSON body that may be missing, truncated, not an
object, or hold numbers as text.  ``with_body`` parses it once into a
VARIANT column ``v`` (NULL when unusable), and ``parse_requests`` exposes
the key set so a missing key and an explicit null stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.body import body_problem, parse_body, parse_once, path_id


def with_body(requests: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body, NULL unless it is exactly one JSON object) and ``target_id``.

    The body is parsed once per row (see :func:`learnlake.functions.body.parse_once`).
    """
    return requests.select(
        "*",
        parse_once(F.col("body")).alias("v"),
        path_id(F.col("path")).alias("target_id"),
    )


def of_action(requests: DataFrame, *actions: str) -> DataFrame:
    """Requests of the given actions with parsed bodies (the filter reaches the scan)."""
    return with_body(requests.where(F.col("action").isin(*actions)))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One typed row per request: validity, sorted top-level keys and the path's target id."""
    v = parse_body(F.col("body"))
    keys = F.when(v.isNotNull(), F.array_sort(F.json_object_keys(F.col("body"))))
    return requests.select(
        "seq", "action", "actor_id", "received_at",
        v.isNotNull().alias("body_valid"),
        keys.alias("present_keys"),
        path_id(F.col("path")).alias("target_id"),
    )


def quarantine(requests: DataFrame) -> DataFrame:
    """Requests whose body cannot be used, with the reason."""
    problem = body_problem(F.col("body"))
    return requests.select(
        "seq", "received_at", "actor_id", "channel", "action", "path", "body", problem.alias("reason")
    ).where(F.col("reason").isNotNull())
