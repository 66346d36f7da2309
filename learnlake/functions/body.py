"""Column expressions for untrusted JSON request bodies.

Bodies are parsed once into a VARIANT, which keeps each value's JSON type:
64-bit ids stay exact, ``true`` differs from ``"true"``, and an explicit
``null`` differs from a missing key.  All helpers are JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number given as text: optional minus, digits, optional fraction.
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# The whole body must be one object: no leading or trailing text.
ONE_OBJECT = r"^\s*\{[\s\S]*\}\s*$"
_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"
WIDE = "decimal(38,10)"


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def parse_body(body: Column) -> Column:
    """VARIANT of a body that is exactly one JSON object, else NULL.

    The parser ignores what follows a value, so the body is parsed as the only
    element of an array; as the value of an object it shows brackets that
    would close that array early.  An object with a repeated key is unusable.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    v = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & keyed.isNotNull()
    return F.when(body.rlike(ONE_OBJECT) & alone & F.schema_of_variant(v).startswith("OBJECT"), v)


def parse_once(body: Column) -> Column:
    """``parse_body`` behind a guard that keeps the parse in one projection.

    A filter on a value taken from the body would be pushed below the
    projection that parses it, with the parse substituted into the filter,
    parsing the text again for every reference.  The guard is a condition on
    the row's tag that always holds but that the optimizer must treat as
    nondeterministic, so filters stay above the projection and each body is
    parsed once.
    """
    return F.when(F.monotonically_increasing_id() >= 0, parse_body(body))


def body_problem(body: Column) -> Column:
    """Why a body is unusable ('null body', 'malformed', 'not an object'), or NULL."""
    v = F.try_parse_json(body)
    return (
        F.when(body.isNull(), F.lit("null body"))
        .when(v.isNull(), F.lit("malformed"))
        .when(parse_body(body).isNull(), F.lit("not an object"))
    )


# Field readers accept the parsed body as a Column or by column name.  Given a
# name they build one SQL expression, which is far cheaper to construct than a
# tree of Column calls when a job reads many fields.
_NUMERIC_TEXT_SQL = "'^-?[0-9]+([.][0-9]+)?$'"


def _sql_path(key: str) -> str:
    return '"$[\'' + key.replace("'", "\\'") + '\']"'


def _sql_kind(v: str, key: str) -> str:
    return f"schema_of_variant(try_variant_get({v}, {_sql_path(key)}, 'variant'))"


def _sql_text(v: str, key: str) -> str:
    return f"CASE WHEN {_sql_kind(v, key)} = 'STRING' THEN try_variant_get({v}, {_sql_path(key)}, 'string') END"


def _sql_number(v: str, key: str) -> str:
    k, p = _sql_kind(v, key), _sql_path(key)
    s = f"try_variant_get({v}, {p}, 'string')"
    return (f"CASE WHEN {k} RLIKE '{_NUMERIC_KINDS}' THEN try_variant_get({v}, {p}, '{WIDE}') "
            f"WHEN {k} = 'STRING' AND {s} RLIKE {_NUMERIC_TEXT_SQL} THEN try_cast({s} AS {WIDE}) END")


def kind(v: Column, key: str) -> Column:
    """JSON type of ``key``: 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'STRING', 'BOOLEAN',
    'VOID' for an explicit null, 'OBJECT<..>' or 'ARRAY<..>'; NULL when missing."""
    if isinstance(v, str):
        return F.expr(_sql_kind(v, key))
    return F.schema_of_variant(F.try_variant_get(v, _path(key), "variant"))


def present(v: Column, key: str) -> Column:
    if isinstance(v, str):
        return F.expr(f"{_sql_kind(v, key)} IS NOT NULL")
    return kind(v, key).isNotNull()


def is_null(v: Column, key: str) -> Column:
    if isinstance(v, str):
        return F.expr(f"coalesce({_sql_kind(v, key)} = 'VOID', false)")
    return kind(v, key) == F.lit("VOID")


def text(v: Column, key: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    if isinstance(v, str):
        return F.expr(_sql_text(v, key))
    return F.when(kind(v, key) == "STRING", F.try_variant_get(v, _path(key), "string"))


def number(v: Column, key: str) -> Column:
    """A JSON number, or a string holding a plain decimal number, as DECIMAL(38,10)."""
    if isinstance(v, str):
        return F.expr(_sql_number(v, key))
    k = kind(v, key)
    s = F.try_variant_get(v, _path(key), "string")
    return (
        F.when(k.rlike(_NUMERIC_KINDS), F.try_variant_get(v, _path(key), WIDE))
        .when((k == "STRING") & s.rlike(NUMERIC_TEXT), s.try_cast(WIDE))
    )


def integer(v: Column, key: str) -> Column:
    """A number without a fraction, as BIGINT; NULL otherwise."""
    if isinstance(v, str):
        n = _sql_number(v, key)
        return F.expr(f"CASE WHEN ({n}) = floor({n}) THEN try_cast({n} AS bigint) END")
    n = number(v, key)
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def boolean(v: Column, key: str) -> Column:
    """A JSON ``true``/``false`` only; text and numbers give NULL."""
    if isinstance(v, str):
        return F.expr(f"CASE WHEN {_sql_kind(v, key)} = 'BOOLEAN' "
                      f"THEN try_variant_get({v}, {_sql_path(key)}, 'boolean') END")
    return F.when(kind(v, key) == "BOOLEAN", F.try_variant_get(v, _path(key), "boolean"))


def date(v: Column, key: str) -> Column:
    if isinstance(v, str):
        return F.expr(f"try_cast({_sql_text(v, key)} AS date)")
    return text(v, key).try_cast("date")


def timestamp(v: Column, key: str) -> Column:
    """ISO 8601 text as a timestamp (``Z`` and offsets honoured)."""
    if isinstance(v, str):
        return F.expr(f"try_cast({_sql_text(v, key)} AS timestamp)")
    return text(v, key).try_cast("timestamp")


def trimmed(value: Column) -> Column:
    """Text from a form field, without the white space around it."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def path_id(path: Column) -> Column:
    """The decimal number in a request path (the target id), or NULL."""
    digits = F.regexp_extract(path, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
