"""Text helpers: defaults for blank values, labels, ids, file names, URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_default(c: Column, default: str) -> Column:
    """``default`` when ``c`` is NULL or exactly ''; other text (spaces too) is kept."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def plain_number(c: Column) -> Column:
    """A decimal as text without trailing zeros: 85.5000 -> '85.5', 100.0000 -> '100'."""
    s = c.cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def short_id(id_col: Column) -> Column:
    """First 8 characters of the decimal id, upper-cased."""
    return F.upper(F.substring(id_col.cast("string"), 1, 8))


def initial(name: Column) -> Column:
    """Upper-cased first letter of the trimmed name, 'S' when blank."""
    first = F.upper(F.substring(F.trim(name), 1, 1))
    return F.when(name.isNull() | (F.trim(name) == ""), F.lit("S")).otherwise(first)


def status_label(status: Column) -> Column:
    """'submitted' -> 'Submitted'."""
    return F.concat(F.upper(F.substring(status, 1, 1)), F.substring(status, 2, 1 << 30))


def safe_name(name: Column) -> Column:
    """Each code point outside a-z, A-Z, 0-9, '.', '_' and '-' becomes one '_'."""
    return F.regexp_replace(name, r"[^a-zA-Z0-9._-]", "_")


def uri_component(s: Column) -> Column:
    """Percent-encode as a URI component.

    Letters, digits and ``-_.!~*'()`` stay, a space is ``%20``, every other
    UTF-8 byte is ``%XX`` in upper case.  ``url_encode`` follows form
    encoding, so its ``+`` for a space and its escapes of ``!'()~`` are undone.
    """
    e = F.url_encode(s)
    for escaped, plain in (("\\+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        e = F.regexp_replace(e, escaped, plain)
    return e
