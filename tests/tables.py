"""Small typed tables built in tests; missing columns take plain defaults."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from learnlake import schemas

T0 = dt.datetime(2024, 1, 1)

_DEFAULTS = {
    T.StringType: "",
    T.BooleanType: False,
    T.IntegerType: 0,
    T.LongType: 0,
    T.TimestampType: T0,
    T.DateType: dt.date(2024, 1, 1),
    T.DecimalType: decimal.Decimal("0"),
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = schemas.table(name).schema
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            if f.name in r:
                v = r[f.name]
            elif f.nullable:
                v = None
            else:
                v = _DEFAULTS[type(f.dataType)]
            if isinstance(v, (int, float)) and isinstance(f.dataType, T.DecimalType):
                v = decimal.Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def requests(spark, rows: list[dict]):
    """Request log rows; received_at defaults to T0 plus seq seconds."""
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("received_at", T0 + dt.timedelta(seconds=r["seq"]))
        r.setdefault("channel", "api")
        r.setdefault("path", "/")
        full.append(r)
    return table(spark, "api_requests", full)
