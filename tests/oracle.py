"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from learnlake import schemas


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*schemas.RAW_TABLES, "assessments", "assessment_results"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", str(decimal.Decimal(repr(round(v, 9))).normalize()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if v is None:
        return ("null",)
    return ("str", v)


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql: str):
    cols = df.columns
    got = rows_of(tuple(r) for r in df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_raw = cur.fetchall()
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(want_raw)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
