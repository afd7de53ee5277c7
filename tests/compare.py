"""Compare a Spark result with the rows of a DuckDB query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from furrow.sources.tables import RAW_TABLES


def duck(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, rel: float):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if rel else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, rel) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, source_dir: str, sql: str, rel: float = 0.0, ignore: tuple[str, ...] = ()):
    """Rows of ``df`` equal the rows of ``sql`` as multisets, column by column in order.

    ``rel`` > 0 compares floats to 6 places (for unrounded means, whose last bits may differ
    between engines); by default floats must be identical.
    """
    names, expected = duck(source_dir, sql)
    assert list(df.columns) == names, (list(df.columns), names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = [tuple(_norm(r[i], rel) for i in keep) for r in df.collect()]
    exp = [tuple(_norm(r[i], rel) for i in keep) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
