"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, Row):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_canon(x) for x in v))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with top-level timestamps as epoch microseconds, so no time zone is involved."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(("ts", v) if (name in ts and v is not None) else _canon(v) for name, v in zip(df.columns, r)))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_canon(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    got = spark_rows(df)
    key = repr
    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing e.g. {missing}; unexpected e.g. {extra}"
        )
