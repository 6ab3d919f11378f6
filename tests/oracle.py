"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from lossframe.sources.tables import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, float_tol: float | None = None):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c[0] for c in cols] == spark_df.columns, (spark_df.columns, [c[0] for c in cols])
    if float_tol is None:
        g, w = Counter(got), Counter(want)
        if g != w:
            missing = list((w - g).elements())[:5]
            extra = list((g - w).elements())[:5]
            raise AssertionError(
                f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
    else:
        assert len(got) == len(want)
        key = lambda r: tuple(str(x) for x in r if x[0] != "f")
        for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
            for x, y in zip(a, b):
                if x[0] == "f" and y[0] == "f":
                    assert abs(x[1] - y[1]) <= float_tol * max(1.0, abs(y[1])), (a, b)
                else:
                    assert x == y, (a, b)
