"""Compare a Spark job with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "lakeplan" / "plans"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(PLANS.glob("*.sql"))}


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = Path(path).stem
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(df, sf_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(sf_dir, sql)
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = multiset(df.collect())
    exp = multiset(expected)
    if got == exp:
        return True, f"{sum(exp.values())} rows"
    missing = list((exp - got).items())[:3]
    extra = list((got - exp).items())[:3]
    return False, f"missing {missing} extra {extra} (got {sum(got.values())}, expected {sum(exp.values())})"
