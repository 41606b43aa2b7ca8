"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(spark_cols, spark_rows, duck_cols, duck_rows, rel=1e-9, abs_=1e-9,
                 ordered=False, max_report=5) -> list[str]:
    """Differences between two results as messages; empty when they agree."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for ra, rb in zip(a, b):
        if len(problems) >= max_report:
            break
        if not all(_same(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
    return problems


def check(df, folder: str, sql: str, **kw) -> list[str]:
    """Run a Spark DataFrame and a DuckDB statement and list differences."""
    rows = [tuple(r) for r in df.collect()]
    duck_cols, duck = duckdb_rows(folder, sql)
    return compare_rows(df.columns, rows, duck_cols, duck, **kw)
