"""Running reference SQL in DuckDB and comparing result rows with Spark's."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("movies", "users", "ratings", "hotel_reviews", "review_posts", "stopwords")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
    except Exception:
        pass
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x) for x in map(_norm, row))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat() == b.isoformat()
    return a == b


def diff_rows(spark_rows: list[tuple], duck: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they match)."""
    problems = []
    if len(spark_rows) != len(duck):
        problems.append(f"row count: spark {len(spark_rows)} vs duckdb {len(duck)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(duck, key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra!r} vs duckdb {rb!r}")
            if len(problems) >= limit:
                break
    return problems
