"""Comparing a Spark result with a DuckDB result as bags of rows, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["labelled_urls", "feed_lines", "token_docs", "detector_scores", "incoming_urls"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def same_bag(left: list[tuple], right: list[tuple], rel: float = 1e-6, abs_: float = 1e-9):
    """(ok, message): equal multisets of rows, floats within tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def write_reports(spark, folder: str) -> None:
    """Made-up labelled URLs of January to March 2026."""
    spark.range(360).selectExpr(
        "id AS row_id", "concat('http://h', id % 7, '.example/', if(id % 4 = 0, 'login', 'news')) AS url",
        "cast(id % 4 = 0 AS int) AS label", "'h.example' AS host", "'feed' AS source",
        "cast(add_months(date'2026-01-10', cast(id % 3 AS int)) AS timestamp) AS reported_at",
        "cast(add_months(date'2026-01-11', cast(id % 3 AS int)) AS timestamp) AS loaded_at",
    ).write.parquet(f"{folder}/labelled_urls.parquet")
