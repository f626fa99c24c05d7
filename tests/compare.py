"""Compare a Spark result with the rows DuckDB returns for the same definition."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["lots", "workers", "buyers", "harvests", "deliveries", "sale_records", "sale_audit", "tasks",
          "incoming_harvests", "incoming_deliveries", "incoming_sales"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v == v.to_integral_value() or True else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False, float_tol: float = 1e-6) -> None:
    names, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    got = normalised(got_rows)
    exp = normalised(expected)
    if ordered:
        assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
        for i, (a, b) in enumerate(zip(got, exp)):
            assert a == b, f"row {i}: {a} != {b}"
        return
    missing = Counter(exp) - Counter(got)
    extra = Counter(got) - Counter(exp)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(exp)} expected; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
