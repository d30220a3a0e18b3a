"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("payments", "scored_payments", "forest_models", "forest_nodes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is not None, str(type(x)), x) for x in row)


def rows_equal(spark_rows, duck_rows, ordered: bool) -> tuple[bool, str]:
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1, abs(q)))
                for p, q in zip(x, y)
            )
            if not close:
                return False, f"row {i} differs: spark {x} duckdb {y}"
    return True, ""


def compare(df, sql: str, data_dir: str, ordered: bool = False) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    duck_rows = rel.fetchall()
    if list(df.columns) != list(rel.columns):
        return False, f"columns differ: spark {df.columns} duckdb {rel.columns}"
    return rows_equal(spark_rows, duck_rows, ordered)
