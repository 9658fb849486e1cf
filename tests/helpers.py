"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from pathlib import Path

import duckdb

TABLES = [
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "payment_types",
    "rate_codes",
    "taxi_zones",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables; the root comes from TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, v)
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, (datetime, date)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, check_names: bool = True) -> int:
    """Multiset equality of rows (floats within tolerance). Returns the row count."""
    got_names = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    names, rows = duck_rows(folder, sql)
    want = [tuple(_norm(v) for v in r) for r in rows]
    if check_names:
        assert [n.lower() for n in got_names] == [n.lower() for n in names], (got_names, names)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    key = lambda r: tuple((k, v if k != 3 else round(v, 6)) for k, v in r)
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
    return len(got)
