"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "sold_segments", "pnr_legs", "ancillary_fees", "passenger_leg_details", "voucher_sales",
    "voucher_redemptions", "flight_types", "sales_channels", "fx_rates",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")


def compare(df, con, sql: str) -> str:
    """Empty string when equal, else a short description of the difference."""
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    if list(df.columns) != duck_cols:
        return f"columns differ: spark {df.columns} duckdb {duck_cols}"
    return diff_rows([tuple(r) for r in df.collect()], rel.fetchall())
