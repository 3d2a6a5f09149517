"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalising types: timestamps to
microseconds, floats to 9 significant digits, binary to hex, arrays to tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from footfall.plans.reference_sql import SQL_DIR, reference_sql
TABLES = ["probes", "frames", "messages", "devices", "persons", "person_types", "locations", "displays",
          "responses", "assets", "bindings", "uploads"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value // 1000)
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.9g}")
    return v


def rows(df: pd.DataFrame, cols: list[str], date_cols: set[str]) -> Counter:
    out = Counter()
    flags = [c in date_cols for c in cols]
    for rec in df[cols].itertuples(index=False, name=None):
        key = []
        for is_date, x in zip(flags, rec):
            if is_date and x is not None and x is not pd.NaT and not isinstance(x, str):
                x = pd.Timestamp(x).date()
            key.append(_norm(x))
        out[tuple(key)] += 1
    return out


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    left = spark_df.toPandas()
    right = duck(root, sql)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing or len(right.columns) != len(cols):
        return False, f"columns differ: spark={cols} duckdb={list(right.columns)}"
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a, b = rows(left, cols, date_cols), rows(right, cols, date_cols)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_a, only_b = a - b, b - a
    return False, (f"spark={sum(a.values())} duckdb={sum(b.values())}; "
                   f"only spark {sum(only_a.values())}: {list(only_a)[:3]}; "
                   f"only duckdb {sum(only_b.values())}: {list(only_b)[:3]}")
