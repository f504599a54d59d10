"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Values are normalised before comparison: decimals by value, timestamps as naive UTC wall
time, NULL and NaN alike; rows are compared as sorted multisets.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

STORE_VIEWS = [
    "artist", "genre", "media_type", "playlist", "album", "employee", "track", "store_customer",
    "invoice", "invoice_line", "playlist_track", "customer_snapshot",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_VIEWS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, _dt.date):
        return ("dt", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple(repr(x) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, folder: str) -> str | None:
    """None when the Spark result equals the SQL result; else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} sql {d_cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"rows differ: spark {len(a)} sql {len(b)}; only spark {only_s}; only sql {only_d}"
