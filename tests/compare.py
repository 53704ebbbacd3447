"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normalize(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        v = float(value)
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return round(v, digits - 1 - int(math.floor(math.log10(abs(v)))))
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def normalized_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(normalize(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(data_dir: str, sql: str, names: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()
