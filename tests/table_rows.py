"""Compares jobs with SQL: the input tables as DuckDB views, and rows in one comparable form."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ["deal_state", "client_mapping", "market_snapshot", "address_lookups", "snapshot_files", "past_deals", "provider_regions"]


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(rows) -> list[tuple]:
    """Rows as sorted tuples, with floats rounded and other values as text."""
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, dt.datetime) and x.tzinfo is not None:
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(x, float):
                vals.append(round(x, 9))
            elif x is None or isinstance(x, (bool, int, str)):
                vals.append(x)
            elif isinstance(x, list):
                vals.append(tuple(x))
            else:
                vals.append(str(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)
