"""Parquet tables of a folder as DuckDB views."""

from __future__ import annotations

import glob
import os

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
