"""DuckDB views over the tables of one folder."""

from __future__ import annotations

import duckdb

TABLES = ["age_train", "age_test", "user_basic_info", "user_behavior_info",
          "user_app_actived", "app_info", "user_app_usage"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
