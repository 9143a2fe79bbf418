"""A few users made up by hand, stored as the input tables are."""

from __future__ import annotations

import datetime as dt
import os

from usagelab.sources.tables import SCHEMAS

DAY1, DAY2 = dt.date(2019, 3, 1), dt.date(2019, 3, 2)
NO_COUNTERS = (None,) * 8
TABLES = {
    "age_train": [(1, 2), (2, 5), (3, 2)],
    "age_test": [(4,)],
    "user_basic_info": [
        (1, 1, "c1", "p1", 4.0, 0.5, 64.0, 0.2, "red", 1.0, "4g", "x", "9"),
        (2, 2, "c2", "p1", 6.0, 0.5, 64.0, 0.3, None, 1.0, "4g", "x", "9"),
        (4, None, "c1", "p2", 4.0, 0.5, 64.0, 0.2, "red", 1.0, "4g", "x", "9")],
    "user_behavior_info": [(1, 7.0, *NO_COUNTERS[1:]), (2, 3.0, *NO_COUNTERS[1:]), (3, 7.0, *NO_COUNTERS[1:])],
    "user_app_actived": [(1, "a0003#a0007"), (2, "\\N")],
    "app_info": [("a0003", "games"), ("a0007", "books"), ("a0007", "games"), ("a0050", "tools")],
    "user_app_usage": [(1, "a0003", 10, 2, DAY1), (1, "a0007", 6, 3, DAY1), (1, "a0003", 20, 2, DAY2), (2, "a0003", 8, 0, DAY1)],
}
#: A user who arrives after everything was fitted, with some values that nobody had before.
LATER = {
    "user_basic_info": [(9, 2, "c9", "p1", 6.0, 0.5, 64.0, 0.3, None, 1.0, "4g", "x", "9")],
    "user_behavior_info": [(9, 3.0, *NO_COUNTERS[1:])],
    "user_app_actived": [(9, "a0007#a0099")],
    "user_app_usage": [(9, "a0007", 15, 3, DAY2)],
}


def write_tables(spark, root: str, tables: dict[str, list] = TABLES) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
