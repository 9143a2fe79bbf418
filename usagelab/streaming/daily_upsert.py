"""Merge of one day of usage at a time into a per-(user, app) feature table.

A merged day is first staged as its own small aggregate (one row per user and
app active that day), so merging a day costs the size of that day, not of the
whole table.  Every ``compact_every`` days, and on :meth:`compact`, the staged
days are merged by key into the table: rows of new keys are inserted and rows
of known keys are updated (counts and sums added, latest date kept).  All
columns are sums or maxima of per-day values, so merging staged days later
gives exactly the rows that merging them one by one would.

State lives in numbered, immutable version folders.  Each holds a manifest of
the merged days, the current table and the staged days; it becomes visible
only when its ``_SUCCESS`` marker is written, last.  A day already listed is
skipped, so reruns of a day change nothing, and a stopped merge leaves only
unreferenced folders behind, never a half-merged table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.sources.state import load_manifest, save_manifest
from usagelab.sources.stored import committed_versions, version_number

KEYS = ["uId", "appId"]
COLUMNS = KEYS + ["days_used", "total_duration", "total_times", "last_date"]


def day_aggregate(usage: DataFrame, day: dt.date) -> DataFrame:
    """One day's rows per (user, app): the day itself, summed duration and launches."""
    return usage.where(F.col("use_date") == F.lit(day)).groupBy(*KEYS).agg(
        F.count_distinct("use_date").alias("days_used"),
        F.sum("duration").cast("long").alias("total_duration"),
        F.sum("times").cast("long").alias("total_times"),
        F.max("use_date").alias("last_date"))


def merge_by_key(parts: list[DataFrame]) -> DataFrame:
    """Merge tables of the same columns by key: days and sums add up, the latest date wins.

    A sum stays null only when every part has null there, as a sum over the
    raw rows would.
    """
    stacked = parts[0].select(*COLUMNS)
    for p in parts[1:]:
        stacked = stacked.unionByName(p.select(*COLUMNS))
    return stacked.groupBy(*KEYS).agg(
        F.sum("days_used").cast("long").alias("days_used"),
        F.sum("total_duration").cast("long").alias("total_duration"),
        F.sum("total_times").cast("long").alias("total_times"),
        F.max("last_date").alias("last_date"))


class DailyFeatureTable:
    def __init__(self, spark: SparkSession, path: str, compact_every: int = 7):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = max(1, compact_every)

    # ----------------------------------------------------------------- state

    def _latest(self) -> tuple[int, str] | None:
        vs = committed_versions(self.spark, self.path)
        return max((version_number(v), v) for v in vs) if vs else None

    def _state(self) -> tuple[int, dict]:
        cur = self._latest()
        if cur is None:
            return 0, {"days": [], "table": None, "staged": []}
        return cur[0], load_manifest(self.spark, os.path.join(cur[1], "_state"))

    def _commit(self, seq: int, state: dict) -> None:
        target = f"{self.path}/v={seq:012d}-{uuid.uuid4().hex[:8]}"
        save_manifest(self.spark, state, os.path.join(target, "_state"))
        # the version becomes visible only with its own commit marker, written last
        save_manifest(self.spark, {"version": seq}, os.path.join(target, "_SUCCESS"))

    def _merged(self, state: dict) -> DataFrame | None:
        parts = ([state["table"]] if state["table"] else []) + list(state["staged"])
        if not parts:
            return None
        frames = [self.spark.read.parquet(p) for p in parts]
        if len(frames) == 1:  # a table or a single day is already one row per key
            return frames[0].select(*COLUMNS)
        return merge_by_key(frames)

    # ----------------------------------------------------------------- API

    def merged_days(self) -> set[str]:
        return set(self._state()[1]["days"])

    def read(self) -> DataFrame | None:
        """The table with every merged day, staged days included."""
        return self._merged(self._state()[1])

    def merge_day(self, usage: DataFrame, day: dt.date) -> bool:
        """Merge one day's aggregates; returns False when the day was merged before."""
        seq, state = self._state()
        if day.isoformat() in state["days"]:
            return False
        staged_path = f"{self.path}/days/{day.isoformat()}-{uuid.uuid4().hex[:8]}"
        day_aggregate(usage, day).write.mode("errorifexists").parquet(staged_path)
        state = {"days": sorted(set(state["days"]) | {day.isoformat()}),
                 "table": state["table"], "staged": state["staged"] + [staged_path]}
        if len(state["staged"]) >= self.compact_every:
            state = self._compacted(state)
        self._commit(seq + 1, state)
        return True

    def compact(self) -> None:
        """Merge every staged day into the table by key now."""
        seq, state = self._state()
        if state["staged"]:
            self._commit(seq + 1, self._compacted(state))

    def _compacted(self, state: dict) -> dict:
        table_path = f"{self.path}/table/{uuid.uuid4().hex}"
        self._merged(state).write.mode("errorifexists").parquet(table_path)
        return {"days": state["days"], "table": table_path, "staged": []}
