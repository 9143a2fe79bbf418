"""Statistics and summaries that follow a growing log equal those of the whole log."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelab.plans.refreshed import refresh_usage_stats, usage_stats
from usagelab.plans.summaries import daily_summaries, merge_summaries, summarise_columns
from usagelab.sources.stored import committed_versions
from usagelab.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def usage(spark):
    rng = random.Random(3)
    days = [dt.date(2019, 3, d) for d in (1, 2, 3)]
    rows = [(rng.randrange(40 if day != days[2] else 8), f"a{rng.randrange(9)}", rng.choice([None, *range(50)]), rng.randrange(4), day) for day in days for _ in range(300)]
    return spark.createDataFrame([*rows, (77, "a1", 5, 1, days[2])], SCHEMAS["user_app_usage"])


def same(found, wanted):
    found, wanted = ({r["uId"]: r.asDict() for r in df.collect()} for df in (found, wanted))
    assert found.keys() == wanted.keys()
    for user, row in wanted.items():
        assert {k: found[user][k] for k in row} == pytest.approx(row, nan_ok=True)


def test_only_users_in_new_files_are_recomputed(spark, usage, tmp_path):
    log, store = str(tmp_path / "log"), str(tmp_path / "stats")

    def arrive(day):
        usage.where(F.dayofmonth("use_date") == day).coalesce(1).write.mode("append").partitionBy("use_date").parquet(log)

    arrive(1), arrive(2)
    first = refresh_usage_stats(spark, log, store)
    assert first.where("not recomputed").isEmpty()
    assert refresh_usage_stats(spark, log, store).where("recomputed").isEmpty()
    arrive(3)
    second = refresh_usage_stats(spark, log, store)
    assert {r["uId"] for r in second.where("recomputed").collect()} == {r["uId"] for r in usage.where(F.dayofmonth("use_date") == 3).collect()}
    same(second, usage_stats(usage))
    usage.where(F.dayofmonth("use_date") == 1).write.mode("overwrite").parquet(log)  # the covered files are gone
    third = refresh_usage_stats(spark, log, store)
    assert third.where("not recomputed").isEmpty()
    same(third, usage_stats(usage.where(F.dayofmonth("use_date") == 1)))


def test_merged_days_describe_the_whole_log(spark, usage, tmp_path):
    store = str(tmp_path / "days")
    daily_summaries(spark, usage.where(F.dayofmonth("use_date") == 1).limit(50), store)
    parts = daily_summaries(spark, usage, store, again=[dt.date(2019, 3, 1)])  # its other rows came late
    assert len(committed_versions(spark, store)) == 2 and parts.count() == 6
    daily_summaries(spark, usage, store)
    assert len(committed_versions(spark, store)) == 2  # nothing new, nothing written
    values = {c: np.array([r[c] for r in usage.collect() if r[c] is not None]) for c in ("duration", "times")}
    for row in merge_summaries(parts.drop("use_date"), ["duration", "times"]).collect():
        x = values[row["column_name"]]
        assert (row["n"], row["min_value"], row["max_value"]) == (len(x), x.min(), x.max())
        assert (row["mean"], row["std"]) == pytest.approx((x.mean(), x.std(ddof=1)))
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert (x < row[name]).mean() <= q + 0.01 and (x <= row[name]).mean() >= q - 0.01


def test_columns_with_few_or_no_values(spark):
    df = spark.createDataFrame([(1.0, None, float("nan")), (None, None, None)], "one double, none double, nan double")
    rows = {r["column_name"]: r for r in merge_summaries(summarise_columns(df, df.columns), df.columns).collect()}
    assert (rows["one"]["n"], rows["one"]["mean"], rows["one"]["std"], rows["one"]["q75"]) == (1, 1, None, 1)
    assert all(rows[c]["n"] == 0 and rows[c]["mean"] is None and rows[c]["q25"] is None for c in ("none", "nan"))
