"""Approximate sketches against exact brute-force answers on the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from usagelab.plans import logs
from usagelab.sources.tables import read_table


def test_profile_distinct_counts_are_close_to_exact(spark, root_small):
    basic = read_table(spark, root_small, "user_basic_info")
    exact = basic.agg(*[F.count_distinct(c).alias(c) for c in basic.columns]).collect()[0]
    got = {r.column_name: r.distinct_approx
           for r in logs.approx_profile_distinct_counts(spark, root_small).collect()}
    assert set(got) == set(basic.columns)
    for c in basic.columns:
        want = exact[c]
        if want < 40:
            assert abs(got[c] - want) <= 2, c
        else:
            assert abs(got[c] - want) <= 0.05 * want, c


def test_profile_distinct_counts_on_odd_rows(spark, odd_root):
    basic = read_table(spark, odd_root, "user_basic_info")
    exact = basic.agg(*[F.count_distinct(c).alias(c) for c in basic.columns]).collect()[0]
    got = {r.column_name: r.distinct_approx
           for r in logs.approx_profile_distinct_counts(spark, odd_root).collect()}
    for c in basic.columns:
        assert abs(got[c] - exact[c]) <= max(2, 0.05 * exact[c]), c


def test_app_distinct_users_cover_every_app(spark, root_small):
    usage = read_table(spark, root_small, "user_app_usage")
    exact = {r.appId: r.n for r in
             usage.groupBy("appId").agg(F.count_distinct("uId").alias("n")).collect()}
    got = {r.appId: r.users_approx
           for r in logs.approx_app_distinct_users(spark, root_small).collect()}
    assert set(got) == set(exact)
    for app, want in exact.items():
        assert abs(got[app] - want) <= max(3, 0.05 * want), app


def test_duration_deciles_are_within_rank_error(spark, root_small):
    durations = sorted(r.duration for r in read_table(spark, root_small, "user_app_usage")
                       .where(F.col("duration").isNotNull()).select("duration").collect())
    n = len(durations)
    got = {round(r.q, 1): r.value for r in logs.approx_duration_quantiles(spark, root_small).collect()}
    assert sorted(got) == [round(0.1 * i, 1) for i in range(1, 10)]
    for q, value in got.items():
        target = math.ceil(q * n)
        lo = durations[max(0, target - 1 - math.ceil(0.01 * n))]
        hi = durations[min(n - 1, target - 1 + math.ceil(0.01 * n))]
        assert lo <= value <= hi, q
