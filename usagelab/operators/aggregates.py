"""Grouped statistics over the usage log and other tables.

The per-user features are computed in two aggregation stages: first per
(user, app), then per user over those pair rows.  The first stage keeps
Spark's map-side partial aggregation and spreads a heavy user over many
tasks because the shuffle key includes the app; the second stage only sees
one row per pair, so even a user who owns a large share of the log is a
small group there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelab.functions.columns import adjusted_skewness, parse_prefixed_id, ratio

STAT_METHODS = ("mean", "std", "skew", "max", "min")


def with_app_code(usage: DataFrame, app_col: str = "appId", out_col: str = "app_code") -> DataFrame:
    """Add the integer app number parsed from ids like ``a0012``."""
    return usage.withColumn(out_col, parse_prefixed_id(app_col))


def pair_means(usage: DataFrame, user_col: str = "uId", item_col: str = "app_code",
               duration_col: str = "duration", times_col: str = "times") -> DataFrame:
    """Per (user, item): mean duration, mean launches, the ratio of the two means, and the number of rows.

    Nulls are ignored by the means; repeated rows count every time.
    """
    return (usage.groupBy(user_col, item_col)
            .agg(F.avg(duration_col).alias("mean_duration"),
                 F.avg(times_col).alias("mean_times"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("ratio", ratio("mean_duration", "mean_times")))


def summary_aggs(measures: dict[str, str], item_col: str = "app_code",
                 count_alias: str = "app_count") -> list[Column]:
    """max / min / mean of each measure plus the number of distinct items.

    ``measures`` maps an output stem to its column, e.g. ``{"duration": "mean_duration"}``.
    Pair rows are unique per item, so counting non-null items counts distinct ones.
    """
    out: list[Column] = []
    for stem, col in measures.items():
        out += [F.max(col).alias(f"max_{stem}"), F.min(col).alias(f"min_{stem}"),
                F.avg(col).alias(f"mean_{stem}")]
    out.append(F.count(item_col).alias(count_alias))
    return out


def entity_summary(pairs: DataFrame, user_col: str = "uId") -> DataFrame:
    """Per user: largest, smallest and mean of per-item mean duration and launches."""
    aggs = summary_aggs({"duration": "mean_duration", "times": "mean_times"})
    return pairs.groupBy(user_col).agg(*aggs).select(
        user_col, "max_duration", "min_duration", "mean_duration",
        "max_times", "min_times", "mean_times", "app_count")


def stats_aggs(prefix: str, col: str, methods=STAT_METHODS) -> tuple[list[Column], list[Column]]:
    """Aggregates for ``{prefix}_{method}`` plus the projection that finishes them.

    Returns (aggregate columns, final columns).  Skewness is corrected to the
    sample-adjusted form; helper columns carry a leading underscore.
    """
    aggs = [F.avg(col).alias(f"_{prefix}_mean"),
            F.stddev_samp(col).alias(f"_{prefix}_std"),
            F.skewness(col).alias(f"_{prefix}_g1"),
            F.count(col).alias(f"_{prefix}_n"),
            F.max(col).alias(f"_{prefix}_max"),
            F.min(col).alias(f"_{prefix}_min")]
    final = {
        "mean": F.col(f"_{prefix}_mean"),
        "std": F.col(f"_{prefix}_std"),
        "skew": adjusted_skewness(F.col(f"_{prefix}_g1"), F.col(f"_{prefix}_n"),
                                  F.col(f"_{prefix}_min"), F.col(f"_{prefix}_max")),
        "max": F.col(f"_{prefix}_max"),
        "min": F.col(f"_{prefix}_min"),
    }
    return aggs, [final[m].cast("double").alias(f"{prefix}_{m}") for m in methods]


def group_stats(df: DataFrame, key: str, measures: dict[str, str],
                methods=STAT_METHODS) -> DataFrame:
    """One row per key with ``{key}_{measure}_{method}`` for every measure and method."""
    aggs: list[Column] = []
    finals: list[Column] = []
    for stem, col in measures.items():
        a, f = stats_aggs(f"{key}_{stem}", col, methods)
        aggs += a
        finals += f
    return df.groupBy(key).agg(*aggs).select(key, *finals)


def arg_extrema_aggs(item_col: str, measures: dict[str, str]) -> list[Column]:
    """Item with the largest and smallest measure; ties go to the lowest item, nulls skipped."""
    out: list[Column] = []
    item = F.col(item_col)
    for stem, col in measures.items():
        v = F.col(col)
        valid = v.isNotNull() & item.isNotNull()
        out.append(F.min_by(item, F.when(valid, F.struct(-v, item))).alias(f"max_{stem}_app"))
        out.append(F.min_by(item, F.when(valid, F.struct(v, item))).alias(f"min_{stem}_app"))
    return out


def entity_arg_extrema(pairs: DataFrame, user_col: str = "uId",
                       item_col: str = "app_code") -> DataFrame:
    aggs = arg_extrema_aggs(item_col, {"duration": "mean_duration", "times": "mean_times"})
    return pairs.groupBy(user_col).agg(*aggs).select(
        user_col, "max_duration_app", "min_duration_app", "max_times_app", "min_times_app")


def aligned_lists_agg(item_col: str, value_cols: list[str]) -> Column:
    """Sorted collected structs: one struct per item, ascending by item."""
    return F.array_sort(F.collect_list(F.struct(item_col, *value_cols)))


def ranked_list_agg(item_col: str, measure_col: str, limit: int | None) -> Column:
    """Items ordered by the measure descending, ties by item, null measures last."""
    m = F.col(measure_col)
    ranked = F.array_sort(F.collect_list(F.struct(m.isNull().alias("n"), (-m).alias("v"),
                                                  F.col(item_col).alias("i"))))
    if limit is not None:
        ranked = F.slice(ranked, 1, limit)
    return F.transform(ranked, lambda s: s["i"])


def value_counts(df: DataFrame, col: str, total: bool = True) -> DataFrame:
    """Rows per value (null is its own row) and optionally the share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("users"))
    if not total:
        return counts
    all_rows = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("users") / all_rows)


def first_per_key(df: DataFrame, key: str, order_cols: list[Column]) -> DataFrame:
    """The first row of each key in the given order (ties of whole rows collapse).

    Uses ``min`` over a struct whose leading fields are the order, so Spark
    combines partial minima map-side and no group is ever materialized.
    """
    others = [c for c in df.columns if c != key]
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                            *[F.col(c) for c in others])
    return (df.groupBy(key).agg(F.min(order_struct).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in others]))


def nulls_last(c: str) -> list[Column]:
    """Order keys that put nulls after all values in ascending order."""
    return [F.col(c).isNull(), F.col(c)]
