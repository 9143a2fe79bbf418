"""Per-user ordered lists built from the usage log and the installed-apps table.

Ordered collection uses ``array_sort(collect_list(struct(order..., payload...)))``:
partial lists are merged map-side and the final order never depends on the
order in which shuffle blocks arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelab.functions.columns import (UNKNOWN_LIST_MARKER, pad_sequence, parse_id_list,
                                        padding_mask)
from usagelab.operators.aggregates import with_app_code
from usagelab.operators.encoders import apply_ordinal, fit_ordinal

EVENT_CODE_COLUMNS = ["app_code", "duration", "times"]


def encode_usage_codes(usage: DataFrame) -> DataFrame:
    """Usage rows with dense codes for app, duration and launches (null -> K+1)."""
    u = with_app_code(usage)
    state = fit_ordinal(u, EVENT_CODE_COLUMNS)
    return apply_ordinal(u, state, EVENT_CODE_COLUMNS, suffix="_c")


def event_sequences(coded: DataFrame, user_col: str = "uId", order_col: str = "use_date") -> DataFrame:
    """Per user: aligned code lists for every row, ordered by date then codes.

    Codes rise with their values and the null code is the largest, so
    ordering by codes is ordering by values with nulls last.  Rows are moved
    to their user's task before they are gathered, as partial lists take more room.
    """
    ev = F.array_sort(F.collect_list(F.struct(
        F.col(order_col).alias("o"), F.col("app_code_c").alias("a"),
        F.col("duration_c").alias("d"), F.col("times_c").alias("t"))))
    return (coded.select(user_col, order_col, "app_code_c", "duration_c", "times_c").repartition(user_col).groupBy(user_col)
            .agg(ev.alias("_ev"), F.count(F.lit(1)).alias("usage_len"))
            .select(user_col,
                    F.transform("_ev", lambda e: e["a"]).alias("usage_appId_full_list"),
                    F.transform("_ev", lambda e: e["d"]).alias("usage_duration_full_list"),
                    F.transform("_ev", lambda e: e["t"]).alias("usage_time_full_list"),
                    "usage_len"))


def first_events_fixed(coded: DataFrame, length: int, user_col: str = "uId",
                       order_col: str = "use_date") -> DataFrame:
    """Per user: the first ``length`` event app codes (date, then codes), zero-padded.

    Same result as cutting the full event list, without ever gathering it:
    a row number per user, filtered to ``length``, lets Spark keep only the
    first ``length`` rows of every user in each task before the shuffle, so a
    user who owns a large share of the log sends at most ``length`` rows per
    task and the collected list never exceeds ``length``.  ``true_len`` is the
    number of rows kept, which is min(events, length).
    """
    w = Window.partitionBy(user_col).orderBy(order_col, "app_code_c", "duration_c", "times_c")
    first = (coded.select(user_col, order_col, "app_code_c", "duration_c", "times_c")
             .withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") <= length))
    lists = first.groupBy(user_col).agg(
        F.array_sort(F.collect_list(F.struct("_rn", "app_code_c"))).alias("_s"))
    codes = F.transform("_s", lambda e: e["app_code_c"])
    return lists.select(user_col, pad_sequence(codes, length).alias("seq_fixed"),
                        F.size("_s").cast("int").alias("true_len"))


def fixed_length(seqs: DataFrame, list_col: str, length: int, user_col: str = "uId") -> DataFrame:
    """Cut or right-pad a list to exactly ``length``; keep the true (capped) length."""
    return seqs.select(user_col, pad_sequence(list_col, length).alias("seq_fixed"),
                       F.least(F.size(list_col), F.lit(length)).cast("int").alias("true_len"))


def with_padding_mask(fixed: DataFrame, user_col: str = "uId") -> DataFrame:
    return fixed.select(user_col, padding_mask("seq_fixed").alias("mask"))


def installed_lists(actived: DataFrame, user_col: str = "uId", text_col: str = "appId") -> DataFrame:
    """Parse installed-app text into ordered integer app numbers and their count."""
    codes = parse_id_list(text_col)
    return actived.select(user_col, codes.alias("app_codes"),
                          F.size(codes).cast("int").alias("list_len"))


def installed_elements(actived: DataFrame, user_col: str = "uId", text_col: str = "appId") -> DataFrame:
    """One row per installed-list element: ``(uId, pos, app_code)``; the unknown
    marker gives one element with a null app number."""
    text = F.trim(F.col(text_col))
    pieces = F.when(text == F.lit(UNKNOWN_LIST_MARKER), F.array(F.lit(None).cast("string"))) \
        .otherwise(F.split(text, "#"))
    return (actived.select(user_col, F.posexplode(pieces).alias("pos", "_piece"))
            .withColumn("app_code",
                        F.regexp_replace(F.trim("_piece"), "^a", "").try_cast("long"))
            .drop("_piece"))
