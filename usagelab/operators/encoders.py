"""Fitted feature encoders: ``fit(df) -> state`` and ``apply(df, state) -> df``.

State is always a DataFrame (a lookup table) plus a few collected scalars
whose number is bounded by the number of encoded columns, never by the data.
Lookups are joined back; Spark's adaptive execution turns the join into a
broadcast at run time when the lookup is small and splits skewed keys when
it is not.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.operators.ranking import dense_rank_with_sizes
from usagelab.sources.state import load_manifest, load_table, save_manifest, save_table

# Lookups up to this many rows are broadcast explicitly; larger ones are
# shuffled (the row count is known exactly after fitting).
BROADCAST_MAX_ROWS = 2_000_000
# Fitted dictionaries up to this many rows in total are also kept on the
# driver as one Arrow table, so every column's lookup is a local relation that
# is broadcast without a Spark job of its own.
LOCAL_DICTIONARY_MAX_ROWS = 200_000

_SLOTS = {"l": T.LongType(), "d": T.DoubleType(), "s": T.StringType()}


def _slot_for(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType,
                          T.DateType)):
        return "l"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "d"
    return "s"


def _slot_value(df: DataFrame, c: str, slot: str) -> Column:
    x = F.col(c)
    if slot == "l":
        if isinstance(df.schema[c].dataType, T.DateType):
            return F.unix_date(x).cast("long")
        return x.cast("long")
    if slot == "d":
        x = x.cast("double")
        return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
    return x.cast("string")


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df


# --------------------------------------------------------------------------- ordinal

@dataclass
class OrdinalState:
    """Dictionaries of several columns in one table ``(column, l, d, s, code)``."""

    dictionary: DataFrame
    sizes: dict[str, int]
    slots: dict[str, str] = field(default_factory=dict)
    local: pa.Table | None = None

    def lookup(self, column: str, slot: str, value_name: str, code_name: str) -> DataFrame:
        """``(value, code)`` of one column, broadcast when its size allows."""
        if self.local is not None:
            part = self.local.filter(pc.equal(self.local["column"], column))
            table = pa.table({value_name: part[slot], code_name: part["code"]})
            return F.broadcast(self.dictionary.sparkSession.createDataFrame(table))
        lookup = (self.dictionary.where(F.col("column") == column)
                  .select(F.col(slot).alias(value_name), F.col("code").alias(code_name)))
        return _maybe_broadcast(lookup, self.sizes.get(column, 0))

    def id_space(self, column: str) -> int:
        """Codes 0 (reserved) .. K+1 (null and unseen): K + 2 ids."""
        return self.sizes.get(column, 0) + 2


def fit_ordinal(df: DataFrame, columns: list[str]) -> OrdinalState:
    """Dense-rank the distinct non-null values of each column from 1.

    All columns are fitted in one scan: values are unpivoted into typed slots
    (integers, doubles, text) so each column keeps its natural order (numbers
    by value, text by code point), then ranked together by a distributed sort.
    """
    slots = {c: _slot_for(df.schema[c].dataType) for c in columns}
    cells = []
    for c in columns:
        vals = {s: (_slot_value(df, c, s) if slots[c] == s else F.lit(None).cast(t))
                for s, t in _SLOTS.items()}
        cells.append(F.struct(F.lit(c).alias("column"), *[v.alias(k) for k, v in vals.items()]))
    long = df.select(F.inline(F.array(*cells))) \
        .where(F.coalesce(F.col("l").cast("string"), F.col("d").cast("string"), F.col("s"))
               .isNotNull())
    ranked, totals = dense_rank_with_sizes(long, ["l", "d", "s"], ["column"], out_col="code")
    sizes = {k[0]: v for k, v in totals.items()}
    local = None
    if sum(sizes.values()) <= LOCAL_DICTIONARY_MAX_ROWS:
        local = ranked.select("column", "l", "d", "s", F.col("code").cast("long")).toArrow()
    return OrdinalState(ranked, {c: sizes.get(c, 0) for c in columns}, slots, local)


def apply_ordinal(df: DataFrame, state: OrdinalState, columns: list[str] | None = None,
                  suffix: str = "_code", replace: bool = False,
                  code_type: str = "long") -> DataFrame:
    """Replace (or add) codes; null and values unseen in fitting share code K+1.

    Keys are computed in one projection, each column's dictionary is joined
    under its own names, and the codes are placed in one final projection, so
    the plan stays shallow however many columns are encoded.
    """
    columns = columns or list(state.sizes)
    slots = [state.slots.get(c) or _slot_for(df.schema[c].dataType) for c in columns]
    keyed = df.select("*", *[_slot_value(df, c, slot).alias(f"_k{i}")
                             for i, (c, slot) in enumerate(zip(columns, slots))])
    for i, (c, slot) in enumerate(zip(columns, slots)):
        keyed = keyed.join(state.lookup(c, slot, f"_v{i}", f"_c{i}"),
                           F.col(f"_k{i}") == F.col(f"_v{i}"), "left")
    codes = {(c if replace else f"{c}{suffix}"):
             F.coalesce(F.col(f"_c{i}"), F.lit(state.sizes.get(c, 0) + 1)).cast(code_type)
             for i, c in enumerate(columns)}
    kept = [F.col(c) for c in df.columns if c not in codes]
    out = keyed.select(*kept, *[v.alias(k) for k, v in codes.items()])
    return out.select(*df.columns, *[k for k in codes if k not in df.columns])


def save_ordinal(state: OrdinalState, path: str) -> None:
    spark = state.dictionary.sparkSession
    save_table(state.dictionary, os.path.join(path, "dictionary"))
    save_manifest(spark, {"sizes": state.sizes, "slots": state.slots,
                          "id_space": {c: state.id_space(c) for c in state.sizes}},
                  os.path.join(path, "manifest"))


def load_ordinal(spark: SparkSession, path: str) -> OrdinalState:
    meta = load_manifest(spark, os.path.join(path, "manifest"))
    return stored_ordinal(load_table(spark, os.path.join(path, "dictionary")), meta["sizes"], meta["slots"])


def stored_ordinal(dictionary: DataFrame, sizes: dict[str, int], slots: dict[str, str]) -> OrdinalState:
    """Dictionaries that were fitted earlier; small ones are kept on the driver, as after fitting."""
    local = dictionary.toArrow() if sum(sizes.values()) <= LOCAL_DICTIONARY_MAX_ROWS else None
    return OrdinalState(dictionary, sizes, slots, local)


# --------------------------------------------------------------------------- frequency

def _fill_key(df: DataFrame, c: str, nan_fill) -> Column:
    x = F.col(c)
    if nan_fill is None:
        return x
    return F.coalesce(x, F.lit(nan_fill).cast(df.schema[c].dataType))


def fit_frequency(df: DataFrame, column: str, nan_fill=-1) -> DataFrame:
    """Rows per value; nulls form one group (under ``nan_fill`` when given)."""
    return df.groupBy(_fill_key(df, column, nan_fill).alias("value")) \
        .agg(F.count(F.lit(1)).alias("cnt"))


def apply_frequency(df: DataFrame, counts: DataFrame, column: str, nan_fill=-1,
                    out_col: str | None = None, log: bool = False) -> DataFrame:
    """Attach the fitted count of each row's value; unseen values get null."""
    out_col = out_col or f"{column}_cnt"
    key = _fill_key(df, column, nan_fill)
    joined = (df.withColumn("_fk", key)
              .join(counts.withColumnRenamed("value", "_fv"),
                    F.col("_fk").eqNullSafe(F.col("_fv")), "left")
              .withColumn(out_col, F.col("cnt")).drop("_fk", "_fv", "cnt"))
    if log:
        joined = joined.withColumn(f"{out_col}_log", F.log(F.col(out_col).cast("double")))
    return joined


def frequency_encode(df: DataFrame, column: str, nan_fill=-1, log: bool = True) -> DataFrame:
    """Add ``{column}_cnt`` (rows sharing the value) and optionally its natural log."""
    return apply_frequency(df, fit_frequency(df, column, nan_fill), column, nan_fill, log=log)


# --------------------------------------------------------------------------- binned frequency

def binned_frequency_encode(df: DataFrame, column: str, step: float,
                            out_prefix: str | None = None) -> DataFrame:
    """Fixed-width bins from the minimum; the maximum, nulls and anything past
    the last full edge share one out-of-range bin (-1).  Adds the bin and its row count."""
    p = out_prefix or column
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        binned = df.withColumn(f"{p}_bin", F.lit(-1))
    else:
        last = math.ceil((hi - lo) / step) - 2
        b = F.floor((x - F.lit(lo)) / F.lit(step))
        binned = df.withColumn(
            f"{p}_bin",
            F.when(x.isNotNull() & (b >= 0) & (b <= last), b).otherwise(F.lit(-1)).cast("int"))
    counts = binned.groupBy(F.col(f"{p}_bin").alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    return (binned.join(counts, F.col(f"{p}_bin") == F.col("_b"), "left")
            .withColumn(f"{p}_bin_cnt", F.col("_c")).drop("_b", "_c"))


# --------------------------------------------------------------------------- target filter

def fit_target_filter(train: DataFrame, column: str, target: str, min_share: float = 0.001,
                      zscore: float = 1.0, m: float = 0.5) -> DataFrame:
    """Categories (null is one) that are frequent and whose target rate departs from ``m``.

    Returns ``(value, n, r, rc, keep)``.  ``rc`` is the rate of all other rows.
    """
    totals = train.agg(F.count(F.lit(1)).alias("N"), F.sum(target).alias("S"))
    N = totals.select("N").scalar()
    S = totals.select("S").scalar()
    stats = train.groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias("r"))
    n, r = F.col("n"), F.col("r")
    rc = F.when(n == N, F.lit(None)).otherwise((S - r * n) / (N - n))
    sd = F.lit(zscore * 0.5) / F.sqrt(n.cast("double"))
    keep = (n > F.lit(min_share) * N) & (
        (F.abs(r - F.lit(m)) >= sd) | F.coalesce(F.abs(rc - F.lit(1 - m)) >= sd, F.lit(False)))
    return stats.withColumn("rc", rc).withColumn("keep", keep)


def apply_target_filter(df: DataFrame, fitted: DataFrame, column: str,
                        out_col: str | None = None, other="0") -> DataFrame:
    """Kept categories stay; every other value, seen or unseen, becomes ``other``."""
    out_col = out_col or f"{column}_filtered"
    kept = fitted.where("keep").select(F.col("value").alias("_kv"), F.lit(True).alias("_kept"))
    return (df.join(kept, F.col(column).eqNullSafe(F.col("_kv")), "left")
            .withColumn(out_col, F.when(F.col("_kept"), F.col(column))
                        .otherwise(F.lit(other).cast(df.schema[column].dataType)))
            .drop("_kv", "_kept"))


# --------------------------------------------------------------------------- impute / scale

def fit_scaler(df: DataFrame, columns: list[str], epsilon: float = 0.0001) -> DataFrame:
    """Means of the non-null values and the sample std of the mean-imputed column.

    One pass: imputed cells sit exactly at the mean, so the imputed sum of
    squares equals (n - 1) * var_samp over the observed n values, and the
    sample variance divides it by (N - 1) over all N rows.
    Returns one row per column: ``(column, mean, std, scale)``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
        aggs += [F.avg(x).alias(f"{c}__mean"), F.var_samp(x).alias(f"{c}__var"),
                 F.count(x).alias(f"{c}__n")]
    aggs.append(F.count(F.lit(1)).alias("__N"))
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        n, N = F.col(f"{c}__n"), F.col("__N")
        ss = F.coalesce(F.col(f"{c}__var"), F.lit(0.0)) * (n - 1)
        std = F.when(n == 0, F.lit(None)).otherwise(F.sqrt(F.try_divide(ss, N - 1)))
        rows.append(F.struct(F.lit(c).alias("column"), F.col(f"{c}__mean").alias("mean"),
                             std.alias("std"), (std + F.lit(epsilon)).alias("scale")))
    return wide.select(F.inline(F.array(*rows)))


def _scalars(stats: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Collect the fitted scalars: one row per column, bounded by the column count."""
    got = {r["column"]: (r["mean"], r["scale"]) for r in stats.collect()}
    return {c: got.get(c, (None, None)) for c in columns}


def apply_mean_impute(df: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    fitted = _scalars(stats, columns)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"),
                                         F.lit(fitted[c][0]).cast("double")) for c in columns})


def apply_standardize(df: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """Impute with the fitted mean, then ``(x - mean) / (std + epsilon)``."""
    fitted = _scalars(stats, columns)
    out = {}
    for c in columns:
        mean, scale = fitted[c]
        x = F.coalesce(F.col(c).cast("double"), F.lit(mean).cast("double"))
        out[c] = (x - F.lit(mean).cast("double")) / F.lit(scale).cast("double")
    return df.withColumns(out)


def mean_impute(df: DataFrame, columns: list[str]) -> DataFrame:
    return apply_mean_impute(df, fit_scaler(df, columns), columns)


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    return apply_standardize(df, fit_scaler(df, columns), columns)
