"""Column-to-column expressions.  All are native Catalyst expressions (no
Python UDFs), so they stay inside whole-stage code generation or, for the
array lambdas, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Marker used in the installed-apps text for "unknown list": a backslash and N.
UNKNOWN_LIST_MARKER = "\\N"
#: At least one digit on both sides of the point, and as many behind it as a double can need.
DECIMAL = "0.0" + "#" * 330


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_prefixed_id(c: ColumnOrName, prefix: str = "a") -> Column:
    """``' a0012 '`` -> 12: trim blanks, drop one leading prefix letter, read as long.

    Text that is not a number gives null instead of failing the job.
    """
    stripped = F.regexp_replace(F.trim(_col(c)), f"^{prefix}", "")
    return stripped.try_cast("long")


def parse_id_list(c: ColumnOrName, prefix: str = "a", sep: str = "#") -> Column:
    """``'a001#a020'`` -> ``[1, 20]``; the unknown marker gives ``[0]``.

    Order and repeats are kept.  Null text gives a null list.
    """
    text = F.trim(_col(c))
    parsed = F.transform(F.split(text, sep),
                         lambda x: F.regexp_replace(F.trim(x), f"^{prefix}", "").try_cast("long"))
    return F.when(text == F.lit(UNKNOWN_LIST_MARKER), F.array(F.lit(0).cast("long"))) \
        .otherwise(parsed)


def parse_number_list(c: ColumnOrName, sep: str = "#") -> Column:
    """``'20.5#5.0#'`` -> ``[20, 5, null]``: split and truncate toward zero."""
    return F.transform(F.split(_col(c), sep),
                       lambda x: F.when(x == "", F.lit(None))
                       .otherwise(x.try_cast("double")).cast("long"))


def join_list(c: ColumnOrName, sep: str = "#") -> Column:
    """Render a list as text joined by ``sep``; null elements become empty pieces.

    Numbers are written out in decimal, never with an exponent.
    """
    def text(x: Column) -> Column:
        plain = x.cast("string")
        return F.when(plain.rlike(r"^-?[0-9.]+E-?[0-9]+$"), F.call_function("format_number", x.cast("double"), F.lit(DECIMAL))).otherwise(plain)
    return F.array_join(F.transform(_col(c), text), sep, "")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as double; null when ``den`` is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def truncate_to_long(c: ColumnOrName) -> Column:
    """Truncate a double toward zero; null stays null, non-finite values give null."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)) \
        .otherwise(x).cast("long")


def haversine_km(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                 lon2: ColumnOrName, radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * F.lit(radius_km) * F.asin(F.sqrt(a))


def adjusted_skewness(pop_skew: Column, n: Column, lo: Column, hi: Column) -> Column:
    """Sample-adjusted skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    Spark's ``skewness`` is the population g1.  Fewer than three values give
    null; three or more equal values give 0.
    """
    n = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(lo == hi, F.lit(0.0))
            .otherwise(pop_skew * F.sqrt(n * (n - 1)) / (n - 2)))


def pad_sequence(c: ColumnOrName, length: int, pad: int = 0) -> Column:
    """Keep the first ``length`` elements and right-pad with ``pad`` to exactly ``length``."""
    a = F.coalesce(_col(c), F.array().cast("array<long>"))
    head = F.slice(a, 1, length)
    return F.concat(head, F.array_repeat(F.lit(pad).cast("long"),
                                         F.greatest(F.lit(length) - F.size(head), F.lit(0))))


def padding_mask(c: ColumnOrName, pad: int = 0) -> Column:
    """1.0 where the element is padding, else 0.0 (as float)."""
    return F.transform(_col(c), lambda x: F.when(x == pad, F.lit(1.0)).otherwise(F.lit(0.0))
                       .cast("float"))


def one_hot(label: ColumnOrName, num_classes: int) -> Column:
    """Label 1..k -> k floats; any other value (or null) gives all zeros."""
    y = _col(label)
    return F.transform(F.sequence(F.lit(1), F.lit(num_classes)),
                       lambda i: F.when(i == y, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def multi_hot(codes: ColumnOrName, num_codes: ColumnOrName | int) -> Column:
    """0/1 presence over codes 1..K; code 0 (unknown) and codes beyond K are ignored."""
    k = F.lit(num_codes) if isinstance(num_codes, int) else _col(num_codes)
    a = _col(codes)
    return F.when(k < 1, F.array().cast("array<float>")).otherwise(
        F.transform(F.sequence(F.lit(1).cast("long"), k.cast("long")),
                    lambda i: F.when(F.array_contains(a, i), F.lit(1.0)).otherwise(F.lit(0.0))
                    .cast("float")))


def argmax_position(c: ColumnOrName) -> Column:
    """1-based position of the first largest element."""
    a = _col(c)
    return F.array_position(a, F.array_max(a)).cast("int")


def softmax(c: ColumnOrName) -> Column:
    """Probabilities from scores, shifted by the maximum so large scores never overflow."""
    a = _col(c).cast("array<double>")
    m = F.array_max(a)
    e = F.transform(a, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def clip(c: ColumnOrName, lo: float, hi: float) -> Column:
    x = _col(c)
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def seeded_hash(key: ColumnOrName, seed: int | str) -> Column:
    """Repeatable 32-bit hash of ``seed:key`` (first 8 hex digits of md5).

    It depends only on seed and key, never on partitioning or row order.
    """
    s = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")
