"""Embedding-table features: lookups and pooling of user-supplied vectors.

Vectors are joined to list elements by code and pooled with grouped
aggregates per (user, dimension): the vector is exploded into one row per
dimension so partial sums combine map-side and a user with a very long list
is spread over many tasks before the final per-user collect, which holds
only one value per dimension.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelab.operators.catalogue import bounded_broadcast


def list_elements(lists: DataFrame, list_col: str, user_col: str = "uId",
                  code_col: str = "vocab_code") -> DataFrame:
    """One row per list element: ``(user, pos, code)`` with 0-based positions."""
    return lists.select(user_col, F.posexplode(list_col).alias("pos", code_col)) \
        .withColumn("pos", F.col("pos").cast("int"))


def lookup_vectors(elements: DataFrame, table: DataFrame, on: str = "vocab_code") -> DataFrame:
    """Attach each element's ``vec``; elements without a vector (padding, unknown) drop out."""
    return elements.join(bounded_broadcast(table), on, "inner")


def _by_dimension(looked_up: DataFrame, user_col: str) -> DataFrame:
    return looked_up.select(user_col, "pos", F.posexplode("vec").alias("j", "x")) \
        .withColumn("x", F.col("x").cast("double"))


def _collect_dims(per_dim: DataFrame, user_col: str, value_cols: list[str]) -> DataFrame:
    """Per user, arrays of ``value_cols`` ordered by dimension."""
    s = F.array_sort(F.collect_list(F.struct("j", *value_cols)))
    return per_dim.groupBy(user_col).agg(s.alias("_d")).select(
        user_col, *[F.transform("_d", _field(c)).alias(c) for c in value_cols])


def _field(name: str):
    return lambda d: d[name]


def mean_pool(looked_up: DataFrame, user_col: str = "uId") -> DataFrame:
    """Element-wise mean of each user's vectors and how many vectors there were."""
    per_dim = _by_dimension(looked_up, user_col).groupBy(user_col, "j").agg(
        F.avg("x").alias("mean_vec"), F.count(F.lit(1)).alias("n_vec"))
    out = _collect_dims(per_dim, user_col, ["mean_vec", "n_vec"])
    return out.select(user_col, "mean_vec", F.element_at("n_vec", 1).alias("n_vec"))


def position_weighted_pool(looked_up: DataFrame, weight: Column, bias: float,
                           user_col: str = "uId") -> DataFrame:
    """``relu(sum_t w_t * x_t + b)`` per dimension; ``weight`` is an expression over ``pos``."""
    per_dim = looked_up.select(user_col, weight.alias("w"), F.posexplode("vec").alias("j", "x")) \
        .groupBy(user_col, "j").agg(F.sum(F.col("w") * F.col("x").cast("double")).alias("s")) \
        .withColumn("pooled", F.greatest(F.lit(0.0), F.col("s") + F.lit(bias)))
    return _collect_dims(per_dim, user_col, ["pooled"])


def _dot_tanh(vec: Column, query: list[float]) -> Column:
    q = F.array(*[F.lit(float(v)) for v in query])
    prods = F.zip_with(vec, q, lambda x, w: F.tanh(x.cast("double")) * w)
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def attention_pool(looked_up: DataFrame, query: list[float], user_col: str = "uId") -> DataFrame:
    """``tanh(sum_t alpha_t x_t)`` with ``alpha = softmax_t(sum_j tanh(x_t[j]) q[j])``.

    No score exceeds the sum of all ``|q[j]|``, so the softmax is shifted by
    that and each element is scored once.  Where that sum could push all
    exponents of a user to zero, the user's own largest score takes its place.
    """
    bound = sum(map(abs, query))
    scored = looked_up.withColumn("s", _dot_tanh(F.col("vec"), query))
    top = F.lit(bound) if bound < 300 else F.max("s").over(Window.partitionBy(user_col))
    per_dim = scored.withColumn("e", F.exp(F.col("s") - top)).select(user_col, "e", F.posexplode("vec").alias("j", "x")) \
        .groupBy(user_col, "j").agg(F.sum(F.col("e") * F.col("x").cast("double")).alias("num"),
                                    F.sum("e").alias("den")) \
        .withColumn("pooled", F.tanh(F.col("num") / F.col("den")))
    return _collect_dims(per_dim, user_col, ["pooled"])


def pairwise_interaction(looked_up: DataFrame, user_col: str = "uId") -> DataFrame:
    """Per dimension ``(sum x)^2 - sum x^2`` (bi-interaction) and half of it (FM term)."""
    per_dim = _by_dimension(looked_up, user_col).groupBy(user_col, "j").agg(
        F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q")) \
        .withColumn("bi", F.col("s") * F.col("s") - F.col("q")) \
        .withColumn("fm", F.lit(0.5) * F.col("bi"))
    return _collect_dims(per_dim, user_col, ["bi", "fm"])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def field_interaction(rows: DataFrame, fields: list[str], vectors: DataFrame, user_col: str = "uId") -> DataFrame:
    """Per row: the sum over all pairs of ``fields`` of the dot product of their vectors for each other.

    ``vectors`` is ``(field, code, vecs)``: for a code in the field at that
    place, one vector for every field.  So a code has different vectors in
    different fields and for different partners.  All fields are looked up in
    one join; a code without vectors adds nothing.  ``user_col`` names a row.
    """
    cells = rows.select(user_col, F.posexplode(F.array(*[F.col(f).cast("long") for f in fields])).alias("field", "code"))
    found = cells.join(vectors, ["field", "code"], "left").groupBy(user_col).agg(
        F.array_sort(F.collect_list(F.struct("field", "vecs"))).alias("_f"))  # one element for each field
    pairs = [_dot(F.col("_f")[a]["vecs"][b], F.col("_f")[b]["vecs"][a]) for a, b in combinations(range(len(fields)), 2)]
    total = F.aggregate(F.array(*pairs), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    return found.select(user_col, total.alias("interaction"))


def soft_bin_mix(x: Column, centres: list[float], vectors: list[list[float]],
                 eps: float = 0.00001) -> Column:
    """Mix of bin vectors weighted by ``softmax_i(1 / (|x - c_i| + eps))``; null x gives null.

    The bins are parameters (a handful of rows), passed as literals so the
    whole mix is one native expression per row.
    """
    c = F.array(*[F.lit(float(v)) for v in centres])
    vecs = F.array(*[F.array(*[F.lit(float(e)) for e in v]) for v in vectors])
    logits = F.transform(c, lambda ci: F.lit(1.0) / (F.abs(x.cast("double") - ci) + F.lit(eps)))
    m = F.array_max(logits)
    ex = F.transform(logits, lambda v: F.exp(v - m))
    total = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
    dim = len(vectors[0]) if vectors else 0
    mixed = F.transform(
        F.sequence(F.lit(1), F.lit(dim)),
        lambda j: F.aggregate(F.zip_with(ex, vecs, lambda w, v: w * F.element_at(v, j)),
                              F.lit(0.0), lambda a, v: a + v) / total)
    return F.when(x.isNull(), F.lit(None)).otherwise(mixed)
