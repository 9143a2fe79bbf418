"""App catalogue and installed-app lists: vocabularies, category lists and
order-preserving lookups of list elements.

List lookups explode ``(user, position, element)``, join the element to a
per-app lookup, and collect ``struct(position, value)`` back per user with
``array_sort``, so list order survives any shuffle.  The per-app lookup is
broadcast when its exact row count is under a bound; otherwise the join is
shuffled and adaptive execution splits hot apps.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.functions.columns import multi_hot, parse_prefixed_id
from usagelab.operators.encoders import BROADCAST_MAX_ROWS
from usagelab.operators.ranking import dense_rank_values
from usagelab.operators.sequences import installed_elements
from usagelab.session import ensure_checkpoint_dir


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking its exact row count against ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def category_codes(app_info: DataFrame) -> DataFrame:
    """``(category, category_code)``: dense rank of category text by code point, from 1."""
    return dense_rank_values(app_info.where(F.col("category").isNotNull()), ["category"],
                             out_col="category_code")


def app_category_lists(app_info: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Per app: its category codes ascending (repeated rows repeat the code) and their count."""
    codes = codes if codes is not None else category_codes(app_info)
    joined = app_info.join(codes, "category", "left")
    return (joined.groupBy("appId")
            .agg(F.array_sort(F.collect_list("category_code")).alias("category_codes"))
            .withColumn("category_count", F.size("category_codes").cast("int")))


def _ordered_collect(elements: DataFrame, value_col: str, user_col: str = "uId") -> DataFrame:
    """Collect ``value_col`` per user in ``pos`` order."""
    return (elements.groupBy(user_col)
            .agg(F.array_sort(F.collect_list(F.struct("pos", value_col))).alias("_s"))
            .select(user_col, F.transform("_s", lambda s: s[value_col]).alias(value_col)))


def per_app_categories(app_lists: DataFrame) -> DataFrame:
    """``(app_code, _cats)``: all category codes of an app number, ascending."""
    return app_lists.select(parse_prefixed_id("appId").alias("app_code"),
                            F.col("category_codes").alias("_cats")) \
        .groupBy("app_code").agg(F.flatten(F.collect_list("_cats")).alias("_cats")) \
        .select("app_code", F.array_sort("_cats").alias("_cats"))


def expand_installed_categories(actived: DataFrame, app_lists: DataFrame,
                                user_col: str = "uId") -> DataFrame:
    """Replace each installed app by its category codes, flattened in list order.

    Apps missing from the catalogue and the unknown-list marker give one 0.
    """
    elements = installed_elements(actived, user_col)
    joined = elements.join(bounded_broadcast(per_app_categories(app_lists)), "app_code", "left") \
        .withColumn("cats", F.coalesce("_cats", F.array(F.lit(0).cast("long"))))
    lists = _ordered_collect(joined.select(user_col, "pos", "cats"), "cats", user_col)
    flat = F.flatten("cats")
    return lists.select(user_col, flat.alias("all_activedApp_cate_list"),
                        F.size(flat).cast("int").alias("all_activedApp_cate_list_len"))


MASK_BITS = 62  # category codes per signed 64-bit mask word
MAX_MASK_WORDS = 16  # up to 16 words (992 codes) are ORed as plain aggregates


def installed_category_presence(actived: DataFrame, app_lists: DataFrame, num_codes: int,
                                user_col: str = "uId") -> DataFrame:
    """Per user with an installed-apps row: 0/1 presence of category codes 1..num_codes.

    Presence ignores order and repeats, so no ordered list is built.  Every
    app's categories become a few bit-mask words (code ``c`` is bit
    ``c mod 62`` of word ``c div 62``) and users OR their apps' words: plain
    aggregates that Spark combines map-side, so a user with a very long list
    never becomes one large group.  Code spaces too wide for
    ``MAX_MASK_WORDS`` words fall back to the flattened category list.
    Unknown apps and the unknown-list marker add nothing.
    """
    words = num_codes // MASK_BITS + 1
    if words > MAX_MASK_WORDS:
        lists = expand_installed_categories(actived, app_lists, user_col)
        return lists.select(user_col, multi_hot("all_activedApp_cate_list", num_codes)
                            .alias("presence"))
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")

    def word_of(cats, w: int):
        return F.aggregate(cats, zero, lambda acc, c: acc.bitwiseOR(
            F.when(F.floor(c / MASK_BITS) == w,
                   F.call_function("shiftleft", one, F.pmod(c, F.lit(MASK_BITS)).cast("int")))
            .otherwise(zero)))

    per_app = per_app_categories(app_lists).select(
        "app_code", *[word_of(F.col("_cats"), w).alias(f"_w{w}") for w in range(words)])
    elements = installed_elements(actived, user_col)
    masks = (elements.join(bounded_broadcast(per_app), "app_code", "left")
             .groupBy(user_col)
             .agg(*[F.coalesce(F.bit_or(f"_w{w}"), zero).alias(f"_w{w}") for w in range(words)]))
    # one plain expression per code (no per-element lambda), so the whole
    # vector is built inside generated code
    bits = F.array(*[(F.shiftright(F.col(f"_w{c // MASK_BITS}"), c % MASK_BITS)
                      .bitwiseAND(one) == one).cast("float")
                     for c in range(1, num_codes + 1)]) if num_codes > 0 \
        else F.array().cast("array<float>")
    return masks.select(user_col, bits.alias("presence"))


def installed_list_features(actived: DataFrame, vocabulary: DataFrame, app_lists: DataFrame,
                            user_col: str = "uId") -> DataFrame:
    """Both installed-list encodings from one pass over the list elements.

    Same result as :func:`encode_installed_lists` joined to
    :func:`expand_installed_categories`, but the lists are exploded, looked
    up and collected once.  Only the written lists cross the network, before
    they are exploded, unless a lookup is too large to broadcast.
    """
    elements = installed_elements(actived.repartition(user_col), user_col)
    joined = (elements.join(bounded_broadcast(vocabulary), "app_code", "left")
              .join(bounded_broadcast(per_app_categories(app_lists)), "app_code", "left"))
    coded = joined.select(
        user_col, "pos", F.coalesce("vocab_code", F.lit(0).cast("long")).alias("v"),
        F.coalesce("_cats", F.array(F.lit(0).cast("long"))).alias("c"))
    collected = (coded.groupBy(user_col)
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "v", "c"))).alias("_s")))
    vocab_list = F.transform("_s", lambda e: e["v"])
    cat_list = F.flatten(F.transform("_s", lambda e: e["c"]))
    return collected.select(
        user_col, vocab_list.alias("appId_list_encoded"),
        F.size(vocab_list).cast("int").alias("appId_list_len"),
        cat_list.alias("all_activedApp_cate_list"),
        F.size(cat_list).cast("int").alias("all_activedApp_cate_list_len"))


def installed_counts(actived: DataFrame, vocabulary: DataFrame, user_col: str = "uId") -> DataFrame:
    """Per user: the codes of installed apps, ascending, and how often each is listed.

    ``vector_size, indices, counts`` are the parts of a sparse vector over the
    whole vocabulary.  Apps are counted per user and code first, so a long list
    is spread over tasks.  Unknown apps and the unknown-list marker leave no
    entry, but their user stays.
    """
    size = vocabulary.agg((F.coalesce(F.max("vocab_code"), F.lit(0)) + 1).cast("int").alias("size")).first()["size"]
    counted = (installed_elements(actived, user_col).join(vocabulary, "app_code", "left")
               .groupBy(user_col, "vocab_code").agg(F.count(F.lit(1)).cast("double").alias("n")))
    entry = F.when(F.col("vocab_code").isNotNull(), F.struct(F.col("vocab_code").cast("int").alias("i"), "n"))  # null ones are not collected
    return counted.groupBy(user_col).agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        user_col, F.lit(size).alias("vector_size"), F.col("_e.i").alias("indices"), F.col("_e.n").alias("counts"))


def sparse_vectors(parts: DataFrame, out_col: str = "features") -> DataFrame:
    """``vector_size, indices, counts`` as MLlib sparse vectors.

    The parts are stored under the fields of a vector and read back as one, so
    no row passes through Python and no dense array is made.
    """
    spark, others = parts.sparkSession, [c for c in parts.columns if c not in ("vector_size", "indices", "counts")]
    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), F.col("vector_size").alias("size"), "indices", F.col("counts").alias("values"))
    path = os.path.join(ensure_checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    parts.select(*others, fields.alias(out_col)).write.parquet(path)
    return spark.read.schema(T.StructType([parts.schema[c] for c in others] + [T.StructField(out_col, VectorUDT())])).parquet(path)


def app_vocabulary(actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """Every app number of the catalogue or of any installed list, coded from 1."""
    from_lists = installed_elements(actived).select("app_code")
    from_catalogue = app_info.select(parse_prefixed_id("appId").alias("app_code"))
    apps = from_lists.unionByName(from_catalogue).where(F.col("app_code").isNotNull())
    return dense_rank_values(apps, ["app_code"], out_col="vocab_code")


def encode_installed_lists(actived: DataFrame, vocabulary: DataFrame,
                           user_col: str = "uId") -> DataFrame:
    """Each installed list with elements replaced by vocabulary codes, in written order.

    The unknown-list marker gives ``[0]``.
    """
    elements = installed_elements(actived, user_col)
    coded = elements.join(bounded_broadcast(vocabulary), "app_code", "left") \
        .withColumn("vocab_code", F.coalesce("vocab_code", F.lit(0).cast("long")))
    lists = _ordered_collect(coded.select(user_col, "pos", "vocab_code"), "vocab_code", user_col)
    return lists.select(user_col, F.col("vocab_code").alias("appId_list_encoded"),
                        F.size("vocab_code").cast("int").alias("appId_list_len"))
