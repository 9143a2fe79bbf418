"""Jobs over labels, device profiles, behaviour counters, installed apps and
the app catalogue.  Each job takes ``(spark, root)`` and returns a lazy
DataFrame; SQL constants beside a job state the same result for cross-checks.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.functions.columns import one_hot
from usagelab.operators import catalogue as cat
from usagelab.operators import encoders as enc
from usagelab.operators.ranking import dense_rank_with_sizes
from usagelab.operators.sequences import installed_lists
from usagelab.sources.state import fresh_dir, load_table, save_table
from usagelab.sources.tables import BEHAVIOUR_COUNTERS, SCHEMAS, read_table

ORDINAL_PROFILE_COLUMNS = ["gender", "city", "prodName", "ramCapacity", "romCapacity", "color",
                           "fontSize", "ct", "carrier", "os"]


def _rank_sql(col: str) -> str:
    return (f"(SELECT {col} AS v, dense_rank() OVER (ORDER BY {col}) AS c FROM "
            f"(SELECT DISTINCT {col} FROM fit WHERE {col} IS NOT NULL))")


def _encode_sql(fit: str, apply: str, columns: list[str], code_type: str = "INTEGER") -> str:
    sel = ", ".join(
        f"coalesce(d_{c}.c, (SELECT count(DISTINCT {c}) FROM fit) + 1)::{code_type} AS {c}_code"
        for c in columns)
    joins = " ".join(f"LEFT JOIN {_rank_sql(c)} d_{c} ON a.{c} = d_{c}.v" for c in columns)
    return f"WITH fit AS ({fit}), app AS ({apply}) SELECT a.uId, {sel} FROM app a {joins}"


ORDINAL_ENCODE_PROFILE_SQL = _encode_sql("SELECT * FROM user_basic_info",
                                         "SELECT * FROM user_basic_info", ORDINAL_PROFILE_COLUMNS)


def ordinal_encode_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal codes for ten profile columns; each fitted dictionary is stored."""
    basic = read_table(spark, root, "user_basic_info")
    state = enc.fit_ordinal(basic, ORDINAL_PROFILE_COLUMNS)
    enc.save_ordinal(state, fresh_dir(spark, "profile_dictionaries"))
    coded = enc.apply_ordinal(basic, state, ORDINAL_PROFILE_COLUMNS, code_type="int")
    return coded.select("uId", *[f"{c}_code" for c in ORDINAL_PROFILE_COLUMNS])


ORDINAL_ENCODE_APPLY_SQL = _encode_sql(
    "SELECT * FROM user_basic_info WHERE uId IN (SELECT uId FROM age_train)",
    "SELECT * FROM user_basic_info WHERE uId IN (SELECT uId FROM age_test)", ["city", "prodName"])


def _split_rows(spark: SparkSession, root: str, table: str, labels: str) -> DataFrame:
    keys = read_table(spark, root, labels).select("uId")
    return read_table(spark, root, table).join(keys, "uId", "left_semi")


def ordinal_encode_apply(spark: SparkSession, root: str) -> DataFrame:
    """Fit city and model dictionaries on labelled users, save, reload, encode test users."""
    cols = ["city", "prodName"]
    state = enc.fit_ordinal(_split_rows(spark, root, "user_basic_info", "age_train"), cols)
    path = fresh_dir(spark, "city_model_dictionaries")
    enc.save_ordinal(state, path)
    reloaded = enc.load_ordinal(spark, path)
    test = _split_rows(spark, root, "user_basic_info", "age_test")
    return enc.apply_ordinal(test, reloaded, cols, code_type="int") \
        .select("uId", "city_code", "prodName_code")


FREQUENCY_ENCODE_SQL = """
SELECT b.uId, b.city, c.cnt AS city_cnt, ln(c.cnt) AS city_cnt_log
FROM user_basic_info b JOIN (SELECT coalesce(city, '-1') AS k, count(*) AS cnt
                             FROM user_basic_info GROUP BY 1) c ON coalesce(b.city, '-1') = c.k
"""


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each profile row's city, and the log of that count."""
    basic = read_table(spark, root, "user_basic_info").select("uId", "city")
    return enc.frequency_encode(basic, "city", nan_fill="-1", log=True) \
        .select("uId", "city", "city_cnt", "city_cnt_log")


FREQUENCY_APPLY_SQL = """
WITH fit AS (SELECT coalesce(city, '-1') AS k, count(*) AS cnt FROM user_basic_info
             WHERE uId IN (SELECT uId FROM age_train) GROUP BY 1)
SELECT b.uId, b.city, fit.cnt AS city_cnt
FROM user_basic_info b LEFT JOIN fit ON coalesce(b.city, '-1') = fit.k
WHERE b.uId IN (SELECT uId FROM age_test)
"""


def frequency_apply(spark: SparkSession, root: str) -> DataFrame:
    """City counts fitted on labelled users, saved, reloaded and looked up for test users."""
    train = _split_rows(spark, root, "user_basic_info", "age_train")
    path = fresh_dir(spark, "city_counts")
    save_table(enc.fit_frequency(train, "city", nan_fill="-1"), path)
    counts = load_table(spark, path)
    test = _split_rows(spark, root, "user_basic_info", "age_test").select("uId", "city")
    return enc.apply_frequency(test, counts, "city", nan_fill="-1").select("uId", "city", "city_cnt")


BINNED_FREQUENCY_SQL = """
WITH s AS (SELECT min(boostTimes) AS lo, max(boostTimes) AS hi FROM user_behavior_info),
b AS (SELECT uId, boostTimes,
        CASE WHEN boostTimes IS NOT NULL
              AND floor((boostTimes - lo) / 10) BETWEEN 0 AND ceil((hi - lo) / 10) - 2
             THEN floor((boostTimes - lo) / 10) ELSE -1 END::INTEGER AS boostTimes_bin
      FROM user_behavior_info, s)
SELECT uId, boostTimes, boostTimes_bin,
       count(*) OVER (PARTITION BY boostTimes_bin) AS boostTimes_bin_cnt FROM b
"""


def binned_frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Bins of width 10 over boostTimes and the row count of each row's bin."""
    beh = read_table(spark, root, "user_behavior_info").select("uId", "boostTimes")
    return enc.binned_frequency_encode(beh, "boostTimes", 10.0) \
        .select("uId", "boostTimes", "boostTimes_bin", "boostTimes_bin_cnt")


TARGET_FILTER_SQL = """
WITH tr AS (SELECT b.uId, b.prodName, CASE WHEN t.age_group >= 4 THEN 1 ELSE 0 END AS y
            FROM user_basic_info b JOIN age_train t USING (uId)),
tot AS (SELECT count(*) AS total_n, sum(y) AS total_s FROM tr),
st AS (SELECT prodName, count(*) AS n, avg(y) AS r FROM tr GROUP BY prodName),
k AS (SELECT prodName, n > 0.001 * total_n AND (abs(r - 0.5) >= 0.5 / sqrt(n)
          OR coalesce(abs(CASE WHEN n = total_n THEN NULL ELSE (total_s - r * n) / (total_n - n) END - 0.5)
                      >= 0.5 / sqrt(n), false)) AS keep
      FROM st, tot),
rows AS (SELECT uId, 1 AS data_flag, prodName FROM tr
         UNION ALL SELECT uId, 0, prodName FROM user_basic_info
         WHERE uId IN (SELECT uId FROM age_test))
SELECT uId, data_flag, rows.prodName,
       CASE WHEN k.keep THEN rows.prodName ELSE '0' END AS prodName_filtered
FROM rows LEFT JOIN k ON rows.prodName IS NOT DISTINCT FROM k.prodName
"""


def target_category_filter(spark: SparkSession, root: str) -> DataFrame:
    """Keep frequent phone models whose older-user share departs from one half; others -> '0'."""
    basic = read_table(spark, root, "user_basic_info").select("uId", "prodName")
    labels = read_table(spark, root, "age_train")
    train = basic.join(labels, "uId").withColumn(
        "t", F.when(F.col("age_group") >= 4, 1).otherwise(0)).withColumn("data_flag", F.lit(1))
    fitted = enc.fit_target_filter(train, "prodName", "t")
    test = basic.join(read_table(spark, root, "age_test"), "uId", "left_semi") \
        .withColumn("data_flag", F.lit(0))
    rows = train.select("uId", "data_flag", "prodName").unionByName(
        test.select("uId", "data_flag", "prodName"))
    return enc.apply_target_filter(rows, fitted, "prodName") \
        .select("uId", F.col("data_flag").cast("int"), "prodName", "prodName_filtered")


def _impute_sql(scale: bool) -> str:
    cols = []
    for c in BEHAVIOUR_COUNTERS:
        imputed = f"coalesce({c}, avg({c}) OVER ())"
        cols.append(f"{imputed} AS {c}")
    inner = f"SELECT uId, {', '.join(cols)} FROM user_behavior_info"
    if not scale:
        return inner
    scaled = ", ".join(f"({c} - avg({c}) OVER ()) / (stddev_samp({c}) OVER () + 0.0001) AS {c}"
                       for c in BEHAVIOUR_COUNTERS)
    return f"SELECT uId, {scaled} FROM ({inner})"


MEAN_IMPUTE_SQL = _impute_sql(False)
STANDARDIZE_SQL = _impute_sql(True)


def mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Null behaviour counters replaced by their column means."""
    beh = read_table(spark, root, "user_behavior_info")
    return enc.mean_impute(beh, BEHAVIOUR_COUNTERS).select("uId", *BEHAVIOUR_COUNTERS)


def fitted_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Fit means and scales of the behaviour counters and store them for reuse."""
    beh = read_table(spark, root, "user_behavior_info")
    path = fresh_dir(spark, "behaviour_scaler")
    save_table(enc.fit_scaler(beh, BEHAVIOUR_COUNTERS), path)
    return load_table(spark, path)


def standardized_behaviour(spark: SparkSession, root: str) -> DataFrame:
    beh = read_table(spark, root, "user_behavior_info")
    stats = fitted_scaler(spark, root)
    return enc.apply_standardize(beh, stats, BEHAVIOUR_COUNTERS).select("uId", *BEHAVIOUR_COUNTERS)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour counters imputed, centred and divided by sample std + 0.0001."""
    return standardized_behaviour(spark, root)


TRAIN_TEST_UNION_SQL = """
SELECT uId, age_group, 1 AS data_flag FROM age_train
UNION ALL SELECT uId, NULL::INTEGER, 0 FROM age_test
"""


USER_TABLES = ["user_basic_info", "user_behavior_info", "user_app_actived"]


def labelled_and_test(spark: SparkSession, root: str) -> DataFrame:
    """Labelled users (flag 1) and test users (flag 0, null label) stacked by name."""
    train = read_table(spark, root, "age_train").withColumn("data_flag", F.lit(1))
    test = read_table(spark, root, "age_test").withColumn("data_flag", F.lit(0))
    return train.unionByName(test, allowMissingColumns=True) \
        .select("uId", "age_group", F.col("data_flag").cast("int"))


def train_test_union(spark: SparkSession, root: str) -> DataFrame:
    return labelled_and_test(spark, root)


AGE_ONE_HOT_SQL = """
WITH u AS (SELECT uId, age_group FROM age_train UNION ALL SELECT uId, -1 FROM age_test)
SELECT uId, [CAST(CASE WHEN age_group = k THEN 1.0 ELSE 0.0 END AS FLOAT)
             FOR k IN range(1, 7)] AS label_vec
FROM u
"""


def age_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Six-float one-hot age label per labelled or test user; test users get zeros.

    Test users carry the label -1, which, like any group outside 1..6, matches no
    position.  The vector is a per-row expression, so the job is two scans and a
    union with no shuffle.
    """
    users = labelled_and_test(spark, root)
    label = F.coalesce(F.col("age_group"), F.lit(-1))
    return users.select("uId", one_hot(label, 6).alias("label_vec"))


USER_LEFT_ENRICH_SQL = f"""
WITH u AS ({TRAIN_TEST_UNION_SQL})
SELECT u.uId, u.data_flag, u.age_group,
       {', '.join('b.' + c for c in SCHEMAS['user_basic_info'].fieldNames()[1:])},
       {', '.join('h.' + c for c in BEHAVIOUR_COUNTERS)}, a.appId AS appId_text
FROM u LEFT JOIN user_basic_info b USING (uId) LEFT JOIN user_behavior_info h USING (uId)
LEFT JOIN user_app_actived a USING (uId)
"""


def attach_user_tables(users: DataFrame, basic: DataFrame, behaviour: DataFrame, installed: DataFrame) -> DataFrame:
    """``users`` with profile, counters and installed-app text attached."""
    return (users.select("uId", "data_flag", "age_group").join(basic, "uId", "left").join(behaviour, "uId", "left")
            .join(installed.withColumnRenamed("appId", "appId_text"), "uId", "left"))


def user_left_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and test users with profile, counters and installed-app text attached."""
    return attach_user_tables(labelled_and_test(spark, root), *[read_table(spark, root, t) for t in USER_TABLES])


INSTALLED_LIST_INGEST_SQL = """
SELECT uId,
  CASE WHEN trim(appId) = '\\N' THEN [0::BIGINT]
       ELSE list_transform(string_split(trim(appId), '#'),
                           lambda x: TRY_CAST(regexp_replace(trim(x), '^a', '') AS BIGINT)) END
    AS app_codes,
  CASE WHEN trim(appId) = '\\N' THEN 1 ELSE len(string_split(trim(appId), '#')) END::INTEGER
    AS list_len
FROM user_app_actived
"""


def installed_list_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Installed-app text parsed to ordered integer app numbers with the list length."""
    return installed_lists(read_table(spark, root, "user_app_actived"))


_CATEGORY_CODES_SQL = """
cc AS (SELECT category, dense_rank() OVER (ORDER BY category) AS code
       FROM (SELECT DISTINCT category FROM app_info WHERE category IS NOT NULL)),
al AS (SELECT appId, list(code ORDER BY code) AS category_codes
       FROM app_info LEFT JOIN cc USING (category) GROUP BY appId)
"""

APP_CATEGORY_LISTS_SQL = f"""
WITH {_CATEGORY_CODES_SQL}
SELECT appId, category_codes, len(category_codes)::INTEGER AS category_count FROM al
"""


def app_category_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue app: its category codes ascending and how many there are."""
    return cat.app_category_lists(read_table(spark, root, "app_info"))


_ELEMENTS_SQL = """
el AS (SELECT uId, pos, TRY_CAST(regexp_replace(trim(piece), '^a', '') AS BIGINT) AS app_code
       FROM (SELECT uId, generate_subscripts(p, 1) AS pos, unnest(p) AS piece
             FROM (SELECT uId, CASE WHEN trim(appId) = '\\N' THEN [NULL::VARCHAR]
                                    ELSE string_split(trim(appId), '#') END AS p
                   FROM user_app_actived)))
"""

INSTALLED_CATEGORY_EXPAND_SQL = f"""
WITH {_CATEGORY_CODES_SQL},
{_ELEMENTS_SQL},
pa AS (SELECT TRY_CAST(regexp_replace(trim(appId), '^a', '') AS BIGINT) AS app_code,
              list_sort(flatten(list(category_codes))) AS cats FROM al GROUP BY 1),
x AS (SELECT el.uId, el.pos, coalesce(pa.cats, [0::BIGINT]) AS cats
      FROM el LEFT JOIN pa USING (app_code))
SELECT uId, flatten(list(cats ORDER BY pos)) AS all_activedApp_cate_list,
       len(flatten(list(cats ORDER BY pos)))::INTEGER AS all_activedApp_cate_list_len
FROM x GROUP BY uId
"""


def installed_category_expand(spark: SparkSession, root: str) -> DataFrame:
    """Installed apps replaced by their category codes, flattened in list order (unknown -> 0)."""
    app_info = read_table(spark, root, "app_info")
    return cat.expand_installed_categories(read_table(spark, root, "user_app_actived"),
                                           cat.app_category_lists(app_info))


INSTALLED_KEY_COVERAGE_SQL = """
SELECT 'train' AS split, count(DISTINCT uId) AS users,
       count(DISTINCT uId) FILTER (WHERE uId NOT IN (SELECT uId FROM user_app_actived)) AS missing
FROM age_train
UNION ALL
SELECT 'test', count(DISTINCT uId),
       count(DISTINCT uId) FILTER (WHERE uId NOT IN (SELECT uId FROM user_app_actived))
FROM age_test
"""


def installed_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and test users without an installed-apps row."""
    act = read_table(spark, root, "user_app_actived").select("uId")
    parts = []
    for split, table in (("train", "age_train"), ("test", "age_test")):
        users = read_table(spark, root, table).select("uId").distinct()
        missing = users.join(act, "uId", "left_anti").agg(F.count(F.lit(1))).scalar()
        parts.append(users.agg(F.count(F.lit(1)).alias("users")).select(
            F.lit(split).alias("split"), "users", missing.alias("missing")))
    return parts[0].unionByName(parts[1])


APP_VOCABULARY_SQL = f"""
WITH {_ELEMENTS_SQL},
apps AS (SELECT app_code FROM el WHERE app_code IS NOT NULL
         UNION SELECT TRY_CAST(regexp_replace(trim(appId), '^a', '') AS BIGINT) FROM app_info)
SELECT app_code, dense_rank() OVER (ORDER BY app_code) AS vocab_code
FROM (SELECT DISTINCT app_code FROM apps WHERE app_code IS NOT NULL)
"""


def app_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Shared app vocabulary over the catalogue and all installed lists, codes from 1."""
    return cat.app_vocabulary(read_table(spark, root, "user_app_actived"),
                              read_table(spark, root, "app_info")) \
        .select("app_code", "vocab_code")


INSTALLED_LIST_ENCODE_SQL = f"""
WITH v AS ({APP_VOCABULARY_SQL}),
{_ELEMENTS_SQL}
SELECT uId, list(coalesce(v.vocab_code, 0) ORDER BY pos) AS appId_list_encoded,
       count(*)::INTEGER AS appId_list_len
FROM el LEFT JOIN v USING (app_code) GROUP BY uId
"""


def installed_list_encode(spark: SparkSession, root: str) -> DataFrame:
    """Installed lists encoded with the shared vocabulary, order and repeats kept."""
    act = read_table(spark, root, "user_app_actived")
    vocab = cat.app_vocabulary(act, read_table(spark, root, "app_info"))
    return cat.encode_installed_lists(act, vocab)


def installed_app_sparse_vector(spark: SparkSession, root: str) -> DataFrame:
    """Per user: installed apps as a sparse count vector over the shared vocabulary."""
    act = read_table(spark, root, "user_app_actived")
    return cat.installed_counts(act, cat.app_vocabulary(act, read_table(spark, root, "app_info")))


INSTALLED_APP_SPARSE_SQL = f"""
WITH lists AS ({INSTALLED_LIST_ENCODE_SQL}),
counted AS (SELECT uId, code, count(*)::DOUBLE AS n FROM (SELECT uId, unnest(appId_list_encoded) AS code FROM lists) GROUP BY ALL),
sizes AS (SELECT max(vocab_code) + 1 AS size FROM ({APP_VOCABULARY_SQL}))
SELECT uId, (SELECT size FROM sizes)::INTEGER AS vector_size,
       coalesce(list(code::INTEGER ORDER BY code) FILTER (WHERE code > 0), []) AS indices,
       coalesce(list(n ORDER BY code) FILTER (WHERE code > 0), []) AS counts
FROM counted GROUP BY uId
"""


CROSS_PAIRS = [("gender_city", "gender", "city"), ("color_prodName", "color", "prodName"),
               ("carrier_ct", "carrier", "ct"), ("os_prodName", "os", "prodName")]


def _cross_sql() -> str:
    ctes, sels, joins = [], [], []
    for name, a, b in CROSS_PAIRS:
        ctes.append(f"""{name} AS (SELECT x, y, dense_rank() OVER (ORDER BY x NULLS FIRST, y NULLS FIRST) AS c
          FROM (SELECT DISTINCT CAST({a} AS VARCHAR) AS x, CAST({b} AS VARCHAR) AS y
                FROM user_basic_info))""")
        sels.append(f"{name}.c AS {name}")
        joins.append(f"LEFT JOIN {name} ON CAST(u.{a} AS VARCHAR) IS NOT DISTINCT FROM {name}.x "
                     f"AND CAST(u.{b} AS VARCHAR) IS NOT DISTINCT FROM {name}.y")
    return (f"WITH {', '.join(ctes)} SELECT u.uId, {', '.join(sels)} "
            f"FROM user_basic_info u {' '.join(joins)}")


PROFILE_CROSS_SQL = _cross_sql()


def fit_crosses(df: DataFrame, pairs=CROSS_PAIRS) -> enc.OrdinalState:
    """Dense rank of each pair (first, second) as text, nulls first; a null part is a value
    of its own, so different pairs never merge."""
    cells = [F.struct(F.lit(n).alias("column"), F.col(a).cast("string").alias("x"),
                      F.col(b).cast("string").alias("y")) for n, a, b in pairs]
    long = df.select(F.inline(F.array(*cells)))
    ranked, totals = dense_rank_with_sizes(long, ["x", "y"], ["column"], out_col="code")
    sizes = {name: totals.get((name,), 0) for name, _, _ in pairs}
    return enc.stored_ordinal(ranked.select("column", "x", "y", F.col("code").cast("long")), sizes, {})


def apply_crosses(df: DataFrame, state: enc.OrdinalState, pairs=CROSS_PAIRS) -> DataFrame:
    """Add the code of each pair; pairs unseen in fitting share the code after the last."""
    out = df
    for n, a, b in pairs:
        if state.local is not None:
            part = state.local.filter(pc.equal(state.local["column"], n))
            lookup = F.broadcast(df.sparkSession.createDataFrame(
                pa.table({"_x": part["x"], "_y": part["y"], "_code": part["code"]})))
        else:
            lookup = state.dictionary.where(F.col("column") == n).select(
                F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("code").alias("_code"))
        cond = (F.col(a).cast("string").eqNullSafe(F.col("_x"))
                & F.col(b).cast("string").eqNullSafe(F.col("_y")))
        code = F.coalesce("_code", F.lit(state.sizes[n] + 1).cast("long"))
        out = out.join(lookup, cond, "left").withColumn(n, code).drop("_x", "_y", "_code")
    return out


def cross_features(df: DataFrame, pairs=CROSS_PAIRS) -> DataFrame:
    """Code each pair of columns as one category."""
    return apply_crosses(df, fit_crosses(df, pairs), pairs)


def profile_cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Four crossed profile categories with unambiguous, null-keeping codes."""
    basic = read_table(spark, root, "user_basic_info")
    return cross_features(basic).select("uId", *[n for n, _, _ in CROSS_PAIRS])


def _column_profile_sql() -> str:
    parts = []
    for f in SCHEMAS["user_basic_info"].fields:
        numeric = isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
        lo = f"min({f.name})::DOUBLE" if numeric else "NULL::DOUBLE"
        hi = f"max({f.name})::DOUBLE" if numeric else "NULL::DOUBLE"
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) - count({f.name}) AS null_count, "
                     f"count({f.name}) AS non_null_count, count(DISTINCT {f.name}) AS distinct_count, "
                     f"{lo} AS min_value, {hi} AS max_value FROM user_basic_info")
    return " UNION ALL ".join(parts)


PROFILE_COLUMN_PROFILE_SQL = _column_profile_sql()


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, non-nulls, exact distinct non-null values, numeric min and max.

    Counts, minima and maxima come from one aggregate; distinct values are
    unpivoted into typed slots and deduplicated map-side before counting, so
    a high-cardinality column never lands in a single task.
    """
    aggs, rows = [], []
    for f in df.schema.fields:
        c = f.name
        numeric = isinstance(f.dataType, T.NumericType)
        aggs += [F.count(F.lit(1)).alias(f"{c}__rows"), F.count(c).alias(f"{c}__nn")]
        aggs += ([F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                  F.max(F.col(c).cast("double")).alias(f"{c}__hi")] if numeric else [])
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"{c}__rows") - F.col(f"{c}__nn")).alias("null_count"),
            F.col(f"{c}__nn").alias("non_null_count"),
            (F.col(f"{c}__lo") if numeric else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"{c}__hi") if numeric else F.lit(None).cast("double")).alias("max_value")))
    counts = df.agg(*aggs).select(F.inline(F.array(*rows)))
    cells = []
    for f in df.schema.fields:
        slot = enc._slot_for(f.dataType)
        vals = {s: (enc._slot_value(df, f.name, s) if s == slot else F.lit(None).cast(t))
                for s, t in enc._SLOTS.items()}
        cells.append(F.struct(F.lit(f.name).alias("column_name"),
                              *[v.alias(k) for k, v in vals.items()]))
    long = df.select(F.inline(F.array(*cells)))
    distinct = (long.where(F.coalesce(F.col("l").cast("string"), F.col("d").cast("string"),
                                      F.col("s")).isNotNull())
                .distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_count")))
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "null_count", "non_null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value")


def profile_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, non-nulls, distinct values and numeric range per profile column."""
    return column_profile(read_table(spark, root, "user_basic_info"))


def installed_category_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """Per user: presence of every category code among their installed apps."""
    app_info = read_table(spark, root, "app_info")
    codes = cat.category_codes(app_info)
    k = codes.agg(F.max("category_code")).collect()[0][0] or 0  # one row
    return cat.installed_category_presence(read_table(spark, root, "user_app_actived"),
                                           cat.app_category_lists(app_info, codes), k)


INSTALLED_MULTI_HOT_SQL = f"""
WITH k AS (SELECT count(DISTINCT category) AS k FROM app_info),
e AS ({INSTALLED_CATEGORY_EXPAND_SQL})
SELECT uId, list_transform(range(1, k + 1),
         lambda i: CASE WHEN list_contains(all_activedApp_cate_list, i) THEN 1.0 ELSE 0.0 END::FLOAT)
       AS presence
FROM e, k
"""


HEAD_ROWS_SQL = "SELECT uId, age_group FROM age_train ORDER BY uId LIMIT 10"


def head_rows_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` labelled users by uId (a top-n, merged from per-partition top-n)."""
    return read_table(spark, root, "age_train").orderBy("uId").limit(n)
