"""Small hand-built cases with known answers, including nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from usagelab.functions import columns as C
from usagelab.operators import aggregates as agg
from usagelab.operators import encoders as enc
from usagelab.operators import vectors as V
from usagelab.operators.ranking import dense_rank_values, positions, running_sums
from usagelab.operators.sequences import encode_usage_codes, event_sequences
from usagelab.plans.logs import validate_usage
from usagelab.plans.usage import item_aligned_lists, ranked_lists

USAGE_ROWS = [  # (order day, user, app, duration, times)
    (1, 1, "a010", 30, 3), (2, 1, "a020", 5, 1), (3, 1, "a010", 11, 1), (4, 1, "a030", 8, 4),
    (5, 2, "a020", 7, 1), (6, 2, "a030", 7, 1)]


@pytest.fixture()
def usage(spark):
    rows = [(u, a, d, t, dt.date(2019, 3, day)) for day, u, a, d, t in USAGE_ROWS]
    return spark.createDataFrame(rows, "uId long, appId string, duration int, times int, use_date date")


def test_pair_means_and_group_stats(usage):
    pairs = agg.pair_means(agg.with_app_code(usage))
    got = {(r.uId, r.app_code): (r.mean_duration, r.mean_times, r.ratio) for r in pairs.collect()}
    assert got[(1, 10)] == (20.5, 2.0, 10.25)
    assert got[(1, 20)] == (5.0, 1.0, 5.0)
    stats = {r.uId: r for r in agg.group_stats(pairs, "uId", {"duration": "mean_duration"}).collect()}
    u1 = stats[1]
    assert u1.uId_duration_mean == pytest.approx(11.166667, abs=1e-6)
    assert u1.uId_duration_std == pytest.approx(8.220908, abs=1e-6)
    assert u1.uId_duration_skew == pytest.approx(1.476192, abs=1e-6)
    assert stats[2].uId_duration_std == 0.0 and stats[2].uId_duration_skew is None


def test_skew_of_three_equal_values_is_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 5.0)], "k long, x double")
    row = agg.group_stats(df, "k", {"x": "x"}).collect()[0]
    assert row.k_x_skew == 0.0


def test_arg_extrema_ties_go_to_lowest_item(usage):
    pairs = agg.pair_means(agg.with_app_code(usage))
    got = {r.uId: r for r in agg.entity_arg_extrema(pairs).collect()}
    assert (got[1].max_duration_app, got[1].min_duration_app) == (10, 20)
    assert (got[2].max_duration_app, got[2].min_duration_app) == (20, 20)


def test_ranked_and_aligned_lists(usage):
    pairs = agg.pair_means(agg.with_app_code(usage))
    r = {x.uId: x for x in ranked_lists(pairs).collect()}[1]
    assert r.usage_appId_duration_list == [10, 30, 20]
    assert r.usage_appId_times_list == [30, 10, 20]
    assert r.usage_appId_mean_dura_list == [10, 20, 30]
    a = {x.uId: x for x in item_aligned_lists(pairs).collect()}[1]
    assert a.usage_appId_list == [10, 20, 30]
    assert a.usage_duration_list == [20.5, 5.0, 8.0]


def test_event_sequence_codes(usage):
    seq = {r.uId: r for r in event_sequences(encode_usage_codes(usage)).collect()}
    assert seq[1].usage_appId_full_list == [1, 2, 1, 3]
    assert seq[1].usage_duration_full_list == [5, 1, 4, 3]
    assert seq[1].usage_time_full_list == [2, 1, 1, 3]
    assert seq[1].usage_len == 4


def test_ordinal_fit_and_apply_with_unseen(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10, 2, None, 2, 1])], "id long, v long")
    state = enc.fit_ordinal(df, ["v"])
    coded = enc.apply_ordinal(df, state, ["v"]).orderBy("id")
    assert [r.v_code for r in coded.collect()] == [3, 2, 4, 2, 1]
    assert state.id_space("v") == 5
    new = spark.createDataFrame([(0, 1), (1, 7)], "id long, v long")
    assert [r.v_code for r in enc.apply_ordinal(new, state, ["v"]).orderBy("id").collect()] == [1, 4]


def test_text_ranks_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), (" b",), ("a",)], "s string")
    ranked = {r.s: r.code for r in dense_rank_values(df, ["s"]).collect()}
    assert ranked == {" b": 1, "B": 2, "a": 3, "b": 4}


def test_frequency_encode_nulls_merge_with_fill(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 5, None, -1, 7])], "id long, v long")
    out = enc.frequency_encode(df, "v", nan_fill=-1, log=True).orderBy("id").collect()
    assert [r.v_cnt for r in out] == [2, 2, 2, 2, 1]
    assert out[0].v_cnt_log == pytest.approx(math.log(2))


def test_binned_frequency(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 1.0, 4.0, 9.0, 10.0, None])],
                               "id long, x double")
    out = enc.binned_frequency_encode(df, "x", 3.0).orderBy("id").collect()
    assert [r.x_bin for r in out] == [0, 0, 1, -1, -1, -1]
    assert [r.x_bin_cnt for r in out] == [2, 2, 1, 3, 3, 3]


def test_target_filter_keeps_signal_categories(spark):
    rows = []
    for cat_, n, pos in (("a", 9, 8), ("b", 4, 2), ("c", 6, 2), ("d", 1, 1)):
        rows += [(cat_, 1 if i < pos else 0) for i in range(n)]
    df = spark.createDataFrame(rows, "c string, t int")
    fitted = {r.value: r.keep for r in enc.fit_target_filter(df, "c", "t", min_share=0.1).collect()}
    assert fitted == {"a": True, "b": False, "c": True, "d": False}


def test_impute_and_standardize(spark):
    df = spark.createDataFrame([(0, 1.0), (1, None), (2, 3.0)], "id long, x double")
    out = [r.x for r in enc.standardize(df, ["x"]).orderBy("id").collect()]
    assert out == pytest.approx([-0.9999, 0.0, 0.9999], abs=1e-4)
    assert [r.x for r in enc.mean_impute(df, ["x"]).orderBy("id").collect()] == [1.0, 2.0, 3.0]


def test_list_parsing_and_rendering(spark):
    # made-up installed-app text, including the unknown marker and a trailing blank
    df = spark.createDataFrame([("a001#a020 ",), ("\\N",)], "t string")
    got = [r[0] for r in df.select(C.parse_id_list("t")).collect()]
    assert got == [[1, 20], [0]]
    nums = spark.createDataFrame([([20.5, None, 8.0],)], "a array<double>")
    row = nums.select(C.join_list("a").alias("t")).select(
        "t", C.parse_number_list("t").alias("p")).collect()[0]
    assert row.t == "20.5##8.0" and row.p == [20, None, 8]


def test_haversine_and_pad_and_multi_hot(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0, [3, 1, 3])],
                               "a double, b double, c double, d double, l array<long>")
    row = df.select(C.haversine_km("a", "b", "c", "d").alias("km"),
                    C.pad_sequence("l", 5).alias("p"), C.multi_hot("l", 4).alias("m"),
                    C.one_hot(F.lit(2), 6).alias("o"), C.softmax(F.array(F.lit(1000.0), F.lit(1000.0))).alias("s")
                    ).collect()[0]
    assert row.km == pytest.approx(10007.543398, abs=1e-5)
    assert row.p == [3, 1, 3, 0, 0] and row.m == [1.0, 0.0, 1.0, 0.0]
    assert row.o == [0.0, 1.0, 0.0, 0.0, 0.0, 0.0] and row.s == [0.5, 0.5]


def test_vector_pools(spark):
    looked = spark.createDataFrame([(1, 0, [1.0, 2.0]), (1, 1, [3.0, 4.0])],
                                   "uId long, pos int, vec array<double>")
    mean = V.mean_pool(looked).collect()[0]
    assert mean.mean_vec == [2.0, 3.0] and mean.n_vec == 2
    inter = V.pairwise_interaction(looked).collect()[0]
    assert inter.bi == [6.0, 16.0] and inter.fm == [3.0, 8.0]


def test_distributed_positions_and_running_sums(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    pos = positions(df, ["v"], num_partitions=7).collect()
    assert sorted((r.v, r.position) for r in pos) == [(i, i + 1) for i in range(1000)]
    sums = running_sums(df.withColumn("one", F.lit(1)), ["v"], "one", "cum", num_partitions=5)
    assert sorted((r.v, r.cum) for r in sums.collect()) == [(i, i + 1) for i in range(1000)]


def test_single_pass_installed_lists_match_separate_encodings(spark, odd_root):
    from usagelab.operators import catalogue as cat
    from usagelab.sources.tables import read_table
    act = read_table(spark, odd_root, "user_app_actived")
    app_info = read_table(spark, odd_root, "app_info")
    vocab = cat.app_vocabulary(act, app_info)
    app_lists = cat.app_category_lists(app_info)
    separate = cat.encode_installed_lists(act, vocab).join(
        cat.expand_installed_categories(act, app_lists), "uId", "full_outer")
    together = cat.installed_list_features(act, vocab, app_lists)
    cols = ["uId", "appId_list_encoded", "appId_list_len", "all_activedApp_cate_list",
            "all_activedApp_cate_list_len"]
    want = sorted(tuple(r) for r in separate.select(*cols).collect())
    got = sorted(tuple(r) for r in together.select(*cols).collect())
    assert got == want and len(got) == act.count()


def test_ordinal_codes_agree_with_and_without_local_dictionaries(spark, odd_root, monkeypatch):
    from usagelab.sources.tables import read_table
    basic = read_table(spark, odd_root, "user_basic_info")
    cols = ["gender", "city", "ramCapacity", "color", "os"]
    local = enc.fit_ordinal(basic, cols)
    assert local.local is not None
    monkeypatch.setattr(enc, "LOCAL_DICTIONARY_MAX_ROWS", 0)
    remote = enc.fit_ordinal(basic, cols)
    assert remote.local is None and remote.sizes == local.sizes
    a = sorted(tuple(r) for r in enc.apply_ordinal(basic, local, cols).collect())
    b = sorted(tuple(r) for r in enc.apply_ordinal(basic, remote, cols).collect())
    assert a == b


def test_ranks_and_codes_of_empty_and_all_null_input(spark):
    from usagelab.operators.ranking import dense_rank_with_sizes
    ranked, sizes = dense_rank_with_sizes(spark.createDataFrame([], "g string, v long"), ["v"], ["g"])
    assert ranked.collect() == [] and sizes == {}
    assert positions(spark.createDataFrame([], "v long"), ["v"]).collect() == []
    users = spark.createDataFrame([(1, None), (2, None)], "uId long, city string")
    state = enc.fit_ordinal(users, ["city"])
    assert state.sizes == {"city": 0}
    assert [r.city_code for r in enc.apply_ordinal(users, state, ["city"]).collect()] == [1, 1]


def test_crossed_codes_agree_with_and_without_local_dictionaries(spark, odd_root, monkeypatch):
    from usagelab.plans.profile import CROSS_PAIRS, cross_features
    from usagelab.sources.tables import read_table
    basic = read_table(spark, odd_root, "user_basic_info")
    names = ["uId"] + [n for n, _, _ in CROSS_PAIRS]
    local = sorted(tuple(r) for r in cross_features(basic).select(*names).collect())
    monkeypatch.setattr(enc, "LOCAL_DICTIONARY_MAX_ROWS", 0)
    remote = sorted(tuple(r) for r in cross_features(basic).select(*names).collect())
    assert local == remote


@pytest.mark.parametrize("length", [1, 3, 5, 40])
def test_first_events_match_cut_full_lists(spark, odd_root, length):
    from usagelab.operators.sequences import first_events_fixed, fixed_length
    from usagelab.sources.tables import read_table
    coded = encode_usage_codes(read_table(spark, odd_root, "user_app_usage"))
    full = fixed_length(event_sequences(coded), "usage_appId_full_list", length)
    want = sorted((r.uId, tuple(r.seq_fixed), r.true_len) for r in full.collect())
    got = sorted((r.uId, tuple(r.seq_fixed), r.true_len)
                 for r in first_events_fixed(coded, length).collect())
    assert got == want


def test_category_presence_mask_matches_list_path(spark, odd_root, monkeypatch):
    from usagelab.operators import catalogue as cat
    from usagelab.sources.tables import read_table
    act = read_table(spark, odd_root, "user_app_actived")
    app_info = read_table(spark, odd_root, "app_info")
    codes = cat.category_codes(app_info)
    k = codes.agg(F.max("category_code")).collect()[0][0]
    lists = cat.app_category_lists(app_info, codes)
    masked = sorted((r.uId, tuple(r.presence))
                    for r in cat.installed_category_presence(act, lists, k).collect())
    monkeypatch.setattr(cat, "MAX_MASK_WORDS", 0)
    listed = sorted((r.uId, tuple(r.presence))
                    for r in cat.installed_category_presence(act, lists, k).collect())
    assert masked == listed and all(len(p) == k for _, p in masked)


def test_numbers_are_joined_in_decimal(spark):
    df = spark.createDataFrame([([2.5e7, 1.25e-5, -3e10, 0.0, 12.5, None, 1e300],)], "x array<double>")
    text, back = df.select(C.join_list("x"), C.parse_number_list(C.join_list(F.slice("x", 1, 5)))).first()
    assert text.split("#")[:6] == ["25000000.0", "0.0000125", "-30000000000.0", "0.0", "12.5", ""] and "E" not in text
    assert back == [25_000_000, 0, -30_000_000_000, 0, 12]


def test_app_ids_end_after_their_digits(spark):
    day = dt.date(2019, 3, 1)
    rows = [(1, a, 1, 1, day) for a in ("a12", " a12 ", "a12\nb", "a", "b12", None)]
    valid, bad = validate_usage(spark.createDataFrame(rows, "uId long, appId string, duration int, times int, use_date date"))
    assert [r["app_code"] for r in valid.collect()] == [12, 12] and bad.count() == 4


def test_padding_is_masked(spark):
    assert spark.createDataFrame([([5, 0, 7, 0],)], "s array<long>").select(C.padding_mask("s")).first()[0] == [0, 1, 0, 1]


def test_vectors_differ_by_field_and_partner(spark):
    rows = spark.createDataFrame([(1, 4, 4, 6), (2, 4, 9, 6)], "uId long, a int, b int, c int")
    table = [(0, 4, [[0.0, 0.0], [1.0, 2.0], [3.0, 4.0]]), (1, 4, [[5.0, 6.0], [0.0, 0.0], [7.0, 8.0]]), (2, 6, [[1.0, 1.0], [2.0, 0.0], [0.0, 0.0]])]
    vectors = spark.createDataFrame(table, "field int, code long, vecs array<array<double>>")
    found = {r["uId"]: r["interaction"] for r in V.field_interaction(rows, ["a", "b", "c"], vectors).collect()}
    assert found == {1: (5 + 12) + (3 + 4) + 14, 2: 3 + 4}  # user 2's code in b has no vectors


def test_attention_with_a_large_query(spark):
    looked = spark.createDataFrame([(1, [1.0]), (1, [-1.0])], "uId long, vec array<double>")
    for weight in (1.0, 1000.0):
        shares = [math.exp(weight * math.tanh(x) - weight) for x in (1, -1)]
        wanted = math.tanh((shares[0] - shares[1]) / sum(shares))
        assert V.attention_pool(looked, [weight]).first()["pooled"] == pytest.approx([wanted])
