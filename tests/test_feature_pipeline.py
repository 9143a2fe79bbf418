"""The feature pipelines on a few users with known values, and users who arrive later."""

from __future__ import annotations

import pytest

from small_tables import LATER, TABLES, write_tables
from usagelab.operators import encoders as enc
from usagelab.plans import pipelines
from usagelab.sources.tables import SCHEMAS

USAGE = {  # of user 1, by hand
    "usage_appId_list": [3, 7], "usage_duration_list": [15, 6], "usage_times_list": [2, 3],
    "usage_appId_duration_list": [3, 7], "usage_appId_times_list": [7, 3], "usage_appId_mean_dura_list": [3, 7],
    "usage_appId_full_list": [1, 2, 1], "usage_duration_full_list": [3, 1, 4], "usage_time_full_list": [2, 3, 2],
    "max_duration_code": 2, "min_duration_code": 1, "mean_duration_code": 2, "max_times_code": 2, "min_times_code": 2, "mean_times_code": 2,
    "max_duration_app_code": 1, "min_duration_app_code": 2, "max_times_app_code": 2, "min_times_app_code": 1,
    "usage_len_code": 2, "usage_len_full_code": 2,
    "uId_duration_mean": 10.5, "uId_duration_std": 40.5 ** 0.5, "uId_duration_skew": None, "uId_duration_max": 15.0, "uId_duration_min": 6.0,
    "uId_times_mean": 2.5, "uId_times_std": 0.5 ** 0.5, "uId_times_skew": None, "uId_times_max": 3.0, "uId_times_min": 2.0,
    "uId_duration_everytimes_mean": 4.75, "uId_duration_everytimes_std": 15.125 ** 0.5, "uId_duration_everytimes_skew": None,
    "uId_duration_everytimes_max": 7.5, "uId_duration_everytimes_min": 2.0,
    "max_duration_numerical": 15.0, "max_time_numerical": 3.0, "min_duration_numerical": 6.0, "min_time_numerical": 2.0,
    "mean_duration_numerical": 10.5, "mean_time_numerical": 2.5,
}
PROFILE = {  # of users 1 to 4
    "gender": [1, 2, 3, 3], "city": [1, 2, 3, 1], "prodName": [1, 1, 3, 2], "ramCapacity": [1, 2, 3, 1], "color": [1, 2, 2, 1],
    "boostTimes": [2, 1, 2, 3], "AFuncTimes": [1, 1, 1, 1], "gender_city": [3, 4, 1, 2], "carrier_ct": [2, 2, 1, 2],
    "appId_list_len": [2, 1, 1, 1], "all_activedApp_cate_list_len": [2, 1, 1, 1],
    "appId_list_encoded": [[1, 2], [0], [0], [0]], "all_activedApp_cate_list": [[2, 1, 2], [0], [0], [0]],
    "data_flag": [1, 1, 1, 0], "age_group": [2, 5, 2, None],
}
#: Scaled mean duration: the mean of 10.5 and 8 is 9.25, and the two users without usage sit at it.
SCALE = (2 * 1.25 ** 2 / 3) ** 0.5 + 0.0001


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    root = write_tables(spark, str(folder / "tables"))
    rows, out = pipelines.training_dataset_from(spark, root, str(folder / "dataset"))
    return root, out, {r["uId"]: r for r in rows.collect()}


def test_usage_features(spark, dataset):
    rows = {r["uId"]: r.asDict() for r in pipelines.usage_features(spark, dataset[0]).collect()}
    assert rows.keys() == {1, 2} and rows[1].keys() == USAGE.keys() | {"uId"}
    for name, value in USAGE.items():
        assert rows[1][name] == (pytest.approx(value) if isinstance(value, float) else value), name
    assert rows[2]["uId_duration_everytimes_mean"] is None and rows[2]["usage_appId_mean_dura_list"] == [3]


def test_profile_features(spark, dataset):
    rows = pipelines.profile_features(spark, dataset[0]).orderBy("uId").collect()
    for name, values in PROFILE.items():
        assert [r[name] for r in rows] == values, name


def test_training_dataset_is_filled_and_scaled(dataset):
    rows = dataset[2]
    assert sorted(r["split"] for r in rows.values()) == ["test", "train", "train", "val"] and rows[4]["split"] == "test"
    assert [rows[u]["label"] for u in (1, 2, 3, 4)] == [2, 5, 2, -1]
    assert [rows[u]["uId_duration_mean"] for u in (1, 2, 3)] == pytest.approx([1.25 / SCALE, -1.25 / SCALE, 0], abs=1e-6)
    assert rows[3]["usage_appId_full_list"] == [0] and rows[3]["max_duration_code"] == 0 and rows[1]["max_duration_code"] == 2


def test_later_users_are_encoded_without_fitting(spark, dataset, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("nothing may be fitted again")
    for name in ("fit_ordinal", "fit_scaler"):
        monkeypatch.setattr(enc, name, refuse)
    monkeypatch.setattr(pipelines, "fit_crosses", refuse)
    tables = {n: spark.createDataFrame(TABLES[n] + LATER.get(n, []), SCHEMAS[n]) for n in pipelines.FEATURE_TABLES}
    users = spark.createDataFrame([(9,), (2,)], "uId long")
    rows = {r["uId"]: r for r in pipelines.encode_users(spark, users, tables, dataset[1]).collect()}
    known = {"gender": 2, "city": 3, "prodName": 1, "gender_city": 5, "boostTimes": 1, "appId_list_len": 2, "appId_list_encoded": [2, 0],
             "all_activedApp_cate_list": [1, 2, 0], "max_duration_code": 2, "min_duration_code": 3, "max_times_code": 2, "min_times_app_code": 2,
             "usage_appId_full_list": [2], "usage_duration_full_list": [5], "usage_time_full_list": [3], "usage_appId_list": [7]}
    assert {n: rows[9][n] for n in known} == known
    assert rows[9]["uId_duration_mean"] == pytest.approx((15 - 9.25) / SCALE, rel=1e-5)
    fitted = dataset[2][2]
    assert all(rows[2][c] == pytest.approx(fitted[c]) for c in rows[2].asDict())
