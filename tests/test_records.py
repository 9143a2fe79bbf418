"""Training records: round trip, defaults for missing fields, and the cast usage log."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from usagelab.plans import logs
from usagelab.sources.records import read_records, write_records
from usagelab.sources.tables import check_unique_names, read_table

FIELDS = "uId long, label float, code long, x float, seq array<bigint>"


def test_records_keep_lists_and_fill_missing_fields(spark, tmp_path):
    rows = [(1, 3.0, 7, 0.25, [5, None, 7], "train", 0), (2, -1.0, None, None, [], "test", 0), (3, None, 1, 1.0, None, "train", 1)]
    path = str(tmp_path / "records")
    write_records(spark.createDataFrame(rows, FIELDS + ", split string, shard int"), path, T.StructType.fromDDL(FIELDS), ["split", "shard"])
    wanted = T.StructType.fromDDL(FIELDS + ", extra array<bigint>, count long, share float")
    found = {r["uId"]: r for r in read_records(spark, path, wanted).collect()}
    assert read_records(spark, path, wanted).columns == wanted.names
    assert found[1][1:5] == (3.0, 7, 0.25, [5, None, 7])
    assert found[2]["code"] == 0 and found[2]["x"] == pytest.approx(0.1) and found[2]["seq"] == []
    assert found[3]["label"] == 1 and found[3]["seq"] == []
    assert all(r["extra"] == [] and r["count"] == 0 and r["share"] == pytest.approx(0.1) for r in found.values())


def test_downcast_log_keeps_its_values(spark, odd_root, tmp_path):
    choices = {r["column_name"]: r["chosen_type"] for r in logs.numeric_downcast(spark, odd_root, str(tmp_path / "log")).collect()}
    cast, log = spark.read.parquet(str(tmp_path / "log")), read_table(spark, odd_root, "user_app_usage")
    assert {c: cast.schema[c].dataType.simpleString() for c in choices} == choices
    assert cast.exceptAll(log).isEmpty() and log.exceptAll(cast).isEmpty()


def test_names_given_twice_are_rejected(spark):
    with pytest.raises(ValueError, match="duplicate"):
        check_unique_names(T.StructType.fromDDL("uId long, UID long"))
