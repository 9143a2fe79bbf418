"""CSV files give back every value as it was, and lines that don't fit are set aside."""

from __future__ import annotations

from usagelab.sources.tables import CSV_OPTIONS, SCHEMAS, read_csv


def test_values_survive_and_bad_lines_are_set_aside(spark, tmp_path):
    # texts made up for the test
    texts = [None, "", "\\N", " a ", 'say "x", y', "two\nlines", "é", "\\", '"', "a#b ", "end\\"]
    path, schema = str(tmp_path / "t.csv"), SCHEMAS["user_app_actived"]
    spark.createDataFrame(list(enumerate(texts)), "uId long, appId string").coalesce(1).write.options(**CSV_OPTIONS).csv(path)
    (tmp_path / "t.csv" / "more.csv").write_text("100,ok\nx1,bad number\n101,too,many\n102\n")
    rows, rejected = read_csv(spark, path, schema)
    assert {r["uId"]: r["appId"] for r in rows.collect()} == {**dict(enumerate(texts)), 100: "ok"}
    assert rejected.count() == 3
