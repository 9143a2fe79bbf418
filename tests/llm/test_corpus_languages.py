"""The language stage on documents made up here, with and without labels."""

from __future__ import annotations

import corpus_pipeline


def test_missing_languages_are_filled_and_no_written_text_is_lost(spark):
    texts = [("the thing with the shore", "en"), ("und nicht schön über", "de")] * 5
    rows = [(i, *t) for i, t in enumerate([*texts, ("with the thing", None), ("nicht über", None), ("12 !", "en"), (None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert [r["lang"] for r in found.orderBy("doc_id").collect()] == ["en", "de"] * 6
    unlabelled = docs.selectExpr("doc_id", "text", "string(null) AS lang")
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()) == list(range(12))
