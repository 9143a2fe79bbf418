"""Every stage of the pipeline, and the whole of it, on documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline

#: Extra columns named like those that operators add.
EXTRA = ["score", "n_removed", "kept", "shard", "lang_pred", "n_lines", "n_bytes", "n_spans", "bits", "ids"]


def made_up_documents(spark):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(2000)]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(8)) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=60))
    texts[3] += "\n" + texts[2].split("\n")[4]  # a line that occurred before
    texts[5], texts[6] = (texts[i] + "\n" + " ".join(words[i * 9:i * 9 + 9]) + " " + passage for i in (5, 6))  # a passage in two documents
    texts += [texts[0], None, "", "12 !"]
    rows = [(i, t, "en", "web", len(t or ""), *[f"{name} {i}" for name in EXTRA]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA))


def test_stages_keep_clean_documents_and_foreign_columns(spark):
    docs = made_up_documents(spark)
    before = {r["doc_id"]: r for r in docs.collect()}
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        found[name] = {r["doc_id"]: r for r in kept.collect()}
        assert all(r[c] == before[i][c] for i, r in found[name].items() for c in [*EXTRA, "source"]), name
        assert all(r["n_chars"] == len(r["text"]) for r in found[name].values() if r["text"] is not None), name
        assert set(range(1, 30)) <= found[name].keys(), name
    changed = {name: {i for i, r in rows.items() if (r["text"] or "") != (before[i]["text"] or "")} for name, rows in found.items()}
    assert found["language"].keys() == set(range(31)) and not changed["language"]
    assert changed["repeated lines"] == {3} and 30 not in found["repeated lines"]
    assert 30 not in found["near copies"] and not changed["near copies"]
    assert changed["repeated passages"] == {6}


def test_run_chains_all_stages(spark, tmp_path):
    docs = made_up_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(30))
    assert sum(r["length"] for r in pieces) > 4096 and max(r["offset"] + r["length"] for r in pieces) <= 4096


def test_identified_languages_keep_sequences_apart(spark, tmp_path):
    german = "der Hund schläft unter dem großen Baum und die Katze jagt eine graue Maus durch das Haus"
    english = "the dog sleeps under the big tree and the cat hunts a grey mouse all through the house"
    rng = random.Random(4)
    rows = []
    for i in range(40):
        lang, text = (("de", german), ("en", english))[i % 2]
        words = text.split() * 5
        rng.shuffle(words)
        rows.append((i, " ".join(words), None if i >= 30 else lang, "web", 0))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(40))
    assert {r["doc_id"]: r["lang"] for r in pieces} == {i: ("de", "en")[i % 2] for i in range(40)}
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r["sequence_id"], set()).add(r["lang"])
    assert sorted(map(sorted, by_sequence.values())) == [["de"], ["en"]]
