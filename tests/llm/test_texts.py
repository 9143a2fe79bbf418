"""Text operators against brute force, the tokenizer library and held-out labels, on rows made up here."""

from __future__ import annotations

import base64
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark import SparkFiles
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from usagelab.llm import batches, bpe, language, lines, packing, repeats, sharding, simhash, toxicity, word_matrix
from usagelab.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string"
#: Made up to be awkward: nulls, blanks, white space of all kinds, special tokens, cut words.
ODD = [None, "", " ", "\n\n", "a  b\t c ", "it's I'LL don't 12½", "<|endoftext|> a<|endoftext|>", "é ü 日本 語　x \U0001f600", "x" * 5000, "same text", "same text", "tab\n \n end "]
WORDS = {"en": ["the", "with", "thing", "shore"], "de": ["und", "nicht", "schön", "über"], "fr": ["être", "que", "vous", "deçà"]}


def odd_docs(spark):
    """Odd texts with an id that repeats, a missing id, and extra columns named like results."""
    ids = [*range(len(ODD) - 2), 3, None]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in zip(ids, ODD)], SCHEMA + ", SCORE string, bits int").repartition(3)


def test_long_texts_are_worked_on_in_bounded_parts(spark):
    docs = spark.range(0, 900, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('a', if(id = 500, 6000000, 20000))").alias("text"))
    most = batches.PART_BYTES

    def prepare():
        return lambda texts: [pa.array([texts.nbytes if len(texts) > 1 else 0] * len(texts), pa.int64())]

    found = batches.add_columns(docs, ["text"], [T.StructField("at_once", T.LongType())], prepare).select("doc_id", F.length("text").alias("n"), "at_once").collect()
    assert [(r["doc_id"], r["n"]) for r in found] == [(i, 6000000 if i == 500 else 20000) for i in range(900)]
    assert max(r["at_once"] for r in found) <= most


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 40))), lang) for i, lang in enumerate(list(WORDS) * 40)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    model = language.fit_languages(docs.where("doc_id < 90"), landmarks=20)
    found = language.identify_language(docs.where("doc_id >= 90"), model).collect()
    assert len(found) == 30 and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    odd = language.identify_language(odd_docs(spark), model).collect()
    assert len(odd) == len(ODD) and {r["lang_pred"] for r in odd if not language.has_letter(r["text"])} == {"und"}
    nothing = language.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(2)
    calm, rude = ["river", "stone", "walks", "green", "cloud", "early"], ["dolt", "dunce"]  # invented sentences

    def text(toxic):
        sentences = [" ".join(rng.choices(calm, k=6)) for _ in range(5)]
        if toxic:
            sentences[2] += " " + rng.choice(rude)
        return ". ".join(sentences)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 160").select("doc_id", "toxic"))
    for row in toxicity.score_toxicity(docs.where("doc_id >= 160"), model).collect():
        assert row["predicted"] == row["toxic"]
        assert all(any(w in row["text"][s["start"]:s["end"]] for w in rude) for s in row["offending"])
    odd = toxicity.score_toxicity(odd_docs(spark), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_length_makes_no_text_toxic(spark):
    model = toxicity.ToxicityModel({"dolt": 6.0, "river": 0.5, "gree*": -1.0}, -5.0)  # invented weights
    calm = "The river is green. \n Early clouds! "
    docs = spark.createDataFrame([(1, calm * 5), (2, calm * 50_000), (3, calm * 50_000 + "You dolt. A dolt by the river"), (4, None), (5, " . \n")], SCHEMA)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    odds = [math.exp(1.0), math.exp(1.5)]  # of the two rude sentences: -5 + 6 and -5 + 6 + 0.5
    assert found[3]["score"] == pytest.approx(1 - 1 / (1 + odds[0]) / (1 + odds[1])) and len(found[3]["offending"]) == 2
    assert [found[i]["score"] for i in (1, 2, 4, 5)] == [0, 0, 0, 0]


def test_nothing_to_learn_from(spark):
    docs = odd_docs(spark)
    for model in (toxicity.fit_toxicity(docs, docs.limit(0).select("doc_id", F.lit(1).alias("toxic"))),
                  toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))):
        assert {r["score"] for r in toxicity.score_toxicity(docs, model).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_samples_do_not_depend_on_partitions(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=9)) + f" {i}", lang, i % 2) for i, lang in enumerate(["en", "de"] * 300)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string, toxic int")
    samples, models = [], []
    for parts in (1, 7):
        dealt = docs.repartition(parts)
        samples.append(sorted(map(tuple, toxicity.sample_labelled(dealt, dealt.select("doc_id", "toxic"), "toxic", 100).collect())))
        models.append(language.fit_languages(dealt, max_rows=100, landmarks=10))
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert models[0].languages == models[1].languages and (models[0].weights == models[1].weights).all()


def test_long_repeated_words_need_little_memory(spark):
    spec = tokenizer_file("byte_bpe_50k.json")
    vocabulary, word = bpe.Vocabulary(spec), "".join(random.Random(13).choices("abcdef", k=30_000))
    docs = spark.createDataFrame([(i, word + " and " * i) for i in range(3)], SCHEMA)
    lexicon = bpe.publish_lexicon(docs, vocabulary)
    assert bpe.Lexicon(np.load(SparkFiles.get(lexicon))).longest <= bpe.LONGEST_WORD
    wanted = Tokenizer.from_str(spec).encode(word, add_special_tokens=False).ids
    assert bpe.encode_texts(docs, vocabulary, lexicon).where("doc_id = 0").first()["ids"] == wanted
    assert bpe.encode_texts(docs.limit(0), vocabulary, lexicon).count() == 0


def test_bpe_matches_the_library_and_decodes(spark):
    spec = tokenizer_file("byte_bpe_50k.json")
    vocabulary, library = bpe.Vocabulary(spec), Tokenizer.from_str(spec)
    docs = odd_docs(spark).union(spark.createDataFrame([(50 + i, "a word and another " * i, "", 0) for i in range(20)], odd_docs(spark).schema))
    encoded = bpe.encode_texts(docs, vocabulary, bpe.publish_lexicon(docs, vocabulary))
    for row in bpe.decode_ids(encoded, vocabulary).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_many_new_words_are_split_as_one_by_one():
    letters, rng = "".join(map(chr, range(1, 0x250))), random.Random(5)
    made_up = {"".join(rng.choices(some, k=rng.randrange(9))) for some in (letters, letters.lower(), "a's tre1!\n\t\x1c\x85\xa0", "a\0 \n", "\u4e2d\u0661a, ") for _ in range(2000)}
    for lead in ("", " "):
        chunks, words, found = bpe.words_of(made_up, lead)
        own = iter(words)
        found = found | {c: list(iter(own.__next__, "\0")) for c in chunks}
        assert found == {c: bpe.PATTERN.findall(lead + c) for c in made_up} and next(own, None) is None


def test_full_memory_keeps_the_words_of_the_next_texts(monkeypatch):
    encoder = bpe.Encoder(bpe.Vocabulary(tokenizer_file("byte_bpe_50k.json")), bpe.Lexicon(bpe.Lexicon.compile({})))
    asked = []
    monkeypatch.setattr(bpe, "CHUNKS_KEPT", 4)
    monkeypatch.setattr(bpe, "words_of", lambda chunks, lead, split=bpe.words_of: asked.append(set(chunks)) or split(chunks, lead))
    encoder.encode(["- one two three"])
    encoder.encode(["- two three four"])
    assert asked[1] == {"one", "two", "three"} and asked[3] == {"four"} and set(encoder.later) == {"two", "three", "four"}


def test_rank_bpe_matches_the_library_and_decodes(spark):
    spec, rng = tokenizer_file("byte_bpe_50k.tiktoken"), random.Random(11)
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, spec.splitlines())}
    library = tiktoken.Encoding("words", pat_str=bpe.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(rng.choices("etaoin's  \t\n.1é語", k=rng.randint(1, 300))) for _ in range(300)]
    texts += ["".join(rng.choices("etaoinshr", k=n)) for n in (127, 128, 129, 4000)] + [" " * 300 + "x", " the", "\u00a0 \u00a0x", "\0\0 a\0"]
    docs = odd_docs(spark).union(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], odd_docs(spark).schema))
    rows = word_matrix.decode_by_rank(word_matrix.encode_by_rank(docs, spec), spec).collect()
    assert len(rows) == len(ODD) + len(texts)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert word_matrix.encode_by_rank(docs.limit(0), spec).count() == 0
    lists = spark.createDataFrame([([64, None, -1, 10**9, 65],), (None,), ([],)], "ids array<int>")
    assert [bytes(r["decoded"]) for r in word_matrix.decode_by_rank(lists, spec).collect()] == [b"ab", b"", b""]


def test_lexicon_finds_exactly_its_words():
    words = {w.encode(): w.encode() for w in {"a", "ab", "abs", "tabs", "tab", "stab", "é", "stabs"}}
    lexicon = bpe.Lexicon(bpe.Lexicon.compile({w: np.frombuffer(w.ljust(8), np.int32).tobytes() for w in words}))
    places = lexicon.find([*sorted(words), b"st", b"abst", b"", b"b\0", b"stabsx"])
    assert places.tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
    assert lexicon.outputs(places[:1]) == [b"a       "]


def test_single_words_get_the_ids_of_the_library():
    rng, spec = random.Random(5), tokenizer_file("word_bpe_49k.json")
    signs = "abcdeLTS'" * 4 + "0,.|<>½²ßÉİǅªΣσж語\u0301\u00ad"  # made up to mix what is merged here with what the library encodes
    words = list({"", "it's", "<|endoftext|>", "a<|endoftext|>", *("".join(rng.choices(signs, k=rng.randint(1, 14))) for _ in range(5000))})
    encoder = packing.WordEncoder(spec)
    expected = Tokenizer.from_str(spec).encode_batch(words, add_special_tokens=False)
    found = encoder.encode(words)
    assert all(np.frombuffer(found[w], "<u4").tolist() == e.ids for w, e in zip(words, expected))
    assert encoder.encode([]) == {}


@pytest.mark.parametrize("length", [16, 4096])
def test_packing_holds_every_token_once(spark, length):
    spec = tokenizer_file("word_bpe_49k.json")
    library, docs = Tokenizer.from_str(spec), odd_docs(spark)
    pieces = packing.pack_documents(docs, spec, length=length).toPandas().sort_values(["sequence_id", "offset"])
    tokens = sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD)
    row = np.frombuffer(b"".join(pieces.tokens), "<u4").tolist()
    found, start = [], 0
    for i, token in enumerate(row):
        if token == 2:
            found.append(row[start:i + 1])
            start = i + 1
    assert sorted(found) == tokens
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    assert (pieces.groupby("sequence_id").length.sum()[:-1] == length).all()
    assert packing.pack_documents(docs.limit(0), spec).count() == 0


@pytest.mark.parametrize("tile", [1 << 15, 1])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefgh", k=120)) for _ in range(6)]
    texts = [t for b in base for t in (b, b.upper(), b + " end")] + ODD[:4]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    bits = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(texts))]
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [(r["bits"] % (1 << 64), r["component_id"]) for r in rows] == list(zip(bits, group))
    assert simhash.keep_one_of_each(docs).count() == len(set(group))
    assert simhash.near_duplicates(odd_docs(spark)).count() == len(ODD)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_copy_stays_whatever_the_ids(spark):
    rng = random.Random(6)
    one, two, three = (" ".join(rng.choices("abcdefgh", k=120)) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, three), (3, three), (None, three)], SCHEMA).repartition(3)
    assert sorted(r["text"] for r in simhash.keep_one_of_each(docs).collect()) == sorted([one, two, three])


@pytest.mark.parametrize("length, frequent", [(5, 1 << 17), (60, 1 << 17), (100, 1 << 17), (60, 20), (100, 0)])
def test_repeated_passages_match_brute_force(spark, length, frequent):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(["ab", "abc", "é ", "xyz" * 3, "a" * 8, "\n"], k=rng.randint(0, 60)))) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "a" * 400)]
    seen, wanted = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        wanted[i] = (bytes(b for b, g in zip(data, gone) if not g), len([x for x in bytes(gone).split(b"\0") if x]))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), length, frequent=frequent).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in found} == wanted


def test_repeated_rows_lose_their_text_to_the_first(spark):
    found = repeats.remove_repeats(odd_docs(spark), 8, as_text=True).collect()
    assert len(found) == len(ODD) and sum(r["kept"] == "same text" for r in found) == 1
    assert repeats.remove_repeats(odd_docs(spark).limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [1 << 17, 1000])
def test_text_around_a_widely_shared_passage_stays(spark, frequent):
    rng, shared = random.Random(7), "".join(random.Random(8).choices("abcdefgh ", k=130))
    sides = [("".join(rng.choices("ijklmnop", k=60)), "".join(rng.choices("ijklmnop", k=60))) for _ in range(20_000)]
    seen, wanted = set(), {}
    for i, (left, right) in enumerate(sides):
        ends, starts = ([("left", left[60 - n:]) for n in range(1, 21)], [("right", right[:n]) for n in range(1, 21)])
        wanted[i] = (130 + sum(x in seen for x in ends) + sum(x in seen for x in starts)) if i else 0
        seen.update(ends, starts)
    docs = spark.createDataFrame([(i, left + shared + right) for i, (left, right) in enumerate(sides)], SCHEMA)
    assert {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs, frequent=frequent).select("doc_id", "n_removed").collect()} == wanted


@pytest.mark.parametrize("common", [1, 1000])
def test_lines_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON_LINES", common)
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdé 😀", k=n)) for n in [1, 15, 16, 17, 31, 63, 64, 65, 127, 128, 129, 257, 640]]

    def edited(line):
        at = rng.randrange(len(line) + 1)
        return rng.choice([line, line[:at] + "x" + line[at:], line[:at] + line[at + 1:], line[:at] + "y" + line[at + 1:]])

    def near(a, b):
        if a == b:
            return True
        if not min(len(a), len(b)) >= lines.NEAR_CHARS or abs(len(a) - len(b)) > 1:
            return False
        same = len(os.path.commonprefix([a, b]))
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    rows = [(i, "\n".join(edited(rng.choice(pool)) for _ in range(rng.randint(1, 6)))) for i in range(80)] + [(99, None)]
    seen, wanted = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n") if text is not None else []:
            if not line.strip(" ") or not any(near(line, s) for s in seen):
                kept.append(line)
            if line.strip(" "):
                seen.append(line)
        wanted[i] = None if text is None else "\n".join(kept)
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == wanted
    odd = lines.remove_repeated_lines(odd_docs(spark)).collect()
    assert len(odd) == len(ODD) and sum(r["text"] == "same text" for r in odd) == 1


def test_very_long_lines_are_compared_too(spark):
    line = "".join(random.Random(9).choices("abcdé 😀", k=150_000))
    near = [line[:70_000] + "x" + line[70_001:], line[:149_999], "x" + line]
    other = "xy" + line[2:]
    docs = spark.createDataFrame(list(enumerate([line, *near, other[:90_000] + "zz" + other[90_002:]])), SCHEMA)
    assert [r["n_removed"] for r in lines.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 1, 1, 0]


def test_shards_keep_within_their_limit(spark):
    docs = spark.createDataFrame([(1 if i % 3 == 0 else i, "x" * (i % 50)) for i in range(900)] + [(5000, "y" * 900), (None, None)], SCHEMA)
    rows = sharding.shard_documents(docs, limit=500).toPandas()
    size = rows.groupby("shard").agg(total=("n_bytes", "sum"), said=("shard_bytes", "first"), rows=("n_bytes", "size"))
    assert len(rows) == 902 and (size.total == size.said).all()
    assert (size[size.total > 500].rows == 1).all()
    assert not any(a != b and b.startswith(a) for a, b in zip(sorted(size.index), sorted(size.index)[1:]))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_shards_hold_the_whole_rows(spark, tmp_path):
    for name, docs in [("odd", odd_docs(spark)), ("plain", spark.createDataFrame([(i, "x" * i, i / 2) for i in range(200)], SCHEMA + ", depth double"))]:
        found = sharding.shard_documents(docs, limit=900, path=str(tmp_path / name)).collect()
        stored = [r for folder in (tmp_path / name).glob("shard=*") for r in spark.read.parquet(str(folder)).select(docs.columns).collect()]
        assert sorted(map(repr, stored)) == sorted(map(repr, docs.collect()))
        for shard in {r["shard"] for r in found}:
            ids = [r["doc_id"] for r in spark.read.parquet(str(tmp_path / name / f"shard={shard}")).collect()]
            assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in found if r["shard"] == shard)


def test_only_oversized_buckets_are_split(spark, tmp_path):
    rng = random.Random(14)
    for rows, limit in [([70_000] + [50] * 100, 10_000), ([rng.randint(0, 90) for _ in range(700)], 2000), ([5, 5], 100)]:
        docs = spark.createDataFrame([(i, "x" * n, "own") for i, n in enumerate(rows)], SCHEMA + ", shard string")
        path = str(tmp_path / str(limit))
        found = sharding.shard_documents(docs, limit, path=path).toPandas()
        assert len(found) == len(rows) and {r["shard"] for r in spark.read.parquet(path).select("shard").collect()} == {"own"}
        for shard in set(found.shard):
            own, before = found[found.shard == shard], found[found.shard.str.startswith(shard[:-1])]
            assert own.n_bytes.sum() <= limit or len(own) == 1
            assert shard == "" or before.n_bytes.sum() > limit and len(before) > 1  # else the last bit was not needed


def test_checksums_of_pieces(spark):
    row = spark.range(1).select(F.crc32(F.lit(bytearray(np.array([5, 2], "<u4").tobytes())))).first()
    assert row[0] == zlib.crc32(np.array([5, 2], "<u4").tobytes())
