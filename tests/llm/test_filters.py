"""The audit of filters against removing documents in every order, on documents made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from usagelab.llm.filter_audit import FILTERS, audit_filters, failed_filters

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_documents():
    rng = random.Random(4)
    words = ["river", "Stone", "é", "x#y", "GREEN", "\x1cb", " ", *map(str, range(300))]
    texts = [" ".join(rng.choices(words[:rng.choice([2, 4, 7, 150, 300])], k=rng.choice([0, 1, 150, 199, 200, 260]))) for _ in range(150)]
    texts += [None, "", "\t\n", *texts[:40], *texts[:5]]
    return [(i, t, rng.choice(["en", "de", None, ""]), rng.choice([None, 0, 1]), rng.choice([0, 1])) for i, t in enumerate(texts)]


def failures(rows):
    seen = set()
    for row in rows:
        text = row[1] or ""
        words = WORD.findall(text)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        yield {f for f, failed in zip(FILTERS, tests) if failed}


def test_audit_matches_removal_in_every_order(spark):
    rows = made_up_documents()
    failed = list(failures(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, good int, toxic int").repartition(5)
    found = audit_filters(failed_filters(docs).join(docs.select("doc_id", "good", "toxic"), "doc_id"), ["good", "toxic"]).collect()
    wanted = {}
    for part in ("en", "de", ""):
        own = [(r, f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        shares = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(r, f) for r, f in left if name in f]
                left = [(r, f) for r, f in left if name not in f]
                shares[name] += len(gone)
                wanted[part, "".join(order), step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                                      sum(r[3] == 1 for r, _ in gone), sum(r[4] for r, _ in gone), name]
        for key, value in wanted.items():
            if key[0] == part:
                value[-1] = shares[value[-1]]
    assert len(found) == len(wanted) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in found} == wanted


def test_copies_without_an_id_or_of_one_id(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (5, "a", "x"), (5, "a", "y"), (7, "a", "x"), (8, None, "x"), (9, "", None)], "doc_id long, text string, part string")
    copies = {(r["doc_id"], r["part"]) for r in failed_filters(docs).where(F.col("failed").bitwiseAND(16) > 0).collect()}
    assert copies == {(7, "x"), (9, None)}
    assert audit_filters(failed_filters(docs.limit(0)).withColumn("good", F.lit(1)), ["good"]).count() == 0
