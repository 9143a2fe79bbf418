"""Hard negatives against brute force on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelab.llm import hard_negatives
from usagelab.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"
ODD = [(900, None, 1), (901, [1.0, None] + [0.0] * 10, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [1.0], 1),
       (None, [1.0] * 12, 1), (905, [1.0] * 12, None), (906, [], 1)]


def brute_force(rows, every=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = [[int(np.floor(256 * v)) for v in r[1]] for r in rows]
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = [max(min(sum(p * q for p, q in zip(x[a], y)), 2**63 - 1), -2**63) for y in x]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            found |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 90)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    vectors = [(i, (scale * (centres[i % 4] + rng.normal(size=12))).tolist(), int(i * 7 % 5 % 3)) for i in range(300 if scale == 1 else 80)]
    vectors += [(400 + i, vectors[4][1], i % 3) for i in range(30)]  # copies: ties go to smaller ids
    wanted = brute_force(vectors)
    table = spark.createDataFrame([(*r, "x") for r in vectors + vectors[:9] + ODD], SCHEMA)
    for parts in (1, 5):
        found = mine_hard_negatives(table.repartition(parts), F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len(wanted) > 100 and {tuple(r) for r in found} == wanted


def test_tables_without_a_pair(spark):
    table = spark.createDataFrame([(10, [1.0], 1, ""), (20, [1.0], 2, "")], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
