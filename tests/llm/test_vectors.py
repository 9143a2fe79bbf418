"""Vector search against brute force on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from usagelab.llm import vector_blocks
from usagelab.llm.components import connected_components
from usagelab.llm.inner_product import largest_inner_products
from usagelab.llm.nearest import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<double>, score string"


def made_up_vectors():
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)))]
    rows += [(400 + i, rows[3][1]) for i in range(60)]  # copies: ties go to smaller ids
    return rows, [(900, None), (901, [0.0] * 8), (902, [1.0, None] + [0.0] * 6), (903, [float("nan")] + [1.0] * 7), (904, [1.0]), (None, [1.0] * 8), (5, rows[5][1])]


@pytest.mark.parametrize("search", [nearest_by_cosine, largest_inner_products])
def test_search_matches_brute_force(spark, search):
    rows, odd = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    found = {}
    for r in search(vectors.where("vec_id % 20 = 0 and vec_id < 900"), vectors, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    if search is largest_inner_products:
        rows = [*rows, (901, [0.0] * 8)]
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.floor(256 * x) if search is largest_inner_products else x / np.linalg.norm(x, axis=1)[:, None]
    for query in range(0, 460, 20):
        scores = np.round(x @ x[query], 12)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [i for i, _ in found[query]] == ids[best].tolist()
        assert np.allclose([s for _, s in found[query]], scores[best])
    assert len(found) == 23
    assert search(vectors.limit(0), vectors, 5).count() == 0


@pytest.mark.parametrize("search", [nearest_by_cosine, largest_inner_products])
def test_a_row_repeated_over_partitions_counts_once(spark, search):
    rows = [(i, [1.0, i / 10], "") for i in range(8)]
    vectors = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    for _ in range(6):
        vectors = vectors.union(spark.createDataFrame([rows[1], rows[7]], SCHEMA).coalesce(1))
    found = search(vectors.where("vec_id = 0").limit(1), vectors, 5)
    wanted = search(spark.createDataFrame(rows[:1], SCHEMA), spark.createDataFrame(rows, SCHEMA).coalesce(1), 5)
    assert found.count() == 5 and sorted(found.collect()) == sorted(wanted.collect())


@pytest.mark.parametrize("search", [nearest_by_cosine, largest_inner_products])
def test_results_do_not_depend_on_partitions_or_the_grid(spark, search, monkeypatch):
    rows, odd = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    wanted = sorted(search(vectors.where("vec_id % 3 = 0"), vectors, 5).collect())
    monkeypatch.setattr(vector_blocks, "ROWS", 20)  # a grid of several rows and columns
    monkeypatch.setattr(vector_blocks, "HELD_BYTES", 4000)
    for parts in (2, 5):
        dealt = vectors.repartition(parts, "embedding")
        found = sorted(search(dealt.where("vec_id % 3 = 0"), dealt, 5).collect())
        assert [r[:3] for r in found] == [r[:3] for r in wanted]


def test_vectors_are_sent_to_few_tasks():
    assert vector_blocks.grid(24_000, 1_200_000, 64, 8) == (1, 32)
    assert vector_blocks.grid(480_000, 24_000_000, 64, 8) == (4, 23)  # by the memory of a task
    assert vector_blocks.grid(0, 0, 1, 8) == (1, 1)


@pytest.mark.parametrize("size", [1, 1 << 10, 1 << 22])
def test_inner_products_of_any_size_are_exact(spark, size):
    x = np.random.default_rng(2).integers(-100 * size, 100 * size, (300, 6))
    vectors = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = largest_inner_products(vectors.where("vec_id < 3"), vectors, 5).orderBy("query_id", "rank").collect()
    for query in range(3):
        scores = [(-sum(int(a) * int(b) for a, b in zip(x[query], v)), i) for i, v in enumerate(x) if i != query]
        assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == query] == sorted(scores)[:5]


def test_few_candidates_are_all_returned(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 1.0], ""), (3, [1e200, 1e200], "")], SCHEMA)
    assert nearest_by_cosine(vectors, vectors, 5).count() == 6


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
