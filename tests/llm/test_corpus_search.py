"""Vector searches against brute force over built rows."""

import numpy as np
import pytest

from zoneflow.llm import bit_sliced_search, cross_polytope

NAN, INFINITE = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, 300 copies of one, and rows that take no part."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(40, 24))
    x = np.concatenate([centers[rng.integers(0, 40, 2700)] + 0.3 * rng.normal(size=(2700, 24)),
                        np.repeat(centers[:1], 300, axis=0)]).astype(np.float32)
    odd = [(9001, None), (9002, [NAN] * 24), (9003, [INFINITE] * 24), (9050, [None] * 24), (None, x[0].tolist())]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    return x.astype(float), spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")


def test_top_inner_products_are_exact(vectors):
    x, table = vectors
    whole = np.floor(256 * x).astype(np.int64)
    found = bit_sliced_search.top_inner_products(table, "vec_id", "embedding", 50, 5).collect()
    wanted = set()
    for q in range(0, len(x), 50):
        scores, ids = whole @ whole[q], np.arange(len(x))
        order = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        wanted |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_neighbours_found_are_ranked_by_exact_distance(vectors):
    x, table = vectors
    found = cross_polytope.nearest_neighbours(table, "vec_id", "embedding", 100, 10).collect()
    hits = 0
    for q in range(0, len(x), 100):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        exact = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r.distance, r.id) for r in own] == sorted((r.distance, r.id) for r in own)
        assert np.allclose([r.distance for r in own], [exact[r.id] for r in own], atol=1e-12)
        nearest = [k for k in np.lexsort((np.arange(len(x)), exact)) if k != q][:10]
        hits += len({r.id for r in own} & set(nearest))
    assert hits >= 0.9 * 10 * len(range(0, len(x), 100))


@pytest.mark.parametrize("search", [bit_sliced_search.top_inner_products, cross_polytope.nearest_neighbours])
def test_few_empty_and_uneven_vectors(spark, search):
    schema = "vec_id bigint, embedding array<float>, id string"
    assert search(spark.createDataFrame([], schema), "vec_id", "embedding", 50, 5).count() == 0
    rows = [(0, [1.0, 2.0], None), (1, [1.0, 2.0], "x"), (2, [1.0], "x"), (3, [], "x"), (4, [-1.0, 0.5], "x")]
    found = search(spark.createDataFrame(rows, schema), "vec_id", "embedding", 50, 5).orderBy("rank").collect()
    assert [(r.query_id, r.id) for r in found] == [(0, 1), (0, 4)]
