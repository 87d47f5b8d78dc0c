"""Test that approximate nearest-neighbour search achieves high recall without a full scan."""

from __future__ import annotations

import math

import numpy as np
import pytest

from railgauge.llm import queries
from railgauge.llm.forest import Forest
from railgauge.llm.neighbours import build_index, search_index
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows, vectors):
    """Return recall@5, asserting that the cosine scores and result ordering are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(vectors), 50):
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            abs(row.score - similarities[row.vec_id]) < 1e-12 for row in neighbours
        )
        expected_ids = np.argsort(-similarities, kind="stable")[:5]
        hits += [row.vec_id in expected_ids for row in neighbours]
    return np.mean(hits)


def test_recall_across_shards_with_unclustered_and_duplicated_vectors(frame):
    vectors = np.random.default_rng(0).standard_normal((15_000, 32))
    vectors[::3] = vectors[0]
    vectors_df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index_df = build_index(vectors_df, shard_rows=6000)
    forests = [Forest.from_bytes(row.forest) for row in index_df.collect()]
    assert sorted(np.concatenate([forest.ids for forest in forests])) == list(
        range(15_000)
    )
    assert max(len(forest.ids) for forest in forests) < 6000
    neighbours = search_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), block_queries=100
    ).collect()
    assert compute_recall(neighbours, vectors) >= 0.95
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_clustered_vectors_require_few_candidates():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((400, 48)).repeat(20, axis=0)
    vectors += 0.2 * rng.standard_normal(vectors.shape)
    forest = Forest.grow(np.arange(8000), vectors, 16, 32, seed=0).calibrated(5, 0.98)
    for query_id in range(0, 8000, 400):
        assert len(forest.candidates(vectors[query_id], 5)) < 800
        assert set(forest.nearest(query_id, vectors[query_id], 5)[0] // 20) == {
            query_id // 20
        }


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(frame):
    valid_rows = [(9, [1e300, 1e300]), (3, [0, 2])] + [(0, [1, 0]), (2, [0, -1])] * 2
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 20),
        (None, [1, 0]),
        (30, [1, 0, 0]),
    ]
    vectors_df = with_conflicting_columns(frame(VECTORS_SCHEMA, rows))
    assert_rows_equal(
        search_index(
            build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 20")
        ),
        [(0, 1, 9, math.sqrt(0.5)), (0, 2, 2, 0.0), (0, 3, 2, 0.0), (0, 4, 3, 0.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(frame, rows):
    assert_rows_equal(
        search_index(
            build_index(frame(VECTORS_SCHEMA, rows)), frame(VECTORS_SCHEMA, rows)
        ),
        [],
    )


def test_recall_on_sample_data(spark, sample_dir):
    embedding_rows = (
        queries.read(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    neighbours = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        compute_recall(neighbours, np.array([row.embedding for row in embedding_rows]))
        >= 0.95
    )
