from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from reachmart.llm import neighbours, queries
from tests.compare import rows
from tests.landed import make_df
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        query_vector = np.array(vectors[query_id], np.float64)
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query_vector)
        ]
        nearest = sorted(
            (float(np.sqrt(np.square(vectors[vec_id] - query_vector).sum())), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return results


def test_sample_neighbours_match_brute_force(spark, small_folder):
    table = pq.read_table(f"{small_folder}/embeddings.parquet")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert rows(queries.nearest_vectors(spark, small_folder)) == expected != []


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_distance_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(0)
    query_vectors, corpus_vectors = (
        rng.normal(size=(n, dimensions)) * 10.0 ** rng.integers(-3, 4, (n, 1))
        for n in (20, 60)
    )
    lower, upper = neighbours.distance_bounds(
        neighbours.QuantizedVectors.of(query_vectors),
        neighbours.QuantizedVectors.of(corpus_vectors),
    )
    exact = np.linalg.norm(query_vectors[:, None] - corpus_vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert np.median((upper - lower) / exact) < 0.03


@pytest.mark.parametrize(
    "size, block_values",
    [(7000, 1 << 21), (900, 700)],
    ids=["many tiles", "many blocks"],
)
def test_handles_ties_near_ties_and_heavily_duplicated_vector(
    spark, many_tasks, size, block_values
):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(1, 6, (size, 6))
        + rng.normal(size=(size, 6)) * (np.arange(size) % 2 * 1e-7)[:, None]
    )
    points[::3] = points[0]
    vectors = dict(zip(rng.permutation(size).tolist(), points.tolist(), strict=True))
    corpus = make_df(spark, VECTORS_SCHEMA, vectors.items())
    step = size // 30
    actual = neighbours.nearest_neighbours(
        corpus.filter(f"vec_id % {step} = 0"), corpus, block_values=block_values
    )
    assert rows(actual) == brute_force_neighbours(vectors, range(0, size, step))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid = {
        -100: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [3e38, -3e38],
        3: [0.0, 1e-40],
        4: [1.0, 2.0, 3.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    data = [
        *valid.items(),
        *valid.items(),
        (1, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    corpus = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, data))
    assert rows(
        neighbours.nearest_neighbours(corpus, corpus)
    ) == brute_force_neighbours(valid, valid)
    self_match_df = neighbours.nearest_neighbours(
        corpus.filter("vec_id = 4"), corpus, skip_own_id=False
    )
    assert rows(self_match_df) == [(4, 1, 4, 0.0)]


def test_empty_input(spark):
    non_empty_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert neighbours.nearest_neighbours(non_empty_df, empty_df).isEmpty()
    assert neighbours.nearest_neighbours(empty_df, non_empty_df).isEmpty()
