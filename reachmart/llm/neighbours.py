"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and corpus are hash-partitioned into blocks of bounded size, and each pair of blocks forms one group of an
equi-join; nothing is broadcast. Within a group, products of int8 tiles approximate every distance to within the two
vectors' quantisation errors. A pair is pruned if its lower bound exceeds the query's k-th upper bound. The remaining
candidates are rescored in double precision and merged using heaps, first within each block and then across blocks.
The bounds are guaranteed, so the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.llm.frames import (
    add_package_to_worker_path,
    map_records,
    find_run_starts,
)
from reachmart.operators.picking import earliest

_QUANTIZATION_LEVELS = 127
_TILE_QUERIES, _TILE_ROWS = 128, 4096
# Allows for double-precision rounding error in computing the bounds themselves.
_ROUNDING_TOLERANCE = 1e-6

_PARTIAL_RESULT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)


class QuantizedVectors(NamedTuple):
    """Vectors approximated as int8 ``levels`` times ``scales``, with each approximation's squared norm and L2 error."""

    levels: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        scales = np.abs(vectors).max(axis=1) / _QUANTIZATION_LEVELS
        levels = np.rint(vectors / np.where(scales > 0, scales, 1)[:, None]).astype(
            np.int8
        )
        dequantized = levels * scales[:, None]
        squared_norms = np.square(dequantized).sum(axis=1)
        return cls(
            levels,
            scales,
            squared_norms,
            np.linalg.norm(vectors - dequantized, axis=1)
            + _ROUNDING_TOLERANCE * np.sqrt(squared_norms),
        )

    def tile(self, start: int, size: int) -> QuantizedVectors:
        return QuantizedVectors(*(field[start : start + size] for field in self))


def distance_bounds(
    queries: QuantizedVectors, corpus: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each true pairwise distance, using the triangle inequality."""
    # Integers below 2^24 are exact in single precision, so BLAS returns the exact integer products.
    dtype = (
        np.float32
        if queries.levels.shape[1] * _QUANTIZATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    distances = (
        queries.levels.astype(dtype) @ corpus.levels.astype(dtype).T * corpus.scales
    )
    distances *= -2 * queries.scales[:, None]
    distances += queries.squares[:, None] + corpus.squares
    np.sqrt(np.maximum(distances, 0, out=distances), out=distances)
    errors = queries.errors[:, None] + corpus.errors
    return distances - errors, distances + errors


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    values = block["vector"].combine_chunks().flatten().to_numpy()
    return block["id"].to_numpy(), values.astype(np.float64).reshape(len(block), -1)


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> list[int]:
    """Return the indices of the first ``max_copies`` occurrences of each vector. Later ones lose every tie-break."""
    counts: Counter[bytes] = Counter()
    indices = []
    for idx, vector in enumerate(map(np.ndarray.tobytes, vectors)):
        counts[vector] += 1
        if counts[vector] <= max_copies:
            indices.append(idx)
    return indices


@np.errstate(over="ignore", invalid="ignore")
def _search_block(
    query_block: pa.Table, corpus_block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[tuple]:
    """Yield each query's id with the distances and ids of its ``k`` nearest neighbours in one corpus block."""
    query_ids, queries = _unpack_block(query_block)
    ids, vectors = _unpack_block(corpus_block)
    keep_indices = _limit_duplicates(vectors, k + 1)
    ids = ids[keep_indices]
    vectors = vectors[keep_indices]
    centre = np.median(vectors, axis=0)
    query_codes = QuantizedVectors.of(queries - centre)
    corpus_codes = QuantizedVectors.of(vectors - centre)

    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    thresholds = np.full(len(query_ids), np.inf)
    for query_start in range(0, len(query_ids), _TILE_QUERIES):
        query_slice = slice(query_start, query_start + _TILE_QUERIES)
        query_tile = query_codes.tile(query_start, _TILE_QUERIES)
        for corpus_start in range(0, len(ids), _TILE_ROWS):
            lower, upper = distance_bounds(
                query_tile, corpus_codes.tile(corpus_start, _TILE_ROWS)
            )
            is_self_match = skip_own_id & (
                query_ids[query_slice, None]
                == ids[corpus_start : corpus_start + _TILE_ROWS]
            )
            if upper.shape[1] >= k and np.isinf(thresholds[query_slice]).any():
                upper[is_self_match] = np.inf
                thresholds[query_slice] = np.fmin(
                    thresholds[query_slice],
                    np.partition(upper, k - 1, axis=1)[:, k - 1],
                )
            query_indices, corpus_indices = np.nonzero(
                ~(
                    (lower > thresholds[query_slice, None]) & np.isfinite(lower)
                    | is_self_match
                )
            )
            starts = find_run_starts(query_indices)
            candidates_by_query = np.split(corpus_indices + corpus_start, starts)[1:]
            for query_idx, candidates in zip(
                query_indices[starts] + query_start, candidates_by_query, strict=True
            ):
                distances = np.sqrt(
                    np.square(vectors[candidates] - queries[query_idx]).sum(axis=1)
                )
                top_k, heap = distances.argsort(kind="stable")[:k], heaps[query_idx]
                for distance, vec_id in zip(
                    distances[top_k].tolist(),
                    ids[candidates[top_k]].tolist(),
                    strict=True,
                ):
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                        heap, (-distance, -vec_id)
                    )
                if len(heap) == k:
                    thresholds[query_idx] = -heap[0][0]
    for query_id, heap in zip(query_ids.tolist(), heaps, strict=True):
        yield query_id, [-distance for distance, _ in heap], [
            -vec_id for _, vec_id in heap
        ]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return one (``id``, ``vector``, ``dimensions``) row for each id that has a finite, non-zero vector."""
    df = vectors_df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return earliest(df, ["id"], ["vector"]).withColumn("dimensions", F.size("vector"))


def _count_blocks(vectors_df: DataFrame, block_values: int, row_overhead: int) -> int:
    total_values = vectors_df.agg(
        F.sum(F.array_size("embedding") + row_overhead)
    ).first()[0]
    return 1 + (total_values or 0) // block_values


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's ``k`` Euclidean nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and a query
    with fewer than ``k`` candidates returns them all. Rows are dropped if the id is null or the vector is null,
    empty, all zeros or contains a null or non-finite value. Rows are deduplicated by id, keeping the vector that
    sorts first. Only vectors of the same dimension are compared. If either input is empty, so is the output.

    ``block_values`` is the approximate number of values per block. It trades task memory against how many times
    each side is replicated in the shuffle, and never changes the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_query_blocks = _count_blocks(queries, block_values, 8 * k)
    num_corpus_blocks = _count_blocks(corpus, block_values, 8)

    def assign_blocks(
        vectors_df: DataFrame, query_block: Column, corpus_block: Column
    ) -> DataFrame:
        return _filter_valid_vectors(vectors_df).select(
            "*", query_block.alias("query_block"), corpus_block.alias("corpus_block")
        )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(query_block, corpus_block):
        results = (
            _search_block(query_block, corpus_block, k, skip_own_id)
            if query_block and corpus_block
            else ()
        )
        return pa.Table.from_batches(
            [
                pa.RecordBatch.from_struct_array(
                    pa.array(list(results), _PARTIAL_RESULT_TYPE)
                )
            ]
        )

    def merge_top_k(partial_results: Iterator[tuple]) -> Iterator[tuple]:
        for query_id, block_results in groupby(partial_results, itemgetter(0)):
            candidates = chain.from_iterable(
                zip(scores, ids, strict=True) for _, scores, ids in block_results
            )
            for rank, (score, vec_id) in enumerate(heapq.nsmallest(k, candidates), 1):
                yield query_id, rank, vec_id, score

    add_package_to_worker_path(corpus.sparkSession)
    join_keys = ["query_block", "corpus_block", "dimensions"]
    grouped_queries = assign_blocks(
        queries, hash_to_block(num_query_blocks), explode_blocks(num_corpus_blocks)
    ).groupBy(*join_keys)
    grouped_corpus = assign_blocks(
        corpus, explode_blocks(num_query_blocks), hash_to_block(num_corpus_blocks)
    ).groupBy(*join_keys)
    partial_df = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        search, "query_id long, scores array<double>, vec_ids array<long>"
    )
    partitioned_df = partial_df.repartition("query_id").sortWithinPartitions("query_id")
    return map_records(
        partitioned_df,
        merge_top_k,
        "query_id long, rank int, vec_id long, score double",
    )
