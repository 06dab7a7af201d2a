"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is one unit of
work. Within a tile, candidates are sorted once per dimension. The lists are scanned best-first, each newly seen vector
is fully scored, and a query terminates once the upper bound at the current depth falls below its kth score. The tile
results are then merged. Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from farelake.llm.frames import materialize_as_parquet

BLOCK_ROWS = 16_384

_QUERY_BATCH_SIZE = 1024
_READ_BATCH_SIZE = 512
_MAX_SCORE = 2**63 - 2
_NO_SCORE = -_MAX_SCORE - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never
    matches the candidate with its own id. Ties are broken by smallest id. Shorter vectors are zero-padded, and scores
    are clamped to the 64-bit range. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialize_as_parquet(_select_valid_vectors(queries))
    candidates = materialize_as_parquet(_select_valid_vectors(candidates))
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = math.ceil(
        max(candidates.count() / block_rows, parallelism / num_query_blocks)
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k)

    tile_cols = ["query_block", "candidate_block"]
    tile_results = (
        queries.select(
            "*",
            _assign_block(num_query_blocks).alias(tile_cols[0]),
            _explode_block_ids(num_candidate_blocks).alias(tile_cols[1]),
        )
        .groupBy(*tile_cols)
        .cogroup(
            candidates.select(
                "*",
                _explode_block_ids(num_query_blocks).alias(tile_cols[0]),
                _assign_block(num_candidate_blocks).alias(tile_cols[1]),
            ).groupBy(*tile_cols)
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class SortedLists:
    """An index over a block of candidates, with one list per dimension sorted by descending value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(-vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` candidates. Active queries share one scan."""
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        seen = np.zeros(len(self.ids), bool)
        active = np.arange(len(queries))
        depth = 0
        step = max(1, _READ_BATCH_SIZE // queries.shape[1])
        while len(active) and not seen.all():
            next_depth = min(depth + step, len(self.ids))
            scanned_rows = self._sorted_access(
                queries[active], slice(depth, next_depth)
            )
            new_rows = np.unique(scanned_rows[~seen[scanned_rows]])
            seen[new_rows] = True
            scores = _as_scores(queries[active] @ self.vectors[new_rows].T)
            scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            self.scored_pairs += scores.size
            merged = _merge_top_k(
                best_ids[active], best_scores[active], self.ids[new_rows], scores
            )
            best_ids[active], best_scores[active] = merged
            upper_bounds = (
                positive[active] @ self.values[next_depth - 1]
                + negative[active] @ self.values[-next_depth]
            )
            # Continue on equality: an unseen vector that ties the kth score could still rank higher by id.
            active = active[_as_scores(upper_bounds) >= best_scores[active, -1]]
            depth = next_depth
        return best_ids, best_scores

    def _sorted_access(self, queries: np.ndarray, depths: slice) -> np.ndarray:
        """Return the row indices at ``depths``, from a list's top for positive weights and its bottom for negative."""
        from_top = (queries > 0).any(axis=0)
        from_bottom = (queries < 0).any(axis=0)
        if not (from_top | from_bottom).any():
            return np.arange(len(self.ids))[: depths.stop]
        return np.concatenate(
            [self.rows[depths, from_top], self.rows[::-1][depths, from_bottom]],
            axis=None,
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.select(
            col("vec_id").cast("long").alias("vec_id"),
            col("vector").cast("array<long>").alias("vector"),
        )
        .filter(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    query_ids = query_rows["vec_id"].to_numpy()
    queries, vectors = _to_matrices(
        query_rows["vector"].combine_chunks(), candidate_rows["vector"].combine_chunks()
    )
    sorted_lists = SortedLists(candidate_rows["vec_id"].to_numpy(), vectors)
    ids, scores = np.zeros((2, len(queries), k), np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        ids[batch], scores[batch] = sorted_lists.search(
            query_ids[batch], queries[batch], k
        )
    has_score = scores != _NO_SCORE
    return pa.table(
        {
            "query_id": query_ids.repeat(has_score.sum(axis=1)),
            "vec_id": ids[has_score],
            "score": scores[has_score],
        }
    )


def _to_matrices(*arrays: pa.Array) -> list[np.ndarray]:
    """Zero-pad vectors into equal-width matrices, using doubles if all scores stay exact and Python ints otherwise."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = int(np.concatenate(lengths).max(initial=1))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
    score_bound = width * math.prod(
        np.abs(matrix, dtype=float).max(initial=0) for matrix in matrices
    )
    return [
        matrix.astype(float if score_bound < 2**53 else object) for matrix in matrices
    ]


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored candidates into each query's current top k."""
    num_queries, k = best_ids.shape
    kth_scores = np.partition(np.hstack([best_scores, new_scores]), -k, axis=1)[:, -k]
    rows, columns = np.nonzero(new_scores >= kth_scores[:, None])
    query_indices = np.concatenate([np.arange(num_queries).repeat(k), rows])
    ids = np.concatenate([best_ids.ravel(), new_ids[columns]])
    scores = np.concatenate([best_scores.ravel(), new_scores[rows, columns]])
    order = np.lexsort((ids, -scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]
