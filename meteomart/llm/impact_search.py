"""Exact top-k integer inner product search, using score-at-a-time traversal of an impact-ordered index.

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one shard for one block.
A shard's index groups each dimension's postings into segments of equal quantised impact, read in descending impact
order. A vector's residual (its unread postings plus quantisation error) can change its score by at most the residual
norm times the query norm. A query terminates early once these bounds leave only a few possible top-k candidates,
which are then rescored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from meteomart.llm.arrays import concat_ranges, find_runs
from meteomart.llm.vectors import as_matrix, is_finite
from meteomart.storage import store

SHARD_VALUES = 2**19

_IMPACT_LEVELS = 64
_QUERY_BATCH_SIZE = 256
_MAX_SHARD_ROWS = 2**13
_CANDIDATES_PER_RESULT = 8
_RESCORING_VALUES = 2**20
_INT64_INFO = np.iinfo(np.int64)
# An inner product estimated to be below this limit is guaranteed to fit in int64.
_MAX_SAFE_SCORE = 2.0**62
# Relative margin added to squared norms to cover rounding error in both the norms and the scores.
_ROUNDING_TOLERANCE = 1e-9


class ImpactIndex:
    """Inverted index of one shard's vectors, with postings sorted by descending impact level, dimension and sign."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, levels: int = _IMPACT_LEVELS
    ):
        self._ids, self._vectors = ids, vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions].astype(np.float64)
        step = max(1.0, np.ceil(np.abs(values).max(initial=0) / levels))
        impacts = np.rint(values / step) * step

        order = np.lexsort((impacts > 0, dimensions, -np.abs(impacts)))[
            : np.count_nonzero(impacts)
        ]
        rows, dimensions, values, impacts = (
            rows[order],
            dimensions[order],
            values[order],
            impacts[order],
        )
        residual_sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1) * (
            1 + _ROUNDING_TOLERANCE
        )
        self._whole_lengths = np.sqrt(residual_sq_norms)
        # Each entry holds a level's segments and every vector's residual norm after reading them.
        self._levels = []
        for start, size in zip(*find_runs(np.abs(impacts))):
            level = slice(start, start + size)
            segment_starts, segment_sizes = find_runs(dimensions[level], impacts[level])
            segments = [
                (
                    int(dimensions[offset]),
                    int(impacts[offset]),
                    rows[offset : offset + count],
                )
                for offset, count in zip(segment_starts + start, segment_sizes)
            ]
            np.add.at(
                residual_sq_norms,
                rows[level],
                (values[level] - impacts[level]) ** 2 - values[level] ** 2,
            )
            self._levels.append((segments, np.sqrt(residual_sq_norms)))
        self.postings_read = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of each query's top ``k`` matches, excluding its own id."""
        query_idx, rows = (
            np.concatenate(indices)
            for indices in zip(*self._possible_members(query_ids, queries, k))
        )
        batches = np.array_split(
            np.arange(len(rows)), len(rows) * queries.shape[1] // _RESCORING_VALUES + 1
        )
        scores = np.concatenate(
            [
                self._exact_scores(queries[query_idx[batch]], rows[batch])
                for batch in batches
            ]
        )
        # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
        order = np.lexsort((self._ids[rows], ~scores, query_idx))
        starts, counts = find_runs(query_idx[order])
        top_k = order[concat_ranges(starts, np.minimum(counts, k))]
        return query_ids[query_idx[top_k]], self._ids[rows[top_k]], scores[top_k]

    def _exact_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the inner product of each query with its paired candidate in ``rows``, clamped to the int64 range."""
        vectors = self._vectors[rows]
        scores = np.vecdot(queries, vectors)
        may_overflow = (
            np.linalg.norm(queries, axis=1) * self._whole_lengths[rows]
            >= _MAX_SAFE_SCORE
        )
        scores[may_overflow] = (
            (queries[may_overflow].astype(object) * vectors[may_overflow])
            .sum(axis=1)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
        )
        return scores

    def _possible_members(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """Yield paired arrays of query and candidate indices that are guaranteed to include each query's top k."""
        query_norms = np.linalg.norm(queries, axis=1)
        # Quantisation can at most double a component.
        score_bound = 2 * max(query_norms.max(), 1) * max(self._whole_lengths.max(), 1)
        weights = np.ascontiguousarray(
            queries.T, np.int32 if score_bound < 2**31 else np.float64
        )
        partial_scores = np.zeros((len(self._ids), len(queries)), weights.dtype)
        active = np.arange(len(queries))

        def get_candidate_mask(residual_norms: np.ndarray) -> np.ndarray:
            ids_differ = query_ids[active, None] != self._ids
            max_error = np.outer(query_norms[active], residual_norms)
            lower_bounds = np.where(ids_differ, partial_scores.T - max_error, -np.inf)
            kth_idx = max(len(self._ids) - k, 0)
            threshold = np.partition(lower_bounds, kth_idx, axis=1)[:, kth_idx, None]
            # Scores clamped to the same int64 limit tie, so they must not prune each other.
            return ids_differ & (
                partial_scores.T + max_error
                >= np.where(
                    threshold > -_MAX_SAFE_SCORE,
                    np.minimum(threshold, _MAX_SAFE_SCORE),
                    -np.inf,
                )
            )

        residual_norms, last_checked_norm = (
            self._whole_lengths,
            self._whole_lengths.mean() / 2,
        )
        for segments, residual_norms in self._levels:
            for dimension, impact, rows in segments:
                partial_scores[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(active)
            # A bounds check costs as much as reading many segments, so wait until the mean residual norm has halved.
            if residual_norms.mean() <= last_checked_norm / 2:
                is_candidate = get_candidate_mask(residual_norms)
                last_checked_norm = residual_norms.mean()
                done = is_candidate.sum(axis=1) <= _CANDIDATES_PER_RESULT * k
                query_idx, rows = np.nonzero(is_candidate[done])
                yield active[done][query_idx], rows
                if done.all():
                    return
                active, weights, partial_scores = (
                    active[~done],
                    weights.compress(~done, axis=1),
                    partial_scores.compress(~done, axis=1),
                )
        query_idx, rows = np.nonzero(get_candidate_mask(residual_norms))
        yield active[query_idx], rows


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``, computed in float64 and clamped to the int64 range.

    Returns null if any component is null or non-finite.
    """
    values = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    return when(
        is_finite(values), transform(values, lambda value: floor(value * float(scale)))
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    rows = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    return store(
        rows.filter(col("id").isNotNull() & forall("vector", isnotnull)).distinct()
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, the candidate id and ``score``.

    Both inputs must have integer ids and integer vectors; see ``quantize_vector``. Candidates with the query's own
    id are excluded, and ties are broken by ascending id. Every candidate is indexed and the result is exact;
    ``shard_values`` only controls task size.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped. Scores are clamped to
    the int64 range. Input rows are deduplicated, and different queries with the same id share one ranking. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    counts, max_sizes = zip(
        *(
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, candidates)
        )
    )
    dim = max(size or 1 for size in max_sizes)
    rows_per_bucket = min(max(shard_values // dim, 1), _MAX_SHARD_ROWS)
    num_blocks, num_shards = (
        max(math.ceil(count / rows_per_bucket), 1) for count in counts
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_column, pmod(xxhash64("id", "vector"), lit(num_buckets)).cast("int")
        )
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return bucketed.withColumn(replica_column, replica_id).groupBy("block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(block) and len(shard):
            index = ImpactIndex(shard["id"].to_numpy(), as_matrix(shard["vector"], dim))
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = block[start : start + _QUERY_BATCH_SIZE]
                results.append(
                    np.stack(
                        index.search(
                            batch["id"].to_numpy(), as_matrix(batch["vector"], dim), k
                        )
                    )
                )
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])

    top_k_per_shard = (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search_shard, "query_id long, id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = top_k_per_shard.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")
