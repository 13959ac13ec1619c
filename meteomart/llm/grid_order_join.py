"""Find near-duplicate embeddings with the epsilon grid order join (Böhm et al. 2001).

Unit vectors with a cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other, including in
any projection. Vectors are sorted by their cell in a grid of that width over the leading principal axes. Two
intervals of the sorted sequence are joined by recursively splitting them, and are pruned if their bounding boxes on
those axes are more than epsilon apart. Spark runs the recursion down to block pairs, and each task continues it down
to matrix products. Only pairs that are provably too far apart are pruned, so the join is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    when,
)

from meteomart.llm.arrays import to_list_array
from meteomart.llm.components import connected_components, union_components
from meteomart.llm.vectors import as_matrix, is_finite
from meteomart.operators.ranking import add_global_row_number
from meteomart.storage import store, temporary_folder

BLOCK_VALUES = 2**18

_FAN_OUT = 16
_LEAF_ROWS = 256
_MAX_BLOCK_ROWS = 2**13
# Tolerances so rounding error cannot drop a match: one per squared distance, one per term of a float32 dot product.
_DISTANCE_MARGIN = 1e-9
_FLOAT32_TOLERANCE = 2.0**-22


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _principal_axes(points: DataFrame, dim: int, axis_count: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as columns, from per-partition second moments."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_l2_normalize(as_matrix(batch["vector"], dim)), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        yield pa.record_batch({"row": np.arange(dim + 1), "sums": list(total)})

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dim + 1)
        for batch in batches:
            total += as_matrix(batch["sums"], dim + 1).sum(axis=0)
        yield pa.record_batch({"row": batch["row"][:1], "sums": [total]})

    schema = "row long, sums array<double>"
    rows = (
        points.select("vector")
        .mapInArrow(compute_moments, schema)
        .groupBy("row")
        .applyInArrow(sum_moments, schema)
        .toArrow()
    )
    total = as_matrix(rows.sort_by("row")["sums"], dim + 1)
    total = total / total[-1, -1]
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :axis_count]


def _with_grid_position(
    points: DataFrame, axes: np.ndarray, epsilon: float, folder: str
) -> DataFrame:
    """Add ``place``, each point's zero-based position when sorted lexicographically by grid cell."""

    @arrow_udf("array<long>")
    def grid_cells_udf(vectors: pa.Array) -> pa.Array:
        indices = np.floor(
            _l2_normalize(as_matrix(vectors, len(axes))) @ axes / epsilon
        ).astype(np.int64)
        return to_list_array(
            indices.ravel(), np.arange(len(vectors) + 1) * axes.shape[1]
        )

    with_cells = store(points.withColumn("cells", grid_cells_udf("vector")), folder)
    return add_global_row_number(
        with_cells, "place", col("cells"), col("first_id")
    ).withColumn("place", col("place") - 1)


def _serialize_vectors(vectors: np.ndarray) -> bytes:
    """Serialize vectors, using float32 when lossless, since a block is shuffled once per pair it belongs to."""
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    return (vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors).tobytes()


def _deserialize_vectors(raw: bytes, num_rows: int, dim: int) -> np.ndarray:
    return (
        np.frombuffer(raw, f"f{len(raw) // (num_rows * dim)}")
        .astype(np.float64)
        .reshape(num_rows, dim)
    )


def _build_blocks(points: DataFrame, axes: np.ndarray, block_rows: int) -> DataFrame:
    """Pack every ``block_rows`` consecutive points into one row with their vectors, counts and bounding box."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        vectors = as_matrix(rows["vector"], len(axes))
        projected = _l2_normalize(vectors) @ axes
        return pa.table(
            {
                "block": rows["block"][:1],
                "low": [projected.min(axis=0)],
                "high": [projected.max(axis=0)],
                "copies": [rows["copies"].to_numpy().tobytes()],
                "vectors": [_serialize_vectors(vectors)],
            }
        )

    return (
        points.select(
            expr(f"place div {block_rows}").alias("block"), "place", "copies", "vector"
        )
        .groupBy("block")
        .applyInArrow(
            pack_block,
            "block long, low array<double>, high array<double>, copies binary, vectors binary",
        )
    )


def find_candidate_block_pairs(
    boxes: DataFrame, num_blocks: int, axis_count: int, epsilon: float, folder: str
) -> DataFrame:
    """Return block pairs ``left <= right`` whose bounding boxes (``low`` to ``high``) are at most epsilon apart.

    Starts with the full sequence paired with itself and splits it recursively. Interval pairs that are too far
    apart are pruned at each level, so their block pairs are never generated.
    """

    def split_interval(interval: str) -> Column:
        return explode(
            sequence(col(interval) * _FAN_OUT, (col(interval) + 1) * _FAN_OUT - 1)
        )

    def aggregate_boxes(side: str, span: int) -> DataFrame:
        return boxes.groupBy(expr(f"block div {span}").alias(side)).agg(
            array(*(F.min(col("low")[axis]) for axis in range(axis_count))).alias(
                f"{side}_low"
            ),
            array(*(F.max(col("high")[axis]) for axis in range(axis_count))).alias(
                f"{side}_high"
            ),
        )

    def add_squared_gap(acc: Column, bounds: Column) -> Column:
        gap = greatest(
            bounds["left_low"] - bounds["right_high"],
            bounds["right_low"] - bounds["left_high"],
            lit(0.0),
        )
        return acc + gap * gap

    axis_bounds = arrays_zip("left_low", "left_high", "right_low", "right_high")
    squared_distance = aggregate(axis_bounds, lit(0.0), add_squared_gap)
    pairs = boxes.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    span = next(
        _FAN_OUT**depth for depth in range(num_blocks) if _FAN_OUT**depth >= num_blocks
    )
    while span := span // _FAN_OUT:
        child_pairs = pairs.withColumn("left", split_interval("left")).withColumn(
            "right", split_interval("right")
        )
        with_boxes = child_pairs.join(aggregate_boxes("left", span), "left").join(
            aggregate_boxes("right", span), "right"
        )
        candidates = with_boxes.filter(
            (col("left") <= col("right")) & (squared_distance <= epsilon**2)
        )
        pairs = store(candidates.select("left", "right"), folder)
    return pairs


class _IntervalJoin:
    """In-memory join of small intervals. Updates link counts and components without materializing all the edges."""

    def __init__(
        self,
        vectors: np.ndarray,
        copies: np.ndarray,
        axes: np.ndarray,
        threshold: float,
        epsilon: float,
    ):
        self._vectors = _rescale_vectors(vectors)
        self._copies = copies
        self._threshold = threshold
        self._epsilon = epsilon
        self._norms = np.linalg.norm(self._vectors, axis=1)
        unit_vectors = self._vectors / self._norms[:, None]
        self._projected = unit_vectors @ axes
        self._rough = unit_vectors.astype(np.float32)
        self.links = np.zeros(len(vectors), np.int64)
        self.labels = np.arange(len(vectors))

    def join(self, left: slice, right: slice) -> None:
        """Join two intervals, which must be identical or disjoint."""
        if self._are_distant(left, right):
            return
        if left.stop - left.start < right.stop - right.start:
            left, right = right, left
        if left.stop - left.start <= _LEAF_ROWS:
            self._compare(left, right)
            return
        middle = (left.start + left.stop) // 2
        lower = slice(left.start, middle)
        upper = slice(middle, left.stop)
        if left == right:
            self.join(lower, lower)
            self.join(lower, upper)
            self.join(upper, upper)
        else:
            self.join(lower, right)
            self.join(upper, right)

    def _are_distant(self, left: slice, right: slice) -> bool:
        left_proj = self._projected[left]
        right_proj = self._projected[right]
        gaps = np.maximum(
            left_proj.min(axis=0) - right_proj.max(axis=0),
            right_proj.min(axis=0) - left_proj.max(axis=0),
        ).clip(0)
        return gaps @ gaps > self._epsilon**2

    def _compare(self, left: slice, right: slice) -> None:
        """Prefilter pairs in float32 with a rounding tolerance, then verify them in float64."""
        margin = _FLOAT32_TOLERANCE * (self._rough.shape[1] + 2)
        is_candidate = (
            self._rough[left] @ self._rough[right].T >= self._threshold - margin
        )
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left_idx = rows + left.start
        right_idx = columns + right.start
        cosines = (
            self._vectors[left_idx]
            @ self._vectors[right_idx].T
            / np.outer(self._norms[left_idx], self._norms[right_idx])
        )
        is_match = is_candidate[np.ix_(rows, columns)] & (cosines >= self._threshold)
        self.links[left_idx] += is_match @ self._copies[right_idx]
        self.links[right_idx] += self._copies[left_idx] @ is_match
        left_matches, right_matches = np.nonzero(is_match)
        self.labels = union_components(
            self.labels, left_idx[left_matches], right_idx[right_matches]
        )


def _join_blocks(
    pairs: DataFrame,
    blocks: DataFrame,
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
    block_rows: int,
) -> DataFrame:
    """Join each block pair and return every matched point's link count and component root within that pair."""

    def join_block_pair(block_pair: pa.Table) -> pa.Table:
        copies = [
            np.frombuffer(raw, np.int64) for raw in block_pair["copies"].to_pylist()
        ]
        serialized = zip(block_pair["vectors"].to_pylist(), map(len, copies))
        vectors = np.vstack(
            [
                _deserialize_vectors(raw, num_rows, len(axes))
                for raw, num_rows in serialized
            ]
        )
        starts = block_pair["block"].to_numpy() * block_rows
        positions = np.concatenate(
            [start + np.arange(len(counts)) for start, counts in zip(starts, copies)]
        )
        interval_join = _IntervalJoin(
            vectors, np.concatenate(copies), axes, threshold, epsilon
        )
        interval_join.join(
            slice(0, len(copies[0])),
            slice(len(positions) - len(copies[-1]), len(positions)),
        )
        points = pa.table(
            {
                "place": positions,
                "reached": positions[interval_join.labels],
                "links": interval_join.links,
            }
        )
        return points.filter(interval_join.links > 0)

    return (
        pairs.withColumn("block", explode(array_distinct(array("left", "right"))))
        .join(blocks.select("block", "copies", "vectors").hint("merge"), "block")
        .groupBy("left", "right")
        .applyInArrow(join_block_pair, "place long, reached long, links long")
    )


def _cluster_points(
    points: DataFrame, threshold: float, axis_count: int, block_values: int, folder: str
) -> DataFrame:
    """Compute the link count and component id of each distinct vector."""
    num_points, dim = points.agg(count("*"), F.max(size("vector"))).first()
    if not num_points:
        return points.select(
            "vector",
            col("copies").alias("n_links"),
            col("first_id").alias("component_id"),
        )
    epsilon = math.sqrt(2 - 2 * threshold + _DISTANCE_MARGIN)
    block_rows = min(max(block_values // dim, 1), _MAX_BLOCK_ROWS)

    axes = _principal_axes(points, dim, axis_count)
    points = _with_grid_position(points, axes, epsilon, folder)
    blocks = store(_build_blocks(points, axes, block_rows), folder)
    pairs = find_candidate_block_pairs(
        blocks, math.ceil(num_points / block_rows), axes.shape[1], epsilon, folder
    )
    matches = store(
        _join_blocks(pairs, blocks, axes, threshold, epsilon, block_rows), folder
    )

    roots = connected_components(
        matches.select("place", "reached"), folder
    ).withColumnRenamed("node", "place")
    link_counts = (
        matches.groupBy("place")
        .agg(F.sum("links").alias("links"))
        .join(roots, "place", "left")
        .withColumn("root", coalesce("root", "place"))
    )
    component_ids = store(
        link_counts.join(points, "place")
        .groupBy("root")
        .agg(F.min("first_id").alias("smallest_id")),
        folder,
    )
    return points.join(link_counts.join(component_ids, "root"), "place", "left").select(
        "vector",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("smallest_id", "first_id").alias("component_id"),
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    axis_count: int = 16,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cluster vectors by linking all pairs whose float64 cosine similarity is at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (number of other rows directly linked), ``component_id``
    (smallest id in its connected component, including its own) and ``kept`` (whether the row has that id).
    ``axis_count`` and ``block_values`` only affect performance. Pruning improves as the leading axes explain more
    variance; isotropic data falls back to a blockwise all-pairs comparison.

    A row is never linked if its id is null or its vector is null, empty, all zeros or contains a null or non-finite
    value. Shorter vectors are zero-padded. Identical vectors are linked and compared only once. Duplicate rows and
    rows that share an id are counted and returned individually. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    row_id, values = col("id"), col("vector")
    rows = embeddings.select(
        col(id_column).cast("long"), col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_valid = (
        row_id.isNotNull()
        & is_finite(values)
        & exists(values, lambda value: value != 0)
    )

    with temporary_folder(embeddings.sparkSession, "grid-order") as folder:
        points = (
            rows.filter(is_valid)
            .groupBy(values)
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        )
        clustered = _cluster_points(
            store(points, folder), threshold, axis_count, block_values, folder
        )
        near_duplicates = store(clustered.filter(col("n_links") > 0))

    component_id = coalesce("component_id", row_id)
    return (
        rows.withColumn("vector", when(is_valid, values))
        .join(near_duplicates.hint("merge"), "vector", "left")
        .select(
            row_id.alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(row_id).alias("kept"),
        )
    )
