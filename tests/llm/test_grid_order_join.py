import numpy as np
import pytest

from meteomart.llm import queries
from meteomart.llm.grid_order_join import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpora import embeddings, with_conflicting_columns
from tests.llm.graphs import reference_connected_components


def brute_force_links(rows, threshold=0.9):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1)))
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in degrees.items()
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, 0.998, 40), (24, 0.9, 700)]
)
def test_near_duplicates_match_brute_force(spark, width, threshold, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(600, width))
    neighbours = centres[rng.integers(0, 100, 400)] + rng.normal(
        scale=0.4, size=(400, width)
    )
    dense_cluster = centres[0] + rng.normal(scale=0.01, size=(500, width))
    vectors = np.vstack(
        [
            centres,
            neighbours,
            dense_cluster,
            np.repeat(centres[1:3], 20, axis=0),
            8 * centres[:5],
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    result = find_near_duplicate_vectors(
        embeddings(spark, rows), threshold, block_values=block_rows * width
    )
    assert collect_sorted_tuples(result) == brute_force_links(rows, threshold)


def test_joins_single_and_double_precision_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 3))
    vectors[5:] = vectors[5:].astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(embeddings(spark, rows), block_values=16 * 3)
    ) == brute_force_links(rows)


def test_prunes_distant_block_pairs(spark, tmp_path):
    block_bounds = [(block, [float(block)], [block + 0.75]) for block in range(300)]
    bounding_boxes = table(
        spark, "block long, low array<double>, high array<double>", block_bounds
    )
    pairs = find_candidate_block_pairs(bounding_boxes, 300, 1, 0.5, str(tmp_path))
    assert collect_sorted_tuples(pairs) == [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]


def test_applies_threshold_in_double_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    rows = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12, 1)),
        (3, make_unit_vector(0.9 - 1e-12, -1)),
    ]
    result = find_near_duplicate_vectors(embeddings(spark, rows))
    assert collect_sorted_tuples(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, -0.0]),
        (12, [1e-300]),
        (13, [0.0, 0.0, 1.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows))
    )
    assert collect_sorted_tuples(result) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[
            (10, 3, 10, True),
            (10, 3, 10, True),
            (11, 3, 10, False),
            (12, 3, 10, False),
            (13, 0, 13, True),
        ],
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("rows", [[], [(4, None)], [(4, [2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == [(4, 0, 4, True)] * len(rows)


def test_query_matches_brute_force(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    rows = collect_sorted_tuples(
        queries.read_embeddings(spark, folder), "vec_id", "embedding"
    )
    assert collect_sorted_tuples(
        queries.embedding_duplicates(spark, folder)
    ) == brute_force_links(rows)
