import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from meteomart.llm import queries
from meteomart.llm.impact_search import ImpactIndex, quantize_vector, top_inner_products
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpora import embeddings, with_conflicting_columns


def integer_vectors(spark, rows):
    return table(spark, "vec_id long, vector array<long>", rows)


def inner_product(query, vector):
    return min(max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1)


def brute_force_top_k(query_rows, rows, k):
    results = []
    for query_id, query in sorted(query_rows):
        scored = sorted(
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 120, 10**8, 2 * 10**9, 2**62])
def test_results_match_brute_force_across_shards(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (900, 12))
    vectors[:300] = vectors[0]
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist()))
    query_rows = rows[::4]
    result = top_inner_products(
        integer_vectors(spark, query_rows),
        integer_vectors(spark, rows),
        5,
        shard_values=12 * 150,
    )
    assert collect_sorted_tuples(result) == brute_force_top_k(query_rows, rows, 5)


def test_early_termination_skips_low_impact_postings():
    rng = np.random.default_rng(0)
    vectors = (rng.laplace(size=(2000, 32)) * 1000).astype(np.int64)
    ids = np.arange(len(vectors))
    index = ImpactIndex(ids, vectors)
    full_scan_index = ImpactIndex(ids, vectors)
    result = list(
        zip(*(column.tolist() for column in index.search(ids[:20], vectors[:20], 3)))
    )
    rows = list(enumerate(vectors.tolist()))
    assert result == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 3)
    ]
    # All candidates tie for a zero query vector, so the search cannot terminate early and reads every posting.
    full_scan_index.search(ids[:20], np.zeros_like(vectors[:20]), 3)
    assert index.postings_read < 0.9 * full_scan_index.postings_read


@pytest.mark.parametrize("seed", range(20))
def test_ranks_mixed_magnitude_vectors_exactly(seed):
    rng = np.random.default_rng(seed)
    shifts = rng.integers(rng.integers(0, 60), 64, (80, 1))
    vectors = rng.integers(-(2**63), 2**63 - 1, (80, rng.integers(1, 9))) >> shifts
    # Neighbours that are indistinguishable in double precision.
    vectors[40:] = vectors[:40] + rng.integers(0, 2, vectors[:40].shape)
    ids = np.arange(80)
    rows = list(enumerate(vectors.tolist()))
    for k in (1, 5, 70):
        result = zip(
            *(
                column.tolist()
                for column in ImpactIndex(ids, vectors).search(ids, vectors, k)
            )
        )
        assert list(result) == [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(rows, rows, k)
        ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [0, 0]),
        (3, [-3]),
        (4, []),
        (5, [1, 1, 7]),
        (8, [2**62, 2**62]),
        (9, [-(2**63), 5]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9])]
    vectors = with_conflicting_columns(
        integer_vectors(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors, vectors, 9)
    ) == brute_force_top_k(valid_rows, valid_rows, 9)


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = integer_vectors(spark, [])
    one_row_df = integer_vectors(spark, [(1, [1])])
    for query_df, candidate_df in [
        (empty_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert top_inner_products(query_df, candidate_df, 5).collect() == []


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.999, -0.001],
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [1e308, -1e30],
    ]
    quantized = embeddings(spark, enumerate(vectors)).select(
        "vec_id", quantize_vector(col("embedding"), 256)
    )
    assert [vector for _, vector in collect_sorted_tuples(quantized)] == [
        [255, -1],
        None,
        None,
        None,
        None,
        [2**63 - 1, -(2**63)],
    ]


def test_query_matches_brute_force(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    embedding_rows = collect_sorted_tuples(
        queries.read_embeddings(spark, folder), "vec_id", "embedding"
    )
    rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in embedding_rows
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert (
        collect_sorted_tuples(queries.top_embedding_matches(spark, folder)) == expected
    )
