import hashlib
import os
import random
import re

import numpy as np
import pytest

from meteomart.llm import queries
from meteomart.llm.repeated_passages import remove_repeated_passages
from meteomart.llm.suffix_array import permuted_lcp, suffix_array
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    random_text,
    preserved_columns,
    with_conflicting_columns,
)


def brute_force_passage_removal(rows, window):
    """Return each row's ID, retained bytes and removed spans by indexing every byte window."""
    texts = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_doc_by_window, results = {}, []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
                < doc_id
            ):
                removal_mask[offset : offset + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                retained_bytes,
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
            )
        )
    return sorted(results)


def run_passage_removal(spark, rows, window, **options):
    result = remove_repeated_passages(documents(spark, rows), window, **options)
    return [
        (doc_id, retained_bytes, list(map(tuple, spans)))
        for doc_id, retained_bytes, spans in collect_sorted_tuples(result.drop("text"))
    ]


def byte_strings():
    rng = random.Random(2)
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    edge_cases = [
        b"",
        b"\0",
        b"\0" * 2000,
        b"mississippi",
        b"ab" * 1500,
        bytes(range(256)) * 3,
        fibonacci[-1],
    ]
    alphabets = (b"\0\1", b"abc", b"\0\xff etaoin")
    sizes = (*range(1, 40), 300, 6000)
    return edge_cases + [
        bytes(rng.choices(alphabet, k=size)) for alphabet in alphabets for size in sizes
    ]


def test_suffix_array_and_lcp_match_naive_sort():
    for text in byte_strings():
        data = np.frombuffer(text, np.uint8)
        order = sorted(range(len(text)), key=lambda offset: text[offset:])
        assert suffix_array(data).tolist() == order
        if text:
            expected_lcp = [0] + [
                len(os.path.commonprefix([text[a:], text[b:]]))
                for a, b in zip(order, order[1:])
            ]
            assert permuted_lcp(data, np.array(order))[order].tolist() == expected_lcp


def test_removes_passages_of_at_least_window_length_from_later_documents(spark):
    rows = [
        (3, "..abcde.."),
        (1, "abcde"),
        (2, "-abcd-"),
        (4, "vwxyz vwxyz"),
        (5, "ab"),
        (6, "cde"),
        (7, "bcde."),
    ]
    assert run_passage_removal(spark, rows, 5) == [
        (1, b"abcde", []),
        (2, b"-abcd-", []),
        (3, b"....", [(2, 7)]),
        (4, b"vwxyz vwxyz", []),
        (5, b"ab", []),
        (6, b"cde", []),
        (7, b"", [(0, 5)]),
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 2**20), (9, 400), (50, 2**20), (50, 600)]
)
def test_removal_matches_brute_force_across_shard_sizes(spark, window, shard_bytes):
    rng = random.Random(4)
    footer = random_text(20, 0, "ee")
    texts = [
        f"{random_text(rng.randint(0, 60), seed, 'ee')} {footer} {seed}"
        for seed in range(1, 60)
    ]
    texts += [replace_words(random_text(150, 77), 5, seed) for seed in range(10)]
    texts += ["".join(rng.choices("ab", k=200)) for _ in range(10)]
    texts += ["z" * 3000, "z" * 49, "y" + "z" * 2500, texts[3]]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    assert run_passage_removal(
        spark, rows, window, shard_bytes=shard_bytes
    ) == brute_force_passage_removal(rows, window)


def test_handles_nulls_duplicate_ids_and_extreme_text_lengths(spark):
    long_text = random_text(60_000, 1, "uu")
    duplicate = random_text(40, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, replace_words(long_text, 30, 1)),
        (5, duplicate),
        (5, duplicate),
        (6, duplicate),
    ]
    rows += [
        (7, f"{duplicate} and more"),
        (7, f"first {random_text(30, 3)} {duplicate[:70]}"),
        (7, "short"),
        (8, random_text(30, 3)),
    ]
    assert run_passage_removal(spark, [*rows, (None, duplicate)], 50) == [
        *brute_force_passage_removal(rows, 50),
        (None, duplicate.encode(), []),
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert run_passage_removal(spark, [], 50) == []
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, [(1, "text")]))
    )
    assert preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES) - {
        "kept",
        "removed",
    }


def test_query_matches_brute_force(spark, data_folder):
    folder = str(data_folder / "sf0.001")
    rows = collect_sorted_tuples(
        queries.read_documents(spark, folder), "doc_id", "text"
    )
    expected = []
    for doc_id, retained_bytes, spans in brute_force_passage_removal(rows, 50):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert any(row[3] > 1 for row in expected)
    assert collect_sorted_tuples(queries.repeated_passages(spark, folder)) == expected
