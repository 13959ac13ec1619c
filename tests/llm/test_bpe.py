import hashlib
import random
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from meteomart.llm import bpe, queries
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    preserved_columns,
    with_conflicting_columns,
)
from tests.physical import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_to_lists(texts, vocabulary):
    return bpe.encode_texts(pa.array(texts), vocabulary).to_pylist()


def small_vocabulary(*tokens):
    ranked_tokens = [bytes([byte]) for byte in range(256)] + list(tokens)
    return bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )


def test_merges_leftmost_lowest_rank_pair_first():
    vocabulary = small_vocabulary(b"bc", b"aa", b"ab")
    assert encode_to_lists(["aaa", "abc", "aab"], vocabulary) == [
        [257, 97],
        [97, 256],
        [257, 98],
    ]


def test_piece_in_vocabulary_encodes_as_single_token_without_merge_path():
    assert encode_to_lists(["xyz", "xyzx"], small_vocabulary(b"xyz")) == [
        [256],
        [120, 121, 122, 120],
    ]


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_encoding_matches_tiktoken_across_piece_lengths(vocabulary, expected_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "ab", "theinre", "0123456789", "=-", " \n", "é中😀 '")
        for length in (*range(1, 40), 63, 64, 65, 511, 512, 513, 3000)
    ]
    assert encode_to_lists(texts, vocabulary) == [expected_ids(text) for text in texts]


def test_unicode_splitting_matches_tiktoken(vocabulary, expected_ids):
    # Libraries use different Unicode versions, so skip code points that Python treats as unassigned.
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "".join(f"{c}'s  {c}\n\n" for c in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    mismatches = [
        hex(ord(text[0]))
        for text, ids in zip(texts, encode_to_lists(texts, vocabulary))
        if ids != expected_ids(text)
    ]
    assert mismatches == []


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's\x00 \r\n",
        "same",
        "same",
        random_text(400_000, 1),
        "a" * 30_000,
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, enumerate(texts)), vocabulary), vocabulary
    )
    assert get_physical_plan(result).count("token_ids(") == 1
    assert collect_sorted_tuples(result, "doc_id", "token_ids", "decoded") == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_encode_and_decode_returns_lists_or_packed_ids(spark):
    docs = documents(spark, [(1, "abc"), (2, None)])
    vocabulary = small_vocabulary(b"bc")
    assert collect_sorted_tuples(bpe.encode_and_decode(docs, vocabulary)) == [
        (1, "abc", [97, 256], b"abc"),
        (2, None, [], b""),
    ]
    assert collect_sorted_tuples(
        bpe.encode_and_decode(docs, vocabulary, packed=True), "token_ids"
    ) == [(b"",), (b"a\0\0\0\0\1\0\0",)]


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
        .select("decoded")
        .first()[0]
        == "a�b".encode()
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    tokens_df = table(
        spark,
        "at int, token_ids array<int>",
        enumerate([[104, 105], None, [], [1, None], [256], [-1]]),
    )
    decoded = collect_sorted_tuples(
        bpe.decode(tokens_df, small_vocabulary()), "at", "decoded"
    )
    assert decoded == list(enumerate([b"hi", None, b"", None, None, None]))


def test_handles_empty_input_and_conflicting_columns(spark):
    vocabulary = small_vocabulary()
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, [(None, "hi")])), vocabulary
        ),
        vocabulary,
    )
    assert preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES) - {
        "token_ids",
        "decoded",
    }


def test_query_encodes_each_document_once_without_shuffle(
    spark, data_folder, expected_ids
):
    folder = str(data_folder / "sf0.01")
    expected = []
    for doc_id, text in collect_sorted_tuples(
        queries.read_documents(spark, folder), "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.token_round_trip(spark, folder)
    assert collect_sorted_tuples(result) == expected
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("tokens_and_bytes(") == 1
