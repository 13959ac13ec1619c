"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are bucketed by length
into padded matrices. Each pass merges the leftmost lowest-rank pair in every row and shifts the remaining tokens
left, shrinking the matrix by one column. Rows with no mergeable pair are excluded from later passes.
"""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meteomart.llm.arrays import (
    to_binary_array,
    chunks,
    flatten_bytes,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from meteomart.llm.batches import limit_arrow_batch_size
from meteomart.llm.columns import sanitize_utf8, with_struct_fields

# Pre-tokenization pattern for the public 50,000-token byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_CHUNK_BYTES = 2**20
_CHUNK_TOKENS = 2**18
# Sentinel used both as row padding and as the rank of an unmergeable pair.
_NO_TOKEN = np.iinfo(np.int32).max
_FREE_SLOT = -1


class PairTable:
    """Open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(2**self._bits, _FREE_SLOT, np.int64)
        self._ranks = np.full(2**self._bits, _NO_TOKEN, np.int32)
        keys = self._key(*np.array(list(merges), np.int64).reshape(-1, 2).T)
        for key, slot, rank in zip(
            keys.tolist(), self._home(keys).tolist(), merges.values()
        ):
            while self._keys[slot] != _FREE_SLOT:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32 | right).ravel()

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _FREE_SLOT)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary indexed by token id. A token's id is also its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        single_bytes = [bytes([byte]) for byte in range(256)]
        if sorted(ranks.values()) != list(range(len(ranks))) or not all(
            byte in ranks for byte in single_bytes
        ):
            raise ValueError(
                "Ranks must count from 0 without gaps and include all 256 single bytes."
            )
        merges = {
            (ranks[token[:split_pos]], ranks[token[split_pos:]]): rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        return cls(
            pa.array(sorted(ranks, key=ranks.get), pa.binary()),
            byte_ids,
            PairTable(merges),
            pattern,
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def _merge_rows(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Apply all BPE merges to each row. The first and last columns are padding, so each pair has two neighbours."""
    result = np.full_like(ids, _NO_TOKEN)
    source_rows = np.arange(len(ids))
    ranks = pairs.ranks(ids[:, :-1], ids[:, 1:])
    while len(source_rows):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        active = merged != _NO_TOKEN
        result[source_rows[~active], : ids.shape[1]] = ids[~active]
        source_rows = source_rows[active]
        ids = ids[active]
        ranks = ranks[active]
        pos = pos[active]
        merged = merged[active]

        shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        rows = np.arange(len(pos))
        ids[rows, pos] = merged
        ranks[rows, pos - 1] = pairs.ranks(ids[rows, pos - 1], merged)
        ranks[rows, pos] = pairs.ranks(merged, ids[rows, pos + 1])
    return result


def _merge_long_piece(byte_ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Apply merges in the same order as ``_merge_rows``, using a heap to avoid quadratic time on long pieces."""
    ids = np.pad(byte_ids, 1, constant_values=_NO_TOKEN)
    prev_pos = np.arange(-1, len(ids) - 1)
    next_pos = np.arange(1, len(ids) + 1)
    ranks = pairs.ranks(ids[:-1], ids[1:])
    heap = [
        rank * len(ids) + pos
        for pos, rank in enumerate(ranks.tolist())
        if rank != _NO_TOKEN
    ]
    heapq.heapify(heap)
    rank_cache = {}
    while heap:
        rank, pos = divmod(heapq.heappop(heap), len(ids))
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = rank, _NO_TOKEN, _NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left in (int(prev_pos[pos]), pos):
            pair = ids[left], ids[next_pos[left]]
            if pair not in rank_cache:
                rank_cache[pair] = int(pairs.ranks(*pair))
            ranks[left] = rank_cache[pair]
            if rank_cache[pair] != _NO_TOKEN:
                heapq.heappush(heap, rank_cache[pair] * len(ids) + left)
    return ids[ids != _NO_TOKEN]


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of token ids, plus each piece's start offset and token count."""
    data, offsets = flatten_bytes(pieces)
    starts, lengths = offsets[:-1], np.diff(offsets)
    # Merging only shortens a piece, so its token ids can overwrite its byte ids in place.
    ids = vocabulary.byte_ids[data]
    counts = np.ones(len(pieces), np.int64)

    piece_token_ids = (
        pc.index_in(pieces, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
    )
    is_token = piece_token_ids != _NO_TOKEN
    ids[starts[is_token]] = piece_token_ids[is_token]

    buckets = np.where(is_token, -1, np.searchsorted(_MATRIX_WIDTHS, lengths))
    for bucket, width in enumerate(_MATRIX_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        matrix = np.full((len(rows), width + 2), _NO_TOKEN, np.int32)
        matrix[:, 1:-1][np.arange(width) < lengths[rows, None]] = ids[
            concat_ranges(starts[rows], lengths[rows])
        ]
        matrix = _merge_rows(matrix, vocabulary.pairs)
        counts[rows] = (matrix != _NO_TOKEN).sum(axis=1)
        ids[concat_ranges(starts[rows], counts[rows])] = matrix[matrix != _NO_TOKEN]
    for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
        merged = _merge_long_piece(
            ids[offsets[row] : offsets[row + 1]], vocabulary.pairs
        )
        ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(merged)
    return ids, starts, counts


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a small batch of non-null texts as lists of token ids."""
    split = regex.compile(vocabulary.pattern).findall
    pieces = [pa.array(split(text), pa.binary()) for text in texts.to_pylist()]
    dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
    ids, starts, counts = _encode_pieces(dict_encoded.dictionary, vocabulary)
    indices = dict_encoded.indices.to_numpy()
    text_offsets = lengths_to_offsets(counts[indices])[
        lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
    ]
    return to_list_array(
        ids[concat_ranges(starts[indices], counts[indices])], text_offsets
    )


def decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode a small batch of token id lists to bytes. A list that is null or has an unknown id decodes to null."""
    ids, offsets = flatten_values(id_lists)
    in_vocab = (ids >= 0) & (ids < len(tokens))
    data, token_offsets = flatten_bytes(
        tokens.take(np.where(in_vocab, ids, 0).astype(np.int64))
    )
    all_in_vocab = np.diff(lengths_to_offsets(~in_vocab)[offsets]) == 0
    return pc.if_else(
        pc.and_(id_lists.is_valid(), all_in_vocab),
        to_binary_array(data, token_offsets[offsets]),
        None,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Encode each row's full text as token ids in ``output_column``, replacing any existing column of that name.

    Null and empty texts produce an empty list. Special-token strings are encoded as ordinary text. Rows are
    encoded independently without a shuffle, and duplicate rows are preserved. The Unicode version of the installed
    ``regex`` module determines which characters the pattern matches as letters and numbers.
    """

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        _, offsets = flatten_bytes(texts)
        return pa.concat_arrays(
            [
                encode_texts(texts[rows], vocabulary)
                for rows in chunks(offsets, _CHUNK_BYTES)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into every Python UDF that reads the ids.
    return docs.withColumn(
        output_column, encode_udf.asNondeterministic()(sanitize_utf8(text_column))
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to bytes in ``output_column``, replacing any existing column of that name.

    The result is binary because a slice of ids may end partway through a multi-byte character. It is null if the
    list is null or contains a null or out-of-vocabulary id.
    """
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        _, offsets = flatten_values(id_lists)
        return pa.concat_arrays(
            [
                decode_ids(id_lists[rows], tokens)
                for rows in chunks(offsets, _CHUNK_TOKENS)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output_column, decode_udf(ids_column))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, combining ``encode`` and ``decode`` in one Python worker instead of two.

    If ``packed`` is true, each row's ids are returned as one binary value of little-endian unsigned 32-bit integers.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = encode_texts(texts, vocabulary)
        ids, offsets = flatten_values(id_lists)
        token_ids = to_binary_array(ids.astype("<u4"), offsets) if packed else id_lists
        decoded = decode_ids(id_lists, vocabulary.tokens)
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    @arrow_udf(f"token_ids {'binary' if packed else 'array<int>'}, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        _, offsets = flatten_bytes(texts)
        return pa.concat_arrays(
            [round_trip(texts[rows]) for rows in chunks(offsets, _CHUNK_BYTES)]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs, round_trip_udf.asNondeterministic()(sanitize_utf8(text_column))
    )
