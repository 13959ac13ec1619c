"""Join strategies and Bloom filters for looking up keys in a large table."""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from meteomart.functions.measures import zero_if_null
from meteomart.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Bloom filter size in 64-bit words, small enough to broadcast. The false positive rate is 1 in 30 at 8 million keys.
FILTER_WORDS = 2**20

_BYTES_PER_FIELD = 16
_BYTES_PER_ENTRY = 8
_BITS_PER_KEY = 4


def _fits_broadcast(df: DataFrame) -> bool:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    entries = sum(
        zero_if_null(array_size(name))
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    )
    row_bytes = (
        octet_length(concat_ws("", *string_columns))
        + _BYTES_PER_FIELD * len(df.columns)
        + _BYTES_PER_ENTRY * entries
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a hash join: broadcast if its measured size is small, else shuffle hash.

    Spark's own estimates assume all strings and arrays are short, so it could broadcast the large side, or shuffle
    that side before discovering the shuffle was unnecessary. Supports scalar columns and arrays of
    numbers.
    """
    df = materialize(df)
    return broadcast(df) if _fits_broadcast(df) else df.hint("shuffle_hash")


def _bloom_word_and_mask(digest: Column) -> tuple[Column, Column]:
    """Derive a Bloom filter word index from the low bits of a key's hash, and a bit mask from its high bits."""
    positions = (
        shiftright(digest, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(digest, lit(FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _build_bloom_filter(keys_df: DataFrame, digest: Column) -> DataFrame:
    word, mask = _bloom_word_and_mask(digest)
    return keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))


def _apply_bloom_filter(
    df: DataFrame,
    digest: Column,
    bloom_df: DataFrame,
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    word, mask = _bloom_word_and_mask(digest)
    return df.join(
        broadcast(bloom_df),
        (word == bloom_df["_word"]) & (bloom_df["_bits"].bitwiseAND(mask) == mask),
        how,
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: list[str]) -> DataFrame:
    """Keep rows whose integer, date or string join keys ``on`` may be in ``keys_df``, without shuffling ``df``.

    More keys raise the false positive rate, but the Bloom filter never grows beyond ``FILTER_WORDS``.
    """
    digest = xxhash64(*(col(name).cast("string") for name in on))
    return _apply_bloom_filter(
        df, digest, _build_bloom_filter(keys_df, digest), "left_semi"
    )


def split_by_digest(
    df: DataFrame, digest: Column, digests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return rows whose 64-bit ``digest`` may be in single-column ``digests_df``, and the rest, both unshuffled."""
    (digest_column,) = digests_df.columns
    bloom_df = materialize(_build_bloom_filter(digests_df, col(digest_column)))
    return _apply_bloom_filter(df, digest, bloom_df, "left_semi"), _apply_bloom_filter(
        df, digest, bloom_df, "left_anti"
    )


def join_lookup(
    df: DataFrame,
    keys_df: DataFrame,
    on: list[str],
    how: Literal["inner", "left_semi"] = "inner",
) -> DataFrame:
    """Join large rows, such as whole files, to a lookup table of keys.

    If ``keys_df`` is too large to broadcast, only the rows that pass :func:`prefilter_by_keys` are shuffled.
    """
    keys_df = materialize(keys_df)
    if _fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), on, how)
    return prefilter_by_keys(df, keys_df, on).join(
        keys_df.hint("shuffle_hash"), on, how
    )
