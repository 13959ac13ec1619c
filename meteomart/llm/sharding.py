"""Shard assignment using weighted rendezvous hashing.

Each shard is scored by hashing the record key with the shard index, and the record goes to the highest-scoring shard.
A score does not depend on the other shards, so adding a shard only moves records into that shard, and removing or
reweighting a shard never moves records between two others.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from meteomart.llm.columns import temp_column_name
from meteomart.llm.prefix_sums import slice_count, uniform, with_exclusive_prefix_sum


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the key's zero-based shard index. Keys are distributed by weight; weight 0 disables a shard.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("Shard weights must be finite, not negative and not all 0.")
    key_str = (col(key) if isinstance(key, str) else key).cast("string")
    scores = transform(
        lit([float(weight) for weight in weights]),
        lambda weight, shard: weight / -log(uniform(key_str, shard)),
    )
    return array_max(
        transform(
            scores,
            lambda score, shard: struct(score.alias("bid"), shard.alias("shard")),
        )
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the record's position within its shard.

    Slots are zero-based and contiguous, in a pseudorandom order that depends only on the keys, so records that stay
    in a shard keep their relative order when others are added or removed. Rows with the same key, including null, get
    consecutive slots in one shard. No task holds an entire shard, and the records are shuffled only once.
    """
    key_str = col(key).cast("string")
    sharded = df.select(
        struct("*").alias("record"),
        key_str.alias("key"),
        shard_for_key(key, weights).alias("group"),
        uniform(key_str).alias("place"),
    ).withColumn("slice", floor(col("place") * slice_count(df.count())))
    numbered = with_exclusive_prefix_sum(
        sharded, lit(1), "place", "key", xxhash64(col("record").cast("string"))
    )

    temp_shard = temp_column_name("shard")
    temp_slot = temp_column_name("slot")
    unpacked = numbered.select(
        "record.*", col("group").alias(temp_shard), col("total_before").alias(temp_slot)
    )
    return unpacked.withColumns(
        {"shard": col(temp_shard), "slot": col(temp_slot)}
    ).drop(temp_shard, temp_slot)


def find_shard_moves(
    df: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records reassigned under ``new_weights``, with the columns ``shard`` and ``new_shard``."""
    assignments = df.withColumns(
        {
            "shard": shard_for_key(key, weights),
            "new_shard": shard_for_key(key, new_weights),
        }
    )
    return assignments.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id"
) -> None:
    """Write the records and their slots as Parquet, partitioned by ``shard``. ``path`` must not already exist."""
    assign_shards(df, weights, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
