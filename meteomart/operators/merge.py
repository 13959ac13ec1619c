"""Merge batches into one history with a single row per province and hour."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, xxhash64

from meteomart.functions.measures import zero_if_null
from meteomart.functions.times import date_key, count_distinct_hours
from meteomart.operators.cleaning import drop_invalid_timestamps
from meteomart.operators.labels import order_columns
from meteomart.operators.lookups import split_by_digest
from meteomart.schema import HISTORY_KEY
from meteomart.storage import materialize, store

# Sorting this many 45-column rows takes about 100 MB.
ROWS_PER_RANGE = 200_000
CROWDED_SURPLUS = ROWS_PER_RANGE // 10


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def _observed_timestamp() -> Column:
    return col("observed_at").try_cast("timestamp_ntz")


def _province_day_hash() -> Column:
    return xxhash64("province_name", date_key(_observed_timestamp()))


def count_rows_per_day(history: DataFrame) -> DataFrame:
    """Count the ``rows`` and the ``surplus`` (rows minus distinct hours) per ``day``, a hash of province and date.

    A day with no surplus has no duplicate timestamps. Only the key columns are read, and they are partially
    aggregated before the shuffle.
    """
    return history.groupBy(_province_day_hash().alias("day")).agg(
        count("*").alias("rows"),
        (count("*") - zero_if_null(count_distinct_hours(_observed_timestamp()))).alias(
            "surplus"
        ),
    )


def split_by_days(history: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``history``, without shuffling it, into the rows that match ``days`` and the remaining rows.

    ``days`` comes from :func:`count_rows_per_day`. The matches may include a few other days as false positives.
    """
    return split_by_digest(history, _province_day_hash(), days.select("day"))


def deduplicate_by_arrival(
    history: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Rank all rows by ``arrival_cols`` and keep the first for each province and timestamp.

    Spark also applies the rank limit before the shuffle, so even a heavily duplicated key shuffles only one row
    per input task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*HISTORY_KEY).orderBy(*arrival_cols)
    )
    return (
        history.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def estimate_range_partitions(row_count: int) -> int:
    """Estimate how many range partitions are needed so that each can be sorted in memory."""
    return ceil(row_count / ROWS_PER_RANGE)


def _range_partition_history(
    history: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by province and timestamp, deduplicating skewed days first as a key cannot span partitions."""
    day_counts = materialize(count_rows_per_day(history))
    is_skewed = col("surplus") > CROWDED_SURPLUS
    row_count, skewed_day_count = day_counts.agg(
        zero_if_null(F.sum("rows")), count_if(is_skewed)
    ).first()
    if skewed_day_count:
        skewed_rows, other_rows = split_by_days(history, day_counts.filter(is_skewed))
        history = other_rows.union(deduplicate_by_arrival(skewed_rows, arrival_cols))
    num_partitions = max(
        history.sparkSession.sparkContext.defaultParallelism,
        estimate_range_partitions(row_count),
    )
    return history.repartitionByRange(num_partitions, *map(asc_nulls_last, HISTORY_KEY))


def dedupe_keep_first(
    history: DataFrame, arrival_cols: Sequence[str], for_sorting: bool = False
) -> DataFrame:
    """Deduplicate by province and timestamp, keeping the first row in ``arrival_cols`` order.

    Only days that may contain duplicates are sorted and shuffled. The others keep their partitioning and order, so
    they still compress and aggregate well. ``history`` is read three times; persist it first if it is expensive
    to compute.

    With ``for_sorting``, all rows are range-partitioned to match ``sort_history``, which then needs no shuffle.
    """
    if for_sorting:
        return deduplicate_by_arrival(
            _range_partition_history(history, arrival_cols), arrival_cols
        )
    duplicate_candidates, unique_rows = split_by_days(
        history, count_rows_per_day(history).filter(col("surplus") > 0)
    )
    return unique_rows.union(deduplicate_by_arrival(duplicate_candidates, arrival_cols))


def merge_history(
    existing: DataFrame, batch: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Merge ``batch`` into the history. Existing rows take precedence, so later revisions of an hour are ignored.

    ``arrival_cols`` order the duplicates within each input. They may come from either input and are dropped from
    the result.
    """
    tagged_inputs = [
        drop_invalid_timestamps(df).withColumn("_side", lit(priority))
        for priority, df in enumerate((existing, store(batch)))
    ]
    merged = dedupe_keep_first(union_batches(*tagged_inputs), ["_side", *arrival_cols])
    return order_columns(merged.drop("_side", *arrival_cols))


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str] = HISTORY_KEY
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``existing``, using a null-safe anti join on its keys only."""
    existing_keys = existing.select(*key).toDF(
        *(f"_seen_{index}" for index in range(len(key)))
    )
    join_condition = [
        batch[name].eqNullSafe(existing_keys[alias])
        for name, alias in zip(key, existing_keys.columns)
    ]
    return batch.join(existing_keys, join_condition, "left_anti")
