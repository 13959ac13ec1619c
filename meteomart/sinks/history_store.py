"""History store: append-only Parquet, partitioned by year, with one row per province and hour.

Backfilled readings for blank hours are written to a small side table and replace the blank rows at read time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64, year
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StructField,
    StructType,
)

from meteomart import storage
from meteomart.functions.times import date_key
from meteomart.operators.cleaning import drop_invalid_timestamps, has_reading
from meteomart.operators.merge import (
    count_rows_per_day,
    dedupe_keep_first,
    estimate_range_partitions,
    split_by_days,
    filter_new_rows,
)
from meteomart.schema import HISTORY_COLUMNS, HISTORY_KEY, HISTORY_SCHEMA
from meteomart.session import limit_split_size

# Each date span is a province hash and two dates, so this caps the broadcast at a few tens of megabytes.
MAX_BROADCAST_SPANS = 1_000_000

# Spark can prune Parquet row groups by DATE but not by TIMESTAMP_NTZ, so the date is stored as well.
_STORED_SCHEMA = StructType(
    [
        *HISTORY_SCHEMA,
        StructField("date_key", DateType()),
        StructField("has_reading", BooleanType()),
        StructField("year", IntegerType()),
    ]
)
# The leading underscore makes Spark ignore this folder when reading the main history table.
_FILLS_FOLDER = "_repairs/fills"


def partition_and_sort_by_year(
    df: DataFrame, sort_columns: Sequence[str], num_partitions: int = 0
) -> DataFrame:
    """Derive the ``year`` partition column from ``date_key``, then range-partition and sort for data skipping.

    Range partitioning spreads a large year or province evenly across tasks. ``num_partitions`` applies only if it
    exceeds the default parallelism. Otherwise Spark chooses the count, so a small batch produces few files.
    """
    partition_args = (
        [num_partitions]
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else []
    )
    partitioned = df.withColumn("year", year("date_key")).repartitionByRange(
        *partition_args, "year", *sort_columns
    )
    return partitioned.sortWithinPartitions("year", *sort_columns)


def _scan_table(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_or_empty(spark, path, _STORED_SCHEMA)


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_history`, but keep ``year`` and ``date_key`` for partition pruning and data skipping."""
    history = _scan_table(spark, path)
    if storage.exists(spark, f"{path}/{_FILLS_FOLDER}"):
        fills = _scan_table(spark, f"{path}/{_FILLS_FOLDER}")
        is_populated = col("has_reading").eqNullSafe(True)
        history = (
            history.filter(is_populated)
            .union(filter_new_rows(history.filter(~is_populated), fills))
            .union(fills)
        )
    return history.drop("has_reading")


def writes_per_year(spark: SparkSession, path: str) -> dict[int, int]:
    """Count all rows written per year, using only Parquet footers. Every change to a year increases its count."""
    written_rows = _scan_table(spark, path).union(
        _scan_table(spark, f"{path}/{_FILLS_FOLDER}")
    )
    return dict(written_rows.groupBy("year").count().collect())


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history at ``path``, or return an empty DataFrame if nothing has been stored yet."""
    return scan_history(spark, path).drop("date_key", "year")


def append_history(batch: DataFrame, path: str, arrival_order: Sequence[str]) -> None:
    """Deduplicate ``batch``, keeping the first row per key by ``arrival_order``, and append the rows with new keys.

    The append is idempotent and never rewrites existing rows, so a failed job is safe to rerun. Concurrent
    writers are not supported. ``batch`` is evaluated several times, so use :func:`append_expensive_batch`
    if it requires parsing.
    """
    rows = _to_stored_rows(batch, arrival_order)
    if storage.exists(batch.sparkSession, path):
        existing_rows = _scan_overlapping_rows(_with_date_key(batch), path)
        overlapping_rows, new_rows = split_by_days(
            rows, count_rows_per_day(existing_rows)
        )
        rows = new_rows.union(filter_new_rows(overlapping_rows, existing_rows))
    _append(rows, path, batch.count())


def append_expensive_batch(
    batch: DataFrame, path: str, arrival_order: Sequence[str]
) -> None:
    """Stage ``batch`` in a temporary table so it is computed only once, then call :func:`append_history`."""
    with storage.temporary_folder(batch.sparkSession, "batch") as staging_folder:
        append_history(storage.store(batch, staging_folder), path, arrival_order)


def fill_blank_hours(batch: DataFrame, path: str, arrival_order: Sequence[str]) -> None:
    """Backfill each blank stored hour with the first matching row in ``batch`` that has a reading. Idempotent."""
    rows = storage.materialize(
        _to_stored_rows(batch.filter(has_reading()), arrival_order)
    )
    blank_keys = (
        _scan_overlapping_rows(rows, path).filter(~has_reading()).select(*HISTORY_KEY)
    )
    fills = storage.materialize(rows.join(blank_keys, list(HISTORY_KEY), "left_semi"))
    if fill_count := fills.count():
        _append(fills, f"{path}/{_FILLS_FOLDER}", fill_count)


def _with_date_key(batch: DataFrame) -> DataFrame:
    return drop_invalid_timestamps(batch).withColumn(
        "date_key", date_key(col("observed_at"))
    )


def _to_stored_rows(batch: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    deduplicated = dedupe_keep_first(_with_date_key(batch), arrival_order)
    return deduplicated.select(
        *HISTORY_COLUMNS, "date_key", has_reading().alias("has_reading")
    )


def _append(df: DataFrame, path: str, expected_rows: int) -> None:
    partitioned = partition_and_sort_by_year(
        df, HISTORY_KEY, estimate_range_partitions(expected_rows)
    )
    with limit_split_size(df.sparkSession):
        storage.create_append_writer(partitioned).parquet(path, partitionBy="year")


def _scan_overlapping_rows(batch: DataFrame, path: str) -> DataFrame:
    """Scan only the stored rows that could share a key with ``batch``, so daily loads do not shuffle old history."""
    day = col("date_key")
    province_hash = xxhash64("province_name")
    date_spans = batch.groupBy(province_hash.alias("province_hash")).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    span_count, first_day, last_day = date_spans.agg(
        count("*"), F.min("first_day"), F.max("last_day")
    ).first()

    history = scan_history(batch.sparkSession, path)
    if span_count == 0:
        return history.limit(0)
    # Use ISO strings because PySpark cannot pass a date before the year 1000 as a literal.
    within_dates = day.between(first_day.isoformat(), last_day.isoformat())
    history = history.filter(
        col("year").between(first_day.year, last_day.year) & within_dates
    )
    if span_count > MAX_BROADCAST_SPANS:
        return history
    within_span = (province_hash == col("province_hash")) & day.between(
        col("first_day"), col("last_day")
    )
    return history.join(broadcast(date_spans), within_span, "left_semi")
