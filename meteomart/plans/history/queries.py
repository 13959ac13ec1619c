"""Queries that clean, merge and copy the hourly history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, struct

from meteomart.operators import cleaning, merge
from meteomart.operators.outcomes import FETCH_ORDER, decode_committed_rows
from meteomart.session import limit_split_size
from meteomart.sinks import uploads
from meteomart.sources.tables import read_table
from meteomart.sources.uploads import UPLOAD_ORDER, read_uploaded_history
from meteomart.storage import scratch_folder


def _read_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather_history")


def _read_committed_rows(spark: SparkSession, tables: str) -> DataFrame:
    return decode_committed_rows(read_table(spark, tables, "archive_responses"))


def drop_invalid_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the history's timestamps and drop rows where they are invalid."""
    return cleaning.drop_invalid_timestamps(_read_history(spark, tables))


def fill_numeric_zero(spark: SparkSession, tables: str) -> DataFrame:
    """Fill missing numeric values in the history with 0."""
    return cleaning.fill_numeric_zero(_read_history(spark, tables))


def clean_history(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the history for the mart: drop rows with invalid timestamps and fill missing numeric values with 0."""
    return cleaning.clean_history(_read_history(spark, tables))


def filter_province(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the history to the province with the most rows, breaking ties by name in ascending order."""
    history = _read_history(spark, tables)
    row_counts = (
        history.filter(isnotnull("province_name")).groupBy("province_name").count()
    )
    largest_province = row_counts.agg(
        min_by("province_name", struct(-col("count"), "province_name"))
    )
    return cleaning.filter_province(history, largest_province.scalar())


def sort_history(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the rows with valid timestamps by province, timestamp and arrival order."""
    return cleaning.sort_history(drop_invalid_timestamps(spark, tables), "row_id")


def sample_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 100 rows of the history file."""
    return cleaning.sample_rows(_read_history(spark, tables), "row_id")


def dedupe_keep_first(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate by province and valid timestamp, keeping the first row to arrive."""
    return merge.dedupe_keep_first(drop_invalid_timestamps(spark, tables), ["row_id"])


def union_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Union the stored and newly fetched rows by column name, keeping duplicates."""
    return merge.union_batches(
        cleaning.parse_times(_read_history(spark, tables)),
        _read_committed_rows(spark, tables),
    )


def merge_history(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all committable blocks in the log into the history, keeping one row per province and hour."""
    return merge.merge_history(
        _read_history(spark, tables),
        _read_committed_rows(spark, tables),
        ["row_id", *FETCH_ORDER],
    )


def _prepare_history_for_upload(spark: SparkSession, tables: str) -> DataFrame:
    deduped_df = merge.dedupe_keep_first(
        drop_invalid_timestamps(spark, tables), ["row_id"], for_sorting=True
    )
    return cleaning.nan_to_null(deduped_df).drop("row_id")


def upload_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Upload the deduplicated history to a new bucket in chunks, and read it back using the upload's manifest."""
    bucket = scratch_folder(spark, "bucket")
    uploads.upload_chunks(
        _prepare_history_for_upload(spark, tables), bucket, datetime.now()
    )
    return read_uploaded_history(spark, bucket).drop(*UPLOAD_ORDER)
