"""Queries on the collector's request backlog and the archive API's responses."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from meteomart.operators import backlog, outcomes, progress, responses
from meteomart.sinks.history_store import append_history, read_history
from meteomart.sources.tables import read_table
from meteomart.storage import scratch_folder
from meteomart.streaming import ingest
from meteomart.streaming.rate_limits import CALL_KEY, RateLimitMonitor


def _read_attempts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archive_responses")


def latest_run_date(spark: SparkSession, tables: str) -> date:
    """Return the date of the latest logged run, or today if there is none."""
    return (
        _read_attempts(spark, tables).agg(F.max("run_date")).first()[0] or date.today()
    )


def high_water_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest date in the history for each province."""
    return backlog.high_water_marks(read_table(spark, tables, "weather_history"))


def resume_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date from which collection should resume for each location."""
    history = read_table(spark, tables, "weather_history")
    return backlog.with_resume_dates(read_table(spark, tables, "locations"), history)


def pending_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the locations whose history is out of date as of the latest logged run."""
    return backlog.pending_locations(
        resume_dates(spark, tables), latest_run_date(spark, tables)
    )


def missing_date_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Plan the requests needed to bring the history up to date as of the latest logged run."""
    return backlog.missing_date_blocks(
        resume_dates(spark, tables), latest_run_date(spark, tables)
    )


def validate_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the JSON body of each successful attempt."""
    return responses.validate_responses(_read_attempts(spark, tables))


def fetch_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each request's final outcome and backoff time under the retry policy."""
    return outcomes.fetch_outcomes(_read_attempts(spark, tables))


def committable_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Determine whether each requested block is committed, dropped or refetched."""
    requests = fetch_outcomes(spark, tables).drop(
        "attempts", "response_id", "http_status", "min_wait_seconds"
    )
    return outcomes.committable_blocks(requests)


def collector_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the requests, retries, backoff time and stopped provinces for each run."""
    return outcomes.collector_run_report(fetch_outcomes(spark, tables))


def collector_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Count each location's due days that were collected, never requested, skipped, or deferred to the next run."""
    attempts = _read_attempts(spark, tables)
    last_run_date = attempts.agg(F.max("run_date")).first()[0]
    fetched = outcomes.decode_committed_rows(attempts)
    return progress.collector_progress(
        resume_dates(spark, tables), attempts, fetched, last_run_date
    )


def usable_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logged responses that fulfilled a request with usable data."""
    return outcomes.usable_responses(
        _read_attempts(spark, tables), fetch_outcomes(spark, tables)
    )


def _read_usable_bodies(spark: SparkSession, tables: str) -> DataFrame:
    return usable_responses(spark, tables).select(
        "response_id", "province_name", "body"
    )


def decode_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the hourly records from all usable responses."""
    return responses.decode_hourly(_read_usable_bodies(spark, tables))


def decode_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the daily records from all usable responses."""
    return responses.decode_daily(_read_usable_bodies(spark, tables))


def attach_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Decode all usable responses into hourly history rows with the matching daily fields."""
    return responses.attach_daily(_read_usable_bodies(spark, tables))


def _split_into_batches(
    log_df: DataFrame, offset: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Simulate incremental arrival by splitting the log into up to ``num_batches`` ranges of an integer ``offset``."""
    min_offset, max_offset = log_df.agg(F.min(offset), F.max(offset)).first()
    if min_offset is None:
        return
    stride = (max_offset - min_offset) // num_batches + 1
    for start in range(min_offset, max_offset + 1, stride):
        yield log_df.filter(offset.between(start, min(start + stride - 1, max_offset)))


def ingest_available(
    spark: SparkSession, tables: str, num_batches: int = 2
) -> DataFrame:
    """Write the history, stream the logged runs into it with a restart after each batch, and read it back."""
    scratch_dir = scratch_folder(spark, "ingest")
    log_dir = f"{scratch_dir}/attempts"
    history_path = f"{scratch_dir}/history"
    append_history(
        read_table(spark, tables, "weather_history"), history_path, ["row_id"]
    )
    for batch_df in _split_into_batches(
        _read_attempts(spark, tables), unix_date("run_date"), num_batches
    ):
        batch_df.write.parquet(log_dir, mode="append")
        ingest.ingest_available(
            spark, log_dir, history_path, f"{scratch_dir}/checkpoint"
        )
    return read_history(spark, history_path)


def stream_rate_limit_monitor(
    spark: SparkSession, tables: str, num_batches: int = 3
) -> DataFrame:
    """Stream the log through the rate limit monitor with a restart after each batch, and return its periods table."""
    scratch_dir = scratch_folder(spark, "monitor")
    log_dir = f"{scratch_dir}/attempts"
    monitor = RateLimitMonitor(spark, scratch_dir)
    for batch_df in _split_into_batches(
        _read_attempts(spark, tables), col("response_id"), num_batches
    ):
        batch_df.select(*CALL_KEY).write.parquet(log_dir, mode="append")
        monitor.catch_up(log_dir)
    return monitor.periods()
