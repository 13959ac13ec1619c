"""Plan the collector's incremental requests. Progress is derived from the history, with no separate checkpoint."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
)

from meteomart.functions.times import date_key
from meteomart.operators.cleaning import drop_invalid_timestamps

# Backfill start date for a new province, and the maximum number of days per request.
FIRST_DATE = date(2000, 1, 1)
BLOCK_DAYS = 366


def high_water_marks(history: DataFrame) -> DataFrame:
    """Return the date of each province's latest valid timestamp as ``last_date``."""
    return (
        drop_invalid_timestamps(history.select("province_name", "observed_at"))
        .groupBy("province_name")
        .agg(date_key(F.max("observed_at")).alias("last_date"))
    )


def with_resume_dates(
    locations: DataFrame, history: DataFrame, first_date: date = FIRST_DATE
) -> DataFrame:
    """Add ``start_date``, the day after each location's high-water mark, even if its last day is incomplete."""
    start_date = coalesce(date_add("last_date", 1), lit(first_date))
    last_dates = high_water_marks(history)
    return locations.join(last_dates, "province_name", "left").withColumn(
        "start_date", start_date
    )


def last_full_day(as_of: date) -> date:
    """Return the last date collected by a run on ``as_of``."""
    return as_of - timedelta(days=1)


def pending_locations(locations: DataFrame, as_of: date) -> DataFrame:
    """Filter the output of :func:`with_resume_dates` to locations that are not up to date on ``as_of``."""
    return locations.filter(col("start_date") <= last_full_day(as_of))


def split_into_blocks(
    date_ranges: DataFrame, start: Column, end: Column, block_days: int
) -> DataFrame:
    """Split each location's non-empty date range into blocks of at most ``block_days``. All bounds are inclusive."""
    if block_days < 1:
        raise ValueError("block_days must be at least 1")
    offsets = sequence(lit(0), datediff(end, start), lit(block_days))
    block_start = date_add(start, col("_offset"))
    return date_ranges.withColumn("_offset", explode(offsets)).select(
        "province_name",
        "lat",
        "lon",
        block_start.alias("block_start"),
        least(date_add(block_start, block_days - 1), end).alias("block_end"),
    )


def missing_date_blocks(
    locations: DataFrame, as_of: date, block_days: int = BLOCK_DAYS
) -> DataFrame:
    """Return the date blocks to request for each row of :func:`with_resume_dates`, through the day before ``as_of``."""
    pending = pending_locations(locations, as_of)
    return split_into_blocks(
        pending, col("start_date"), lit(last_full_day(as_of)), block_days
    )
