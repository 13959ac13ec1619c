"""Detect and fill gaps before a province's latest date, which the incremental daily run never backfills.

Window partitions are bounded by a province's calendar days or one month of its hours, regardless of row count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from meteomart.functions.measures import round_measure, zero_if_null
from meteomart.functions.times import (
    HOURS_PER_DAY,
    date_key,
    count_distinct_hours,
    epoch_hour,
    is_on_the_hour,
)
from meteomart.operators.backlog import BLOCK_DAYS, FIRST_DATE, split_into_blocks
from meteomart.operators.cleaning import drop_invalid_timestamps, has_reading
from meteomart.operators.neighbours import nearest_locations
from meteomart.operators.quality import VALID_RANGES
from meteomart.operators.responses import decode_hourly
from meteomart.storage import materialize

# Covers 6-hourly readings. Over longer gaps, linear interpolation misses the diurnal cycle.
MAX_GAP_HOURS = 5
_SEGMENT_HOURS = 30 * HOURS_PER_DAY


def _province_date_window() -> WindowSpec:
    return Window.partitionBy("province_name").orderBy("date_key")


def observed_days(history_df: DataFrame) -> DataFrame:
    """Count the distinct ``hours`` with a reading for each province and date present in the history."""
    observed_at = col("observed_at")
    return (
        drop_invalid_timestamps(history_df)
        .groupBy("province_name", date_key(observed_at).alias("date_key"))
        .agg(
            zero_if_null(count_distinct_hours(when(has_reading(), observed_at))).alias(
                "hours"
            )
        )
    )


def history_gaps(daily_df: DataFrame) -> DataFrame:
    """Return the inclusive ranges of missing dates between each province's dates in ``daily_df``."""
    return (
        daily_df.select(
            "province_name",
            date_add(lag("date_key").over(_province_date_window()), 1).alias(
                "gap_start"
            ),
            date_sub("date_key", 1).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .filter(isnotnull("province_name") & (col("missing_days") > 0))
    )


def plan_backfill_blocks(
    locations_df: DataFrame,
    history_df: DataFrame,
    first_date: date = FIRST_DATE,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Plan the fewest requests covering only missing or incomplete days from ``first_date`` to a location's last."""
    is_complete = col("hours") == HOURS_PER_DAY
    day = col("date_key")
    # A run includes incomplete days and their preceding gaps, and ends with any gap before the next complete day.
    runs_df = (
        observed_days(history_df)
        .filter(day >= first_date)
        .select(
            "province_name",
            count_if(is_complete)
            .over(_province_date_window().rowsBetween(Window.unboundedPreceding, -1))
            .alias("run"),
            coalesce(
                date_add(lag(day).over(_province_date_window()), 1), lit(first_date)
            ).alias("first_day"),
            when(is_complete, date_sub(day, 1)).otherwise(day).alias("last_day"),
        )
        .groupBy("province_name", "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .filter(col("first_day") <= col("last_day"))
    )
    return split_into_blocks(
        runs_df.join(locations_df, "province_name"),
        col("first_day"),
        col("last_day"),
        block_days,
    )


def incomplete_answers(responses_df: DataFrame) -> DataFrame:
    """Return the usable responses that have readings for fewer hours than requested.

    Partial responses count as successful, which is how gaps arise. The archive often returns only nulls for its
    most recent hours; those rows are stored as is, and only a backfill replaces them.
    """
    request_columns = ["response_id", "province_name", "block_start", "block_end"]
    in_block = col("date_key").between(col("block_start"), col("block_end"))
    reading_time = when(in_block & has_reading(), col("observed_at"))
    requested_hours = (datediff("block_end", "block_start") + 1).cast(
        "long"
    ) * HOURS_PER_DAY
    return (
        decode_hourly(responses_df.select(*request_columns, "body"))
        .groupBy(*request_columns, "date_key")
        .agg(zero_if_null(count_distinct_hours(reading_time)).alias("hours"))
        .groupBy(*request_columns)
        .agg(
            requested_hours.alias("asked_hours"), F.sum("hours").alias("answered_hours")
        )
        .filter(col("answered_hours") < col("asked_hours"))
    )


def impute_missing_days(
    locations_df: DataFrame, daily_df: DataFrame, donors: int = 3
) -> DataFrame:
    """Impute each date in a province's gaps from the daily facts of the nearest location with readings.

    Only the ``donors`` nearest locations are considered, since more distant readings are less representative.
    Dates that none of them covers are returned with a null donor.
    """
    measures = ["avg_temp_c", "total_precipitation_mm"]
    daily_df = materialize(daily_df.select("province_name", "date_key", *measures))
    offset = explode(sequence(lit(0), col("missing_days") - 1))
    missing_days_df = (
        history_gaps(daily_df)
        .join(nearest_locations(locations_df, donors), "province_name", "left")
        .withColumn("offset", offset)
        .withColumn("date_key", date_add("gap_start", "offset"))
    )
    donor_facts_df = daily_df.na.drop("all", subset=measures).select(
        col("province_name").alias("neighbour_name"),
        "date_key",
        struct(*measures).alias("facts"),
    )
    candidate = struct(
        "neighbour_rank",
        col("neighbour_name").alias("donor_name"),
        "distance_km",
        *(col(f"facts.{name}").alias(name) for name in measures),
    )
    return (
        missing_days_df.join(donor_facts_df, ["neighbour_name", "date_key"], "left")
        .groupBy("province_name", "date_key")
        .agg(F.min(when(isnotnull("facts"), candidate)).alias("best"))
        .select("province_name", "date_key", "best.*")
        .drop("neighbour_rank")
    )


def interpolate_temperatures(
    hourly_df: DataFrame, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Linearly interpolate the temperature for each hour in a short gap.

    ``hourly_df`` must be deduplicated; null or out-of-range temperatures also count as gaps. Gaps longer than
    ``max_gap_hours`` are left to :func:`plan_backfill_blocks` and :func:`impute_missing_days`.
    """
    observed_at = col("observed_at")
    temperature = col("temperature_2m")
    hour = col("hour")
    readings_df = (
        hourly_df.filter(isnotnull("province_name") & is_on_the_hour(observed_at))
        .filter(temperature.between(*VALID_RANGES["temperature_2m"]))
        .withColumn("hour", epoch_hour(observed_at))
    )
    # Replicate each segment's trailing readings into the next to cover gaps that cross the boundary.
    segment, lookahead_segment = (
        floor((hour + offset) / _SEGMENT_HOURS) for offset in (0, max_gap_hours + 1)
    )
    segment_window = Window.partitionBy("province_name", "stretch").orderBy("hour")
    gap_hours = col("hole_hours")
    hours_back = col("hours_back")
    estimate = temperature + (col("before") - temperature) * hours_back / (
        gap_hours + 1
    )
    return (
        readings_df.withColumn("stretch", explode(sequence(segment, lookahead_segment)))
        .withColumn("hole_hours", hour - lag(hour).over(segment_window) - 1)
        .withColumn("before", lag(temperature).over(segment_window))
        .filter((col("stretch") == segment) & gap_hours.between(1, max_gap_hours))
        .withColumn("hours_back", explode(sequence(lit(1), gap_hours)))
        .select(
            "province_name",
            (observed_at - make_dt_interval(hours=hours_back)).alias("observed_at"),
            round_measure(estimate).alias("temperature_2m"),
            "hole_hours",
        )
    )
