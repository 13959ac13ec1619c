"""The star schema: a daily fact table with location and date dimensions.

The ``by`` parameter lists the columns that identify a mart, so that multiple marts can be built together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count

from meteomart.functions.calendar import SEASONS, Seasons, date_attributes
from meteomart.functions.measures import cast_measure, zero_if_null
from meteomart.functions.times import date_key
from meteomart.operators.ranking import add_global_row_number
from meteomart.storage import store

# Maps each daily measure to its aggregate function and source column. Temperature extremes come from the
# archive's daily fields. Daily fields repeat on every hourly row, so precipitation is summed from the hourly field.
DAILY_MEASURES = {
    "avg_temp_c": (avg, "temperature_2m"),
    "max_temp_c": (F.max, "daily_temperature_2m_max"),
    "min_temp_c": (F.min, "daily_temperature_2m_min"),
    "avg_humidity_pct": (avg, "relative_humidity_2m"),
    "total_precipitation_mm": (F.sum, "precipitation"),
    "avg_wind_speed": (avg, "wind_speed_10m"),
    "max_gust_speed": (F.max, "wind_gusts_10m"),
    "avg_cloud_cover_pct": (avg, "cloud_cover"),
    "avg_pressure_hpa": (avg, "pressure_msl"),
}
FACT_COLUMNS = [
    "date_key",
    "province_name",
    "location_id",
    *DAILY_MEASURES,
    "weather_code",
    "record_count",
]


@dataclass(frozen=True)
class Star:
    location_dim: DataFrame
    date_dim: DataFrame
    weather_daily_facts: DataFrame


def aggregate_days(
    clean_df: DataFrame, float32: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the cleaned history to one fact row per province and date, without ``location_id``.

    This is the mart's only scan of the hourly rows. Partial aggregation runs before the shuffle, and downstream
    even the largest province has at most one row per calendar day.
    """
    return clean_df.groupBy(
        *by, date_key(col("observed_at")).alias("date_key"), "province_name"
    ).agg(
        *(
            agg_func(cast_measure(col(source_column), float32)).alias(name)
            for name, (agg_func, source_column) in DAILY_MEASURES.items()
        ),
        F.max("daily_weather_code").alias("weather_code"),
        count("*").alias("record_count"),
    )


def assign_location_ids(provinces: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign IDs from 1 by province name in code point order, nulls last. IDs shift when a name is added."""
    numbered = add_global_row_number(
        provinces, "location_id", *map(col, by), asc_nulls_last("province_name")
    )
    if not by:
        return numbered
    offsets = store(
        numbered.groupBy(*by).agg((F.min("location_id") - 1).alias("_shift"))
    )
    renumbered = numbered.join(offsets, list(by)).withColumn(
        "location_id", col("location_id") - col("_shift")
    )
    return renumbered.drop("_shift")


def location_dim(daily_facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the location dimension from :func:`aggregate_days`, with each province's ID and hourly row count."""
    provinces = daily_facts.groupBy(*by, "province_name").agg(
        F.sum("record_count").alias("record_count")
    )
    return assign_location_ids(provinces, by).select(
        *by, "location_id", "province_name", "record_count"
    )


def attach_calendar(df: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Add the date dimension's attributes. They are derived from ``date_key``, so no join is needed."""
    return df.withColumns(date_attributes(col("date_key"), seasons))


def date_dim(
    daily_facts: DataFrame, seasons: Seasons = SEASONS, by: Sequence[str] = ()
) -> DataFrame:
    """Build the date dimension from :func:`aggregate_days`. Dates without observations are not filled in."""
    return attach_calendar(daily_facts.select(*by, "date_key").distinct(), seasons)


def attach_location_id(
    df: DataFrame, locations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``location_id`` by joining on province name. Rows with a null name get a null ID.

    The dimension grows with the data, so the join strategy is left to Spark's auto-broadcast threshold.
    """
    return df.join(
        locations.select(*by, "province_name", "location_id"),
        [*by, "province_name"],
        "left",
    )


def build_star(daily_facts: DataFrame, by: Sequence[str] = ()) -> Star:
    """Build the three star schema tables from :func:`aggregate_days`, whose output is computed once and reused."""
    daily_facts = store(daily_facts)
    locations = location_dim(daily_facts, by)
    return Star(
        locations,
        date_dim(daily_facts, by=by),
        attach_location_id(daily_facts, locations, by).select(*by, *FACT_COLUMNS),
    )


def mart_statistics(daily_facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one summary row per mart: hourly row count, fact row count, province count and date range."""
    province_stats = daily_facts.groupBy(*by, "province_name").agg(
        F.sum("record_count").alias("hours"),
        count("*").alias("days"),
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
    )
    return province_stats.groupBy(*by).agg(
        zero_if_null(F.sum("hours")).alias("raw_weather_rows"),
        zero_if_null(F.sum("days")).alias("daily_facts_rows"),
        count("*").alias("provinces"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
