"""The mart's three analytic views. Each reads the daily facts of one mart, or of multiple marts keyed on ``by``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc

from meteomart.functions.calendar import SEASONS, Seasons
from meteomart.functions.measures import rainy_days, rainy_percentage, round_measure
from meteomart.operators.star import Star, attach_calendar

MOVING_MEAN_DAYS = 30

# Primary key columns of each published table and view.
OBJECT_KEYS = {
    "location_dim": ("province_name",),
    "date_dim": ("date_key",),
    "weather_daily_facts": ("province_name", "date_key"),
    "weather_monthly_summary": ("province_name", "year", "month"),
    "temperature_trends": ("province_name", "date_key"),
    "rainfall_patterns": ("province_name", "year", "month"),
}


def weather_monthly_summary(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate by province and month. Averages are over daily means, and ``num_days`` counts observed days."""
    measures = {
        "avg_temperature": avg("avg_temp_c"),
        "max_temperature": F.max("max_temp_c"),
        "min_temperature": F.min("min_temp_c"),
        "avg_humidity": avg("avg_humidity_pct"),
        "total_precipitation": F.sum("total_precipitation_mm"),
        "avg_wind_speed": avg("avg_wind_speed"),
        "avg_cloud_cover": avg("avg_cloud_cover_pct"),
    }
    return (
        attach_calendar(facts)
        .groupBy(*by, "year", "month", "province_name")
        .agg(
            count("*").alias("num_days"),
            *(round_measure(measure).alias(name) for name, measure in measures.items()),
        )
    )


def temperature_trends(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return daily temperatures per province with trailing moving averages of temperature and precipitation.

    Each average covers the last 30 *observed* days, so it extends further back when dates are missing. A window
    partition holds one row per calendar day, regardless of the province's hourly row count.
    """
    window = (
        Window.partitionBy(*by, "province_name")
        .orderBy("date_key")
        .rowsBetween(1 - MOVING_MEAN_DAYS, 0)
    )
    return attach_calendar(facts).select(
        *by,
        "date_key",
        "year",
        "month",
        "province_name",
        "avg_temp_c",
        round_measure(avg("avg_temp_c").over(window)).alias("temp_30day_ma"),
        "max_temp_c",
        "min_temp_c",
        round_measure(avg("total_precipitation_mm").over(window)).alias(
            "precip_30day_ma"
        ),
    )


def rainfall_patterns(
    facts: DataFrame, seasons: Seasons = SEASONS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rainfall by province, month and season: total, daily mean, and rainy day count and percentage."""
    precipitation = col("total_precipitation_mm")
    return (
        attach_calendar(facts, seasons)
        .groupBy(*by, "year", "month", "season", "province_name")
        .agg(
            count("*").alias("num_days"),
            round_measure(F.sum(precipitation)).alias("total_rainfall"),
            round_measure(avg(precipitation)).alias("avg_daily_rainfall"),
            rainy_days(precipitation).alias("rainy_days"),
            round_measure(rainy_percentage(precipitation)).alias("rainy_days_pct"),
        )
    )


def build_mart_objects(star: Star, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Return the three tables and three views that the mart publishes, keyed by name."""
    facts = star.weather_daily_facts
    return {
        "location_dim": star.location_dim,
        "date_dim": star.date_dim,
        "weather_daily_facts": facts,
        "weather_monthly_summary": weather_monthly_summary(facts, by),
        "temperature_trends": temperature_trends(facts, by),
        "rainfall_patterns": rainfall_patterns(facts, by=by),
    }


def sort_for_export(object_name: str, df: DataFrame) -> DataFrame:
    """Sort a mart object for export: the date dimension by date, and trends by province, then date descending."""
    if object_name == "date_dim":
        return df.orderBy("date_key")
    if object_name == "temperature_trends":
        return df.orderBy(asc_nulls_last("province_name"), desc("date_key"))
    return df
