"""Per-province climate statistics: monthly anomalies, wet and dry spells, rainfall maxima and warming trends.

All operators expect deduplicated history and never treat a missing reading as zero. Window partitions hold at most
one row per calendar day for a province, or three months of its hourly rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    median,
    month,
    posexplode_outer,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
)

from meteomart.functions.measures import is_present, round_measure
from meteomart.functions.times import (
    HOURS_PER_DAY,
    date_key,
    epoch_hour,
    is_on_the_hour,
)
from meteomart.operators.quality import VALID_RANGES
from meteomart.operators.star import attach_calendar

NORMAL_YEARS = 30
RAIN_DURATIONS = (1, 3, 6, 12, 24, 72)
MIN_DAYS_PER_MONTH = 15

# The sparsest periods of the history have one reading per 6-hour quarter of the day.
_QUARTERS, _QUARTER_HOURS = 4, 6


def aggregate_daily_readings(hourly_df: DataFrame) -> DataFrame:
    """Aggregate in-range, on-the-hour readings by province and date, excluding null provinces.

    ``rain_hours`` counts the hours with a precipitation reading, and ``measured_rain_mm`` sums those readings.
    ``avg_temp_c`` and ``total_precipitation_mm`` are full-day estimates regardless of sampling frequency: each
    quarter of the day is weighted equally, and they are null if any quarter has no reading.
    """
    observed_at = col("observed_at")

    def valid_reading(name: str) -> Column:
        return when(
            is_on_the_hour(observed_at) & col(name).between(*VALID_RANGES[name]),
            col(name),
        ).alias(name)

    def mean_of_quarters(name: str) -> Column:
        return (
            sum(
                avg(when(col("quarter") == quarter, col(name)))
                for quarter in range(_QUARTERS)
            )
            / _QUARTERS
        )

    return (
        hourly_df.filter(isnotnull("province_name"))
        .select(
            "province_name",
            date_key(observed_at).alias("date_key"),
            floor(F.hour(observed_at) / _QUARTER_HOURS).alias("quarter"),
            valid_reading("temperature_2m"),
            valid_reading("precipitation"),
        )
        .groupBy("province_name", "date_key")
        .agg(
            mean_of_quarters("temperature_2m").alias("avg_temp_c"),
            (mean_of_quarters("precipitation") * HOURS_PER_DAY).alias(
                "total_precipitation_mm"
            ),
            F.sum("precipitation").alias("measured_rain_mm"),
            count("precipitation").alias("rain_hours"),
        )
    )


def monthly_anomalies(
    daily_df: DataFrame, normal_years: int = NORMAL_YEARS
) -> DataFrame:
    """Compute monthly temperature and rainfall anomalies per province from :func:`aggregate_daily_readings` output.

    Daily rainfall is 24 times the mean hourly reading. The climate normal is the mean of the same calendar month over
    the preceding ``normal_years``, so published values do not change when later months arrive. ``years_compared``
    counts the baseline years present in the history; if there are none, the anomalies are null.
    """
    baseline_window = (
        Window.partitionBy("province_name", "month")
        .orderBy("year")
        .rangeBetween(-normal_years, -1)
    )
    temperature = col("temperature")
    rain = col("rain")
    return (
        attach_calendar(daily_df)
        .groupBy("year", "month", "province_name")
        .agg(
            count("*").alias("num_days"),
            F.sum("rain_hours").alias("rain_hours"),
            avg("avg_temp_c").alias("temperature"),
            try_divide(
                F.sum("measured_rain_mm") * HOURS_PER_DAY, F.sum("rain_hours")
            ).alias("rain"),
        )
        .select(
            "year",
            "month",
            "province_name",
            "num_days",
            "rain_hours",
            count("*").over(baseline_window).alias("years_compared"),
            round_measure(temperature).alias("avg_temperature"),
            round_measure(temperature - avg(temperature).over(baseline_window)).alias(
                "temperature_anomaly"
            ),
            round_measure(rain).alias("avg_daily_rainfall"),
            round_measure(rain - avg(rain).over(baseline_window)).alias(
                "rainfall_anomaly"
            ),
        )
    )


def rain_spells(daily_df: DataFrame) -> DataFrame:
    """Find each province's runs of consecutive rainy or dry days in :func:`aggregate_daily_readings` output.

    A day is rainy if any rain was measured, but dry only if all 24 hours were measured. Any other date ends a spell,
    so a data gap is never reported as a drought. ``total_rainfall`` covers only the measured ``rain_hours``.
    """
    rain = col("measured_rain_mm")
    # Gaps and islands: the date minus the row number is constant within a spell, so it serves as the spell ID.
    row_number = F.row_number().over(
        Window.partitionBy("province_name", "is_rainy").orderBy("date_key")
    )
    return (
        daily_df.filter((rain > 0) | (col("rain_hours") == HOURS_PER_DAY))
        .withColumn("is_rainy", rain > 0)
        .withColumn("spell", unix_date("date_key") - row_number)
        .groupBy("province_name", "is_rainy", "spell")
        .agg(
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
            count("*").alias("num_days"),
            F.sum("rain_hours").alias("rain_hours"),
            round_measure(F.sum(rain)).alias("total_rainfall"),
        )
        .drop("spell")
    )


def _quarter_number(timestamp: Column) -> Column:
    return 4 * year(timestamp) + F.quarter(timestamp) - 1


def rain_intensity_maxima(
    hourly_df: DataFrame, durations: tuple[int, ...] = RAIN_DURATIONS
) -> DataFrame:
    """Compute each province's annual maximum rolling rainfall for each of the ``durations``, given in hours.

    A span is valid only if every hour has a non-negative reading, and is assigned to the year in which it ends.
    ``spans`` counts the valid spans, and ``last_hour`` is the end of the earliest one that reaches ``max_rain_mm``.
    """
    observed_at = col("observed_at")
    hour = col("hour")
    rain = col("rain")
    # Partition by calendar quarter: above 4,096 rows a window uses a spillable buffer that every lag reopens.
    # Replicate each quarter's trailing hours into the next to cover spans that cross the boundary.
    max_span_end = observed_at + make_dt_interval(hours=lit(max(durations) - 1))
    quarters = sequence(_quarter_number(observed_at), _quarter_number(max_span_end))
    readings_df = (
        hourly_df.filter(isnotnull("province_name") & is_on_the_hour(observed_at))
        .filter(is_present(col("precipitation")) & (col("precipitation") >= 0))
        # Use decimals so that subtracting two running totals gives the exact sum of the hours between them.
        .withColumns(
            {
                "hour": epoch_hour(observed_at),
                "rain": col("precipitation").try_cast("decimal(28,12)"),
            }
        )
        .select(
            "province_name", observed_at, hour, rain, explode(quarters).alias("quarter")
        )
        .filter(rain.isNotNull())
    )
    quarter_window = Window.partitionBy("province_name", "quarter").orderBy("hour")
    total = col("total")

    def rolling_rainfall(length: int) -> Column:
        is_contiguous = hour - lag(hour, length - 1).over(quarter_window) == length - 1
        rainfall = (
            total
            - lag(total, length - 1).over(quarter_window)
            + lag(rain, length - 1).over(quarter_window)
        )
        return when(is_contiguous, round_measure(rainfall).cast("double"))

    def summarize_duration(index: int, length: int) -> Column:
        rainfall = col(f"fallen_{index}")
        wettest_span = F.max(
            when(
                rainfall.isNotNull(),
                struct(rainfall.alias("fallen"), -hour, observed_at),
            )
        )
        return struct(
            lit(length).alias("duration_hours"),
            count(rainfall).alias("spans"),
            wettest_span.alias("heaviest"),
        )

    running_total = F.sum(rain).over(
        quarter_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        readings_df.withColumn("total", running_total.cast("decimal(33,12)"))
        .withColumns(
            {
                f"fallen_{index}": rolling_rainfall(length)
                for index, length in enumerate(durations)
            }
        )
        .filter(col("quarter") == _quarter_number(observed_at))
        # Rows are already sorted by the window, so aggregating by quarter needs no extra sort.
        .groupBy("province_name", "quarter")
        .agg(
            array(
                *(summarize_duration(*duration) for duration in enumerate(durations))
            ).alias("summaries")
        )
        .select(
            "province_name",
            floor(col("quarter") / 4).alias("year"),
            inline("summaries"),
        )
        .filter(col("spans") > 0)
        .groupBy("province_name", "year", "duration_hours")
        .agg(F.sum("spans").alias("spans"), F.max("heaviest").alias("heaviest"))
        .select(
            "province_name",
            "year",
            "duration_hours",
            "spans",
            col("heaviest.fallen").alias("max_rain_mm"),
            col("heaviest.observed_at").alias("last_hour"),
        )
    )


def warming_trends(hourly_df: DataFrame) -> DataFrame:
    """Estimate each province's temperature trend per decade with the seasonal Theil-Sen estimator.

    Only readings at 00:00, 06:00, 12:00 and 18:00 are used, so sparse and hourly periods are comparable. A valid day
    has all four, and a valid month has at least ``MIN_DAYS_PER_MONTH`` valid days. Each pair of years gives one slope
    per calendar month that is valid in both. The trend is the median of the ``slopes``, or null if there are none.
    """
    observed_at = col("observed_at")
    temperature = col("temperature")
    is_synoptic = (
        is_on_the_hour(observed_at)
        & (F.hour(observed_at) % _QUARTER_HOURS == 0)
        & is_present(col("temperature_2m"))
    )
    reading = when(is_synoptic, col("temperature_2m"))
    monthly_df = (
        hourly_df.filter(isnotnull("province_name"))
        .groupBy("province_name", date_key(observed_at).alias("date_key"))
        .agg(when(count(reading) == _QUARTERS, avg(reading)).alias("temperature"))
        .groupBy(
            "province_name",
            year("date_key").alias("year"),
            month("date_key").alias("month"),
        )
        .agg(
            when(count(temperature) >= MIN_DAYS_PER_MONTH, avg(temperature)).alias(
                "temperature"
            )
        )
    )
    # Each month pairs only with the same month of prior years, so slopes are bounded by years, not data volume.
    prior_window = (
        Window.partitionBy("province_name", "month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_years = collect_list(
        when(temperature.isNotNull(), struct("year", temperature))
    ).over(prior_window)
    slopes = transform(
        "earlier",
        lambda prev: (temperature - prev["temperature"]) / (col("year") - prev["year"]),
    )
    return (
        monthly_df.withColumn("earlier", prior_years)
        .select(
            "province_name",
            temperature,
            posexplode_outer(slopes).alias("partner", "slope"),
        )
        .groupBy("province_name")
        .agg(
            count(when(coalesce("partner", lit(0)) == 0, temperature)).alias(
                "months_used"
            ),
            count("slope").alias("slopes"),
            round_measure(10 * median("slope"), 3).alias("trend_c_per_decade"),
        )
    )
