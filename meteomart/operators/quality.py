"""Data quality checks for issues the mart does not fix: invalid readings, ignored revisions, name variants, zero fill."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    atan2,
    avg,
    coalesce,
    col,
    collate,
    cos,
    count,
    count_if,
    degrees,
    equal_null,
    greatest,
    hypot,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    pmod,
    radians,
    regexp_replace,
    sin,
    struct,
    trim,
    trunc,
    when,
)

from meteomart.functions.measures import null_if_nan, round_measure, zero_if_null
from meteomart.functions.times import HOURS_PER_DAY, date_key, is_on_the_hour
from meteomart.operators.cleaning import (
    clean_history,
    drop_invalid_timestamps,
    nan_to_null,
    parse_times,
)
from meteomart.operators.lookups import prefilter_by_keys
from meteomart.operators.merge import (
    count_rows_per_day,
    deduplicate_by_arrival,
    split_by_days,
)
from meteomart.operators.neighbours import nearest_locations
from meteomart.operators.star import attach_calendar
from meteomart.schema import CLOCK_COLUMNS, FIELD_COLUMNS, HISTORY_KEY
from meteomart.storage import materialize, store

# Physically possible range of each hourly field, in that field's unit. Both bounds are inclusive.
VALID_RANGES = {
    "weather_code": (0, 99),
    "temperature_2m": (-90, 60),
    "relative_humidity_2m": (0, 100),
    "dew_point_2m": (-100, 40),
    "apparent_temperature": (-110, 85),
    "pressure_msl": (850, 1090),
    "surface_pressure": (300, 1090),
    "precipitation": (0, 420),
    "cloud_cover": (0, 100),
    "cloud_cover_low": (0, 100),
    "cloud_cover_mid": (0, 100),
    "cloud_cover_high": (0, 100),
    "wind_speed_10m": (0, 115),
    "wind_speed_100m": (0, 150),
    "wind_direction_10m": (0, 360),
    "wind_direction_100m": (0, 360),
    "wind_gusts_10m": (0, 115),
    "shortwave_radiation": (0, 1500),
    "sunshine_duration": (0, 3600),
    "et0_fao_evapotranspiration": (0, 3),
    "vapour_pressure_deficit": (0, 20),
}

_MEGAJOULES_PER_WATT_HOUR = 0.0036
_FULL_CIRCLE_DEGREES = 360


@dataclass(frozen=True)
class Derivation:
    """Rule for deriving a daily field from hourly ``sources``, with a tolerance for the archive's rounding."""

    aggregate: Callable[..., Column]
    sources: tuple[str, ...]
    tolerance: float


def _count_rainy_hours(rain: str) -> Column:
    return count_if(col(rain) > 0)


def _total_energy_mj(power: str) -> Column:
    return F.sum(power) * _MEGAJOULES_PER_WATT_HOUR


def _prevailing_direction(direction: str, speed: str) -> Column:
    """Return the direction of the summed wind vectors, or null if they mostly cancel and rounding could distort it."""
    east, north = (
        F.sum(col(speed) * trig_fn(radians(direction))) for trig_fn in (sin, cos)
    )
    return when(
        hypot(east, north) > F.sum(speed) / 2,
        pmod(degrees(atan2(east, north)), _FULL_CIRCLE_DEGREES),
    )


# All daily fields except sunrise, sunset and daylight duration, which cannot be derived from hourly fields.
DERIVED_DAILY_FIELDS = {
    "daily_weather_code": Derivation(F.max, ("weather_code",), 0),
    "daily_temperature_2m_max": Derivation(F.max, ("temperature_2m",), 0.1),
    "daily_temperature_2m_min": Derivation(F.min, ("temperature_2m",), 0.1),
    "daily_temperature_2m_mean": Derivation(avg, ("temperature_2m",), 0.1),
    "daily_apparent_temperature_max": Derivation(F.max, ("apparent_temperature",), 0.1),
    "daily_apparent_temperature_min": Derivation(F.min, ("apparent_temperature",), 0.1),
    "daily_apparent_temperature_mean": Derivation(avg, ("apparent_temperature",), 0.1),
    "daily_precipitation_sum": Derivation(F.sum, ("precipitation",), 1.25),
    "daily_precipitation_hours": Derivation(_count_rainy_hours, ("precipitation",), 0),
    "daily_sunshine_duration": Derivation(F.sum, ("sunshine_duration",), 12.5),
    "daily_shortwave_radiation_sum": Derivation(
        _total_energy_mj, ("shortwave_radiation",), 0.05
    ),
    "daily_wind_speed_10m_max": Derivation(F.max, ("wind_speed_10m",), 0.1),
    "daily_wind_gusts_10m_max": Derivation(F.max, ("wind_gusts_10m",), 0.1),
    "daily_wind_direction_10m_dominant": Derivation(
        _prevailing_direction, ("wind_direction_10m", "wind_speed_10m"), 5
    ),
    "daily_relative_humidity_2m_mean": Derivation(avg, ("relative_humidity_2m",), 1),
    "daily_dew_point_2m_mean": Derivation(avg, ("dew_point_2m",), 0.1),
    "daily_cloud_cover_mean": Derivation(avg, ("cloud_cover",), 1),
    "daily_surface_pressure_mean": Derivation(avg, ("surface_pressure",), 0.1),
    "daily_et0_fao_evapotranspiration": Derivation(
        F.sum, ("et0_fao_evapotranspiration",), 0.13
    ),
}

# A daily mean is an outlier if it is more than this many degrees above or below all of its neighbours.
OUTLIER_DEGREES = 5.0


def impossible_readings(history: DataFrame) -> DataFrame:
    """Return one row per hourly value outside ``VALID_RANGES``. Missing values are not reported."""
    out_of_range_values = [
        when(~null_if_nan(col(name)).between(low, high), col(name)).alias(name)
        for name, (low, high) in VALID_RANGES.items()
    ]
    return (
        history.select(*HISTORY_KEY, *out_of_range_values)
        .filter(coalesce(*VALID_RANGES).isNotNull())
        .transform(parse_times)
        .unpivot(list(HISTORY_KEY), list(VALID_RANGES), "field", "value")
        .filter(isnotnull("value"))
    )


def find_ignored_revisions(history: DataFrame, row_id_col: str) -> DataFrame:
    """Return every field where a later duplicate of an hour differs from the first row, which a merge keeps.

    Numbers are reported as ``kept_value`` and ``revised_value``, sunrise and sunset as ``kept_text`` and
    ``revised_text``. ``row_id_col`` must be unique and increase in arrival order; it identifies the later duplicate.
    Days with duplicates are detected from the keys alone. Only their rows are shuffled, for a join that can split
    a heavily duplicated key across tasks.
    """
    hourly_rows = drop_invalid_timestamps(
        history.select(*HISTORY_KEY, row_id_col, *FIELD_COLUMNS)
    )
    duplicate_candidates, _ = split_by_days(
        hourly_rows, count_rows_per_day(hourly_rows).filter(col("surplus") > 0)
    )
    versions = store(nan_to_null(duplicate_candidates))
    first_versions = deduplicate_by_arrival(versions, [row_id_col]).toDF(
        *(f"first_{name}" for name in versions.columns)
    )
    join_condition = [
        col(name).eqNullSafe(col(f"first_{name}")) for name in HISTORY_KEY
    ]

    def diff_field(name: str) -> Column:
        field_pair = (col(f"first_{name}"), col(name))
        null_pair = (lit(None), lit(None))
        values, texts = (
            (null_pair, field_pair)
            if name in CLOCK_COLUMNS
            else (field_pair, null_pair)
        )
        revision = struct(
            lit(name).alias("field"),
            *(
                value.cast("double").alias(f"{prefix}_value")
                for prefix, value in zip(("kept", "revised"), values)
            ),
            *(
                text.cast("string").alias(f"{prefix}_text")
                for prefix, text in zip(("kept", "revised"), texts)
            ),
        )
        return when(~equal_null(*field_pair), revision)

    return (
        versions.join(first_versions.hint("merge"), join_condition)
        .filter(col(row_id_col) != col(f"first_{row_id_col}"))
        .select(
            *HISTORY_KEY,
            row_id_col,
            inline(array_compact(array(*map(diff_field, FIELD_COLUMNS)))),
        )
    )


def daily_field_mismatches(history: DataFrame) -> DataFrame:
    """Find daily fields of a deduplicated history that differ from their hourly aggregate, given all 24 hours.

    The mart takes temperature extremes from the daily fields but means from the hourly values, so a mismatched
    day can show a mean above its maximum. If a day's rows have conflicting daily values, each one is checked.

    Each day aggregates to a fixed-size row, which avoids a sort. Only days with conflicting values are read again.
    """

    def build_comparison(name: str, rule: Derivation) -> Column:
        is_complete = sum(
            count(source) for source in rule.sources
        ) == HOURS_PER_DAY * len(rule.sources)
        return struct(
            lit(name).alias("field"),
            F.min(col(name).cast("double")).alias("lowest"),
            F.max(col(name).cast("double")).alias("highest"),
            when(is_complete, rule.aggregate(*rule.sources))
            .cast("double")
            .alias("hourly_value"),
            lit(float(rule.tolerance)).alias("tolerance"),
            lit(rule.aggregate is _prevailing_direction).alias("is_angle"),
        )

    abs_diff = F.abs(col("stated_value") - col("hourly_value"))
    error = when(
        col("is_angle"), least(abs_diff, F.abs(_FULL_CIRCLE_DEGREES - abs_diff))
    ).otherwise(abs_diff)
    is_mismatch = round_measure(error) > col("tolerance")
    has_conflict = col("lowest") != col("highest")
    observed_at = col("observed_at")
    day_keys = ["province_name", "date_key"]
    hourly_rows = (
        nan_to_null(history)
        .filter(is_on_the_hour(observed_at))
        .withColumn("date_key", date_key(observed_at))
    )
    candidates = store(
        hourly_rows.groupBy(*day_keys)
        .agg(
            array(
                *(build_comparison(*field) for field in DERIVED_DAILY_FIELDS.items())
            ).alias("comparisons")
        )
        .select(*day_keys, inline("comparisons"))
        .withColumns(
            {
                "hourly_value": round_measure(col("hourly_value")),
                "stated_value": col("lowest"),
            }
        )
        .filter(isnotnull("hourly_value") & (has_conflict | is_mismatch))
    )
    conflicts = candidates.filter(has_conflict).drop("stated_value")
    if not conflicts.isEmpty():
        daily_values = (
            prefilter_by_keys(hourly_rows, conflicts, day_keys)
            .select(
                *day_keys, *(col(name).cast("double") for name in DERIVED_DAILY_FIELDS)
            )
            .unpivot(day_keys, list(DERIVED_DAILY_FIELDS), "field", "value")
            .dropna(subset="value")
            .distinct()
            .toDF(*(f"stated_{name}" for name in (*day_keys, "field", "value")))
        )
        join_condition = [
            col(name).eqNullSafe(col(f"stated_{name}")) for name in (*day_keys, "field")
        ]
        candidates = candidates.filter(~has_conflict).union(
            conflicts.join(daily_values, join_condition).select(candidates.columns)
        )
    return candidates.filter(is_mismatch).select(
        *day_keys, "field", "stated_value", "hourly_value"
    )


def neighbour_deviations(
    locations: DataFrame,
    daily_rows: DataFrame,
    threshold_degrees: float = OUTLIER_DEGREES,
) -> DataFrame:
    """Compute how far each daily mean temperature is above or below all nearest neighbours; 0 if within their range.

    Neighbours may be at different elevations, so each one's temperature is first offset by the pair's median
    difference for that month. A day is compared only if at least two neighbours have data for it, since a single
    neighbour could itself be wrong. Deviations beyond ``threshold_degrees`` are flagged as outliers.
    """
    temperatures = materialize(
        daily_rows.select("province_name", "date_key", "avg_temp_c").na.drop()
    )
    neighbour_temperatures = temperatures.toDF(
        "neighbour_name", "date_key", "neighbour_temp_c"
    )
    difference = col("avg_temp_c") - col("neighbour_temp_c")
    pair_month_window = Window.partitionBy(
        "province_name", "neighbour_name", trunc("date_key", "month")
    )
    min_deviation = F.min("deviation")
    max_deviation = F.max("deviation")
    return (
        temperatures.join(nearest_locations(locations), "province_name")
        .join(neighbour_temperatures, ["neighbour_name", "date_key"])
        .withColumn(
            "deviation",
            difference - percentile(difference, 0.5).over(pair_month_window),
        )
        .groupBy("province_name", "date_key")
        .agg(
            round_measure(F.max("avg_temp_c")).alias("avg_temp_c"),
            count("*").alias("neighbours"),
            round_measure(
                when(min_deviation > 0, min_deviation)
                .when(max_deviation < 0, max_deviation)
                .otherwise(0)
            ).alias("deviation"),
        )
        .filter(col("neighbours") >= 2)
        .withColumn("is_outlier", F.abs("deviation") > threshold_degrees)
    )


def reconcile_uploads(uploaded: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile ``uploaded`` rows against a deduplicated ``history`` and count them by bucket and match status.

    A row is ``unkeyed`` if it has no province or valid timestamp, ``unstored`` if its hour is not in the history,
    ``differing`` if any of its 43 fields has a different value, and ``matching`` otherwise. Fields missing from the
    upload do not count as differences, since chunks may lack entire columns. History days that are in no bucket
    are filtered out before the shuffle.
    """
    uploaded = store(uploaded.select("bucket_name", *HISTORY_KEY, *FIELD_COLUMNS))
    relevant_history, _ = split_by_days(history, count_rows_per_day(uploaded))
    stored = relevant_history.select(
        *(col(name).alias(f"stored_{name}") for name in (*HISTORY_KEY, *FIELD_COLUMNS))
    )
    # Collapse exact duplicates first. Null-safe keys force a separate shuffle on each side of the join, so
    # adaptive query execution can split an hour with many distinct versions.
    distinct_uploads = uploaded.groupBy(
        "bucket_name", *HISTORY_KEY, *FIELD_COLUMNS
    ).agg(count("*").alias("copies"))
    join_condition = [
        col(name).eqNullSafe(col(f"stored_{name}")) for name in HISTORY_KEY
    ]
    differences = (
        isnotnull(name) & ~col(name).eqNullSafe(col(f"stored_{name}"))
        for name in FIELD_COLUMNS
    )
    match_status = (
        when(isnull("province_name") | isnull("observed_at"), "unkeyed")
        .when(isnull("stored_observed_at"), "unstored")
        .when(greatest(*differences), "differing")
        .otherwise("matching")
    )
    counts = (
        F.sum(when(col("finding") == status, col("copies")).otherwise(0)).alias(
            f"{status}_rows"
        )
        for status in ("matching", "differing", "unstored", "unkeyed")
    )
    return (
        distinct_uploads.join(stored, join_condition, "left")
        .withColumn("finding", match_status)
        .groupBy("bucket_name")
        .agg(F.sum("copies").alias("uploaded_rows"), *counts)
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name so that comparisons ignore case, spacing and Unicode form but remain accent-sensitive."""
    return collate(trim(regexp_replace(name, r"[\s\p{Z}]+", " ")), "vi_CI")


def respelled_provinces(locations: DataFrame, history: DataFrame) -> DataFrame:
    """Find names in the history that are not saved locations. The mart shows each as a separate province.

    ``saved_name`` is the saved location with the same normalized name, if there is one.
    """
    name = col("province_name")
    saved_names = locations.groupBy(_normalize_name(name).alias("spelling")).agg(
        F.min(name).alias("saved_name")
    )
    return (
        history.filter(name.isNotNull())
        .groupBy(name)
        .agg(count("*").alias("record_count"))
        .join(locations, "province_name", "left_anti")
        .withColumn("spelling", _normalize_name(name))
        .join(saved_names, "spelling", "left")
        .select(name, "saved_name", "record_count")
    )


def zero_fill_bias(history: DataFrame) -> DataFrame:
    """Compute the bias in the monthly mean from filling missing temperatures with 0, for each affected month."""
    temperature = col("temperature_2m")
    daily_stats = (
        clean_history(history.select(*HISTORY_KEY, temperature), missing="skip")
        .groupBy("province_name", date_key(col("observed_at")).alias("date_key"))
        .agg(
            count_if(temperature.isNull()).alias("missing_readings"),
            avg(zero_if_null(temperature)).alias("with_zeros"),
            avg(temperature).alias("without"),
        )
    )
    return (
        attach_calendar(daily_stats)
        .groupBy("year", "month", "province_name")
        .agg(
            F.sum("missing_readings").alias("missing_readings"),
            round_measure(avg("with_zeros")).alias("avg_temperature"),
            round_measure(avg("without")).alias("avg_present_temperature"),
            round_measure(avg("with_zeros") - avg("without")).alias("bias"),
        )
        .filter(col("missing_readings") > 0)
    )
