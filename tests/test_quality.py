import json
import unicodedata
from datetime import date, datetime, timedelta

from pyspark.sql.functions import lit

from meteomart.operators import gaps, quality
from meteomart.operators.cleaning import (
    clean_history,
    drop_invalid_timestamps,
    parse_times,
)
from meteomart.operators.merge import dedupe_keep_first
from meteomart.operators.star import aggregate_days
from meteomart.schema import (
    CLOCK_COLUMNS,
    FIELD_COLUMNS,
    HOURLY_LABELS,
    LOCATION_SCHEMA,
)
from tests.builders import (
    attempt,
    attempt_log,
    raw_history,
    table,
    temperature,
    collect_sorted_tuples,
)

NAN = float("nan")


def day(province, day_of_month, hours=range(24), **values):
    return [
        (province, f"2024-01-{day_of_month:02} {hour:02}:00", values) for hour in hours
    ]


def with_constant_temperature(*rows):
    return [(province, time, temperature(20)) for province, time, *_ in rows]


def clean_and_deduplicate(history_df):
    return dedupe_keep_first(drop_invalid_timestamps(history_df), ["row_id"])


def equator_locations(spark, *names):
    return table(
        spark,
        LOCATION_SCHEMA,
        [(name, 0.0, float(lon)) for lon, name in enumerate(names)],
    )


def history_with_gaps(spark):
    rows = with_constant_temperature(
        *day("A", 1, range(5, 24)),
        *day("A", 2),
        *day("A", 3),
        *day("A", 6, [0] * 24),
        *day("A", 9),
        *day("A", 11),
        *day("A", 12, range(23)),
        *day("B", 1),
        *day("B", 2),
        *day("unsaved", 1),
        *day("unsaved", 3),
        *day(None, 1),
        *day(None, 3),
    )
    return raw_history(spark, *rows)


def test_gaps_are_consecutive_missing_dates_per_non_null_province(spark):
    gaps_df = gaps.history_gaps(gaps.observed_days(history_with_gaps(spark)))
    assert collect_sorted_tuples(
        gaps_df.selectExpr(
            "province_name", "day(gap_start)", "day(gap_end)", "missing_days"
        )
    ) == [
        ("A", 4, 5, 2),
        ("A", 7, 8, 2),
        ("A", 10, 10, 1),
        ("unsaved", 2, 2, 1),
    ]


def test_backfill_merges_missing_and_incomplete_days_and_skips_complete_days(spark):
    blocks_df = gaps.plan_backfill_blocks(
        equator_locations(spark, "A", "B", "new"),
        history_with_gaps(spark),
        date(2024, 1, 1),
        3,
    )
    assert collect_sorted_tuples(
        blocks_df.selectExpr("province_name", "day(block_start)", "day(block_end)")
    ) == [
        ("A", start_day, end_day)
        for start_day, end_day in [(1, 1), (4, 6), (7, 8), (10, 10), (12, 12)]
    ]


def test_backfill_begins_at_start_date_regardless_of_earliest_stored_row(spark):
    rows = with_constant_temperature(
        *day("late", 5),
        ("stray", "0001-01-01 00:00"),
        *day("stray", 3),
        *day("early", 1),
    )
    history_df = raw_history(spark, *rows)
    blocks_df = gaps.plan_backfill_blocks(
        equator_locations(spark, "late", "stray", "early"), history_df, date(2024, 1, 2)
    )
    assert collect_sorted_tuples(
        blocks_df, "province_name", "block_start", "block_end"
    ) == [
        ("late", date(2024, 1, 2), date(2024, 1, 4)),
        ("stray", date(2024, 1, 2), date(2024, 1, 2)),
    ]


def test_backfill_includes_days_with_empty_hourly_rows(spark):
    history_df = raw_history(
        spark,
        *day("A", 1, cloud_cover=NAN, daily_temperature_2m_max=30),
        *day("A", 2, weather_code=0),
        *day("A", 3, range(23), cloud_cover=0),
        *day("A", 3, [23]),
    )
    blocks_df = gaps.plan_backfill_blocks(
        equator_locations(spark, "A"), history_df, date(2024, 1, 1)
    )
    assert collect_sorted_tuples(
        blocks_df.selectExpr("day(block_start)", "day(block_end)")
    ) == [(1, 1), (3, 3)]


def test_answered_hours_counts_only_requested_hours_with_readings(spark):
    def build_attempt(timestamps, readings):
        return attempt(
            body=json.dumps(
                {
                    "hourly": {"time": timestamps, "cloud_cover": readings},
                    "daily": {"time": []},
                }
            )
        )

    hours = [time for _, time, _ in day("A", 1)]
    attempts = [
        build_attempt(hours, [0] * 24),
        build_attempt(hours, [0] * 20 + [None] * 4),
        build_attempt([hours[0], hours[0], "bad", "2024-01-02 01:00"], [0] * 4),
        build_attempt(hours, [None] * 24),
    ]
    incomplete_df = gaps.incomplete_answers(attempt_log(spark, attempts))
    assert collect_sorted_tuples(
        incomplete_df, "response_id", "asked_hours", "answered_hours"
    ) == [(2, 24, 20), (3, 24, 1), (4, 24, 0)]


def test_missing_day_is_imputed_from_nearest_location_with_data(spark):
    days_by_province = {"A": (1, 5), "B": (2,), "C": (2, 3), "D": (4,)}
    rows = [
        day(name, day_of_month, [0], temperature_2m=ord(name))[0]
        for name in days_by_province
        for day_of_month in days_by_province[name]
    ]
    daily_df = aggregate_days(
        clean_history(raw_history(spark, *rows, *day("B", 3)), "skip")
    )
    assert collect_sorted_tuples(
        gaps.impute_missing_days(
            equator_locations(spark, *days_by_province), daily_df, donors=2
        )
    ) == [
        ("A", date(2024, 1, 2), "B", 111.195, ord("B"), None),
        ("A", date(2024, 1, 3), "C", 222.39, ord("C"), None),
        ("A", date(2024, 1, 4), None, None, None, None),
    ]


def test_range_check_flags_out_of_range_values_and_ignores_missing_values(spark):
    history_df = raw_history(
        spark,
        (
            "A",
            "2024-01-01 00:00",
            {"relative_humidity_2m": 101, "cloud_cover": -1, "precipitation": 0},
        ),
        ("A", "2024-01-01 01:00", {"relative_humidity_2m": 100, "cloud_cover": NAN}),
        (None, "NaT", {"pressure_msl": 0}),
    )
    assert collect_sorted_tuples(quality.impossible_readings(history_df)) == [
        ("A", datetime(2024, 1, 1), "cloud_cover", -1),
        ("A", datetime(2024, 1, 1), "relative_humidity_2m", 101),
        (None, None, "pressure_msl", 0),
    ]


def test_range_check_covers_every_hourly_field(spark):
    history_df = raw_history(
        spark, ("A", "2024-01-01 00:00", dict.fromkeys(HOURLY_LABELS, 9999))
    )
    assert {
        name
        for name, in collect_sorted_tuples(
            quality.impossible_readings(history_df), "field"
        )
    } == set(HOURLY_LABELS)


def test_each_duplicate_is_compared_with_first_record(spark):
    values_by_province = {
        "revised": (1, 2, 3),
        "restored": (1, 2, 1),
        "filled": (NAN, 4),
        "missing": (None, NAN),
        None: (5, 6),
    }
    rows = [
        (name, "2024-01-01 00:00", temperature(value))
        for name, values in values_by_province.items()
        for value in values
    ]
    revisions_df = quality.find_ignored_revisions(raw_history(spark, *rows), "row_id")
    assert collect_sorted_tuples(
        revisions_df, "province_name", "row_id", "field", "kept_value", "revised_value"
    ) == [
        ("filled", 7, "temperature_2m", None, 4),
        ("restored", 4, "temperature_2m", 1, 2),
        ("revised", 1, "temperature_2m", 1, 2),
        ("revised", 2, "temperature_2m", 1, 3),
        (None, 11, "temperature_2m", 5, 6),
    ]


def single_field_revisions(spark):
    """Return an hourly row with no readings, followed by one revision per field that sets only that field."""
    versions = [
        {},
        *({name: "06:00" if name in CLOCK_COLUMNS else 1} for name in FIELD_COLUMNS),
    ]
    return raw_history(
        spark, *(("A", "2024-01-01 00:00", values) for values in versions)
    )


def test_revisions_are_detected_in_all_43_fields(spark):
    revisions_df = quality.find_ignored_revisions(
        single_field_revisions(spark), "row_id"
    )
    assert collect_sorted_tuples(
        revisions_df, "field", "revised_value", "revised_text"
    ) == sorted(
        (name, None, "06:00") if name in CLOCK_COLUMNS else (name, 1, None)
        for name in FIELD_COLUMNS
    )


def test_reconciliation_detects_mismatches_in_all_43_fields(spark):
    history_df = single_field_revisions(spark)
    uploaded_df = parse_times(history_df).withColumn("bucket_name", lit("bucket"))
    assert collect_sorted_tuples(
        quality.reconcile_uploads(uploaded_df, clean_and_deduplicate(history_df))
    ) == [("bucket", 44, 1, 43, 0, 0)]


def test_every_daily_field_derivable_from_hourly_data_is_checked(spark):
    daily_fields = {name for name in FIELD_COLUMNS if name.startswith("daily_")} - {
        *CLOCK_COLUMNS,
        "daily_daylight_duration",
    }
    history_df = raw_history(
        spark,
        *day(
            "A",
            1,
            **dict.fromkeys(HOURLY_LABELS, 10),
            **dict.fromkeys(daily_fields, 99),
        ),
        *day(
            "A",
            2,
            wind_speed_10m=3,
            wind_direction_10m=359,
            daily_wind_direction_10m_dominant=1,
        ),
    )
    sum_fields = (
        "daily_precipitation_sum",
        "daily_sunshine_duration",
        "daily_et0_fao_evapotranspiration",
    )
    expected = dict.fromkeys(daily_fields, 10) | dict.fromkeys(sum_fields, 240)
    expected |= {"daily_precipitation_hours": 24, "daily_shortwave_radiation_sum": 0.86}
    mismatches_df = quality.daily_field_mismatches(clean_and_deduplicate(history_df))
    assert collect_sorted_tuples(mismatches_df, "field", "hourly_value") == sorted(
        expected.items()
    )


def test_daily_field_mismatches_are_reported_only_for_complete_days(spark):
    history_df = raw_history(
        spark,
        *day(
            "A",
            1,
            temperature_2m=20,
            daily_temperature_2m_max=21,
            daily_temperature_2m_min=19.9,
        ),
        *day("A", 2, range(23), temperature_2m=20, daily_temperature_2m_max=21),
        *day("A", 3, precipitation=1, daily_precipitation_sum=24) * 2,
        ("A", "2024-01-01 05:30", temperature(21)),
        *day("A", 4, [0], temperature_2m=20, daily_temperature_2m_min=19),
        *day("A", 4, temperature_2m=20, daily_temperature_2m_min=20),
    )
    assert collect_sorted_tuples(
        quality.daily_field_mismatches(clean_and_deduplicate(history_df))
    ) == [
        ("A", date(2024, 1, 1), "daily_temperature_2m_max", 21, 20),
        ("A", date(2024, 1, 4), "daily_temperature_2m_min", 19, 20),
    ]


def test_province_matching_normalizes_case_whitespace_and_unicode_but_keeps_accents(
    spark,
):
    name_variants = [
        "HÀ NỘI",
        " Hà  Nội ",
        "Hà\u00a0Nội",
        "Hà Nô\u0323i",
        unicodedata.normalize("NFD", "Hà Nội"),
    ]
    history_df = raw_history(
        spark,
        *(
            (name, None)
            for name in [*name_variants, "Hà Nội", "Ha Noi", "Ha Noi", None]
        ),
    )
    assert collect_sorted_tuples(
        quality.respelled_provinces(equator_locations(spark, "Hà Nội"), history_df)
    ) == sorted([("Ha Noi", None, 2), *((name, "Hà Nội", 1) for name in name_variants)])


def test_bias_is_reported_for_months_with_missing_temperatures(spark):
    readings = [("A", 1, 20), ("A", 1, NAN), ("A", 2, 30), ("B", 1, None), ("C", 1, 20)]
    history_df = raw_history(
        spark,
        *(
            day(name, day_of_month, [0], temperature_2m=value)[0]
            for name, day_of_month, value in readings
        ),
    )
    assert collect_sorted_tuples(quality.zero_fill_bias(history_df)) == [
        (2024, 1, "A", 1, 20, 25, -5),
        (2024, 1, "B", 1, 0, None, None),
    ]


def test_short_gaps_are_interpolated_between_valid_deduplicated_readings(spark):
    readings = [
        *(
            ("00:00", 10),
            ("00:00", 50),
            ("01:00", NAN),
            ("01:00", 50),
            ("01:30", 50),
            ("02:00", 999),
        ),
        *(("04:00", 12), ("05:00", 12), ("12:00", 20), ("13:00", None), ("25:00", 0)),
    ]
    rows = [
        (name, f"2024-03-10 {time}", temperature(value))
        for time, value in readings
        for name in ("A", None)
    ]
    assert collect_sorted_tuples(
        gaps.interpolate_temperatures(clean_and_deduplicate(raw_history(spark, *rows)))
    ) == [
        ("A", datetime(2024, 3, 10, 1), 10.5, 3),
        ("A", datetime(2024, 3, 10, 2), 11, 3),
        ("A", datetime(2024, 3, 10, 3), 11.5, 3),
    ]


def test_interpolation_recovers_linear_series_sampled_every_six_hours_at_any_offset(
    spark,
):
    linear_series = [
        (datetime(1969, 11, 25) + timedelta(hours=hour), hour / 100)
        for hour in range(1806)
    ]
    series_by_province = {
        str(offset): linear_series[offset : offset + 1801] for offset in range(6)
    }
    rows = [
        (name, str(time), temperature(value))
        for name, readings in series_by_province.items()
        for time, value in readings[::6]
    ]
    held_out = [
        (name, *reading, 5)
        for name, readings in series_by_province.items()
        for index, reading in enumerate(readings)
        if index % 6
    ]
    assert (
        collect_sorted_tuples(
            gaps.interpolate_temperatures(
                clean_and_deduplicate(raw_history(spark, *rows))
            )
        )
        == held_out
    )


def test_reconciliation_compares_populated_upload_fields_with_first_stored_row(spark):
    history_df = raw_history(
        spark,
        *day("A", 1, [0], temperature_2m=20.0, precipitation=NAN, cloud_cover=5.0),
        *day("A", 1, [0], temperature_2m=21.0),
        *day(None, 1, [0]),
    )
    uploaded_df = raw_history(
        spark,
        *day("A", 1, [0] * 3, temperature_2m=20.0),
        *day("A", 1, [0]),
        *day("A", 1, [0] * 2, temperature_2m=21.0),
        *day("A", 1, [0], precipitation=0.0),
        *day("A", 1, [1]),
        *day(None, 1, [0]),
        ("A", "NaT"),
    )
    uploaded_df = parse_times(uploaded_df).withColumn("bucket_name", lit("bucket"))
    assert collect_sorted_tuples(
        quality.reconcile_uploads(uploaded_df, clean_and_deduplicate(history_df))
    ) == [("bucket", 10, 4, 3, 1, 2)]


def test_outlier_requires_deviation_from_baseline_offset_to_every_neighbour(spark):
    temperatures = {
        "coast": [25, 25, 25, 25, 32, 15, 25, 40, 30],
        "plain": [26, 26, 26, 26, 26, 16, 26, 26, 26],
        "peak": [10, 10, 10, 10, 11, 0, 2, None, 10],
    }
    daily_temperatures = [
        (name, date(2024, 1, day_of_month), value)
        for name, values in temperatures.items()
        for day_of_month, value in enumerate(values, 1)
    ]
    daily_temperatures = table(
        spark,
        "province_name string, date_key date, avg_temp_c double",
        daily_temperatures,
    )
    deviations_df = quality.neighbour_deviations(
        equator_locations(spark, *temperatures), daily_temperatures
    )
    assert deviations_df.count() == 3 * 8
    assert collect_sorted_tuples(deviations_df.filter("deviation != 0")) == [
        ("coast", date(2024, 1, 5), 32, 2, 6, True),
        ("coast", date(2024, 1, 9), 30, 2, 5, False),
        ("peak", date(2024, 1, 7), 2, 2, -8, True),
        ("plain", date(2024, 1, 5), 26, 2, -1, False),
    ]
