from datetime import date, datetime, timedelta

from meteomart.operators import climate
from meteomart.operators.cleaning import drop_invalid_timestamps
from meteomart.operators.merge import dedupe_keep_first
from meteomart.plans.mart import queries
from tests.builders import raw_history, collect_sorted_tuples

NAN = float("nan")
EVERY_SIXTH_HOUR = range(0, 24, 6)


def day(province, obs_date, hours=range(24), temperature=None, rain=None):
    values = {"temperature_2m": temperature, "precipitation": rain}
    return [(province, f"{obs_date} {hour:02}:00", values) for hour in hours]


def deduplicated_history(spark, *rows):
    return dedupe_keep_first(
        drop_invalid_timestamps(raw_history(spark, *rows)), ["row_id"]
    )


def test_daily_aggregation_weights_six_hour_periods_equally_and_ignores_invalid_readings(
    spark,
):
    hourly_df = deduplicated_history(
        spark,
        *day("A", "2024-01-01", range(6), 10, 1),
        *day("A", "2024-01-01", (6, 12, 18), 30, 0),
        *day("A", "2024-01-01", [7], 999, -1),
        *day("A", "2024-01-01", [8], NAN, NAN),
        ("A", "2024-01-01 09:30", {"precipitation": 50}),
        *day("A", "2024-01-02", range(18), 20, 2),
        *day(None, "2024-01-01", temperature=20),
    )
    assert collect_sorted_tuples(climate.aggregate_daily_readings(hourly_df)) == [
        ("A", date(2024, 1, 1), 25, 6, 6, 9),
        ("A", date(2024, 1, 2), None, None, 36, 18),
    ]


def test_anomaly_baseline_is_same_calendar_month_over_previous_30_years(spark):
    readings = [
        ("A", "1990-01-01", 10, 1),
        ("A", "2020-01-01", 18, 0),
        ("A", "2020-01-02", 22, 6),
        ("A", "2021-01-01", None, 5),
        ("A", "2022-01-01", 19.5, None),
        ("A", "2021-02-01", 40, 9),
        ("B", "2019-01-01", 40, 9),
    ]
    hourly_df = deduplicated_history(
        spark,
        *(
            row
            for province, obs_date, *values in readings
            for row in day(province, obs_date, range(24), *values)
        ),
    )
    assert collect_sorted_tuples(
        climate.monthly_anomalies(climate.aggregate_daily_readings(hourly_df))
    ) == [
        (1990, 1, "A", 1, 24, 0, 10, None, 24, None),
        (2019, 1, "B", 1, 24, 0, 40, None, 216, None),
        (2020, 1, "A", 2, 48, 1, 20, 10, 72, 48),
        (2021, 1, "A", 1, 24, 1, None, None, 120, 48),
        (2021, 2, "A", 1, 24, 0, 40, None, 216, None),
        (2022, 1, "A", 1, 0, 2, 19.5, -0.5, None, None),
    ]


def test_spells_cross_year_boundary_but_break_on_missing_or_incomplete_dry_days(spark):
    rain = [
        (24, 0.1),
        (1, 0.2),
        (24, 1),
        (24, 0),
        (24, 0),
        (0, None),
        (24, 0),
        (23, 0),
        (24, 0),
        (2, 1),
    ]
    start = date(2023, 12, 30)
    rows = [
        row
        for n, (hours, mm) in enumerate(rain)
        for row in day("A", start + timedelta(n), range(hours), rain=mm)
    ]
    spells = climate.rain_spells(
        climate.aggregate_daily_readings(deduplicated_history(spark, *rows))
    )
    columns = (
        "day(last_date)",
        "day(first_date)",
        "is_rainy",
        "num_days",
        "rain_hours",
        "total_rainfall",
    )
    assert collect_sorted_tuples(spells.selectExpr(*columns)) == [
        (1, 30, True, 3, 49, 26.6),
        (3, 2, False, 2, 48, 0),
        (5, 5, False, 1, 24, 0),
        (7, 7, False, 1, 24, 0),
        (8, 8, True, 1, 2, 2),
    ]


def test_duplicate_and_downsampled_readings_cause_no_false_anomalies_or_dry_spells(
    spark, tmp_path
):
    duplicated = day("A", "2022-01-01", temperature=20, rain=0.5) * 3
    downsampled = day("A", "2023-01-01", EVERY_SIXTH_HOUR, 20, 0.5) + day(
        "A", "2023-02-01", EVERY_SIXTH_HOUR, 20, 0
    )
    raw_history(spark, *duplicated, *downsampled).write.parquet(
        str(tmp_path / "weather_history.parquet")
    )
    anomalies = queries.monthly_anomalies(spark, str(tmp_path)).filter(
        "years_compared > 0"
    )
    assert collect_sorted_tuples(
        anomalies, "avg_daily_rainfall", "rainfall_anomaly", "temperature_anomaly"
    ) == [(12, 0, 0)]
    assert collect_sorted_tuples(
        queries.rain_spells(spark, str(tmp_path)), "is_rainy", "total_rainfall"
    ) == [(True, 2), (True, 12)]


def test_rainfall_windows_are_assigned_to_end_year_and_never_span_gaps(spark):
    rain = [1.005, 2, 3, 1.005, 2, NAN, 9, 9, -1, 9, None, 0]
    start = datetime(2023, 12, 31, 21)
    readings = [
        (str(start + timedelta(hours=n)), {"precipitation": mm})
        for n, mm in enumerate(rain)
    ]
    rows = [(province, *reading) for reading in readings for province in ("A", None)]
    hourly_df = deduplicated_history(
        spark, *rows, ("A", "2024-01-01 02:30", {"precipitation": 50})
    )
    assert collect_sorted_tuples(
        climate.rain_intensity_maxima(hourly_df, (1, 3, 5, 6))
    ) == [
        ("A", 2023, 1, 3, 3, datetime(2023, 12, 31, 23)),
        ("A", 2023, 3, 1, 6.01, datetime(2023, 12, 31, 23)),
        ("A", 2024, 1, 6, 9, datetime(2024, 1, 1, 3)),
        ("A", 2024, 3, 2, 6.01, datetime(2024, 1, 1, 0)),
        ("A", 2024, 5, 1, 9.01, datetime(2024, 1, 1, 1)),
    ]


def test_trend_is_median_slope_between_same_calendar_months_with_enough_days(spark):
    def make_month_rows(
        province, year, month, temperature, days=15, hours=EVERY_SIXTH_HOUR
    ):
        return [
            row
            for n in range(1, days + 1)
            for row in day(province, date(year, month, n), hours, temperature)
        ]

    hourly_df = deduplicated_history(
        spark,
        *make_month_rows("A", 2000, 1, 10),
        *make_month_rows("A", 2002, 1, 11),
        *make_month_rows("A", 2010, 1, 12),
        *make_month_rows("A", 2010, 1, 50, hours=[13]),
        *make_month_rows("A", 2000, 7, 30),
        *make_month_rows("A", 2001, 7, 29),
        *make_month_rows("A", 2002, 7, 0, days=14),
        *make_month_rows("A", 2000, 8, 30),
        *make_month_rows("B", 2000, 1, 10, hours=(0, 6, 12)),
        *make_month_rows("B", 2000, 1, NAN),
    )
    # The pairwise slopes are -1, 0.125, 0.2 and 0.5 degrees per year.
    assert collect_sorted_tuples(climate.warming_trends(hourly_df)) == [
        ("A", 6, 4, 1.625),
        ("B", 0, 0, None),
    ]
